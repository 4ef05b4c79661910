"""Shards of small tables; all texts are made up for the tests."""

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tracemetrics.llm.sharding import balanced_shards, placed

SCHEMA = "doc_id long, text string, size string, shard string, kept string, item int"


def sharded(spark, texts, shards, **options):
    rows = [(None if k % 50 == 3 else k // 2, t, "s", "x", "k", 0) for k, t in enumerate(texts)]
    got = balanced_shards(spark.createDataFrame(rows, SCHEMA).repartition(4), shards, keep={"text": F.col("text")}, **options).collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in got) == sorted((str(r[0]), str(r[1])) for r in rows)
    slots = defaultdict(list)
    for r in got:
        assert r.size == len((r.text or "").encode()) + 16
        slots[r.shard].append(r.slot)
    assert all(0 <= s < shards and sorted(own) == list(range(len(own))) for s, own in slots.items())
    return got


def test_even_shards_with_whole_groups(spark):
    rng = random.Random(1)
    texts = [" ".join("word" for _ in range(rng.randrange(1, 80))) + f" {k}é" for k in range(3000)]
    texts += ["copy of one text"] * 40 + ["long " * 3000] + [None, "", " \n"] * 3
    got = sharded(spark, texts, 4)
    load, homes = np.zeros((4, 3)), defaultdict(set)
    for r in got:
        load[r.shard] += (r.size, r.tokens, 1)
        homes[r.text or ""].add(r.shard)
    assert all(len(own) == 1 for own in homes.values())
    assert {r.text: r.tokens for r in got if r.text in ("copy of one text", "", " \n", None)} == {"copy of one text": 4, "": 0, " \n": 0, None: 0}
    assert (load[:, 0] / load[:, 0].mean()).max() < 1.01 and (load / load.mean(axis=0)).max() < 1.1


def test_group_larger_than_a_shard_is_cut(spark):
    got = sharded(spark, ["the same text in half of all rows"] * 1000 + [f"text {k} of the others, one by one" for k in range(1000)], 8)
    load, homes = np.zeros((8, 2)), {r.shard for r in got if r.text.startswith("the same")}
    for r in got:
        load[r.shard] += (r.size, 1)
    assert len(homes) >= 4 and (load / load.mean(axis=0)).max() < 1.03


def test_few_and_no_documents(spark):
    assert len({r.shard for r in sharded(spark, ["a", "b b", "c c c"], 3)}) == 3
    assert sharded(spark, [], 3) == [] and len(sharded(spark, [None], 3)) == 1


def test_items_go_where_they_fit_best():
    # Two items heavy in bytes and two heavy in rows: each shard gets one of both.
    shard = placed(np.array([[10.0, 1, 1], [10, 1, 1], [1, 1, 10], [1, 1, 10]]), 2)
    assert shard[0] != shard[1] and shard[2] != shard[3]
