"""The manifest against plain Python on small tables; all rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tracemetrics.llm.merkle_manifest import folded_root, merkle_manifest, proof_digest, row_digest
from tracemetrics.llm.ranking import ranked

SCHEMA = "doc_id long, source string, text string, tree string, rank long, leaf string, root int"
COLUMNS = "doc_id", "source", "text"


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Root of the nodes, and for each the digests beside its path."""
    beside, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, place in enumerate(places):
            run = nodes[place // 3 * 3:place // 3 * 3 + 3]
            beside[k] += run[:place % 3] + run[place % 3 + 1:]
            places[k] = place // 3
        nodes = [H(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], beside


def expected(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted(((r[0] is not None, r[0] or 0, leaf(*r[:3]), r[0]) for r in rows if r[1] == source))
        trees[source] = own, *tree([o[2] for o in own])
    root, above = tree([trees[s][1] for s in sources])
    return sorted((str(o[3]), o[2], trees[s][1], root, H(*own, *above[k])) for k, s in enumerate(sources) for o, own in zip(trees[s][0], trees[s][2]))


@pytest.mark.parametrize("digits", [1, 2, 5])
def test_manifest_matches_plain_python(spark, digits):
    sizes = {"hot": 100, None: 1, "": 2, "b": 3, "é": 4, "B": 9, "c": 10, "z": 28}
    rows = [(1000 * k + i * 7 % size, source, "text" * (i % 3), "t", 1, "l", 2) for k, (source, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [(None, "b", None, "t", 1, "l", 2), (5, "b", "same", "t", 1, "l", 2), (5, "b", "same", "t", 1, "l", 2), (5, "b", "other", "t", 1, "l", 2)]
    got = merkle_manifest(spark.createDataFrame(rows, SCHEMA).repartition(7), row_digest(*COLUMNS), digits=digits).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).withColumn(
        "wrong", folded_root(F.lit("0"), F.col("proof"))).withColumn("digest", proof_digest(F.col("proof"))).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.digest) for r in got) == expected(rows)
    assert all(r.folded == r.root != r.wrong for r in got)


def test_smallest_tables(spark):
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), row_digest(*COLUMNS)).count() == 0
    only = merkle_manifest(spark.createDataFrame([(1, "a", "x", "", 0, "", 0)], SCHEMA), row_digest(*COLUMNS), keep={"size": F.length("text")}).collect()
    assert [tuple(r) for r in only] == [(1, 1, leaf(1, "a", "x"), leaf(1, "a", "x"), leaf(1, "a", "x"), [])]


def test_ranks_of_a_group_spread_over_tasks(spark):
    rows = [("hot", k * 37 % 1000) for k in range(1000)] + [(f"g{k % 40}", k) for k in range(200)]
    got = ranked(spark.createDataFrame(rows, "g string, x long").repartition(5), "g", "x").collect()
    want = {(g, x): (i, len(own)) for g in {g for g, _ in rows} for own in [sorted(x for h, x in rows if h == g)] for i, x in enumerate(own)}
    assert {(r.g, r.x): (r["rank"], r.group_rows) for r in got} == want and len(got) == len(rows)
