"""Shards of equal bytes, tokens and rows by vector bin packing.

What is placed are groups of equal texts. A group that makes up a noticeable part
of a shard is placed by itself; one larger than a shard is cut into pieces. All
other groups travel in bundles by the hash of their text, each a small fraction
of a shard. So the driver places a number of items that depends on the number of
shards alone. The largest come first, and each goes where the dot product of its
size and the shards' remaining room is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracemetrics.llm.ranking import ranked
from tracemetrics.llm.tables import written

#: Bundles per shard; a group is placed by itself from 1 / NOTICEABLE of a shard on; pieces per shard of groups larger than one.
BUNDLES, NOTICEABLE, PIECES = 128, 32, 8
#: What counts, and how much: even bytes matter most, since they decide how long a shard is read.
WEIGHTS = {"size": 4.0, "tokens": 1.0, "rows": 1.0}
_SIZES = list(WEIGHTS)


def placed(items: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item (a row of sizes), largest first into the most fitting room."""
    sizes = items / np.maximum(items.sum(axis=0) / shards, 1)
    room, shard = np.ones((shards, items.shape[1])), np.zeros(len(items), np.int64)
    for k in np.argsort(-sizes.max(axis=1, initial=0), kind="stable"):
        shard[k] = np.argmax(room @ (sizes[k] * list(WEIGHTS.values())))
        room[shard[k]] -= sizes[k]
    return shard


def _totals(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(key).agg(*(F.sum(c).alias(c) for c in _SIZES))


def balanced_shards(docs: DataFrame, shards: int, tokens: Column | None = None, row_bytes: int = 16, id_col: str = "doc_id",
                    text_col: str = "text", keep: dict[str, Column] | None = None) -> DataFrame:
    """Where each document goes: ``id_col``, the columns of ``keep``, size, tokens, shard and slot.

    size is the text's UTF-8 bytes and ``row_bytes``; tokens are counted by the
    column ``tokens``, by default words between white space; slot numbers a shard's
    documents from 0. Equal texts share a shard unless they exceed one. With many
    texts the shards' bytes differ by some tenths of a per cent; with few, their
    largest texts decide.

    Null texts have no bytes or tokens and are equal to empty ones; null and
    repeated ids are rows like others; an empty table gives an empty table. Other
    columns do no harm; put the text into ``keep`` to write shards with it.
    """
    keep, spark = keep or {}, docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    tokens = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")) if tokens is None else tokens
    rows = written(docs.select(
        F.col(id_col).alias("id"), F.struct(F.lit(0).alias("_"), *(c.alias(name) for name, c in keep.items())).alias("kept"), F.xxhash64(text).alias("group"),
        (F.octet_length(text) + row_bytes).cast("long").alias("size"), F.coalesce(tokens.cast("long"), F.lit(0)).alias("tokens"), F.lit(1).cast("long").alias("rows"),
    ).withColumn("bundle", F.pmod("group", F.lit(BUNDLES * shards))), "sizes")

    bundles = np.zeros((BUNDLES * shards, len(_SIZES)))
    for bundle, *sizes in _totals(rows, "bundle").collect():  # BUNDLES a shard at most
        bundles[bundle] = sizes
    one = np.maximum(bundles.sum(axis=0) / shards, 1)
    full = np.flatnonzero((bundles > one / NOTICEABLE).any(axis=1)).tolist()
    large = F.greatest(*(F.col(c) / float(size) for c, size in zip(_SIZES, one)))
    # At most NOTICEABLE groups a shard and measure.
    groups = (_totals(rows.where(F.col("bundle").isin(full)), "group").withColumn("shards", large).where(F.col("shards") > 1 / NOTICEABLE).orderBy("group").collect() if full else [])
    items, starts = list(bundles), []
    for g in groups:
        sizes = np.array([g[c] for c in _SIZES], float)
        pieces = min(g["rows"], int(np.ceil(g["shards"] * PIECES))) if g["shards"] > 1 else 1
        starts.append((g["group"], len(items), pieces))
        items.extend(sizes * ((g["rows"] - k + pieces - 1) // pieces / g["rows"]) for k in range(pieces))
        items[g["group"] % (BUNDLES * shards)] = items[g["group"] % (BUNDLES * shards)] - sizes
    shard = placed(np.array(items), shards).tolist()

    own = spark.createDataFrame(starts, "group long, start long, pieces long")
    joined = rows.join(F.broadcast(own), "group", "left")
    item = joined.where("pieces is null or pieces = 1").withColumn("item", F.coalesce("start", "bundle"))
    if any(pieces > 1 for *_, pieces in starts):
        cut = ranked(joined.where("pieces > 1"), "group", "id")
        item = item.unionByName(cut.withColumn("item", F.col("start") + F.col("rank") % F.col("pieces")).select(item.columns))
    where = spark.createDataFrame(list(enumerate(shard)), "item long, shard int")
    return ranked(item.join(F.broadcast(where), "item"), "shard", "group", "id").select(
        F.col("id").alias(id_col), *(F.col("kept")[name].alias(name) for name in keep), "size", "tokens", "shard", F.col("rank").alias("slot"))
