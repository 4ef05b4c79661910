"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

Every permutation of a document's shingles yields two signature values, its
minimum and its maximum, so half as many hash evaluations fill a signature.
Bands of values find candidates; documents tied by shared bands form blocks, and
inside a block every link is confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemetrics.llm.tables import connected_components, in_tasks, written
from tracemetrics.llm.textbytes import SPACED, mix, shingle_sets, slices, text_buffer, words

#: Signature values per band (half minima, half maxima). With the band count of
#: ``bands_for`` a pair at the threshold is missed once in a million.
BAND_VALUES = 6
MISS = 1e-6
#: Shingles compared in one block; a larger group is compared block by block.
BLOCK_SHINGLES = 2_000_000


def bands_for(threshold: float) -> int:
    """Bands needed so that a pair of this similarity shares none with probability ``MISS`` at most."""
    return math.ceil(math.log(MISS) / math.log(1 - threshold ** BAND_VALUES))


def _signatures(shingle: int, bands: int):
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 63, (bands, BAND_VALUES // 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 1 << 63, factors.shape, dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for a, b in slices(offsets):
                sets, borders = shingle_sets(words(data, offsets[a:b + 1], SPACED), shingle)
                sizes = np.diff(borders)
                full = np.flatnonzero(sizes)
                starts = borders[:-1][full]
                keys, hashes = np.zeros((2, b - a), np.uint64), np.zeros((b - a, bands), np.uint64)
                if len(full):
                    keys[0, full] = np.add.reduceat(mix(sets), starts)
                    keys[1, full] = np.bitwise_xor.reduceat(mix(sets + np.uint64(99)), starts)
                    for band in range(bands):
                        value = np.full(len(full), band, np.uint64)
                        for factor, shift in zip(factors[band], shifts[band]):
                            seen = sets * factor + shift
                            value = mix(value * np.uint64(31) + np.minimum.reduceat(seen, starts))
                            value = mix(value * np.uint64(31) + np.maximum.reduceat(seen, starts))
                        hashes[full, band] = value
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a), pa.array(sizes), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * bands), pa.array(hashes.view(np.int64).ravel())),
                ], ["doc_id", "n_shingles", "key1", "key2", "bands"])

    return run


def linked(sets: np.ndarray, borders: np.ndarray, percent: float) -> np.ndarray:
    """For each set the first one that it reaches by links of at least ``percent`` per cent similarity.

    A search from each unreached set compares it with all sets not yet reached,
    so that copies of one text cost one comparison each.
    """
    count, sizes = len(borders) - 1, np.diff(borders)
    root, waiting = np.arange(count), np.ones(count, bool)
    distinct, codes = np.unique(sets, return_inverse=True)
    marked = np.zeros(len(distinct), bool)
    rest, owner = codes, np.repeat(np.arange(count), sizes)
    for first in range(count):
        todo = [first] if waiting[first] else []
        waiting[first] = False
        while todo and len(rest):
            i = todo.pop()
            own = codes[borders[i]:borders[i + 1]]
            marked[own] = True
            common = np.bincount(owner[marked[rest]], minlength=count)
            marked[own] = False
            hits = np.flatnonzero(waiting & (100 * common >= percent * (sizes + sizes[i] - common)))
            if len(hits):
                waiting[hits], root[hits] = False, first
                todo.extend(hits.tolist())
                left = waiting[owner]
                rest, owner = rest[left], owner[left]
    return root


def _confirm(shingle: int, percent: float):
    """Rows (group, x, y, doc_id, text), sorted by the first three, to links (a, b) found inside each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            root = linked(np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets]))), percent)
            names = np.array(ids)
            tied = root != np.arange(len(root))
            return pa.RecordBatch.from_arrays([pa.array(names[tied]), pa.array(names[root[tied]])], ["a", "b"])

        for batch in batches:
            data, offsets = text_buffer(batch.column(4))
            keys = list(zip(*(batch.column(c).to_pylist() for c in range(3))))
            names = batch.column(3).to_pylist()
            for a, b in slices(offsets):
                found, borders = shingle_sets(words(data, offsets[a:b + 1], SPACED), shingle)
                for row in range(a, b):
                    if keys[row] != key:
                        if len(ids) > 1:
                            yield links()
                        key, ids, sets = keys[row], [], []
                    ids.append(names[row])
                    sets.append(found[borders[row - a]:borders[row - a + 1]].copy())
        if len(ids) > 1:
            yield links()

    return run


def near_duplicates(docs: DataFrame, threshold: float = 0.8, shingle: int = 5, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``threshold`` or more over word shingles.

    Returns a row per document: doc_id, n_shingles (distinct), component_id (the
    smallest id reachable over links) and kept (is it that document). Ids are
    integers. Null texts and texts without words have no shingles and stay
    alone; a text of fewer words than a shingle counts as one shingle. Rows with
    equal sets share a group, also when their id is null (their component is
    then the smallest id among them, or null). An empty table gives an empty
    table, and other columns of ``docs`` are not touched.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    signed = written(in_tasks(docs, _signatures(shingle, bands_for(threshold)),
                              "doc_id long, n_shingles long, key1 long, key2 long, bands array<long>"), "signatures")
    same = ["key1", "key2", "n_shingles"]
    # One row for each distinct set: exact copies never meet each other again.
    texts = written(signed.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
                    .agg(F.min(F.struct("doc_id", "bands")).alias("one")).select(*same, "one.doc_id", "one.bands"), "distinct-sets")
    banded = texts.select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    groups = connected_components(banded.join(shared, "band").select(F.col("doc_id").alias("a"), "b"))
    groups = groups.join(texts.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    parts = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    blocks = (groups.join(parts, "component").withColumn("part", part)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select("component", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), F.col("node").alias("doc_id")))
    members = (blocks.join(docs, "doc_id").select("component", "x", "y", "doc_id", "text")
               .repartition("component", "x", "y").sortWithinPartitions("component", "x", "y", "doc_id"))
    links = in_tasks(members, _confirm(shingle, 100 * threshold), "a long, b long")
    roots = connected_components(links).withColumnRenamed("node", "first_id")
    return (signed.select("doc_id", *same).join(texts.select(*same, F.col("doc_id").alias("first_id")), same, "left")
            .join(roots, "first_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
