"""Token files: frequency-ranked ids in a byte-aligned code, documents in id order.

A file is a Parquet table of blocks. In each block the ids are replaced by their
rank in the block's own frequency table, so that common ones take one byte, and
the lengths of all codes stand apart in control bytes (two bits an id). Decoding
looks the lengths of four ids up at once and gathers the bytes with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemetrics.llm.tables import in_tasks
from tracemetrics.llm.textbytes import slices, text_buffer
from tracemetrics.llm.tokens import Encoder, tokenizer_file

#: Text bytes per block; a longer document has a block of its own.
BLOCK_BYTES = 4 << 20
BLOCKS = "part int, block int, doc_ids array<long>, doc_tokens array<long>, n_tokens long, ranked_ids binary, control binary, data binary"
_NAMES = [column.split()[0] for column in BLOCKS.split(", ")]
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1  # of four codes, by control byte


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Frequency table (ids, commonest first), control bytes and code bytes of unsigned 32-bit ids."""
    places, distinct = pd.factorize(ids)
    order = np.argsort(-np.bincount(places, minlength=len(distinct)), kind="stable")
    rank = np.empty(len(order), np.uint32)
    rank[order] = np.arange(len(order), dtype=np.uint32)
    ranks = rank[places]
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    ends = np.cumsum(extra.astype(np.int64) + 1)
    starts = ends - extra - 1
    data = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    for byte in range(4):
        has = extra >= byte
        data[starts[has] + byte] = ranks[has] >> np.uint32(8 * byte) & np.uint32(0xFF)
    quads = np.zeros((len(ids) + 3) // 4 * 4, np.uint8)
    quads[:len(ids)] = extra
    control = (quads.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return distinct[order].astype(np.uint32), control, data


def decode_ids(ranked: np.ndarray, control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The ids that ``encode_ids`` was given."""
    lengths = _LENGTHS[control].ravel()[:count]
    starts = np.cumsum(lengths) - lengths
    ranks = np.zeros(count, np.uint32)
    for byte in range(4):
        has = lengths > byte
        ranks[has] |= data[starts[has] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranked[ranks] if count else ranks


def _encode(path: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = 0
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            for a, b in slices(offsets, BLOCK_BYTES):
                ids, counts = Encoder.of(path).encode(data, offsets[a:b + 1])
                ids = np.insert(ids, np.cumsum(counts), end)
                ranked, control, codes = encode_ids(ids)
                yield pa.RecordBatch.from_arrays([
                    pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([block], pa.int32()),
                    pa.array([batch.column(0).slice(a, b - a).to_pylist()], pa.list_(pa.int64())), pa.array([counts + 1], pa.list_(pa.int64())),
                    pa.array([len(ids)]), *(pa.array([x.tobytes()], pa.binary()) for x in (ranked, control, codes)),
                ], _NAMES)
                block += 1

    return run


def write_token_files(docs: DataFrame, path: str, end_id: int = 2, tokenizer: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Tokenise whole texts, close each with ``end_id`` and write them to ``path`` in ascending id order.

    Null and empty texts are a lone end id; repeated ids stay side by side, null
    ids come first; an empty table writes files without blocks.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    in_tasks(ordered, _encode(tokenizer or tokenizer_file(), end_id), BLOCKS).write.parquet(path)


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            before, names, counts, total, ranked, control, data = (batch.column(c)[row] for c in range(7))
            raw = [np.frombuffer(x.as_buffer(), kind) for x, kind in ((ranked, np.uint32), (control, np.uint8), (data, np.uint8))]
            ids = decode_ids(*raw, total.as_py())
            sizes = counts.values.to_numpy()
            ends = np.cumsum(sizes)
            body = pa.Array.from_buffers(pa.binary(), len(sizes), [
                None, pa.py_buffer(np.concatenate(([0], 4 * ends)).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([names.values, pa.array(ends - sizes + before.as_py()), pa.array(sizes), body],
                                             ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit)."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # Ids before each part, then before each block of a part: one small row each.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("own"))
    parts = parts.select("part", (F.sum("own").over(Window.orderBy("part")) - F.col("own")).alias("parts_before"))
    sizes = blocks.select("part", "block", "n_tokens").join(parts, "part")
    sizes = sizes.select("part", "block", (F.col("parts_before") + F.sum("n_tokens").over(Window.partitionBy("part").orderBy("block"))
                                           - F.col("n_tokens")).alias("before"))
    placed = blocks.join(sizes, ["part", "block"]).select("before", "doc_ids", "doc_tokens", "n_tokens", "ranked_ids", "control", "data")
    return in_tasks(placed, _decode, "doc_id long, start long, n_tokens long, ids binary")
