"""Pack tokenised documents into training sequences with bounded-space best fit.

Each partition keeps a fixed number of open windows. A piece goes into the
window that it fills best; when none has room, the fullest is topped up with the
piece's head and emitted. Windows still open at a partition's end are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemetrics.llm.tables import in_tasks, written
from tracemetrics.llm.textbytes import slices, text_buffer
from tracemetrics.llm.tokens import Encoder, tokenizer_file

OPEN_WINDOWS = 32
#: Partitions whose leftovers meet in one merge task.
MERGE_FAN_IN = 64
_PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, open boolean"
_NAMES = [part.split()[0] for part in _PIECES.split(", ")]


class _Packer:
    """Open windows of one partition; full ones are handed over as rows of pieces."""

    def __init__(self, size: int, windows: int, first_sequence: int):
        self.size, self.most, self.next = size, windows, first_sequence
        self.open: list[tuple[int, list]] = []  # tokens used, pieces
        self.rows: list[tuple] = []

    def emit(self, pieces: list, still_open: bool = False) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.rows.append((doc, start, len(ids), total, ids.tobytes(), self.next, offset, still_open))
            offset += len(ids)
        self.next += 1

    def add(self, doc: int, ids: np.ndarray, start: int = 0, total: int | None = None) -> None:
        """Place one document or piece; what exceeds a sequence is cut into full ones first."""
        total = len(ids) if total is None else total
        while len(ids) >= self.size:
            self.emit([(doc, start, ids[:self.size], total)])
            ids, start = ids[self.size:], start + self.size
        if not len(ids):
            return
        fits = [k for k, (used, _) in enumerate(self.open) if used + len(ids) <= self.size]
        if fits:
            best = max(fits, key=lambda k: self.open[k][0])
            used, pieces = self.open[best]
            self.open[best] = (used + len(ids), pieces + [(doc, start, ids, total)])
            if self.open[best][0] == self.size:
                self.emit(self.open.pop(best)[1])
        elif len(self.open) < self.most:
            self.open.append((len(ids), [(doc, start, ids, total)]))
        else:
            fullest = max(range(len(self.open)), key=lambda k: self.open[k][0])
            used, pieces = self.open.pop(fullest)
            room = self.size - used
            self.emit(pieces + [(doc, start, ids[:room], total)] if room else pieces)
            self.add(doc, ids[room:], start + room, total)

    def taken(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [()] * len(_NAMES)
        self.rows = []
        kinds = [pa.int64()] * 4 + [pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], _NAMES)


def _pack(path: str, size: int, windows: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(size, windows, TaskContext.get().partitionId() << 32)
        for batch in batches:
            data, offsets = text_buffer(batch.column(1))
            names = batch.column(0).to_pylist()
            for a, b in slices(offsets, 4 << 20):
                ids, counts = Encoder.of(path).encode(data, offsets[a:b + 1])
                at = 0
                for doc, count in zip(names[a:b], counts.tolist()):
                    packer.add(doc, np.append(ids[at:at + count], np.uint32(end)))
                    at += count
                yield packer.taken()
        for _, pieces in packer.open:
            packer.emit(pieces, still_open=True)
        yield packer.taken()

    return run


def _merge(size: int):
    """Leftover pieces, those of a window together, to full sequences; the last tokens fill sequences of 2**k."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(size, 1, (1 << 62) + (TaskContext.get().partitionId() << 32))
        for batch in batches:
            for row in batch.to_pylist():
                packer.add(row["doc_id"], np.frombuffer(row["ids"], np.uint32), row["start"], row["doc_tokens"])
            yield packer.taken()
        for used, pieces in packer.open:
            part = size
            while used:
                while part > used:
                    part //= 2
                taken, room = [], part
                while room:
                    doc, start, ids, total = pieces.pop(0)
                    taken.append((doc, start, ids[:room], total))
                    if len(ids) > room:
                        pieces.insert(0, (doc, start + room, ids[room:], total))
                    room -= len(taken[-1][2])
                packer.emit(taken)
                used -= part
        yield packer.taken()

    return run


def packed_sequences(docs: DataFrame, size: int = 1024, windows: int = OPEN_WINDOWS, end_id: int = 0, tokenizer: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of training sequences of at most ``size`` tokens (a power of two).

    Every document is encoded whole and closed with ``end_id``. Returns a row
    per piece: doc_id, start (ids of its document before it), length, doc_tokens,
    ids (little-endian unsigned 32-bit), sequence_id and offset in the sequence.
    Sequences are full, but for those at the end of a merge task, whose lengths
    are powers of two: nothing needs padding. Null and empty texts are a lone
    end token, repeated rows are packed as often as they come, and an empty
    table gives no piece.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    first = written(in_tasks(docs, _pack(tokenizer or tokenizer_file(), size, windows, end_id), _PIECES), "packed")
    left = first.where("open").withColumn("task", F.shiftright("sequence_id", 32))
    tasks = (left.agg(F.max("task")).first()[0] or 0) // MERGE_FAN_IN + 1
    groups = (left.withColumn("task", F.floor(F.col("task") / MERGE_FAN_IN)).repartitionByRange(tasks, "task")
              .sortWithinPartitions("sequence_id", "offset").select(*_NAMES))
    return first.where("not open").union(in_tasks(groups, _merge(size), _PIECES)).drop("open")


def piece_digests(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a CRC-32 of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
