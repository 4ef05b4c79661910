"""Whitened embeddings: leading components of the covariance, each scaled to variance 1.

Vectors are read as fixed-point integers, so that sums over the corpus are exact
and do not depend on the order of tasks. One pass adds the vectors up, a second
adds up products of centred ones; both leave the tasks as partial sums. Only the
covariance, whose size is that of the dimensions, reaches the driver. There
spectral divide and conquer finds the components, which go back to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemetrics.llm.spectral import EPS, leading_eigenpairs
from tracemetrics.llm.tables import in_tasks, written

#: Fixed-point form of an entry: steps per unit, and what is added so that entries are positive.
STEPS, ZERO = 1024, 100_000
#: Entries from this size on count as not finite.
LARGEST = 2.0 ** 30


def _by_length(column: pa.Array, length: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and fixed-point rows of the usable vectors, for each length or for one."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    starts = np.cumsum(lengths) - lengths
    entries = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)  # null entries become NaN
    for size in np.unique(lengths[lengths > 0]) if length is None else [length]:
        places = np.flatnonzero(lengths == size)
        rows = entries[starts[places][:, None] + np.arange(size)]
        usable = (np.abs(rows) < LARGEST).all(axis=1)
        yield places[usable], np.floor(STEPS * rows[usable]).astype(np.int64) + ZERO


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for places, rows in _by_length(batch.column(0)):
            size = rows.shape[1]
            yield pa.RecordBatch.from_pydict({"length": np.full(size, size), "dimension": np.arange(size),
                                              "vectors": np.full(size, len(places)), "total": rows.sum(axis=0)})


def _products(whole: np.ndarray, part: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(whole)
        total = np.zeros((size, size))
        for batch in batches:
            for _, rows in _by_length(batch.column(0), size):
                centred = (rows - whole) - part
                total += centred.T @ centred
        i, j = np.tril_indices(size)
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "product": total[i, j]})

    return run


def _whitened(count: int, whole: np.ndarray, rest: np.ndarray, turn: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, rows in _by_length(batch.column(1), len(whole)):
                near = rows - whole
                # count * x - sum = count * near - rest, squared and added up without rounding.
                fits = len(whole) * float(max(np.abs(near).max(initial=0), 1)) * max(np.abs(near).max(initial=0), count) < 2.0 ** 62
                exact = near if fits else near.astype(object)
                squares, mixed = (exact * exact).sum(axis=1).tolist(), (exact * rest).sum(axis=1).tolist()
                constant = sum(r * r for r in rest.tolist())
                deviation = [count * count * a - 2 * count * b + constant for a, b in zip(squares, mixed)]
                values = (near - rest / count) @ turn
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(places)),
                    pa.array([Decimal(d) if d < 10 ** 38 else None for d in deviation], pa.decimal128(38, 0)),
                    pa.array(list(values), pa.list_(pa.float64())),
                ], ["id", "deviation", "whitened"])

    return run


def whitened_vectors(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Every usable vector on the leading components of all: a row each.

    Columns: ``id_col``; n (vectors fitted); deviation (decimal; n squared times
    the squared distance from the mean, exact, null beyond 38 digits); whitened
    (an entry per component, largest variance first); explained (each component's
    share of the variance); identity_error (largest absolute entry of the
    whitened vectors' covariance minus the identity).

    Left out: vectors that are null or empty, that hold a null, a non-finite entry
    or one of 2 ** 30 or more, or whose length isn't the commonest (of equally
    common ones, the greatest). Components without variance are left out as well,
    so ``whitened`` is empty where all vectors are equal. Repeated rows and ids
    count and return one by one; null ids stay; an empty table gives an empty
    table. Other columns are neither read nor returned.
    """
    only = vectors.select(F.col(vector_col).alias("vector"))
    sums = in_tasks(only, _sums, "length long, dimension long, vectors long, total long")
    sums = sums.groupBy("length", "dimension").agg(F.sum("vectors").alias("n"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    best = (sums.groupBy("length", "n").agg(F.sort_array(F.collect_list(F.struct("dimension", "total"))).alias("totals"))
            .orderBy(F.desc("n"), F.desc("length")).first())
    count = best.n if best else 0
    totals = [int(t.total) for t in best.totals] if count else []
    whole = np.array([t // count for t in totals], np.int64)
    rest = np.array([t % count for t in totals], np.int64)  # the mean is whole + rest / count

    covariance = np.zeros((len(totals), len(totals)))
    if count:
        cells = in_tasks(only, _products(whole, rest / count), "i long, j long, product double").groupBy("i", "j").agg(F.sum("product").alias("product"))
        for i, j, product in cells.collect():  # half a square of the dimensions
            covariance[i, j] = covariance[j, i] = product / count
        values, axes = leading_eigenpairs(covariance, components)
        real = values > len(values) * EPS * np.linalg.norm(covariance)
        values, axes = values[real], axes[:, real]
    else:
        values, axes = np.zeros(0), np.zeros((0, 0))
    schema = f"id {vectors.schema[id_col].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>"
    source = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    if not count:
        source = source.limit(0)
    rows = written(in_tasks(source, _whitened(count, whole, rest, axes / np.sqrt(values)), schema), "whitened")

    entry = [F.col("whitened")[k] for k in range(len(values))]
    cells = [F.abs(F.covar_pop(entry[i], entry[j]) - float(i == j)) for i in range(len(entry)) for j in range(i + 1)]
    error = max(rows.agg(*cells).first()) if cells else None
    shares = F.array(*(F.lit(float(v)) for v in values / np.trace(covariance))) if len(values) else F.array().cast("array<double>")
    return rows.select(F.col("id").alias(id_col), F.lit(count).cast("long").alias("n"), "deviation", "whitened",
                       shares.alias("explained"), F.lit(error).cast("double").alias("identity_error"))
