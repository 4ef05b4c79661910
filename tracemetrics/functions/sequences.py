"""Per-series sequence operations that stay parallel when one series is huge.

A plain ``lag`` or running sum over ``Window.partitionBy(series)`` sends a whole
series to one task. Here each series is cut into time blocks: the work runs
per (series, block), and only one summary row per block (its last row or its
total) is carried across blocks by a small window over block summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tracemetrics.functions.frames import join_null_safe


def with_previous(df: DataFrame, keys: list[str], order: str, block: Column, cols: list[str]) -> DataFrame:
    """Add ``prev_<c>`` for each of ``cols``: the value on the previous row of the series.

    Rows are ordered by ``order`` within ``keys``; ``order`` must be unique per
    series and ``block`` must not decrease with it. The first row of a series
    gets NULLs and ``has_prev`` false.
    """
    df = df.withColumn("_blk", block)
    inner = Window.partitionBy(*keys, "_blk").orderBy(order)
    df = df.withColumn("_rn", F.row_number().over(inner))
    for c in cols:
        df = df.withColumn("prev_" + c, F.lag(c).over(inner))
    last = df.groupBy(*keys, "_blk").agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    across = Window.partitionBy(*keys).orderBy("_blk")
    carry = last.select(*keys, "_blk", F.lag("_last").over(across).alias("_carry"))
    joined = join_null_safe(df, carry, [*keys, "_blk"], "left")
    first = F.col("_rn") == 1
    out = joined
    for c in cols:
        out = out.withColumn("prev_" + c, F.when(first, F.col("_carry")[c]).otherwise(F.col("prev_" + c)))
    has_prev = F.when(first, F.col("_carry").isNotNull()).otherwise(F.lit(True))
    return out.withColumn("has_prev", has_prev).drop("_rn", "_carry", "_blk")


def running_sum(df: DataFrame, keys: list[str], order: str, block: Column, value: str | list[str],
                out: str | list[str]) -> DataFrame:
    """Add running sums of ``value`` columns (named ``out``) from the first row of each series."""
    values = [value] if isinstance(value, str) else list(value)
    outs = [out] if isinstance(out, str) else list(out)
    df = df.withColumn("_blk", block)
    inner = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for v in values:
        df = df.withColumn("_in_" + v, F.sum(v).over(inner))
    totals = df.groupBy(*keys, "_blk").agg(*[F.sum(v).alias("_tot_" + v) for v in values])
    across = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_blk", *[F.sum("_tot_" + v).over(across).alias("_off_" + v) for v in values])
    joined = join_null_safe(df, offsets, [*keys, "_blk"], "left")
    for v, o in zip(values, outs):
        joined = joined.withColumn(o, F.col("_in_" + v) + F.coalesce(F.col("_off_" + v), F.lit(0).cast(
            df.schema[v].dataType)))
    return joined.drop("_blk", *["_in_" + v for v in values], *["_off_" + v for v in values])


def last_known(df: DataFrame, keys: list[str], order: list[str], block: Column, value: Column, out: str) -> DataFrame:
    """Add ``out``: the latest non-null ``value`` of the series up to and including each row, by ``order``."""
    df = df.withColumn("_blk", block).withColumn("_value", value)
    inner = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    latest = df.groupBy(*keys, "_blk").agg(F.max_by("_value", F.when(F.col("_value").isNotNull(), F.struct(*order))).alias("_latest"))
    across = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = latest.select(*keys, "_blk", F.last("_latest", ignorenulls=True).over(across).alias("_carry"))
    joined = join_null_safe(df.withColumn("_here", F.last("_value", ignorenulls=True).over(inner)), carry, [*keys, "_blk"], "left")
    return joined.withColumn(out, F.coalesce("_here", "_carry")).drop("_blk", "_value", "_here", "_carry")
