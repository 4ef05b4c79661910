"""Ranks of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemetrics.llm.tables import written


def ranked(df: DataFrame, group: str, *order: Column | str) -> DataFrame:
    """``df`` with rank (from 0, by ``order``, rising) and group_rows of each row's ``group``, which has no nulls.

    Rows are sorted over all tasks, so that a large group lies in many of them.
    A row's rank is its place in its task plus the group's rows in earlier tasks;
    only these counts, one per group and task, are added up by group.
    """
    ordered = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = written(ordered.withColumn("_place", F.monotonically_increasing_id()), "ranked").withColumn("_task", F.shiftright("_place", 33))
    counts = rows.groupBy(group, "_task").agg(F.min("_place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    shifts = counts.select(group, "_task", (F.sum("n").over(whole.orderBy("_task")) - F.col("n") - F.col("first")).alias("_shift"),
                           F.sum("n").over(whole).alias("group_rows"))
    return rows.join(shifts, [group, "_task"]).select(*df.columns, (F.col("_place") + F.col("_shift")).alias("rank"), "group_rows")
