"""Traces of equal structure: hashes of subtrees, built from the leaves up.

A span's hash covers its service, name, kind and the multiset of its children's
hashes. Children enter as exact sums of their hashes, which Spark adds up before
the shuffle, so a span with any number of children is never gathered in one place
and their order doesn't matter. One level of all traces is worked off at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tracemetrics.operators.graph import cut, span_ancestry

#: Levels whose joins run in one job, before their result is written.
LEVELS_AT_ONCE = 4


def _hashes(*parts: Column | str) -> list[Column]:
    """Two independent 64-bit hashes: together they tell any number of shapes apart."""
    return [F.xxhash64(F.lit(seed), *parts).alias(f"h{seed}") for seed in (1, 2)]


def _multiset() -> list[Column]:
    return [F.count(F.lit(1)).alias("n"), *(F.sum(F.col(h).cast("decimal(20,0)")).alias(f"sum_{h}") for h in ("h1", "h2"))]


def trace_shapes(spans: DataFrame) -> DataFrame:
    """One row per structure found among traces of de-duplicated ``spans``, with how common, failing and slow it is.

    Traces with a span in or below a cycle of parent links have no structure and
    are left out. ``mean_duration_ns`` is the mean time from the first start to the
    last end; traces without both don't count in it.
    """
    label = F.to_json(F.struct("service_name", "name", "kind"))  # leaves nulls out, so null differs from ''
    ids = ["trace_id", "span_id"]
    nodes = cut(spans.join(span_ancestry(spans).select(*ids, "depth"), ids).select(
        *ids, "parent_span_id", F.coalesce("depth", F.lit(-1)).alias("depth"), F.xxhash64(label).alias("l1"), F.xxhash64(F.lit(0), label).alias("l2"),
        F.when(F.col("start_ns") != 0, F.col("start_ns")).alias("start_ns"), F.when(F.col("end_ns") != 0, F.col("end_ns")).alias("end_ns"),
        (F.col("status_code") == 2).alias("failed")), partition_by="depth")
    deepest = nodes.agg(F.max("depth")).first()[0]
    below = None
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        level = nodes.where(F.col("depth") == depth).select(*ids, "parent_span_id", "l1", "l2")
        content = ["l1", "l2"]
        if below is not None:
            level = level.join(below, ids, "left")
            content += ["n", "sum_h1", "sum_h2"]
        parent = F.col("parent_span_id") if depth else F.lit("")  # the top spans of a trace form a multiset of their own
        below = level.select("trace_id", parent.alias("span_id"), *_hashes(*content)).groupBy("trace_id", "span_id").agg(*_multiset())
        if depth % LEVELS_AT_ONCE == 0:
            below = cut(below)
    traces = nodes.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("spans"), F.max("depth").alias("depth"), F.min("depth").alias("_least"), F.max("failed").alias("failed"),
        (F.max("end_ns") - F.min("start_ns")).alias("duration_ns")).where("_least >= 0")
    shape = ["n", "sum_h1", "sum_h2"]
    if below is None:  # no trace with a structure
        below = nodes.select("trace_id", *(F.lit(0).alias(c) for c in shape)).limit(0)
    return traces.join(below, "trace_id").groupBy(*shape, "spans", "depth").agg(
        F.min("trace_id").alias("example_trace"), F.count(F.lit(1)).alias("traces"), F.count_if("failed").alias("error_traces"),
        F.avg("duration_ns").alias("mean_duration_ns")).select("example_trace", "traces", "spans", "depth", "error_traces", "mean_duration_ns")
