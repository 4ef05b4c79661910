"""Operators over landed span rows: de-duplication and the collector-style span metrics.

Span metrics follow the span-metrics connector's model: every span kind counts,
dimensions resolve span attribute, then resource attribute, then a default, and
each 15 s point carries calls, a duration sum and a fixed-bucket histogram.
Histogram buckets are ``count_if`` aggregates in the same ``agg`` as the
calls, so one partial/final aggregation computes the whole point.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tracemetrics.functions.attributes import attribute_text
from tracemetrics.functions.timefn import US_PER_S, floor_ts, hour_start_ns, ns_to_timestamp
from tracemetrics.operators.request_metrics import kind_label

# Histogram upper bounds of the span-metrics latency histogram, in ns, with the
# matching ``le`` label text in milliseconds; +Inf is implied after the last.
BUCKET_BOUNDS_NS = [100_000, 1_000_000, 2_000_000, 6_000_000, 10_000_000, 100_000_000, 250_000_000]
BUCKET_LE = ["0.1", "1", "2", "6", "10", "100", "250", "+Inf"]

DIMENSIONS = ["service_name", "span_name", "span_kind", "http_method", "http_status_code"]

KEEP_ORDER = ["ingested_at", "end_ns", "start_ns", "status_code", "name"]
# Further tie-breaks so that copies equal on KEEP_ORDER resolve the same way on every run.
TIE_ORDER = ["service_name", "kind", "parent_span_id", "status_message", "scope_name", "scope_version"]


def dedup_spans(spans: DataFrame, by_content: bool = False) -> DataFrame:
    """One row per (trace_id, span_id): the latest landed version.

    Latest means greatest ``ingested_at``, ties broken by end, start, status
    code and name, then deterministically by service (a known one first) and
    the other scalar columns. ``row_number() = 1`` lets Spark keep only the top
    row per key on the map side before the shuffle, so re-sent copies cost little.
    ``by_content`` also prefers the copy with most attributes and events; it makes
    the scan read those nested columns.
    """
    order = [F.col(c).desc_nulls_last() for c in KEEP_ORDER + TIE_ORDER]
    if by_content:
        order += [F.size(c).desc_nulls_last() for c in ("attributes", "resource_attributes", "events")]
    w = Window.partitionBy("trace_id", "span_id").orderBy(*order)
    return spans.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def metric_spans(spans: DataFrame) -> DataFrame:
    """Spans the span-metrics path counts: a known service and both times set."""
    return spans.where(F.col("service_name").isNotNull() & (F.col("start_ns") != 0) & (F.col("end_ns") != 0))


def dimension_columns() -> list[Column]:
    def lookup(key: str) -> Column:
        return F.coalesce(attribute_text("attributes", key), attribute_text("resource_attributes", key))
    return [
        F.col("service_name"),
        F.col("name").alias("span_name"),
        kind_label("kind", "SPAN_KIND_").alias("span_kind"),
        F.coalesce(lookup("http.method"), F.lit("GET")).alias("http_method"),
        lookup("http.status_code").alias("http_status_code"),
    ]


def with_dimensions(spans: DataFrame, *keep: str) -> DataFrame:
    """Span-metrics dimensions plus the clamped duration and the 15 s window start."""
    duration = F.greatest(F.col("end_ns") - F.col("start_ns"), F.lit(0))
    return metric_spans(spans).select(
        *dimension_columns(), *keep, duration.alias("duration_ns"),
    )


def span_dimensions(spans: DataFrame) -> DataFrame:
    return metric_spans(spans).select("trace_id", "span_id", *dimension_columns())


def bucket_label(duration_ns: Column) -> Column:
    """``le`` text of the first bound the duration does not exceed."""
    expr = F.lit(BUCKET_LE[-1])
    for bound, le in reversed(list(zip(BUCKET_BOUNDS_NS, BUCKET_LE))):
        expr = F.when(duration_ns <= F.lit(bound), F.lit(le)).otherwise(expr)
    return expr


def window_columns(time: Column, seconds: int = 15) -> list[Column]:
    start = floor_ts(time, seconds)
    return [start.alias("window_start"),
            F.timestamp_micros(F.unix_micros(start) + F.lit(seconds * US_PER_S)).alias("window_end")]


def span_metrics(spans: DataFrame, seconds: int = 15, time: Column | None = None,
                 window_col: bool = False) -> DataFrame:
    """Calls, duration sum and cumulative bucket counts per window and dimension set.

    Windows are on span end time unless ``time`` is given. ``window_col=True``
    groups by Spark's ``window()`` so that a watermarked stream emits each
    window once it closes.
    """
    time = ns_to_timestamp("end_ns") if time is None else time
    dims = with_dimensions(spans.withColumn("_t", time), "_t")
    if window_col:
        keys = [F.window("_t", f"{seconds} seconds").alias("_w")]
    else:
        keys = window_columns(F.col("_t"), seconds)
    d = F.col("duration_ns")
    buckets = [F.count_if(d <= F.lit(b)).alias(f"_b{i}") for i, b in enumerate(BUCKET_BOUNDS_NS)]
    agg = dims.groupBy(*keys, *DIMENSIONS).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration_ns").alias("sum_ns"), *buckets)
    if window_col:
        agg = agg.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"), "*")
    return agg.select(
        "window_start", "window_end", *DIMENSIONS, "calls", "sum_ns",
        F.array(*[F.col(f"_b{i}") for i in range(len(BUCKET_BOUNDS_NS))], F.col("calls")).alias("buckets"),
    )


def span_exemplars(spans: DataFrame, seconds: int = 15) -> DataFrame:
    """One exemplar span per non-empty bucket: the latest-ending, ties to the greatest span id (then trace id)."""
    dims = with_dimensions(spans, "trace_id", "span_id", "end_ns")
    keyed = dims.select(
        *window_columns(ns_to_timestamp("end_ns"), seconds)[:1], *DIMENSIONS,
        bucket_label(F.col("duration_ns")).alias("le"),
        F.struct("trace_id", "span_id", "duration_ns", "end_ns").alias("ex"),
        F.struct("end_ns", "span_id", "trace_id").alias("ord"),
    )
    best = keyed.groupBy("window_start", *DIMENSIONS, "le").agg(F.max_by("ex", "ord").alias("ex"))
    return best.select("window_start", *DIMENSIONS, "le", "ex.trace_id", "ex.span_id", "ex.duration_ns", "ex.end_ns")


def weighted_exemplars(spans: DataFrame, keep: int = 5) -> DataFrame:
    """Priority sample of ``keep`` spans for each hour and dimension set.

    A span's priority is its duration over a uniform number drawn from its ids,
    so the same spans are kept on every run. With t the largest priority left
    out, a kept span stands for max(size, t) / size spans; sums of weights, and
    of weights times sizes, estimate the count and the total duration without bias.
    """
    drawn = (F.conv(F.substring(F.md5(F.concat("trace_id", "span_id")), 1, 13), 16, 10).cast("long") + 1) / F.lit(2.0 ** 52)
    sized = with_dimensions(spans, "trace_id", "span_id", "end_ns").select(
        hour_start_ns("end_ns").alias("hour_start"), *DIMENSIONS, "trace_id", "span_id",
        F.greatest("duration_ns", F.lit(1)).cast("long").alias("size")).withColumn("priority", F.col("size") / drawn)
    point = Window.partitionBy("hour_start", *DIMENSIONS)
    # One span more than is kept: its priority is the threshold.
    top = sized.withColumn("place", F.row_number().over(point.orderBy(F.desc("priority"), "trace_id", "span_id"))).where(F.col("place") <= keep + 1)
    threshold = F.coalesce(F.max(F.when(F.col("place") > keep, F.col("priority"))).over(point), F.lit(0.0))
    return top.withColumn("t", threshold).where(F.col("place") <= keep).select(
        "hour_start", *DIMENSIONS, "trace_id", "span_id", "size", (F.greatest("size", "t") / F.col("size")).alias("weight"))


def event_metrics(spans: DataFrame, seconds: int = 15) -> DataFrame:
    """Span events per window, dimension set, exception type and exception message."""
    dims = with_dimensions(spans.where(F.size("events") > 0), "end_ns", "events")
    ev = dims.select(
        window_columns(ns_to_timestamp("end_ns"), seconds)[0], *DIMENSIONS,
        F.explode("events").alias("e"))
    return ev.groupBy(
        "window_start", *DIMENSIONS,
        attribute_text("e.attributes", "exception.type").alias("exception_type"),
        attribute_text("e.attributes", "exception.message").alias("exception_message"),
    ).agg(F.count(F.lit(1)).alias("events"))
