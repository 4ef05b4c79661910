"""Translate span metrics into Prometheus samples, and merge sample sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tracemetrics.functions.timefn import floor_ts
from tracemetrics.operators.spans import BUCKET_LE, DIMENSIONS
from tracemetrics.operators.store import bucket_quantile

PREFIX = "traces_span_metrics_"
# Upper bounds of the span-metrics histogram in ms, +Inf last.
BOUNDS_MS = [0.1, 1.0, 2.0, 6.0, 10.0, 100.0, 250.0, float("inf")]

SERIES_COLUMNS = ["metric", *DIMENSIONS, "le", "timestamp_ms", "value"]


def span_metrics_series(cumulative: DataFrame, *keep: str) -> DataFrame:
    """Eleven samples per cumulative point: calls, eight buckets, sum (ms) and count. Columns in ``keep`` are passed on."""
    def sample(metric: str, value, le=None):
        return F.struct(F.lit(PREFIX + metric).alias("metric"),
                        (F.lit(None).cast("string") if le is None else F.lit(le)).alias("le"),
                        value.cast("double").alias("value"))
    samples = [sample("calls_total", F.col("calls_total"))]
    samples += [sample("duration_milliseconds_bucket", F.col("buckets_total")[i], le)
                for i, le in enumerate(BUCKET_LE)]
    samples += [sample("duration_milliseconds_sum", F.col("sum_ns_total").cast("double") / F.lit(1e6)),
                sample("duration_milliseconds_count", F.col("calls_total"))]
    return cumulative.select(*DIMENSIONS, F.unix_millis("window_end").alias("timestamp_ms"), *keep,
                             F.inline(F.array(*samples))).select(*SERIES_COLUMNS, *keep)


def span_sample_runs(steps: DataFrame, seconds: int = 15) -> DataFrame:
    """The samples of cumulative span metrics as runs: a value repeated ``times`` times, every ``step_ms`` from ``timestamp_ms`` on."""
    return span_metrics_series(steps, "windows").select(
        "metric", span_sample_labels().alias("labels"), "timestamp_ms", "value", F.col("windows").alias("times"),
        F.lit(seconds * 1000).cast("long").alias("step_ms"))


def single_runs(samples: DataFrame) -> DataFrame:
    """Samples as runs of one."""
    return samples.select("metric", "labels", "timestamp_ms", "value", F.lit(1).cast("long").alias("times"),
                          F.lit(0).cast("long").alias("step_ms"))


def every_sample(runs: DataFrame) -> DataFrame:
    """One row per sample of ``runs``, other columns kept."""
    later = F.explode(F.sequence(F.lit(0).cast("long"), F.col("times") - 1)).alias("_later")
    time = (F.col("timestamp_ms") + F.col("_later") * F.col("step_ms")).alias("timestamp_ms")
    return runs.select("*", later).select(*[time if c == "timestamp_ms" else c for c in runs.columns if c not in ("times", "step_ms")])


def service_graph_series(edges: DataFrame) -> DataFrame:
    """Samples per edge and window: calls, failures, and callers' latency in seconds."""
    prefix = "traces_service_graph_request_"

    def sample(name: str, value, le: str | None = None):
        return F.struct(F.lit(prefix + name).alias("metric"), F.lit(le).cast("string").alias("le"),
                        value.cast("double").alias("value"))
    bounds = [f"{ms / 1000:g}" for ms in BOUNDS_MS[:-1]] + ["+Inf"]
    samples = [sample("total", F.col("calls_total")), sample("failed_total", F.col("failed_total")),
               sample("client_seconds_sum", F.col("sum_ns_total").cast("double") / F.lit(1e9)),
               sample("client_seconds_count", F.col("calls_total")),
               *[sample("client_seconds_bucket", F.col("buckets_total")[i], le) for i, le in enumerate(bounds)]]
    return edges.select("client", "server", "connection", F.unix_millis("window_end").alias("timestamp_ms"),
                        F.inline(F.array(*samples))).select(
        "metric", "client", "server", "connection", "le", "timestamp_ms", "value")


def span_sample_labels() -> F.Column:
    """Labels of a span-metrics sample as (name, value) structs sorted by name; NULL values omitted."""
    parts = F.array(
        *[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in DIMENSIONS],
        F.struct(F.lit("le").alias("name"), F.col("le").alias("value")),
        F.struct(F.lit("job").alias("name"), F.col("service_name").alias("value")),
    )
    return F.array_sort(F.filter(parts, lambda e: e["value"].isNotNull()))


def label_text(labels: F.Column) -> F.Column:
    return F.array_join(F.transform(labels, lambda e: F.concat(e["name"], F.lit("="), e["value"])), ",")


def fanin_samples(span_series: DataFrame, app_samples: DataFrame) -> DataFrame:
    """Both sample sources with labels as sorted (name, value) lists; nothing merged or dropped."""
    spans = span_series.select(F.lit("spanmetrics").alias("source"), "metric",
                               span_sample_labels().alias("labels"), "timestamp_ms", "value")
    app = app_samples.select(F.lit("otlp").alias("source"), "metric", "labels", "timestamp_ms", "value")
    return spans.unionByName(app)


def metrics_fanin(span_series: DataFrame, app_samples: DataFrame) -> DataFrame:
    """One sample table from both sources, labels as sorted ``k=v`` text."""
    return fanin_samples(span_series, app_samples).withColumn("labels", label_text(F.col("labels")))


def bucket_quantiles(span_metrics: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Interpolated latency percentiles per hour, service and kind from the fixed buckets."""
    hourly = span_metrics.groupBy(floor_ts("window_start", 3600).alias("hour_start"), "service_name",
                                  "span_kind").agg(
        *[F.sum(F.col("buckets")[i]).alias(f"b{i}") for i in range(len(BOUNDS_MS))])
    sums = F.array(*[F.struct(F.lit(b).alias("b"), F.col(f"b{i}").cast("double").alias("c"))
                     for i, b in enumerate(BOUNDS_MS)])
    total = F.col(f"b{len(BOUNDS_MS) - 1}")
    out = hourly.where(total > 0).select("hour_start", "service_name", "span_kind", total.alias("total"),
                                         sums.alias("sums"))
    names = {0.5: "p50_ms", 0.9: "p90_ms", 0.99: "p99_ms"}
    return out.select("hour_start", "service_name", "span_kind", "total",
                      *[bucket_quantile(F.col("sums"), q).alias(names.get(q, f"p{q}")) for q in quantiles])
