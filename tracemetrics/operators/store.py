"""Analytics over samples read back from the metric store.

Samples are first keyed by series (metric plus sorted labels) and collapsed to
one value per series and timestamp. Counter arithmetic works on consecutive
sample pairs, found with a block-wise ``lag`` so that one busy series does not
end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tracemetrics.functions.frames import join_null_safe
from tracemetrics.functions.sequences import last_known, with_previous
from tracemetrics.functions.series import label_value, non_nan_max, series_key
from tracemetrics.functions.timefn import hour_start_ms, ms_floor
from tracemetrics.operators.request_metrics import REQUEST_COUNT_METRIC

COUNTER_SUFFIXES = ("_total", "_bucket", "_sum", "_count")
HOUR_MS = 3_600_000
FIVE_MIN_MS = 300_000


def keyed(samples: DataFrame) -> DataFrame:
    return samples.withColumn("series", series_key(F.col("metric"), F.col("labels")))


def collapse(samples: DataFrame) -> DataFrame:
    """One sample per series and timestamp: the largest value, a number beating NaN."""
    return keyed(samples).groupBy("series", "timestamp_ms").agg(
        F.first("metric").alias("metric"), F.first("labels").alias("labels"),
        non_nan_max(F.col("value")).alias("value"))


def counter_pairs(samples: DataFrame) -> DataFrame:
    """Consecutive non-NaN sample pairs of each series with no staleness marker between.

    ``increase`` is ``cur - prev``, or ``cur`` after a reset (a drop).
    """
    s = with_previous(samples, ["series"], "timestamp_ms", ms_floor("timestamp_ms", HOUR_MS), ["value"])
    pairs = s.where(F.col("has_prev") & ~F.isnan("value") & ~F.isnan("prev_value"))
    reset = F.col("value") < F.col("prev_value")
    return pairs.withColumn("reset", reset).withColumn(
        "increase", F.when(reset, F.col("value")).otherwise(F.col("value") - F.col("prev_value")))


def is_counter(metric):
    cond = F.lit(False)
    for suffix in COUNTER_SUFFIXES:
        cond = cond | metric.endswith(suffix)
    return metric.startswith("traces_span_metrics_") & cond


def counter_increase(samples: DataFrame) -> DataFrame:
    counters = collapse(samples.where(is_counter(F.col("metric"))))
    return counter_pairs(counters).groupBy("series", hour_start_ms("timestamp_ms").alias("hour_start")).agg(
        F.sum("increase").alias("increase"), F.count_if("reset").alias("resets"), F.count(F.lit(1)).alias("pairs"))


def sample_duplicates(samples: DataFrame) -> DataFrame:
    groups = keyed(samples).groupBy("metric", "series", "timestamp_ms").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("value").alias("values"))
    return groups.groupBy("metric").agg(
        F.sum("n").alias("samples"), F.count_if(F.col("n") > 1).alias("duplicated"),
        F.count_if(F.col("values") > 1).alias("conflicting"))


def stale_series(samples: DataFrame) -> DataFrame:
    s = collapse(samples)
    real = ~F.isnan("value")
    return s.groupBy("series").agg(
        F.first("metric").alias("metric"),
        F.count_if(real).alias("samples"), F.count_if(~real).alias("stale_markers"),
        F.min(F.when(real, F.col("timestamp_ms"))).alias("first_ms"),
        F.max(F.when(real, F.col("timestamp_ms"))).alias("last_ms"),
        F.isnan(F.max_by("value", "timestamp_ms")).alias("ends_stale"))


def series_cardinality(samples: DataFrame) -> DataFrame:
    s = keyed(samples).where(~F.isnan("value"))
    return s.groupBy("metric", hour_start_ms("timestamp_ms").alias("hour_start")).agg(
        F.count_distinct("series").alias("active"), F.count(F.lit(1)).alias("samples"))


def downsample_samples(samples: DataFrame, width_ms: int = FIVE_MIN_MS) -> DataFrame:
    s = collapse(samples).where(~F.isnan("value"))
    return s.groupBy("series", ms_floor("timestamp_ms", width_ms).alias("bucket_start_ms")).agg(
        F.count(F.lit(1)).alias("count"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.max_by("value", "timestamp_ms").alias("last_value"))


def series_gaps(samples: DataFrame, max_gap_ms: int = 60_000) -> DataFrame:
    s = with_previous(collapse(samples), ["series"], "timestamp_ms", ms_floor("timestamp_ms", HOUR_MS),
                      ["value", "timestamp_ms"])
    gap = F.col("timestamp_ms") - F.col("prev_timestamp_ms")
    gaps = s.where(F.col("has_prev") & ~F.isnan("value") & ~F.isnan("prev_value") & (gap > max_gap_ms))
    return gaps.groupBy("series").agg(F.count(F.lit(1)).alias("gaps"), F.max(gap).alias("longest_ms"))


def bucket_quantile(sums: F.Column, q: float) -> F.Column:
    """Interpolated quantile from an array of (bound, cumulative count) sorted by bound.

    The last element is the +Inf bucket; the result is linear within the first
    bucket whose cumulative count reaches ``q * total`` (the largest finite
    bound when that is +Inf).
    """
    total = F.element_at(sums, -1)["c"]
    rank = F.lit(q) * total
    idx = F.array_position(F.transform(sums, lambda e: e["c"] >= rank), True)
    hit = F.element_at(sums, idx.cast("int"))
    prev = F.when(idx > 1, F.element_at(sums, (idx - 1).cast("int")))
    lower = F.coalesce(prev["b"], F.lit(0.0))
    below = F.coalesce(prev["c"], F.lit(0.0))
    largest_finite = F.element_at(F.filter(sums, lambda e: e["b"] != F.lit(float("inf"))), -1)["b"]
    interp = lower + (hit["b"] - lower) * (rank - below) / (hit["c"] - below)
    return F.when(hit["b"] == F.lit(float("inf")), largest_finite).otherwise(interp)


def stored_histogram_quantile(samples: DataFrame, width_ms: int = FIVE_MIN_MS) -> DataFrame:
    buckets = collapse(samples.where(F.col("metric") == F.lit("traces_span_metrics_duration_milliseconds_bucket")))
    pairs = counter_pairs(buckets)
    le = label_value(F.col("labels"), "le")
    per_le = pairs.groupBy(
        label_value(F.col("labels"), "service_name").alias("service_name"),
        ms_floor("timestamp_ms", width_ms).alias("bucket_start_ms"),
        F.when(le == F.lit("+Inf"), F.lit(float("inf"))).otherwise(le.try_cast("double")).alias("b"),
    ).agg(F.sum("increase").alias("c")).where(F.col("b").isNotNull())
    # At most one row per histogram bound: a small bounded list per point.
    per_point = per_le.groupBy("service_name", "bucket_start_ms").agg(
        F.array_sort(F.collect_list(F.struct("b", "c"))).alias("sums"))
    with_inf = per_point.where(F.element_at("sums", -1)["b"] == F.lit(float("inf")))
    total = F.element_at("sums", -1)["c"]
    return with_inf.where(total > 0).select(
        "service_name", "bucket_start_ms", total.alias("total"),
        bucket_quantile(F.col("sums"), 0.5).alias("p50_ms"), bucket_quantile(F.col("sums"), 0.99).alias("p99_ms"))


def path_reconciliation(samples: DataFrame) -> DataFrame:
    s = collapse(samples.where(F.col("metric").isin(
        REQUEST_COUNT_METRIC, "traces_span_metrics_calls_total")))
    job = s.where((F.col("metric") == REQUEST_COUNT_METRIC) & ~F.isnan("value")).groupBy(
        label_value(F.col("labels"), "serviceName").alias("service_name"),
        hour_start_ms("timestamp_ms").alias("hour_start")).agg(F.sum("value").alias("job_requests"))
    calls = s.where((F.col("metric") == "traces_span_metrics_calls_total")
                    & (label_value(F.col("labels"), "span_kind") == F.lit("SPAN_KIND_SERVER")))
    collector = counter_pairs(calls).groupBy(
        label_value(F.col("labels"), "service_name").alias("service_name"),
        hour_start_ms("timestamp_ms").alias("hour_start")).agg(F.sum("increase").alias("collector_calls"))
    both = join_null_safe(job, collector, ["service_name", "hour_start"], "full")
    jr = F.coalesce(F.col("job_requests"), F.lit(0.0))
    cc = F.coalesce(F.col("collector_calls"), F.lit(0.0))
    return both.select("service_name", "hour_start", jr.alias("job_requests"), cc.alias("collector_calls"),
                       (cc - jr).alias("diff")).where((F.col("job_requests") != 0) | (F.col("collector_calls") != 0))


def exemplar_samples(exemplars: DataFrame, samples: DataFrame) -> DataFrame:
    """Each distinct exemplar with the last sample that its series had by then.

    Exemplars and samples of a series are put in one order of time, in which a
    sample comes before exemplars of the same millisecond, and each exemplar takes
    the last sample seen. Of samples repeated at one time the largest number counts.
    ``state`` tells a live sample from a staleness marker and from none at all.
    """
    series = ["metric", "labels"]
    examples = exemplars.withColumn("labels", F.array_sort("labels")).distinct()
    # Samples of metrics without exemplars drop out before the labels are sorted.
    known = samples.join(exemplars.select("metric").distinct(), "metric", "left_semi").withColumn("labels", F.array_sort("labels"))
    known = known.groupBy(*series, "timestamp_ms").agg(non_nan_max(F.col("value")).alias("value"))
    rows = known.withColumn("order", F.lit(0)).unionByName(examples.withColumn("order", F.lit(1)), allowMissingColumns=True)
    sample = F.when(F.col("order") == 0, F.struct(F.col("timestamp_ms").alias("ms"), "value"))
    found = last_known(rows, series, ["timestamp_ms", "order"], ms_floor("timestamp_ms", HOUR_MS), sample, "last").where("order = 1")
    state = F.when(F.col("last").isNull(), "none").when(F.isnan("last.value"), "stale").otherwise("live")
    return found.select(*series, "timestamp_ms", "value", "trace_id", "span_id", F.col("last.ms").alias("sample_ms"), F.col("last.value").alias("sample_value"), state.alias("state"))
