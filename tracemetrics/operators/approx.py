"""Approximate summaries with stated error bounds, mergeable across partitions.

* quantiles: ``percentile_approx`` (GK sketch) with accuracy 10,000, a rank
  error of 0.01% of n, well inside a 1% requirement;
* distinct counts: HyperLogLog++ at 1% relative standard deviation;
* heavy hitters: exact counts per name, of which only the frequent ones are returned;
* series churn: theta sketches of 2^14 hashes, exact up to as many series, beyond that
  a standard error under 1% of the series active in either hour;
* stored latencies: KLL sketches with k = 4,000, a rank error of about 0.13% of n.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tracemetrics.functions.attributes import value_text
from tracemetrics.functions.frames import join_null_safe
from tracemetrics.functions.timefn import bucket_start_ns, floor_ts, hour_start_ms, hour_start_ns, utc_date

QUANTILE_ACCURACY = 10_000
HLL_RSD = 0.01
THETA_LG_HASHES = 14
KLL_K = 4_000


def latency_quantiles(spans: DataFrame) -> DataFrame:
    s = spans.where((F.col("kind") == 2) & (F.col("start_ns") != 0) & (F.col("end_ns") != 0))
    d = (F.col("end_ns") - F.col("start_ns")).cast("double")
    agg = s.groupBy(hour_start_ns("end_ns").alias("hour_start"), "service_name").agg(
        F.count(F.lit(1)).alias("spans"),
        F.percentile_approx(d, [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("q"))
    return agg.select("hour_start", "service_name", "spans", F.col("q")[0].alias("p50_ns"),
                      F.col("q")[1].alias("p95_ns"), F.col("q")[2].alias("p99_ns"))


def distinct_traces(spans: DataFrame) -> DataFrame:
    s = spans.where(F.col("end_ns") != 0)
    return s.groupBy(hour_start_ns("end_ns").alias("hour_start"), "service_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("trace_id", HLL_RSD).cast("double").alias("traces"))


def attribute_cardinality(spans: DataFrame) -> DataFrame:
    a = spans.select("service_name", F.explode(F.coalesce("attributes", F.array())).alias("a"))
    return a.groupBy("service_name", F.col("a.key").alias("key")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.approx_count_distinct(value_text(F.col("a.value")), HLL_RSD).cast("double").alias("distinct_values"))


def heavy_span_names(spans: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Names holding at least ``min_share`` of their service's rows.

    Counts are exact: partial aggregation reduces each partition to one row per
    name before the shuffle and spills to disk when raw ids make names many.
    """
    counts = spans.groupBy("service_name", F.col("name").alias("span_name")).agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("service_name").agg(F.sum("n").alias("total"))
    share = F.col("n") / F.col("total")
    return join_null_safe(counts, totals, ["service_name"]).where(share >= F.lit(min_share)).select(
        "service_name", "span_name", F.col("n").cast("double").alias("est_count"), share.alias("share"))


def active_series(samples: DataFrame) -> DataFrame:
    """A theta sketch of the series with a live sample, for each metric and hour.

    Sketches have a fixed size, so they can be kept and compared long after the samples are gone.
    """
    series = F.xxhash64("metric", F.array_sort("labels"))
    return samples.where(F.col("value").isNotNull() & ~F.isnan("value")).groupBy("metric", hour_start_ms("timestamp_ms").alias("hour_start")).agg(
        F.theta_sketch_agg(series, THETA_LG_HASHES).alias("series"))


def series_churn(sketches: DataFrame) -> DataFrame:
    """Series that appear and vanish from one hour to the next, from the sketches of ``active_series``.

    An hour without a sketch has no active series: all those of the hour before are gone in it.
    """
    now = sketches.select("metric", "hour_start", F.col("series").alias("now"), F.lit(None).cast("binary").alias("before"))
    later = sketches.select("metric", F.col("hour_start") + F.expr("INTERVAL 1 HOUR"), F.lit(None).cast("binary"), "series")
    hours = now.union(later).groupBy("metric", "hour_start").agg(
        F.first("now", ignorenulls=True).alias("now"), F.first("before", ignorenulls=True).alias("before"))

    def size(sketch):
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("double")

    return hours.select(
        "metric", "hour_start", size(F.col("now")).alias("active"),
        size(F.coalesce(F.theta_difference("now", "before"), "now")).alias("born"),
        size(F.coalesce(F.theta_difference("before", "now"), "before")).alias("gone"))


def latency_sketches(spans: DataFrame, seconds: int = 300) -> DataFrame:
    """A KLL sketch of server latencies for each service and window."""
    s = spans.where((F.col("kind") == 2) & (F.col("start_ns") != 0) & (F.col("end_ns") != 0))
    return s.groupBy(bucket_start_ns("end_ns", seconds).alias("window_start"), "service_name").agg(
        F.kll_sketch_agg_bigint(F.col("end_ns") - F.col("start_ns"), F.lit(KLL_K)).alias("latencies"))


def store_sketches(sketches: DataFrame, folder: str) -> None:
    """Store ``latency_sketches`` of whole UTC days in ``folder``; a day that is stored again replaces its former sketches."""
    (sketches.withColumn("day", utc_date("window_start")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder))


def merged_quantiles(sketches: DataFrame, hours: int = 6) -> DataFrame:
    """Latency quantiles per service over the last ``hours`` hours, for each hour, from stored sketches alone."""
    def merged(column):
        return F.kll_merge_agg_bigint(column, F.lit(KLL_K)).alias("latencies")

    hourly = sketches.groupBy("service_name", floor_ts("window_start", 3600).alias("hour")).agg(merged("latencies"))
    last = F.explode(F.sequence("hour", F.col("hour") + F.make_dt_interval(hours=F.lit(hours - 1)), F.expr("INTERVAL 1 HOUR")))
    periods = hourly.select("service_name", last.alias("hour_start"), "latencies").groupBy("service_name", "hour_start").agg(merged("latencies"))
    return periods.select(
        "service_name", "hour_start", F.kll_sketch_get_n_bigint("latencies").alias("spans"),
        *(F.kll_sketch_get_quantile_bigint("latencies", F.lit(q)).cast("double").alias(name)
          for name, q in (("p50_ns", 0.5), ("p95_ns", 0.95), ("p99_ns", 0.99))))
