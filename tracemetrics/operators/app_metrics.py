"""Application metrics: decode OTLP/JSON metric exports, translate them to
Prometheus samples, and the per-series computations that need temporality
(delta to cumulative, restarts, histogram deltas)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tracemetrics import schemas
from tracemetrics.functions.attributes import attribute_text, value_text
from tracemetrics.functions.sequences import running_sum, with_previous
from tracemetrics.functions.frames import join_null_safe
from tracemetrics.functions.series import sanitize, shortest_decimal
from tracemetrics.functions.timefn import floor_div, floor_ts, ns_to_timestamp
from tracemetrics.operators.decode import JSON_OPTIONS, record_reason

POINT_COLUMNS = [
    "kafka_partition", "kafka_offset", "metric_index", "point_index", "service_name", "instance_id",
    "metric_name", "unit", "metric_type", "temporality", "is_monotonic", "start_ns", "time_ns", "value",
    "count", "sum", "bounds", "bucket_counts", "quantiles", "route",
]

# Unit suffixes appended to Prometheus names; units in braces add nothing.
UNIT_SUFFIXES = {"By": "_bytes", "ms": "_milliseconds", "s": "_seconds"}

HOUR_NS = 3_600_000_000_000


def temporality(text: Column) -> Column:
    """'delta' or 'cumulative' for an OTLP aggregation temporality, given by number or name."""
    return (F.when(text.isin("1", "AGGREGATION_TEMPORALITY_DELTA"), F.lit("delta"))
            .when(text.isin("2", "AGGREGATION_TEMPORALITY_CUMULATIVE"), F.lit("cumulative")))


def decode_metrics(records: DataFrame):
    """Decode metric export records into (points, rejects).

    Points: one row per data point of gauges, sums, histograms and summaries,
    with ``attributes`` (the point's attributes) beside ``POINT_COLUMNS``.
    Rejects: records that are null, blank or not a JSON object, and points of
    exponential histograms, without a time, or with a bucket list that does not
    match the bounds.
    """
    doc = F.from_json(F.col("value"), schemas.metrics_document(), JSON_OPTIONS)
    parsed = records.select("kafka_partition", "kafka_offset", "kafka_timestamp", "value",
                            F.explode(F.array(doc)).alias("doc"))
    parsed = parsed.withColumn("record_reason", record_reason(F.col("value"), F.col("doc")))
    metrics = F.flatten(F.transform(
        F.coalesce(F.col("doc.resourceMetrics"), F.array()),
        lambda rm: F.flatten(F.transform(
            F.coalesce(rm["scopeMetrics"], F.array()),
            lambda sm: F.transform(F.coalesce(sm["metrics"], F.array()), lambda m: F.struct(
                attribute_text(F.coalesce(rm["resource"]["attributes"], F.array()), "service.name").alias("svc"),
                attribute_text(F.coalesce(rm["resource"]["attributes"], F.array()), "service.instance.id").alias("inst"),
                m.alias("m")))))))
    per_metric = parsed.where(F.col("record_reason").isNull()).select(
        "kafka_partition", "kafka_offset", "kafka_timestamp", F.posexplode(metrics).alias("metric_index", "x"))
    m = F.col("x.m")
    mtype = (F.when(m["gauge"].isNotNull(), F.lit("gauge")).when(m["sum"].isNotNull(), F.lit("sum"))
             .when(m["histogram"].isNotNull(), F.lit("histogram")).when(m["summary"].isNotNull(), F.lit("summary"))
             .when(m["exponentialHistogram"].isNotNull(), F.lit("exponential_histogram")))
    points = F.coalesce(m["gauge"]["dataPoints"], m["sum"]["dataPoints"], m["histogram"]["dataPoints"],
                        m["summary"]["dataPoints"], F.array())
    exp_points = F.coalesce(m["exponentialHistogram"]["dataPoints"], F.array())
    typed = per_metric.select(
        "kafka_partition", "kafka_offset", "kafka_timestamp", "metric_index",
        F.col("x.svc").alias("service_name"), F.col("x.inst").alias("instance_id"),
        m["name"].alias("metric_name"), m["unit"].alias("unit"), mtype.alias("metric_type"),
        temporality(F.coalesce(m["sum"]["aggregationTemporality"], m["histogram"]["aggregationTemporality"])).alias(
            "temporality"),
        F.when(m["sum"].isNotNull(), F.coalesce(F.lower(m["sum"]["isMonotonic"]) == F.lit("true"), F.lit(False))).alias("is_monotonic"),
        F.when(mtype == F.lit("exponential_histogram"),
               F.transform(exp_points, lambda p: F.lit(None).cast(schemas.METRIC_WIRE_POINT)))
         .otherwise(points).alias("points"))
    exploded = typed.select("*", F.posexplode("points").alias("point_index", "p")).drop("points")
    p = F.col("p")
    bounds = F.transform(F.coalesce(p["explicitBounds"], F.array()), lambda b: b.try_cast("double"))
    counts = F.transform(F.coalesce(p["bucketCounts"], F.array()), lambda c: c.try_cast("long"))
    is_hist = F.col("metric_type") == F.lit("histogram")
    reason = (F.when(F.col("metric_type") == F.lit("exponential_histogram"), F.lit("unsupported_point"))
              .when(F.col("metric_type").isNull(), F.lit("unsupported_point"))
              .when(p["timeUnixNano"].try_cast("long").isNull(), F.lit("missing_time"))
              .when(is_hist & (F.size(counts) != F.size(bounds) + 1), F.lit("bucket_mismatch")))
    rows = exploded.select(
        "kafka_partition", "kafka_offset", "kafka_timestamp", F.col("metric_index").cast("int"),
        F.col("point_index").cast("int"), "service_name", "instance_id", "metric_name", "unit", "metric_type",
        "temporality", "is_monotonic",
        p["startTimeUnixNano"].try_cast("long").alias("start_ns"), p["timeUnixNano"].try_cast("long").alias("time_ns"),
        F.coalesce(p["asInt"], p["asDouble"]).try_cast("double").alias("value"),
        p["count"].try_cast("long").alias("count"), p["sum"].try_cast("double").alias("sum"),
        F.when(is_hist, bounds).alias("bounds"), F.when(is_hist, counts).alias("bucket_counts"),
        F.when(F.col("metric_type") == F.lit("summary"), F.transform(
            F.coalesce(p["quantileValues"], F.array()),
            lambda q: F.struct(q["quantile"].try_cast("double").alias("quantile"),
                               q["value"].try_cast("double").alias("value")))).alias("quantiles"),
        attribute_text(F.coalesce(p["attributes"], F.array()), "http.route").alias("route"),
        F.coalesce(p["attributes"], F.array()).alias("attributes"),
        reason.alias("reason"))
    good = rows.where(F.col("reason").isNull()).drop("reason")
    point_rejects = rows.where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "kafka_timestamp", "metric_index", "point_index", "reason")
    record_rejects = parsed.where(F.col("record_reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "kafka_timestamp", F.lit(None).cast("int").alias("metric_index"),
        F.lit(None).cast("int").alias("point_index"), F.col("record_reason").alias("reason"))
    return good, record_rejects.unionByName(point_rejects)


def prometheus_name(points: DataFrame) -> Column:
    unit = F.col("unit")
    suffix = F.lit("")
    for u, s in UNIT_SUFFIXES.items():
        suffix = F.when(unit == F.lit(u), F.lit(s)).otherwise(suffix)
    total = F.when((F.col("metric_type") == "sum") & F.col("is_monotonic") & (F.col("temporality") == "cumulative"),
                   F.lit("_total")).otherwise(F.lit(""))
    return F.concat(sanitize(F.col("metric_name")), suffix, total)


def _label_list(extra: Column | None = None) -> Column:
    """Point attributes plus job and instance as (name, value) structs sorted by name."""
    attrs = F.transform(F.col("attributes"),
                        lambda a: F.struct(sanitize(a["key"]).alias("name"), value_text(a["value"]).alias("value")))
    job = F.array(F.struct(F.lit("job").alias("name"), F.col("service_name").alias("value")),
                  F.struct(F.lit("instance").alias("name"), F.col("instance_id").alias("value")))
    parts = F.concat(attrs, job) if extra is None else F.concat(attrs, job, extra)
    return F.array_sort(F.filter(parts, lambda e: e["value"].isNotNull()))


def label_text(labels: Column) -> Column:
    return F.array_join(F.transform(labels, lambda e: F.concat(e["name"], F.lit("="), e["value"])), ",")


def app_metrics_series(points: DataFrame) -> DataFrame:
    """Prometheus samples of application points, labels as sorted ``k=v`` text."""
    samples = app_metrics_samples(points)
    return samples.select("metric", label_text(F.col("labels")).alias("labels"), "timestamp_ms", "value")


def app_metrics_samples(points: DataFrame) -> DataFrame:
    """Prometheus samples of application points (cumulative and gauge-like only), labels as a list.

    Each point yields its samples as one array, exploded once, so the decoded
    points are read in a single pass whatever their type.
    """
    name = prometheus_name(points)
    ts = floor_div(F.col("time_ns"), 1_000_000)
    base = points.where(
        ~((F.col("metric_type").isin("sum", "histogram")) & (F.col("temporality") == F.lit("delta")))
    ).select("*", name.alias("pname"), ts.alias("timestamp_ms"))

    def sample(metric: Column, value: Column, extra: Column | None = None) -> Column:
        lab = _label_list(None if extra is None else F.array(extra))
        return F.struct(metric.alias("metric"), lab.alias("labels"), value.cast("double").alias("value"))

    totals = [sample(F.concat(F.col("pname"), F.lit("_sum")), F.col("sum")),
              sample(F.concat(F.col("pname"), F.lit("_count")), F.col("count"))]
    cum = F.transform(F.col("bucket_counts"), lambda c, i: F.aggregate(
        F.slice(F.col("bucket_counts"), 1, i + 1), F.lit(0).cast("long"), lambda acc, x: acc + x))
    les = F.concat(F.transform(F.col("bounds"), shortest_decimal), F.array(F.lit("+Inf")))
    histogram = F.concat(
        F.transform(F.arrays_zip(les.alias("le"), cum.alias("c")), lambda z: sample(
            F.concat(F.col("pname"), F.lit("_bucket")), z["c"],
            F.struct(F.lit("le").alias("name"), z["le"].alias("value")))),
        F.array(*totals))
    summary = F.concat(
        F.transform(F.coalesce(F.col("quantiles"), F.array()), lambda q: sample(
            F.col("pname"), q["value"],
            F.struct(F.lit("quantile").alias("name"), shortest_decimal(q["quantile"]).alias("value")))),
        F.array(*totals))
    single = F.array(sample(F.col("pname"), F.col("value")))
    samples = (F.when(F.col("metric_type") == "histogram", histogram)
               .when(F.col("metric_type") == "summary", summary).otherwise(single))
    return base.select("timestamp_ms", F.explode(samples).alias("s")).select(
        "s.metric", "s.labels", "timestamp_ms", "s.value")


SERIES = ["instance_id", "metric_name", "route"]


def distinct_points(points: DataFrame) -> DataFrame:
    """Repeated points (same instance, metric, route and time) count once."""
    return points.dropDuplicates(["instance_id", "metric_name", "route", "time_ns"])


def _hour_block(col: str = "time_ns") -> Column:
    return floor_div(F.col(col), HOUR_NS)


def _null_safe_keys(df: DataFrame) -> DataFrame:
    # Window partitions and joins treat NULL route as its own series.
    return df.withColumn("_route_key", F.coalesce(F.col("route"), F.lit("\u0000null")))


def delta_to_cumulative(points: DataFrame) -> DataFrame:
    d = distinct_points(points.where((F.col("metric_type") == "sum") & F.col("is_monotonic")
                                     & (F.col("temporality") == "delta")))
    d = _null_safe_keys(d)
    keys = ["instance_id", "metric_name", "_route_key"]
    summed = running_sum(d, keys, "time_ns", _hour_block(), "value", "cum")
    first = summed.groupBy(*keys).agg(F.min_by("start_ns", "time_ns").alias("first_start"))
    return join_null_safe(summed, first, keys).select("instance_id", "metric_name", "route", "time_ns",
                                           F.col("first_start").alias("start_ns"), F.col("cum").alias("value"))


def gauge_rollup(points: DataFrame, seconds: int = 300) -> DataFrame:
    g = distinct_points(points.where(
        ((F.col("metric_type") == "gauge") | ((F.col("metric_type") == "sum") & ~F.col("is_monotonic")))
        & ~F.isnan("value")))
    return g.groupBy("instance_id", "metric_name", floor_ts(ns_to_timestamp("time_ns"), seconds).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("points"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"), F.max_by("value", "time_ns").alias("last_value"))


def instance_restarts(points: DataFrame) -> DataFrame:
    c = distinct_points(points.where((F.col("metric_type") == "sum") & F.col("is_monotonic")
                                     & (F.col("temporality") == "cumulative")))
    c = _null_safe_keys(c)
    s = with_previous(c, ["instance_id", "metric_name", "_route_key"], "time_ns", _hour_block(),
                      ["value", "start_ns"])
    restart = F.col("has_prev") & (~F.col("start_ns").eqNullSafe(F.col("prev_start_ns"))
                                   | (F.col("value") < F.col("prev_value")))
    return s.where(restart).groupBy("instance_id", floor_ts(ns_to_timestamp("time_ns"), 3600).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("restarts"))


def app_histogram_merge(points: DataFrame, seconds: int = 300) -> DataFrame:
    h = _null_safe_keys(distinct_points(points.where(F.col("metric_type") == "histogram")))
    s = with_previous(h, ["instance_id", "metric_name", "_route_key"], "time_ns", _hour_block(),
                      ["bounds", "bucket_counts", "count", "sum", "start_ns"])
    same_bounds = ~F.col("has_prev") | F.col("bounds").eqNullSafe(F.col("prev_bounds"))
    fell = F.exists(F.arrays_zip(F.col("bucket_counts").alias("c"), F.col("prev_bucket_counts").alias("p")),
                    lambda z: z["c"] < z["p"]) | (F.col("count") < F.col("prev_count"))
    as_given = ((F.col("temporality") == "delta") | ~F.col("has_prev")
                | ~F.col("start_ns").eqNullSafe(F.col("prev_start_ns")) | F.coalesce(fell, F.lit(False)))
    delta_counts = F.when(as_given, F.col("bucket_counts")).otherwise(
        F.zip_with("bucket_counts", "prev_bucket_counts", lambda c, p: c - p))
    delta_count = F.when(as_given, F.col("count")).otherwise(F.col("count") - F.col("prev_count"))
    delta_sum = F.when(as_given, F.col("sum")).otherwise(F.col("sum") - F.col("prev_sum"))
    d = s.where(same_bounds).select(
        "service_name", "metric_name", "route", "bounds",
        floor_ts(ns_to_timestamp("time_ns"), seconds).alias("bucket_start"),
        delta_count.alias("count"), delta_sum.alias("sum"), delta_counts.alias("bucket_counts"))
    # Groups share their bounds, hence their list length: sum the lists position by
    # position, carrying count and sum on position 0 only.
    first = F.col("i") == 0
    exploded = d.select("service_name", "metric_name", "route", "bounds", "bucket_start",
                        F.posexplode("bucket_counts").alias("i", "c"), "count", "sum")
    per_bucket = exploded.groupBy("service_name", "metric_name", "route", "bounds", "bucket_start", "i").agg(
        F.sum("c").alias("c"), F.sum(F.when(first, F.col("count"))).alias("count"),
        F.sum(F.when(first, F.col("sum"))).alias("sum"))
    merged = per_bucket.groupBy("service_name", "metric_name", "route", "bounds", "bucket_start").agg(
        F.sum("count").alias("count"), F.sum("sum").alias("sum"),
        F.array_sort(F.collect_list(F.struct("i", "c"))).alias("_pos"))
    return merged.select("service_name", "metric_name", "route", "bounds", "bucket_start", "count", "sum",
                         F.transform("_pos", lambda e: e["c"]).alias("bucket_counts"))
