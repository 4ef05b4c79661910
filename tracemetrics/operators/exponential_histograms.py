"""Exponential histograms of applications, merged by coarsening their scale.

A histogram of scale s has bucket borders at powers of 2 ** (2 ** -s). Lowering
the scale by one joins buckets 2i and 2i + 1 into bucket i, so histograms of any
scales can be added once they share the smallest one, without an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql import types as T

from tracemetrics import schemas
from tracemetrics.functions.attributes import attribute_text
from tracemetrics.functions.sequences import with_previous
from tracemetrics.functions.timefn import bucket_start_ns, floor_div
from tracemetrics.operators.app_metrics import HOUR_NS, temporality
from tracemetrics.operators.decode import JSON_OPTIONS, record_reason

SERIES = ["instance_id", "metric_name", "method"]
#: Wider shifts than this leave only the signs of a 32-bit index.
MOST_SHIFT = 32


def _document() -> T.StructType:
    text, many = T.StringType(), T.ArrayType
    field = lambda name, kind=text: T.StructField(name, kind)
    buckets = T.StructType([field("offset"), field("bucketCounts", many(text))])
    point = T.StructType([field("attributes", schemas.WIRE_ATTRS), *map(field, ("startTimeUnixNano", "timeUnixNano", "count", "scale", "zeroCount")),
                          field("positive", buckets), field("negative", buckets)])
    metric = T.StructType([field("name"), field("exponentialHistogram", T.StructType([field("aggregationTemporality"), field("dataPoints", many(point))]))])
    scope = T.StructType([field("metrics", many(metric))])
    resource = T.StructType([field("resource", T.StructType([field("attributes", schemas.WIRE_ATTRS)])), field("scopeMetrics", many(scope))])
    return T.StructType([field("resourceMetrics", many(resource)), field("_corrupt_record")])


def decode_points(records: DataFrame) -> DataFrame:
    """One row per exponential-histogram point and per unusable record; ``reason`` says why a row can't be used.

    Reasons: null_value, empty_value and bad_json for records; missing_time and
    bad_number for points. Numbers may be quoted or bare; those left off are 0.
    """
    parsed = records.select("kafka_partition", "kafka_offset", "value", F.explode(F.array(F.from_json("value", _document(), JSON_OPTIONS))).alias("doc"))
    listed = lambda column: F.coalesce(column, F.array())
    metrics = F.flatten(F.transform(listed(F.col("doc.resourceMetrics")), lambda r: F.flatten(F.transform(
        listed(r["scopeMetrics"]), lambda s: F.transform(F.filter(listed(s["metrics"]), lambda m: m["exponentialHistogram"].isNotNull()), lambda m: F.struct(
            attribute_text(listed(r["resource"]["attributes"]), "service.name").alias("service_name"),
            attribute_text(listed(r["resource"]["attributes"]), "service.instance.id").alias("instance_id"), m.alias("metric")))))))
    rows = parsed.select("kafka_partition", "kafka_offset", record_reason(F.col("value"), F.col("doc")).alias("record_reason"), metrics.alias("metrics"))
    # A rejected record keeps one row; a good one without such points has none.
    rows = rows.select("kafka_partition", "kafka_offset", "record_reason", F.explode(F.when(
        F.col("record_reason").isNotNull(), F.array(F.lit(None).cast(rows.schema["metrics"].dataType.elementType))).otherwise(F.col("metrics"))).alias("m"))
    histogram = F.col("m.metric.exponentialHistogram")
    nothing = F.array(F.lit(None).cast(rows.schema["m"].dataType["metric"].dataType["exponentialHistogram"].dataType["dataPoints"].dataType.elementType))
    rows = rows.select("*", temporality(histogram["aggregationTemporality"]).alias("temporality"), F.explode(
        F.when(F.col("record_reason").isNotNull(), nothing).otherwise(histogram["dataPoints"])).alias("p"))

    p = F.col("p")
    number = lambda text, kind="long": F.coalesce(text, F.lit("0")).try_cast(kind)
    side = lambda name: F.struct(number(p[name]["offset"], "int").cast("long").alias("offset"),
                                 F.transform(listed(p[name]["bucketCounts"]), lambda c: c.try_cast("long")).alias("counts"))
    points = rows.select(
        "kafka_partition", "kafka_offset", "record_reason", "m.service_name", "m.instance_id", F.col("m.metric.name").alias("metric_name"),
        attribute_text(listed(p["attributes"]), "rpc.method").alias("method"), "temporality",
        p["startTimeUnixNano"].try_cast("long").alias("start_ns"), p["timeUnixNano"].try_cast("long").alias("time_ns"),
        number(p["scale"], "int").alias("scale"), number(p["count"]).alias("count"), number(p["zeroCount"]).alias("zero_count"),
        side("positive").alias("positive"), side("negative").alias("negative"))
    bad_side = lambda name: F.col(name)["offset"].isNull() | F.exists(F.col(name)["counts"], lambda c: c.isNull())
    bad = F.col("scale").isNull() | F.col("count").isNull() | F.col("zero_count").isNull() | bad_side("positive") | bad_side("negative")
    reason = F.when(F.col("record_reason").isNotNull(), F.col("record_reason")).when(F.col("time_ns").isNull(), "missing_time").when(bad, "bad_number")
    return points.withColumn("reason", reason).drop("record_reason")


def _coarser(buckets: Column, steps: Column) -> Column:
    """Buckets (offset and counts) after lowering their scale by ``steps``; the work grows with their number only."""
    width = F.pow(F.lit(2.0), steps).cast("long")
    offset, counts = buckets["offset"], buckets["counts"]
    place = lambda index: F.floor(index / width).cast("long")
    first, last = place(offset), place(offset + F.size(counts) - 1)

    def total(k: Column) -> Column:
        start = F.greatest(k * width - offset, F.lit(0))
        end = F.least((k + 1) * width - offset, F.size(counts))
        return F.aggregate(F.slice(counts, (start + 1).cast("int"), (end - start).cast("int")), F.lit(0).cast("long"), lambda sum_, c: sum_ + c)

    merged = F.struct(first.alias("offset"), F.transform(F.sequence(first, last), total).alias("counts"))
    return F.when((steps == 0) | (F.size(counts) == 0), buckets).otherwise(merged)


def _minus(now: Column, before: Column) -> Column:
    """Counts of ``now`` less those of ``before`` at the same places."""
    return F.struct(now["offset"].alias("offset"), F.transform(
        now["counts"], lambda c, i: c - F.coalesce(F.when(now["offset"] + i >= before["offset"], F.get(before["counts"], (now["offset"] + i - before["offset"]).cast("int"))),
                                                   F.lit(0))).alias("counts"))


def _fell(now: Column, before: Column) -> Column:
    """Whether a bucket holds less than before, or is gone."""
    outside = lambda c, i: (c > 0) & ((before["offset"] + i < now["offset"]) | (before["offset"] + i >= now["offset"] + F.size(now["counts"])))
    gone = F.size(F.filter(before["counts"], outside)) > 0
    return gone | F.exists(_minus(now, before)["counts"], lambda c: c < 0)


def increments(points: DataFrame) -> DataFrame:
    """What each distinct point adds to its series, at the coarser scale of the point and the one before it.

    A delta point is an increment as it stands, and so is a cumulative one that is
    the first of its series or follows a restart: a new start time or a count that fell.
    """
    columns = ["scale", "count", "zero_count", "positive", "negative", "start_ns"]
    rows = with_previous(points.dropDuplicates([*SERIES, "time_ns"]), SERIES, "time_ns", floor_div("time_ns", HOUR_NS), columns)
    scale = F.least("scale", "prev_scale")
    steps = lambda name: F.least(F.col(name) - scale, F.lit(MOST_SHIFT))
    follows = (F.col("has_prev") & (F.coalesce("temporality", F.lit("")) != "delta") & F.col("start_ns").eqNullSafe(F.col("prev_start_ns")))
    for name in ("positive", "negative"):
        rows = rows.withColumn(f"_{name}", F.when(follows, F.struct(_coarser(F.col(name), steps("scale")).alias("now"),
                                                                    _coarser(F.col(f"prev_{name}"), steps("prev_scale")).alias("before"))))
    rows = rows.withColumn("_grew", follows & (F.col("count") >= F.col("prev_count")) & (F.col("zero_count") >= F.col("prev_zero_count"))
                           & ~_fell(F.col("_positive.now"), F.col("_positive.before")) & ~_fell(F.col("_negative.now"), F.col("_negative.before")))
    grew = lambda change, name: F.when(F.col("_grew"), change).otherwise(F.col(name))
    return rows.select(
        "service_name", *SERIES, "time_ns", grew(scale, "scale").alias("scale"),
        *(grew(F.col(c) - F.col(f"prev_{c}"), c).alias(c) for c in ("count", "zero_count")),
        *(grew(_minus(F.col(f"_{c}.now"), F.col(f"_{c}.before")), c).alias(c) for c in ("positive", "negative")))


def merged_histograms(points: DataFrame, seconds: int = 300) -> DataFrame:
    """One histogram per service, metric and ``seconds``, summed over instances and methods at their smallest scale.

    Counts are added per scale and bucket first, so that what meets in one group
    are the buckets of a few scales, however many points a service sends.
    """
    part = lambda kind, index, n: F.struct(F.lit(kind).alias("kind"), index.cast("long").alias("index"), n.alias("n"))
    side = lambda name: F.filter(F.transform(F.col(name)["counts"], lambda c, i: part(name, F.col(name)["offset"] + i, c)), lambda x: x["n"] != 0)
    parts = F.concat(F.array(part("count", F.lit(0), F.col("count")), part("zero_count", F.lit(0), F.col("zero_count"))), side("positive"), side("negative"))
    group = ["service_name", "metric_name", "bucket_start"]
    rows = increments(points).select("service_name", "metric_name", bucket_start_ns("time_ns", seconds).alias("bucket_start"), "scale", F.explode(parts).alias("part"))
    sums = rows.groupBy(*group, "scale", "part.kind", "part.index").agg(F.sum("part.n").alias("n"))
    sums = sums.withColumn("smallest", F.min("scale").over(Window.partitionBy(*group)))
    width = F.pow(F.lit(2.0), F.least(F.col("scale") - F.col("smallest"), F.lit(MOST_SHIFT)))
    sums = sums.groupBy(*group, "smallest", "kind", F.floor(F.col("index") / width).cast("int").alias("index")).agg(F.sum("n").alias("n"))
    total = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("n"))).alias(kind)
    buckets = lambda kind: F.sort_array(F.collect_list(F.when((F.col("kind") == kind) & (F.col("n") != 0), F.struct("index", F.col("n").alias("count"))))).alias(kind)
    return sums.groupBy(*group, F.col("smallest").alias("scale")).agg(total("count"), total("zero_count"), buckets("positive"), buckets("negative"))
