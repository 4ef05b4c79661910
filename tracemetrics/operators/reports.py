"""Hourly service reports over landed spans: RED per endpoint, status classes,
exceptions, replicas, landing delay, attribute profiles and service hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tracemetrics.functions.attributes import (
    attribute_int_or_string, attribute_string, attribute_text, first_attribute, key_count, value_text)
from tracemetrics.functions.frames import join_null_safe
from tracemetrics.functions.timefn import floor_ts, hour_start_ns, ns_to_timestamp

SERVER = 2


def _server(spans: DataFrame, both_times: bool = True) -> DataFrame:
    cond = (F.col("kind") == SERVER) & (F.col("end_ns") != 0)
    if both_times:
        cond = cond & (F.col("start_ns") != 0)
    return spans.where(cond)


def _ms(start: str = "start_ns", end: str = "end_ns"):
    return (F.col(end) - F.col(start)) / F.lit(1e6)


def endpoint_red(spans: DataFrame) -> DataFrame:
    return _server(spans).groupBy(
        hour_start_ns("end_ns").alias("hour_start"), "service_name", F.col("name").alias("span_name"),
    ).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status_code") == 2).alias("errors"),
        F.avg(_ms()).alias("mean_ms"), F.max(_ms()).alias("max_ms"),
    )


def status_class(status):
    return F.when(status.rlike(r"^[1-5][0-9]{2}$"), F.concat(F.substring(status, 1, 1), F.lit("xx"))).otherwise(
        F.lit("none"))


def error_breakdown(spans: DataFrame) -> DataFrame:
    s = _server(spans, both_times=False)
    status = attribute_int_or_string("attributes", "http.response.status_code")
    counts = s.groupBy(hour_start_ns("end_ns").alias("hour_start"), "service_name",
                       F.coalesce(status_class(status), F.lit("none")).alias("status_class")).agg(
        F.count(F.lit(1)).alias("spans"))
    total = Window.partitionBy("hour_start", "service_name")
    return counts.withColumn("share", F.col("spans") / F.sum("spans").over(total))


def exception_top(spans: DataFrame, top: int = 5) -> DataFrame:
    """Top exception types per service, each with its most frequent message (a top-k report)."""
    ev = spans.where(F.size("events") > 0).select("service_name", F.explode("events").alias("e")).where(
        F.col("e.name") == F.lit("exception"))
    ev = ev.select("service_name",
                   attribute_text("e.attributes", "exception.type").alias("exception_type"),
                   attribute_text("e.attributes", "exception.message").alias("message")).where(
        F.col("exception_type").isNotNull())
    pairs = ev.groupBy("service_name", "exception_type", "message").agg(F.count(F.lit(1)).alias("n"))
    types = pairs.groupBy("service_name", "exception_type").agg(F.sum("n").alias("events"))
    # Most frequent message first, ties to the smallest text.
    top_msg = pairs.where(F.col("message").isNotNull()).groupBy("service_name", "exception_type").agg(
        F.min_by("message", F.struct((-F.col("n")).alias("neg"), F.col("message"))).alias("top_message"))
    ranked = join_null_safe(types, top_msg, ["service_name", "exception_type"], "left")
    w = Window.partitionBy("service_name").orderBy(F.col("events").desc(), F.col("exception_type").asc())
    return ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "service_name", "rank", "exception_type", "events", "top_message")


def instance_latency(spans: DataFrame) -> DataFrame:
    s = _server(spans).where(F.col("service_name").isNotNull()).select(
        hour_start_ns("end_ns").alias("hour_start"), "service_name",
        attribute_string("resource_attributes", "service.instance.id").alias("instance_id"),
        _ms().alias("ms"))
    per = s.groupBy("hour_start", "service_name", "instance_id").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("ms").alias("_sum"), F.avg("ms").alias("mean_ms"))
    w = Window.partitionBy("hour_start", "service_name")
    svc_mean = F.sum("_sum").over(w) / F.sum("requests").over(w)
    return per.withColumn("service_mean_ms", svc_mean).select(
        "hour_start", "service_name", "instance_id", "requests", "mean_ms", "service_mean_ms",
        F.when(F.col("service_mean_ms") != 0, F.col("mean_ms") / F.col("service_mean_ms")).alias("ratio"))


def late_spans(spans: DataFrame, late_after_s: float = 300.0) -> DataFrame:
    delay = (F.unix_micros("ingested_at") - F.unix_micros(ns_to_timestamp("end_ns"))) / F.lit(1e6)
    s = spans.where(F.col("end_ns") != 0).select(hour_start_ns("end_ns").alias("hour_start"), "service_name",
                                                 delay.alias("d"))
    return s.groupBy("hour_start", "service_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("d") > late_after_s).alias("late"),
        F.count_if(F.col("d") < 0).alias("early"), F.max("d").alias("max_delay_s"))


def attribute_key_profile(spans: DataFrame) -> DataFrame:
    """Per service and span attribute key: presence, repeats, distinct first values, longest value."""
    rows = spans.select("service_name", "trace_id", "span_id", F.coalesce("attributes", F.array()).alias("attrs"))
    exploded = rows.select("service_name", "trace_id", "span_id", F.posexplode("attrs").alias("pos", "a"))
    per_span = exploded.groupBy("service_name", "trace_id", "span_id", F.col("a.key").alias("key")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by(value_text(F.col("a.value")), F.col("pos")).alias("first_text"))
    return per_span.groupBy("service_name", "key").agg(
        F.count(F.lit(1)).alias("spans"), F.count_if(F.col("n") > 1).alias("repeated"),
        F.count_distinct("first_text").alias("distinct_values"),
        F.max(F.char_length("first_text")).cast("int").alias("max_length"))


def service_inventory(spans: DataFrame) -> DataFrame:
    s = spans.where(F.col("service_name").isNotNull()).select(
        "service_name", "start_ns", "end_ns",
        attribute_string("resource_attributes", "service.instance.id").alias("inst"),
        attribute_string("resource_attributes", "service.version").alias("ver"),
        attribute_string("resource_attributes", "telemetry.sdk.language").alias("lang"))
    agg = s.groupBy("service_name").agg(
        F.min(F.when(F.col("start_ns") != 0, F.col("start_ns"))).alias("first_ns"),
        F.max(F.when(F.col("end_ns") != 0, F.col("end_ns"))).alias("last_ns"),
        F.count(F.lit(1)).alias("spans"), F.count_distinct("inst").alias("instances"),
        F.array_sort(F.collect_set("ver")).alias("vers"), F.array_sort(F.collect_set("lang")).alias("langs"))
    return agg.select(
        "service_name", ns_to_timestamp("first_ns").alias("first_seen"), ns_to_timestamp("last_ns").alias("last_seen"),
        "spans", "instances", F.array_join("vers", ",").alias("versions"), F.array_join("langs", ",").alias("languages"))


def service_name_hygiene(spans: DataFrame) -> DataFrame:
    svc = F.col("service_name")
    first = F.get(F.filter(F.coalesce("resource_attributes", F.array()),
                           lambda a: a["key"] == F.lit("service.name")), 0)
    reasons = F.array(
        F.when(svc.isNull(), F.lit("missing")),
        F.when(svc == F.lit(""), F.lit("empty")),
        F.when(svc != F.lower(F.regexp_replace(svc, r"^\s+|\s+$", "")), F.lit("padded_or_cased")),
        F.when(key_count("resource_attributes", "service.name") > 1, F.lit("repeated_key")),
        F.when(first.isNotNull() & first["value"]["stringValue"].isNull(), F.lit("not_text")),
    )
    return spans.select(F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason")).groupBy(
        "reason").agg(F.count(F.lit(1)).alias("rows"))


def apdex_scores(spans: DataFrame, threshold_ms: float = 100.0) -> DataFrame:
    s = _server(spans).select(hour_start_ns("end_ns").alias("hour_start"), "service_name",
                              _ms().alias("ms"), "status_code")
    frustrated = (F.col("status_code") == 2) | (F.col("ms") > 4 * threshold_ms)
    satisfied = ~frustrated & (F.col("ms") <= threshold_ms)
    agg = s.groupBy("hour_start", "service_name").agg(
        F.count_if(satisfied).alias("satisfied"), F.count_if(~frustrated & ~satisfied).alias("tolerating"),
        F.count_if(frustrated).alias("frustrated"))
    total = F.col("satisfied") + F.col("tolerating") + F.col("frustrated")
    return agg.withColumn("apdex", (F.col("satisfied") + F.col("tolerating") / F.lit(2.0)) / total)


def latency_anomalies(spans: DataFrame, window_s: int = 300, baseline: int = 12, min_baseline: int = 6,
                      threshold: float = 3.0) -> DataFrame:
    s = _server(spans).where(F.col("service_name").isNotNull()).select(
        "service_name", floor_ts(ns_to_timestamp("end_ns"), window_s).alias("window_start"), _ms().alias("ms"))
    per = s.groupBy("service_name", "window_start").agg(F.count(F.lit(1)).alias("spans"), F.avg("ms").alias("mean_ms"))
    w = Window.partitionBy("service_name").orderBy("window_start").rowsBetween(-baseline, -1)
    n = F.count("mean_ms").over(w)
    base_mean = F.avg("mean_ms").over(w)
    base_std = F.stddev_pop("mean_ms").over(w)
    out = per.select("service_name", "window_start", "spans", "mean_ms", n.alias("_n"),
                     F.when(n > 0, base_mean).alias("base_mean"), F.when(n > 0, base_std).alias("base_std"))
    z = F.when((F.col("_n") >= min_baseline) & (F.col("base_std") != 0),
               (F.col("mean_ms") - F.col("base_mean")) / F.col("base_std"))
    return out.withColumn("z", z).select(
        "service_name", "window_start", "spans", "mean_ms", "base_mean", "base_std", "z",
        F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False)).alias("anomaly"))


def request_forecast(spans: DataFrame, horizon: int = 6) -> DataFrame:
    """Least-squares linear trend of hourly server requests per service, projected ``horizon`` hours ahead.

    Hours without spans count as zero: the fit uses closed-form sums over the
    observed hours plus the known count of empty hours, so no gap filling is needed.
    """
    s = spans.where((F.col("kind") == SERVER) & (F.col("end_ns") != 0) & F.col("service_name").isNotNull())
    hourly = s.groupBy("service_name", F.unix_micros(hour_start_ns("end_ns")).alias("hus")).agg(
        F.count(F.lit(1)).alias("y"))
    first = F.min("hus").over(Window.partitionBy("service_name"))
    hourly = hourly.withColumn("h", ((F.col("hus") - first) / F.lit(3_600_000_000)).cast("long"))
    fit = hourly.groupBy("service_name").agg(
        F.min("hus").alias("first_us"), F.max("h").alias("last_h"),
        F.sum("y").alias("sy"), F.sum(F.col("h") * F.col("y")).alias("shy"))
    n = F.col("last_h") + 1  # all hours first..last, zeros included
    sh = F.col("last_h") * n / 2.0
    shh = F.col("last_h") * n * (2 * F.col("last_h") + 1) / 6.0
    denom = n * shh - sh * sh
    slope = F.when(n > 1, (n * F.col("shy") - sh * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.select("service_name", "first_us", "last_h", slope.alias("slope"), n.alias("n"), sh.alias("sh"), "sy")
    fit = fit.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sh")) / F.col("n"))
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    h = F.col("last_h") + F.col("k")
    return ahead.select(
        "service_name", F.timestamp_micros(F.col("first_us") + h * F.lit(3_600_000_000)).alias("hour_start"),
        h.cast("int").alias("h"), (F.col("intercept") + F.col("slope") * h).alias("predicted"),
        "slope", "intercept")


def latency_changepoints(spans: DataFrame, window_s: int = 300, span: int = 6, threshold: float = 4.0,
                         min_shift_ms: float = 1.0) -> DataFrame:
    """Windows where a service's mean server latency shifts and stays shifted.

    For each 5-minute window with spans, compare the mean latency of the
    ``span`` windows before it with the ``span`` windows from it on. The score is
    the difference over its standard error (pooled from the window means). A
    change point is a window with a full set of windows on both sides, a score
    beyond ``threshold``, a shift of at least ``min_shift_ms``, and the largest
    absolute score among its neighbours within ``span`` windows.
    """
    s = _server(spans).where(F.col("service_name").isNotNull()).select(
        "service_name", floor_ts(ns_to_timestamp("end_ns"), window_s).alias("window_start"), _ms().alias("ms"))
    per = s.groupBy("service_name", "window_start").agg(F.avg("ms").alias("mean_ms"), F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy("service_name").orderBy("window_start")
    before = order.rowsBetween(-span, -1)
    after = order.rowsBetween(0, span - 1)
    scored = per.select(
        "service_name", "window_start", "mean_ms",
        F.count("mean_ms").over(before).alias("nb"), F.count("mean_ms").over(after).alias("na"),
        F.avg("mean_ms").over(before).alias("before_ms"), F.avg("mean_ms").over(after).alias("after_ms"),
        F.var_samp("mean_ms").over(before).alias("vb"), F.var_samp("mean_ms").over(after).alias("va"))
    se = F.sqrt((F.col("vb") / F.col("nb")) + (F.col("va") / F.col("na")))
    shift = F.col("after_ms") - F.col("before_ms")
    scored = scored.where((F.col("nb") == span) & (F.col("na") == span)).withColumn("shift_ms", shift).withColumn(
        "score", F.when(se > 0, shift / se))
    around = Window.partitionBy("service_name").orderBy("window_start").rowsBetween(-span, span)
    peak = F.max(F.abs("score")).over(around)
    return scored.withColumn("_peak", peak).where(
        (F.abs("score") > threshold) & (F.abs("shift_ms") >= min_shift_ms) & (F.abs("score") == F.col("_peak"))
    ).select("service_name", F.col("window_start").alias("change_at"), "before_ms", "after_ms", "shift_ms", "score")


def database_load(spans: DataFrame) -> DataFrame:
    """Calls, failures and time per service, database system and statement.

    Numbers and lists of numbers in a statement become ``?``, so that calls that
    differ in their values alone are counted together.
    """
    calls = spans.where(first_attribute("attributes", "db.system").isNotNull()
                        & (F.col("start_ns") != 0) & (F.col("end_ns") != 0))
    statement = F.regexp_replace(attribute_text("attributes", "db.statement"), "[0-9](?:[0-9, ]*[0-9])?", "?")
    duration = F.greatest(F.col("end_ns") - F.col("start_ns"), F.lit(0))
    return calls.groupBy("service_name", attribute_text("attributes", "db.system").alias("db_system"),
                         statement.alias("statement")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(F.col("status_code") == 2).alias("failed"),
        F.count_distinct("trace_id").alias("traces"), F.sum(duration).alias("total_ns"),
        F.max(duration).alias("max_ns"))
