"""Request metrics of server spans: count and summed latency per window, service and HTTP status.

The same transformation serves the batch job (windows on span end time) and the
streaming job (windows on arrival time); only the time column differs. The
aggregation is two numbers per key, so Spark's partial aggregation collapses
each input partition to one row per key before the single shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from tracemetrics.functions.timefn import ns_to_timestamp

# Labels of OTLP span kinds 1 to 5; any other value is UNSPECIFIED.
KIND_LABELS = {1: "INTERNAL", 2: "SERVER", 3: "CLIENT", 4: "PRODUCER", 5: "CONSUMER"}

# Names of the two request series (count and summed seconds) as the metric store holds them.
REQUEST_COUNT_METRIC = "flink_http_server_requests_seconds_count"
REQUEST_SUM_METRIC = "flink_http_server_requests_seconds_sum"

COLUMNS = ["window_start", "window_end", "service_name", "span_kind", "status",
           "request_count", "sum_ns", "sum_seconds"]


def kind_label(kind: Column | str, prefix: str = "") -> Column:
    kind = F.col(kind) if isinstance(kind, str) else kind
    expr = F.lit(prefix + "UNSPECIFIED")
    for number in sorted(KIND_LABELS, reverse=True):
        expr = F.when(kind == F.lit(number), F.lit(prefix + KIND_LABELS[number])).otherwise(expr)
    return expr


def with_end_time(spans: DataFrame, name: str = "event_time") -> DataFrame:
    """Attach the span end as a microsecond timestamp for event-time windows."""
    return spans.withColumn(name, ns_to_timestamp("end_ns"))


def request_metrics(spans: DataFrame, time_col: str = "event_time", window: str = "15 seconds",
                    kinds: tuple[int, ...] = (2,)) -> DataFrame:
    """Aggregate decoded spans into per-window request counts and latency sums.

    ``spans`` needs ``service_name``, ``kind``, ``http_status``, ``duration_ns``
    and the timestamp column ``time_col``. Durations are summed as integer
    nanoseconds and divided once at the end.
    """
    grouped = (
        spans.where(F.col("kind").isin(list(kinds)))
        .groupBy(F.window(time_col, window).alias("w"), "service_name", "kind", "http_status")
        .agg(F.count(F.lit(1)).alias("request_count"), F.sum("duration_ns").alias("sum_ns"))
    )
    return grouped.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "service_name",
        kind_label("kind").alias("span_kind"),
        F.col("http_status").alias("status"),
        "request_count",
        "sum_ns",
        (F.col("sum_ns") / F.lit(1e9)).alias("sum_seconds"),
    )


def error_status(status: Column | str) -> Column:
    """HTTP status text that is three digits starting with 5."""
    status = F.col(status) if isinstance(status, str) else status
    return status.rlike(r"^5[0-9]{2}$")


#: Windows per block of a service's time: what is older than BLOCKS_BACK blocks has faded below the precision of a double.
BLOCK_WINDOWS, BLOCKS_BACK = 2400, 4


def smoothed_rates(metrics: DataFrame, minutes: tuple[int, ...] = (1, 5, 15), seconds: int = 15) -> DataFrame:
    """Requests per second of each service and window, and their exponential moving averages over ``minutes``.

    An average starts as the first window's rate x and then moves by the share
    a = 1 - exp(-seconds / length) of its distance to x; windows without requests
    count as 0. After window n it is the sum of a x exp(-age) over all windows, so
    it comes from running sums within blocks of time, and the sums of the few
    blocks before; no task has to follow a service from its first window on.
    """
    n = F.call_function("div", F.unix_micros("window_start"), F.lit(seconds * 1_000_000))
    rates = metrics.groupBy("service_name", "window_start").agg((F.sum("request_count") / seconds).alias("rate")).withColumn("n", n)
    rates = rates.withColumn("block", F.call_function("div", "n", F.lit(BLOCK_WINDOWS))).withColumn("at", F.col("n") - F.col("block") * BLOCK_WINDOWS)
    first = rates.groupBy("service_name").agg(F.min("n").alias("first"))
    rates = rates.join(first, "service_name")
    fade = {m: seconds / (60 * m) for m in minutes}
    term = {m: F.when(F.col("n") == F.col("first"), 1.0).otherwise(1 - math.exp(-fade[m])) * F.col("rate") * F.exp(F.col("at") * fade[m]) for m in minutes}
    running = Window.partitionBy("service_name", "block").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("service_name").orderBy("block").rangeBetween(-BLOCKS_BACK, -1)
    sums = rates.groupBy("service_name", "block").agg(*(F.sum(term[m]).alias(f"sum_{m}") for m in minutes))
    before = sums.select("service_name", "block", F.collect_list(F.struct(F.col("block").alias("b"), *(f"sum_{m}" for m in minutes))).over(earlier).alias("before"))

    def average(m: int) -> Column:
        faded = F.aggregate("before", F.lit(0.0), lambda total, x: total + x[f"sum_{m}"] * F.exp((x["b"] - F.col("block")) * (BLOCK_WINDOWS * fade[m])))
        return ((F.col(f"own_{m}") + faded) * F.exp(-F.col("at") * fade[m])).alias(f"rate_{m}m")

    own = rates.select("*", *(F.sum(term[m]).over(running).alias(f"own_{m}") for m in minutes))
    return own.join(before, ["service_name", "block"]).select("service_name", "window_start", "rate", *(average(m) for m in minutes))
