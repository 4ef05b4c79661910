"""Publish landed spans as OTLP/JSON trace export messages.

Spans are grouped by resource and scope and cut into messages of at most
``max_spans`` spans. Each input partition's share of a group is numbered by
itself, so one huge resource is cut by many tasks and its size need not be known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def _wire_attrs(attrs) -> F.Column:
    """Attributes with booleans as JSON booleans; numbers stay quoted, as OTLP/JSON allows."""
    return F.coalesce(F.transform(attrs, lambda a: a.withField("value.boolValue", F.lower(a["value"]["boolValue"]) == "true")), F.array())


def span_json_struct() -> F.Column:
    events = F.transform(F.coalesce(F.col("events"), F.array()), lambda e: F.struct(
        e["time_ns"].cast("string").alias("timeUnixNano"), e["name"].alias("name"),
        _wire_attrs(e["attributes"]).alias("attributes")))
    return F.struct(
        F.col("trace_id").alias("traceId"), F.col("span_id").alias("spanId"),
        F.col("parent_span_id").alias("parentSpanId"), F.col("name").alias("name"),
        F.col("kind").alias("kind"),
        F.col("start_ns").cast("string").alias("startTimeUnixNano"),
        F.col("end_ns").cast("string").alias("endTimeUnixNano"),
        _wire_attrs(F.col("attributes")).alias("attributes"), events.alias("events"),
        F.struct(F.col("status_code").alias("code"), F.col("status_message").alias("message")).alias("status"),
    )


def encode_traces(spans: DataFrame, max_spans: int = 100) -> DataFrame:
    """One row per message: ``value`` is an OTLP/JSON export of at most ``max_spans`` spans."""
    if max_spans < 1:
        raise ValueError("max_spans must be at least 1")
    # Nulls are written out, so that scopes that differ only in which part is missing stay apart.
    owner = F.struct(F.coalesce(F.col("resource_attributes"), F.array()).alias("r"), F.col("scope_name").alias("n"), F.col("scope_version").alias("v"))
    group = F.xxhash64(F.to_json(owner, {"ignoreNullFields": "false"}))
    rows = spans.select("*", group.alias("_g"), F.xxhash64(*spans.columns).alias("_h"), F.spark_partition_id().alias("_part"))
    w = Window.partitionBy("_part", "_g").orderBy("_h", "trace_id", "span_id", "ingested_at")
    rows = rows.withColumn("_chunk", F.call_function("div", F.row_number().over(w) - 1, F.lit(max_spans)))
    msgs = rows.groupBy("_part", "_g", "_chunk").agg(
        F.first("resource_attributes").alias("ra"), F.first("scope_name").alias("sn"),
        F.first("scope_version").alias("sv"), F.collect_list(span_json_struct()).alias("spans"))
    doc = F.struct(F.array(F.struct(
        F.struct(_wire_attrs(F.col("ra")).alias("attributes")).alias("resource"),
        F.array(F.struct(F.struct(F.col("sn").alias("name"), F.col("sv").alias("version")).alias("scope"),
                         F.col("spans").alias("spans"))).alias("scopeSpans"),
    )).alias("resourceSpans"))
    return msgs.select(F.to_json(doc).alias("value"))


def write_messages(messages: DataFrame, path: str | None = None, brokers: str | None = None,
                   topic: str = "traces") -> None:
    """Write messages to a text folder, or to a Kafka topic when ``brokers`` is given."""
    if brokers:
        (messages.write.format("kafka").option("kafka.bootstrap.servers", brokers)
         .option("topic", topic).save())
    elif path:
        messages.write.mode("append").text(path)
    else:
        raise ValueError("give a text folder path or Kafka brokers")
