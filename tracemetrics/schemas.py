"""Explicit schemas of every table and wire format the package reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
D = T.DoubleType()

# Attribute value as stored in landed tables: exactly one field is normally set.
VALUE = T.StructType([
    T.StructField("stringValue", S),
    T.StructField("intValue", S),
    T.StructField("boolValue", S),
    T.StructField("doubleValue", S),
])
ATTRS = T.ArrayType(T.StructType([T.StructField("key", S), T.StructField("value", VALUE)]))

# Attribute value on the OTLP/JSON wire. Numbers are declared as text because
# OTLP quotes 64-bit integers; bare numbers parse as text too. Nested array and
# key-value list values are kept as their raw JSON text.
WIRE_VALUE = T.StructType([
    T.StructField("stringValue", S),
    T.StructField("intValue", S),
    T.StructField("boolValue", S),
    T.StructField("doubleValue", S),
    T.StructField("bytesValue", S),
    T.StructField("arrayValue", S),
    T.StructField("kvlistValue", S),
])
WIRE_ATTRS = T.ArrayType(T.StructType([T.StructField("key", S), T.StructField("value", WIRE_VALUE)]))

RECORDS = T.StructType([
    T.StructField("kafka_partition", I),
    T.StructField("kafka_offset", L),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("record_key", S),
    T.StructField("value", S),
])

EVENTS_ROW = T.StructType([
    T.StructField("time_ns", L),
    T.StructField("name", S),
    T.StructField("attributes", ATTRS),
])

SPANS = T.StructType([
    T.StructField("trace_id", S),
    T.StructField("span_id", S),
    T.StructField("parent_span_id", S),
    T.StructField("name", S),
    T.StructField("kind", I),
    T.StructField("start_ns", L),
    T.StructField("end_ns", L),
    T.StructField("status_code", I),
    T.StructField("status_message", S),
    T.StructField("service_name", S),
    T.StructField("resource_attributes", ATTRS),
    T.StructField("scope_name", S),
    T.StructField("scope_version", S),
    T.StructField("attributes", ATTRS),
    T.StructField("events", T.ArrayType(EVENTS_ROW)),
    T.StructField("ingested_at", T.TimestampType()),
])

HOST_SPANS = T.StructType([
    T.StructField("trace_id", S),
    T.StructField("span_id", S),
    T.StructField("parent_span_id", S),
    T.StructField("name", S),
    T.StructField("kind", I),
    T.StructField("start_ns", L),
    T.StructField("end_ns", L),
    T.StructField("service_name", S),
    T.StructField("host_name", S),
    T.StructField("ingested_at", T.TimestampType()),
])

STORED_SAMPLES = T.StructType([
    T.StructField("metric", S),
    T.StructField("labels", T.ArrayType(T.StructType([T.StructField("name", S), T.StructField("value", S)]))),
    T.StructField("timestamp_ms", L),
    T.StructField("value", D),
])

STORED_EXEMPLARS = T.StructType([*STORED_SAMPLES.fields, T.StructField("trace_id", S), T.StructField("span_id", S)])

EVENTS = T.StructType([
    T.StructField("event_id", L),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", L),
    T.StructField("event_type", S),
    T.StructField("value", D),
    T.StructField("props", S),
])


def _span_fields(full: bool) -> list[T.StructField]:
    fields = [
        T.StructField("kind", S),
        T.StructField("startTimeUnixNano", S),
        T.StructField("endTimeUnixNano", S),
        T.StructField("attributes", WIRE_ATTRS),
    ]
    if full:
        fields = [
            T.StructField("traceId", S),
            T.StructField("spanId", S),
            T.StructField("parentSpanId", S),
            T.StructField("name", S),
        ] + fields + [
            T.StructField("events", T.ArrayType(T.StructType([
                T.StructField("timeUnixNano", S),
                T.StructField("name", S),
                T.StructField("attributes", WIRE_ATTRS),
            ]))),
            T.StructField("status", T.StructType([T.StructField("code", S), T.StructField("message", S)])),
        ]
    return fields


def trace_document(full: bool = True) -> T.StructType:
    """OTLP/JSON ``ExportTraceServiceRequest``.

    ``full=False`` is the narrow read used by the request-metrics job: it parses
    only kind, times and attributes, which is what the job aggregates.
    """
    scope_fields = [T.StructField("spans", T.ArrayType(T.StructType(_span_fields(full))))]
    if full:
        scope_fields.insert(0, T.StructField("scope", T.StructType([
            T.StructField("name", S), T.StructField("version", S)])))
    return T.StructType([
        T.StructField("resourceSpans", T.ArrayType(T.StructType([
            T.StructField("resource", T.StructType([T.StructField("attributes", WIRE_ATTRS)])),
            T.StructField("scopeSpans", T.ArrayType(T.StructType(scope_fields))),
        ]))),
        T.StructField("_corrupt_record", S),
    ])


METRIC_WIRE_POINT = T.StructType([
    T.StructField("attributes", WIRE_ATTRS),
    T.StructField("startTimeUnixNano", S),
    T.StructField("timeUnixNano", S),
    T.StructField("asInt", S),
    T.StructField("asDouble", S),
    T.StructField("count", S),
    T.StructField("sum", S),
    T.StructField("explicitBounds", T.ArrayType(S)),
    T.StructField("bucketCounts", T.ArrayType(S)),
    T.StructField("quantileValues", T.ArrayType(T.StructType([
        T.StructField("quantile", S), T.StructField("value", S)]))),
])


def metrics_document() -> T.StructType:
    """OTLP/JSON ``ExportMetricsServiceRequest`` for gauges, sums, histograms and summaries."""
    pts = T.StructField("dataPoints", T.ArrayType(METRIC_WIRE_POINT))
    metric = T.StructType([
        T.StructField("name", S),
        T.StructField("unit", S),
        T.StructField("gauge", T.StructType([pts])),
        T.StructField("sum", T.StructType([
            pts, T.StructField("aggregationTemporality", S), T.StructField("isMonotonic", S)])),
        T.StructField("histogram", T.StructType([pts, T.StructField("aggregationTemporality", S)])),
        T.StructField("summary", T.StructType([pts])),
        T.StructField("exponentialHistogram", T.StructType([
            T.StructField("dataPoints", T.ArrayType(S)), T.StructField("aggregationTemporality", S)])),
    ])
    return T.StructType([
        T.StructField("resourceMetrics", T.ArrayType(T.StructType([
            T.StructField("resource", T.StructType([T.StructField("attributes", WIRE_ATTRS)])),
            T.StructField("scopeMetrics", T.ArrayType(T.StructType([
                T.StructField("metrics", T.ArrayType(metric))]))),
        ]))),
        T.StructField("_corrupt_record", S),
    ])
