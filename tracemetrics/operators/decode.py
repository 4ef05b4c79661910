"""Decode OTLP/JSON trace export records into one row per span.

One ``from_json`` with an explicit schema parses each record; a single
``posexplode`` over the flattened ``resourceSpans[].scopeSpans[].spans[]`` list
numbers the spans of a record in document order without any shuffle. Records
and spans that cannot be used become rows of a rejects table with a reason
instead of stopping the job; ``on_error="fail"`` raises on the first one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from tracemetrics import schemas

# OTLP span kinds by enum name, as accepted in place of the integer.
SPAN_KIND_NUMBERS = {
    "SPAN_KIND_UNSPECIFIED": 0,
    "SPAN_KIND_INTERNAL": 1,
    "SPAN_KIND_SERVER": 2,
    "SPAN_KIND_CLIENT": 3,
    "SPAN_KIND_PRODUCER": 4,
    "SPAN_KIND_CONSUMER": 5,
}

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
}

SPAN_COLUMNS = [
    "kafka_partition", "kafka_offset", "span_index", "trace_id", "span_id", "parent_span_id",
    "service_name", "name", "kind", "start_ns", "end_ns", "duration_ns", "http_status",
]

REJECT_COLUMNS = ["kafka_partition", "kafka_offset", "kafka_timestamp", "span_index", "reason", "value"]


class Decoded(NamedTuple):
    spans: DataFrame
    rejects: DataFrame
    items: DataFrame  # spans and rejects together: persist it when both are written


def record_reason(value: Column, doc: Column) -> Column:
    """Why a whole record is unusable, or NULL when it parsed to a JSON object."""
    return (
        F.when(value.isNull(), F.lit("null_value"))
        .when(value.rlike(r"^\s*$"), F.lit("empty_value"))
        .when(doc.isNull() | doc["_corrupt_record"].isNotNull(), F.lit("bad_json"))
    )


def _service_name(resource_span: Column) -> Column:
    """stringValue, else intValue, of the first ``service.name`` resource attribute."""
    matches = F.filter(F.coalesce(resource_span["resource"]["attributes"], F.array()),
                       lambda a: a["key"] == F.lit("service.name"))
    texts = F.transform(matches, lambda a: F.coalesce(a["value"]["stringValue"], a["value"]["intValue"],
                                                      F.lit("UNKNOWN")))
    return F.coalesce(F.get(texts, 0), F.lit("UNKNOWN"))


def _kind_number(text: Column) -> Column:
    by_name = F.create_map(*[x for k, v in SPAN_KIND_NUMBERS.items() for x in (F.lit(k), F.lit(v))])
    return (
        F.when(text.isNull(), F.lit(0))
        .when(text.rlike(r"^-?[0-9]+$"), text.try_cast("int"))
        .otherwise(F.try_element_at(by_name, text))
    )


def _flat_spans(doc: Column, full: bool) -> Column:
    """All spans of a document, each paired with its resource's service and scope.

    The service name is resolved once per resource, before descending into its
    scopes and spans.
    """
    resources = F.transform(
        F.coalesce(doc["resourceSpans"], F.array()),
        lambda rs: F.struct(
            _service_name(rs).alias("service_name"),
            (rs["resource"]["attributes"] if full else F.lit(None).cast(schemas.WIRE_ATTRS)).alias("attrs"),
            F.coalesce(rs["scopeSpans"], F.array()).alias("scopes"),
        ),
    )

    def per_resource(r: Column) -> Column:
        def spans_of(ss: Column) -> Column:
            scope_name = ss["scope"]["name"] if full else F.lit(None).cast("string")
            scope_version = ss["scope"]["version"] if full else F.lit(None).cast("string")
            return F.transform(
                F.coalesce(ss["spans"], F.array()),
                lambda sp: F.struct(
                    r["service_name"].alias("service_name"),
                    r["attrs"].alias("resource_attributes"),
                    scope_name.alias("scope_name"),
                    scope_version.alias("scope_version"),
                    sp.alias("span"),
                ),
            )
        return F.flatten(F.transform(r["scopes"], spans_of))
    return F.flatten(F.transform(resources, per_resource))


def span_is_valid(item: Column) -> Column:
    """A flattened span has a known kind and both times."""
    sp = item["span"]
    return (_kind_number(sp["kind"]).isNotNull() & sp["startTimeUnixNano"].try_cast("long").isNotNull()
            & sp["endTimeUnixNano"].try_cast("long").isNotNull())


def record_service_counts(records: DataFrame) -> DataFrame:
    """Per usable record and service: the number of usable spans it holds.

    Computed inside each record with array functions, so a stream can count
    spans and distinct records per service without an extra stateful step.
    """
    parsed = parse_records(records, full=False).where(F.col("record_reason").isNull())
    services = F.transform(F.filter(_flat_spans(F.col("doc"), False), span_is_valid), lambda i: i["service_name"])
    counts = F.transform(F.array_distinct(services), lambda svc: F.struct(
        svc.alias("service_name"), F.size(F.filter(services, lambda x: x == svc)).alias("spans")))
    return parsed.select("kafka_partition", "kafka_offset", "kafka_timestamp", F.inline(counts))


def parse_records(records: DataFrame, full: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per record with the parsed document and its record-level reject reason.

    The parse is wrapped in a one-element generator so that ``from_json`` runs
    exactly once per record however many columns read from it.
    """
    doc = F.from_json(F.col("value"), schemas.trace_document(full), JSON_OPTIONS)
    base = ["kafka_partition", "kafka_offset", "kafka_timestamp", "value", *keep]
    parsed = records.select(*base, F.explode(F.array(doc)).alias("doc"))
    return parsed.withColumn("record_reason", record_reason(F.col("value"), F.col("doc")))


def decode_traces(records: DataFrame, full: bool = True, keep: tuple[str, ...] = (),
                  on_error: str = "reject", extra: bool = False) -> Decoded:
    """Decode trace export records.

    ``spans`` has the columns of ``SPAN_COLUMNS`` plus ``kafka_timestamp`` and
    any ``keep`` columns; with ``extra=True`` also the resource attributes,
    scope, attributes, events and status of each span. ``rejects`` holds one
    row per unusable record (null_value, empty_value, bad_json) or span
    (bad_kind, missing_time).
    """
    if on_error not in ("reject", "fail"):
        raise ValueError("on_error must be 'reject' or 'fail'")
    strict = on_error == "fail"
    parsed = parse_records(records, full, keep)
    flat = _flat_spans(F.col("doc"), full)
    usable = F.when(F.col("record_reason").isNull(), flat)
    if strict:
        # A bad record stops the job, like a strict deserializer would.
        usable = usable.otherwise(F.raise_error(F.concat(F.lit("rejected record: "), F.col("record_reason"))))
    # The outer generator keeps one row without an item for a rejected record (and for an empty one, dropped next).
    exploded = parsed.select(
        "kafka_partition", "kafka_offset", "kafka_timestamp", "value", "record_reason", *keep,
        F.posexplode_outer(usable).alias("span_index", "item"),
    ).where(F.col("span_index").isNotNull() | F.col("record_reason").isNotNull())
    sp = F.col("item.span")
    kind = _kind_number(sp["kind"])
    start = sp["startTimeUnixNano"].try_cast("long")
    end = sp["endTimeUnixNano"].try_cast("long")
    status_attr = F.get(F.filter(F.coalesce(sp["attributes"], F.array()),
                                 lambda a: a["key"] == F.lit("http.response.status_code")), 0)
    reason = F.when(kind.isNull(), F.lit("bad_kind")).when(start.isNull() | end.isNull(), F.lit("missing_time"))
    if strict:
        reason = F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit("rejected span: "), reason)))
    cols = [
        F.col("kafka_partition"), F.col("kafka_offset"), F.col("span_index").cast("int").alias("span_index"),
        (sp["traceId"] if full else F.lit(None).cast("string")).alias("trace_id"),
        (sp["spanId"] if full else F.lit(None).cast("string")).alias("span_id"),
        (sp["parentSpanId"] if full else F.lit(None).cast("string")).alias("parent_span_id"),
        F.col("item.service_name").alias("service_name"),
        (sp["name"] if full else F.lit(None).cast("string")).alias("name"),
        kind.alias("kind"), start.alias("start_ns"), end.alias("end_ns"),
        (end - start).alias("duration_ns"),
        F.coalesce(status_attr["value"]["intValue"], status_attr["value"]["stringValue"], F.lit("")).alias(
            "http_status"),
        F.col("kafka_timestamp"), *[F.col(k) for k in keep],
        F.coalesce(F.col("record_reason"), reason.cast("string")).alias("reason"),
    ]
    if extra and full:
        cols += [
            F.col("item.resource_attributes").alias("resource_attributes"),
            F.col("item.scope_name").alias("scope_name"),
            F.col("item.scope_version").alias("scope_version"),
            sp["attributes"].alias("attributes"),
            sp["events"].alias("events"),
            sp["status"].alias("status"),
        ]
    items = exploded.select(*cols, "value").withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    rejects = items.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)
    spans = items.where(F.col("reason").isNull()).drop("reason", "value")
    return Decoded(spans, rejects, items)
