"""Small hand-built inputs for tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from tracemetrics import schemas

T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


def records(spark, values, start=T0, step_s=1.0, partition=0):
    rows = [(partition, i, start + dt.timedelta(seconds=i * step_s), None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.RECORDS)


def attr(key, string=None, integer=None):
    value = {}
    if string is not None:
        value["stringValue"] = string
    if integer is not None:
        value["intValue"] = integer
    return {"key": key, "value": value}


def span(kind=2, start=1_700_000_010_000_000_000, end=1_700_000_010_100_000_000, status="200", **extra):
    s = {"kind": kind, "startTimeUnixNano": str(start), "endTimeUnixNano": str(end),
         "attributes": [attr("http.response.status_code", integer=status)] if status is not None else []}
    s.update(extra)
    return s


def doc(*resources):
    return json.dumps({"resourceSpans": list(resources)})


def resource(service, *scopes):
    attrs = [] if service is None else [attr("service.name", string=service)]
    return {"resource": {"attributes": attrs}, "scopeSpans": [{"spans": list(s)} for s in scopes]}


def landed_span(trace="t1", span_id="s1", parent="", kind=2, start=1_000_000_000, end=2_000_000_000,
                service="svc", name="GET /", status_code=0, attributes=None, resource_attributes=None,
                events=None, ingested=T0):
    return (trace, span_id, parent, name, kind, start, end, status_code, "", service,
            resource_attributes or [], "scope", "1.0", attributes or [], events or [], ingested)


def attr_row(key, string=None, integer=None):
    return (key, (string, integer, None, None))


def spans_df(spark, rows):
    return spark.createDataFrame(rows, schemas.SPANS)
