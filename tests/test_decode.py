import json

import pytest
from pyspark.sql import functions as F

from tests.builders import attr, doc, records, resource, span
from tracemetrics.operators import decode as dec
from tracemetrics.operators import request_metrics as rm

# The two golden messages: several resources and scopes, a CLIENT span, missing
# service and status, bare numbers, a one-nanosecond remainder and a window boundary.
GOLDEN = [
    '{"resourceSpans":[{"resource":{"attributes":[{"key":"service.name","value":{"stringValue":"checkout"}}]},'
    '"scopeSpans":[{"spans":[{"kind":2,"startTimeUnixNano":"1700000010000000000","endTimeUnixNano":'
    '"1700000010100000000","attributes":[{"key":"http.response.status_code","value":{"intValue":"200"}}]},'
    '{"kind":3,"startTimeUnixNano":"1700000010010000000","endTimeUnixNano":"1700000010060000000","attributes":'
    '[{"key":"http.response.status_code","value":{"intValue":"200"}}]}]},{"spans":[{"kind":2,"startTimeUnixNano":'
    '"1700000011000000000","endTimeUnixNano":"1700000011250000001","attributes":[{"key":'
    '"http.response.status_code","value":{"intValue":"200"}}]},{"kind":2,"startTimeUnixNano":"1700000012000000000",'
    '"endTimeUnixNano":"1700000012006000000","attributes":[{"key":"http.response.status_code","value":'
    '{"intValue":"500"}}]}]}]}]}',
    '{"resourceSpans":[{"resource":{"attributes":[]},"scopeSpans":[{"spans":[{"kind":2,"startTimeUnixNano":'
    '"1700000013000000000","endTimeUnixNano":"1700000013001000000","attributes":[]}]}]},{"resource":{"attributes":'
    '[{"key":"service.name","value":{"stringValue":"checkout"}}]},"scopeSpans":[{"spans":[{"kind":2,'
    '"startTimeUnixNano":1700000024900000000,"endTimeUnixNano":1700000025000000000,"attributes":[{"key":'
    '"http.response.status_code","value":{"intValue":200}}]}]}]}]}',
]


def test_arrival_windows_merge_both_messages(spark):
    recs = records(spark, GOLDEN, step_s=0.5)
    spans = dec.decode_traces(recs, full=False).spans
    out = rm.request_metrics(spans, time_col="kafka_timestamp").where(
        (F.col("service_name") == "checkout") & (F.col("status") == "200")).collect()
    assert [(r.request_count, r.sum_ns) for r in out] == [(3, 450_000_001)]


def test_record_rejects_and_reasons(spark):
    # Made-up broken records: null, empty, blank, truncated, not an object, the literal null, single quotes.
    values = [None, "", "  \t", '{"resourceSpans":[', "[1,2]", "null", "{'resourceSpans':[]}",
              doc(resource("a", [span()]))]
    decoded = dec.decode_traces(records(spark, values))
    reasons = {r.kafka_offset: r.reason for r in decoded.rejects.collect()}
    assert reasons == {0: "null_value", 1: "empty_value", 2: "empty_value", 3: "bad_json", 4: "bad_json",
                       5: "bad_json", 6: "bad_json"}
    assert decoded.spans.count() == 1


def test_span_level_rules(spark):
    value = doc(
        resource("svc",
                 [span(kind="SPAN_KIND_SERVER"), span(kind="SPAN_KIND_BOGUS"), span(kind="7"),
                  {k: v for k, v in span().items() if k != "kind"}, span(start=5, end=3),
                  {k: v for k, v in span().items() if k != "endTimeUnixNano"}]),
        {"scopeSpans": [{"spans": [span(status=None)]}]},
        {"resource": {"attributes": [attr("service.name", integer="42")]},
         "scopeSpans": [{"spans": [span(attributes=[attr("http.response.status_code", string="503"),
                                                    attr("http.response.status_code", integer="200")])]}]},
        {"resource": {"attributes": [attr("service.name", string=""), attr("service.name", string="second")],
                      "droppedAttributesCount": 0},
         "scopeSpans": [{"spans": [dict(span(), unknownField={"x": 1}, flags=1)]}]},
    )
    decoded = dec.decode_traces(records(spark, [value]))
    rows = {r.span_index: r for r in decoded.spans.collect()}
    rejects = {r.span_index: r.reason for r in decoded.rejects.collect()}
    assert rejects == {1: "bad_kind", 5: "missing_time"}
    assert rows[0].kind == 2 and rows[2].kind == 7 and rows[3].kind == 0
    assert rows[4].duration_ns == -2
    assert rows[6].service_name == "UNKNOWN" and rows[6].http_status == ""
    assert rows[7].service_name == "42" and rows[7].http_status == "503"
    assert rows[8].service_name == ""
    assert sorted(rows) == [0, 2, 3, 4, 6, 7, 8]


def test_missing_lists_give_no_rows(spark):
    values = ["{}", '{"resourceSpans":[]}', '{"resourceSpans":[{"resource":{}}]}',
              '{"resourceSpans":[{"scopeSpans":[{}]}]}']
    decoded = dec.decode_traces(records(spark, values))
    assert decoded.spans.count() == 0 and decoded.rejects.count() == 0


def test_fail_mode_raises(spark):
    with pytest.raises(Exception):
        dec.decode_traces(records(spark, [GOLDEN[0], "{broken"]), on_error="fail").spans.collect()
    assert dec.decode_traces(records(spark, GOLDEN), on_error="fail").spans.count() == 6


def test_span_index_numbers_across_resources_and_scopes(spark):
    value = doc(resource("a", [span(), span()], [span()]), resource("b", [span(kind=3)]))
    rows = dec.decode_traces(records(spark, [value])).spans.orderBy("span_index").collect()
    assert [(r.span_index, r.service_name, r.kind) for r in rows] == [(0, "a", 2), (1, "a", 2), (2, "a", 2),
                                                                       (3, "b", 3)]
