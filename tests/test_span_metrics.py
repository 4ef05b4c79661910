import datetime as dt
import hashlib

from tests.builders import attr_row, landed_span, spans_df
from tracemetrics.operators import spans as sp
from tracemetrics.operators.prometheus import bucket_quantiles, span_metrics_series

BASE_NS = 1_772_409_600_000_000_000  # 2026-03-02 00:00:00 UTC


def test_bucket_bounds_are_inclusive(spark):
    durations = [0, 100_000, 100_001, 1_000_000, 6_000_000, 250_000_000, 250_000_001]
    rows = [landed_span(span_id=f"s{i}", start=BASE_NS, end=BASE_NS + d) for i, d in enumerate(durations)]
    out = sp.span_metrics(spans_df(spark, rows)).collect()
    assert len(out) == 1
    assert out[0].buckets == [2, 4, 4, 5, 5, 5, 6, 7]
    assert out[0].calls == 7 and out[0].sum_ns == sum(durations)


def test_negative_duration_counts_as_zero(spark):
    rows = [landed_span(start=BASE_NS + 10, end=BASE_NS + 5)]
    out = sp.span_metrics(spans_df(spark, rows)).collect()[0]
    assert out.sum_ns == 0 and out.buckets[0] == 1


def test_dimension_fallbacks(spark):
    rows = [
        landed_span(span_id="a", attributes=[attr_row("http.method", "PUT")],
                    resource_attributes=[attr_row("http.method", "POST")]),
        landed_span(span_id="b", resource_attributes=[attr_row("http.method", "POST")]),
        landed_span(span_id="c", attributes=[attr_row("http.status_code", integer="404"),
                                             attr_row("http.status_code", integer="500")], kind=9),
        landed_span(span_id="d", service=None),
        landed_span(span_id="e", start=0),
    ]
    out = {r.span_id: r for r in sp.span_dimensions(spans_df(spark, rows)).collect()}
    assert set(out) == {"a", "b", "c"}
    assert (out["a"].http_method, out["b"].http_method, out["c"].http_method) == ("PUT", "POST", "GET")
    assert out["c"].http_status_code == "404" and out["a"].http_status_code is None
    assert out["c"].span_kind == "SPAN_KIND_UNSPECIFIED" and out["a"].span_kind == "SPAN_KIND_SERVER"


def _calls_at(spark, windows, other_windows=(), service="svc"):
    rows = []
    for i, n in enumerate(windows):
        t = BASE_NS + n * 15_000_000_000
        rows.append(landed_span(span_id=f"x{i}", start=t, end=t + 1000, service=service))
    for i, n in enumerate(other_windows):
        t = BASE_NS + n * 15_000_000_000
        rows.append(landed_span(span_id=f"o{i}", start=t, end=t + 1000, service="other"))
    return sp.span_metrics(spans_df(spark, rows))


def test_weighted_exemplars_match_a_plain_priority_sample(spark):
    rows = [landed_span(trace=f"t{i % 400}", span_id=f"s{i}", start=BASE_NS, end=BASE_NS + (i * 7919 % 1000) ** 2, service=f"v{i % 2}") for i in range(2000)]
    rows += [landed_span(trace="t", span_id=f"x{i}", start=BASE_NS, end=BASE_NS + i, service="few") for i in range(5)]
    expected = {}
    for service, members in {"v0": range(0, 2000, 2), "v1": range(1, 2000, 2), "few": range(5)}.items():
        ranked = []
        for i in members:
            trace, span, size = ("t", f"x{i}", i) if service == "few" else (f"t{i % 400}", f"s{i}", (i * 7919 % 1000) ** 2)
            drawn = (int(hashlib.md5((trace + span).encode()).hexdigest()[:13], 16) + 1) / 2**52
            ranked.append((-max(size, 1) / drawn, trace, span, max(size, 1)))
        ranked.sort()
        t = -ranked[5][0] if len(ranked) > 5 else 0
        expected |= {(trace, span): (service, size, max(size, t) / size) for _, trace, span, size in ranked[:5]}
    out = {(r.trace_id, r.span_id): (r.service_name, r.size, r.weight) for r in sp.weighted_exemplars(spans_df(spark, rows)).collect()}
    assert out == expected and all(w == 1 for service, _, w in out.values() if service == "few")
