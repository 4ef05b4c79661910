"""Reports on a few made-up rows whose results are worked out by hand."""

import datetime as dt

import pytest

from tests.builders import attr_row, landed_span, spans_df
from tracemetrics.operators import reports, store

HOUR = 490_000 * 3_600_000_000_000  # an hour boundary in nanoseconds
MS = 1_000_000
NAN = float("nan")


def test_endpoint_red_counts_server_spans_by_name_as_stored(spark):
    call = lambda i, ms, **more: landed_span(span_id=str(i), start=HOUR + 10 * MS, end=HOUR + (10 + ms) * MS, **{"name": "/x/{id}", **more})
    rows = [call(1, 4), call(2, 8, status_code=2), call(3, -6), call(4, 5, name="/x/42"), call(5, 7, service=None),
            call(6, 100, kind=3), landed_span(span_id="7", name="/x/{id}", start=0, end=HOUR + 900 * MS)]
    got = {(r.service_name, r.span_name): (r.requests, r.errors, r.mean_ms, r.max_ms)
           for r in reports.endpoint_red(spans_df(spark, rows)).collect()}
    assert got == {("svc", "/x/{id}"): (3, 1, 2.0, 8.0), ("svc", "/x/42"): (1, 0, 5.0, 5.0), (None, "/x/{id}"): (1, 0, 7.0, 7.0)}


def test_exception_top_ranks_types_and_breaks_ties_by_text(spark):
    def thrown(kind, *messages, name="exception"):
        return [(1, name, [attr_row("exception.type", string=kind), attr_row("exception.type", string="second"),
                           *([] if m is None else [attr_row("exception.message", string=m)])]) for m in messages]
    events = (thrown("Timeout", "b", "a", None) + thrown("timeout", None) + thrown("Null", "x", "y", "y") + thrown("Z", "z", name="log")
              + thrown("E1", "1") + thrown("E2", "2") + thrown("E3", "3"))
    rows = [landed_span(events=events), landed_span(span_id="none", service=None, events=thrown("Null", "x"))]
    got = sorted((r.service_name or "", r.rank, r.exception_type, r.events, r.top_message)
                 for r in reports.exception_top(spans_df(spark, rows)).collect())
    assert got == [("", 1, "Null", 1, "x"), ("svc", 1, "Null", 3, "y"), ("svc", 2, "Timeout", 3, "a"), ("svc", 3, "E1", 1, "1"),
                   ("svc", 4, "E2", 1, "2"), ("svc", 5, "E3", 1, "3")]


def samples(spark, *series):
    return spark.createDataFrame([(metric, [tuple(label) for label in labels], at, value) for metric, labels, points in series
                                  for at, value in points], "metric string, labels array<struct<name:string,value:string>>, timestamp_ms long, value double")


def test_counter_increase_handles_resets_stale_markers_and_copies(spark):
    hour = 3_600_000
    calls = "traces_span_metrics_calls_total"
    rows = samples(spark, (calls, [("b", "2"), ("a", "1")], [(0, 5.0), (15_000, 9.0), (15_000, 8.0), (30_000, 3.0), (45_000, NAN), (60_000, 50.0), (hour, 51.0)]),
                   ("other_total", [], [(0, 1.0), (1, 2.0)]))
    got = {(r.series, int(r.hour_start.replace(tzinfo=dt.timezone.utc).timestamp())): (r.increase, r.resets, r.pairs)
           for r in store.counter_increase(rows).collect()}
    # 5 to 9, then a reset to 3; nothing across the marker; 50 to 51 belongs to the next hour
    assert got == {(f"{calls},a=1,b=2", 0): (7.0, 1, 2), (f"{calls},a=1,b=2", 3600): (1.0, 0, 1)}


def test_series_gaps_need_more_than_a_minute_without_a_marker(spark):
    rows = samples(spark, ("m", [("a", "1")], [(0, 1.0), (60_000, 1.0), (120_001, 1.0), (300_000, 1.0), (400_000, NAN), (900_000, 1.0)]),
                   ("quiet", [], [(0, 1.0), (60_000, 1.0)]))
    assert [tuple(r) for r in store.series_gaps(rows).collect()] == [("m,a=1", 2, 179_999)]


def test_stored_quantiles_interpolate_within_a_bucket(spark):
    bucket = "traces_span_metrics_duration_milliseconds_bucket"
    grow = lambda le, n: (bucket, [("le", le), ("service_name", "web")], [(0, 10.0), (15_000, 10.0 + n)])
    got = store.stored_histogram_quantile(samples(spark, grow("2", 2), grow("10", 6), grow("250", 9), grow("+Inf", 10))).collect()
    # rank 5 lies three quarters of the way from 2 to 10 ms; rank 9.9 lies beyond the last bound
    assert [tuple(r) for r in got] == [("web", 0, 10.0, 8.0, 250.0)]


def test_changepoint_is_found_where_the_level_shifts_for_good(spark):
    def calls(service, latencies):
        return [landed_span(trace=service, span_id=str(i), service=service, start=HOUR + i * 300_000 * MS, end=HOUR + (i * 300_000 + ms) * MS)
                for i, ms in enumerate(latencies)]
    steady = [10 + i % 2 for i in range(10)]
    shifted, spike = calls("shifted", steady + [40 + i % 2 for i in range(10)]), calls("spike", steady + [40] + steady)
    got = reports.latency_changepoints(spans_df(spark, shifted + spike)).collect()
    start = dt.datetime(1970, 1, 1) + dt.timedelta(hours=490_000, minutes=50)
    assert [(r.service_name, r.change_at, r.before_ms, r.after_ms) for r in got] == [("shifted", start, 10.5, 40.5)]
