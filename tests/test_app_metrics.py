import json

from tests.builders import attr, records
from tracemetrics.operators import app_metrics as am

SEC = 1_000_000_000
T = 1_772_409_600 * SEC  # 2026-03-02 00:00 UTC


def export(service, instance, metrics):
    return json.dumps({"resourceMetrics": [{
        "resource": {"attributes": [attr("service.name", string=service), attr("service.instance.id", string=instance)]},
        "scopeMetrics": [{"metrics": metrics}]}]})


def gauge(name, points, unit="By"):
    return {"name": name, "unit": unit, "gauge": {"dataPoints": points}}


def msum(name, points, temporality=2, monotonic=True, unit="{request}"):
    return {"name": name, "unit": unit, "sum": {"aggregationTemporality": temporality, "isMonotonic": monotonic,
                                                "dataPoints": points}}


def hist(name, points, temporality=2, unit="ms"):
    return {"name": name, "unit": unit, "histogram": {"aggregationTemporality": temporality, "dataPoints": points}}


def pt(t, start=T, **values):
    p = {"startTimeUnixNano": str(start), "timeUnixNano": str(t)}
    p.update(values)
    return p


def test_decode_and_rejects(spark):
    values = [
        None, "  ", "null", '{"resourceMetrics": [', "[]",
        export("api", "api-1", [
            gauge("process.memory.usage", [pt(T, asInt="100"), {"asInt": "5"}]),
            msum("http.server.request.count", [pt(T, asInt=7, attributes=[attr("http.route", string="/a")])]),
            hist("http.server.request.duration", [pt(T, count="3", sum=12.5, explicitBounds=[5, 10],
                                                     bucketCounts=["1", "1", "1"]),
                                                  pt(T, count="3", sum=1, explicitBounds=[5, 10], bucketCounts=["3"])]),
            {"name": "rpc.latency", "exponentialHistogram": {"dataPoints": [pt(T)]}},
            {"name": "gc.pause", "unit": "s", "summary": {"dataPoints": [pt(T, count="2", sum="0.5", quantileValues=[
                {"quantile": 0.5, "value": 0.1}, {"quantile": 0.99, "value": "NaN"}])]}},
        ]),
    ]
    points, rejects = am.decode_metrics(records(spark, values))
    reasons = sorted((r.kafka_offset, r.reason) for r in rejects.collect())
    assert reasons == [(0, "null_value"), (1, "empty_value"), (2, "bad_json"), (3, "bad_json"), (4, "bad_json"),
                       (5, "bucket_mismatch"), (5, "missing_time"), (5, "unsupported_point")]
    rows = {(r.metric_index, r.point_index): r for r in points.collect()}
    assert set(rows) == {(0, 0), (1, 0), (2, 0), (4, 0)}
    assert rows[(0, 0)].value == 100.0 and rows[(0, 0)].temporality is None
    assert rows[(1, 0)].is_monotonic is True and rows[(1, 0)].temporality == "cumulative"
    assert rows[(1, 0)].route == "/a" and rows[(1, 0)].service_name == "api"
    assert rows[(2, 0)].bounds == [5.0, 10.0] and rows[(2, 0)].bucket_counts == [1, 1, 1]
    q = rows[(4, 0)].quantiles
    assert q[0].quantile == 0.5 and q[1].value != q[1].value  # NaN kept


def test_prometheus_series(spark):
    values = [export("api", "api-1", [
        gauge("process.memory.usage", [pt(T + 5 * SEC + 123, asInt="100")]),
        msum("http.server.request.count", [pt(T, asInt=7, attributes=[attr("http.route", string="/a")])]),
        msum("queue.depth", [pt(T, asDouble=3.5)], monotonic=False, unit="{item}"),
        msum("delta.count", [pt(T, asInt=1)], temporality=1),
        hist("http.server.request.duration", [pt(T, count="3", sum=12.5, explicitBounds=[0.005, 10],
                                                 bucketCounts=["1", "1", "1"])]),
    ])]
    points, _ = am.decode_metrics(records(spark, values))
    got = sorted((r.metric, r.labels, r.timestamp_ms, r.value) for r in am.app_metrics_series(points).collect())
    ms = T // 1_000_000
    lab = "instance=api-1,job=api"
    assert got == sorted([
        ("http_server_request_count_total", "http_route=/a," + lab, ms, 7.0),
        ("http_server_request_duration_milliseconds_bucket", lab + ",le=0.005", ms, 1.0),
        ("http_server_request_duration_milliseconds_bucket", lab + ",le=10", ms, 2.0),
        ("http_server_request_duration_milliseconds_bucket", lab + ",le=+Inf", ms, 3.0),
        ("http_server_request_duration_milliseconds_count", lab, ms, 3.0),
        ("http_server_request_duration_milliseconds_sum", lab, ms, 12.5),
        ("process_memory_usage_bytes", lab, ms + 5000, 100.0),
        ("queue_depth", lab, ms, 3.5),
    ])


def test_delta_to_cumulative_restarts_and_merge(spark):
    values = [
        export("api", "api-1", [
            msum("c", [pt(T + i * 60 * SEC, asInt=v)], temporality=1) for i, v in enumerate([1, 2, 3])]),
        export("api", "api-1", [msum("c", [pt(T + 60 * SEC, asInt=2)], temporality=1)]),  # a repeated point
        export("api", "api-2", [msum("r", [pt(T + i * 60 * SEC, start=T + (0 if i < 2 else 120 * SEC), asInt=v)])
                                for i, v in enumerate([5, 9, 1, 4, 2])]),
        export("api", "api-1", [hist("h", [pt(T + 10 * SEC, count="2", sum=2.0, explicitBounds=[1],
                                              bucketCounts=["1", "1"])]),
                                hist("h", [pt(T + 20 * SEC, count="5", sum=6.0, explicitBounds=[1],
                                              bucketCounts=["3", "2"])])]),
        export("api", "api-2", [hist("h", [pt(T + 30 * SEC, count="4", sum=4.0, explicitBounds=[1],
                                              bucketCounts=["2", "2"])], temporality=1)]),
    ]
    points, _ = am.decode_metrics(records(spark, values))
    cum = sorted((r.time_ns, r.value, r.start_ns) for r in am.delta_to_cumulative(points).collect())
    assert cum == [(T, 1.0, T), (T + 60 * SEC, 3.0, T), (T + 120 * SEC, 6.0, T)]
    restarts = am.instance_restarts(points).collect()
    assert [(r.instance_id, r.restarts) for r in restarts] == [("api-2", 2)]
    merged = am.app_histogram_merge(points).collect()
    assert len(merged) == 1
    m = merged[0]
    assert (m["count"], m["sum"], m["bucket_counts"]) == (2 + 3 + 4, 2.0 + 4.0 + 4.0, [1 + 2 + 2, 1 + 1 + 2])
