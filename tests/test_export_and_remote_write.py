import email
import io
import os
import struct
import urllib.request

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tracemetrics.operators import decode as dec
from tracemetrics.operators import remote_write as rw
from tracemetrics.operators.export import encode_traces
from tracemetrics.sources import tables


def _odd_dir():
    root = data_root()
    for d in (os.path.join(root, "odd"), os.path.join(os.path.dirname(root.rstrip("/")), "odd")):
        if os.path.isdir(d):
            return d
    return os.path.join(root, "sf0.001")


def test_trace_export_round_trip(spark):
    spans = tables.spans(spark, _odd_dir())
    messages = encode_traces(spans, max_spans=7)
    sizes = [r.n for r in messages.select(F.size(F.from_json(
        "value", "resourceSpans array<struct<scopeSpans:array<struct<spans:array<string>>>>>")
        ["resourceSpans"][0]["scopeSpans"][0]["spans"]).alias("n")).collect()]
    assert min(sizes) >= 1 and max(sizes) <= 7
    recs = messages.select(F.lit(0).alias("kafka_partition"), F.monotonically_increasing_id().alias("kafka_offset"),
                           F.current_timestamp().alias("kafka_timestamp"), F.lit(None).cast("string").alias(
                               "record_key"), "value")
    decoded = dec.decode_traces(recs, extra=True)
    assert decoded.rejects.count() == 0
    cols = ["trace_id", "span_id", "parent_span_id", "name", "kind", "start_ns", "end_ns"]
    back = decoded.spans.select(*cols, F.to_json(F.transform("attributes", lambda a: F.struct(
        a["key"], a["value"]["stringValue"], a["value"]["intValue"], a["value"]["boolValue"],
        a["value"]["doubleValue"]))).alias("a"), F.col("status.code").cast("int").alias("status_code"))
    orig = spans.select(*cols, F.to_json(F.transform(F.coalesce("attributes", F.array()), lambda a: F.struct(
        a["key"], a["value"]["stringValue"], a["value"]["intValue"], a["value"]["boolValue"],
        a["value"]["doubleValue"]))).alias("a"), "status_code")
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0


# --- a minimal decoder of remote-write bodies, for the round trip ---

def _varint(buf, i):
    shift = n = 0
    while True:
        b = buf[i]
        n |= (b & 0x7F) << shift
        i += 1
        if b < 0x80:
            return n, i
        shift += 7


def _fields(buf):
    i = 0
    while i < len(buf):
        tag, i = _varint(buf, i)
        field, wire = tag >> 3, tag & 7
        if wire == 2:
            n, i = _varint(buf, i)
            yield field, buf[i:i + n]
            i += n
        elif wire == 1:
            yield field, buf[i:i + 8]
            i += 8
        else:
            v, i = _varint(buf, i)
            yield field, v


def decode_body(body):
    size, _ = _varint(body, 0)
    raw = pa.Codec("snappy").decompress(body, decompressed_size=size, asbytes=True)
    out = []
    for _, ts_bytes in _fields(raw):
        labels, samples = [], []
        for f, v in _fields(ts_bytes):
            if f == 1:
                kv = dict(_fields(v))
                labels.append((kv[1].decode(), kv.get(2, b"").decode()))
            else:
                kv = dict(_fields(v))
                samples.append((struct.unpack("<d", kv[1])[0] if 1 in kv else 0.0, kv.get(2, 0)))
        out.append((tuple(labels), samples))
    return out


def _samples(spark):
    rows = []
    for s in range(23):
        for t in range(40):
            rows.append((f"m{s % 3}", [("svc", f"a{s}"), ("empty", ""), ("zone", "z")], 1000 * (40 - t), float(t)))
    rows.append(("m0", [("svc", "a0"), ("empty", ""), ("zone", "z")], 5000, float("nan")))
    return spark.createDataFrame(rows, "metric string, labels array<struct<name:string,value:string>>, "
                                       "timestamp_ms long, value double")


def test_remote_write_round_trip_and_order(spark):
    samples = _samples(spark)
    reqs = rw.write_requests(samples, num_partitions=4, batch_size=37).collect()
    assert all(1 <= r.sample_count <= 37 for r in reqs)
    by_part = {}
    for r in reqs:
        by_part.setdefault(r.partition_id, []).append(r)
    seen = {}
    decoded_all = []
    for pid, rs in by_part.items():
        assert sorted(r.seq for r in rs) == list(range(len(rs)))
        last_ts = {}
        for r in sorted(rs, key=lambda r: r.seq):
            series = decode_body(r.body)
            assert sum(len(s) for _, s in series) == r.sample_count
            for labels, pts in series:
                names = [k for k, _ in labels]
                assert names == sorted(names) and names[0] == "__name__" and "empty" not in names
                assert seen.setdefault(labels, pid) == pid
                for value, ts in pts:
                    assert ts >= last_ts.get(labels, -1)
                    last_ts[labels] = ts
                    decoded_all.append((labels, ts, "nan" if value != value else value))
    expected = [((("__name__", r.metric), ("svc", r.labels[0].value), ("zone", "z")), r.timestamp_ms,
                 "nan" if r.value != r.value else r.value) for r in samples.collect()]
    assert sorted(decoded_all, key=str) == sorted(expected, key=str)


def test_runs_of_equal_samples_are_sent_in_time_order(spark, monkeypatch):
    monkeypatch.setattr(rw, "SAMPLES_AT_ONCE", 50)
    # The empty label is left off, so the first two kinds of runs belong to one series and overlap.
    rows = [("m", [("svc", "a")], 1000 * i, float(i), 30, 150) for i in range(40)]
    rows += [("m", [("empty", ""), ("svc", "a")], 700 * i, -float(i), 9, 1000) for i in range(40)]
    rows += [("m", [("svc", "b")], 5, 1.0, 700, 15), ("m", [("svc", "c")], 7, 2.0, 1, 0)]
    runs = spark.createDataFrame(rows, "metric string, labels array<struct<name:string,value:string>>, "
                                       "timestamp_ms long, value double, times long, step_ms long")
    got = {}
    for r in sorted(rw.write_requests(runs, num_partitions=2, batch_size=37).collect(), key=lambda r: (r.partition_id, r.seq)):
        series = decode_body(r.body)
        assert sum(len(s) for _, s in series) == r.sample_count <= 37
        for labels, samples in series:
            got.setdefault(dict(labels)["svc"], []).extend((ts, value) for value, ts in samples)
    assert all([ts for ts, _ in samples] == sorted(ts for ts, _ in samples) for samples in got.values())
    expected = {}
    for _, labels, start, value, times, step in rows:
        expected.setdefault(dict(labels)["svc"], []).extend((start + k * step, value) for k in range(times))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}


def test_delivery_retries_and_records(spark, workdir):
    samples = _samples(spark)
    reqs = rw.write_requests(samples, num_partitions=2, batch_size=400)
    flags = workdir

    def transport(url, body, headers):  # a made-up endpoint: fails each body once, then accepts or rejects it
        import hashlib
        h = hashlib.sha1(body).hexdigest()
        flag = os.path.join(flags, h)
        if not os.path.exists(flag):
            open(flag, "w").close()
            return 503
        return 400 if len(body) % 2 else 204

    out = rw.deliver(reqs, "http://metrics.invalid/api/v1/push", transport, max_attempts=3, backoff_s=0.0).collect()
    assert len(out) == reqs.count()
    for r in out:
        assert r.attempts == 2
        assert (r.status == 204) == r.delivered
        assert r.error in (None, "rejected")


@pytest.mark.parametrize("status", [301, 302, 303, 307, 308])
def test_a_redirect_is_no_delivery(spark, monkeypatch, status):
    sent = []

    def answer(self, request):  # stands in for the network: a made-up store that has moved
        sent.append((request.get_method(), request.data))
        headers = email.message_from_string("Location: http://metrics.invalid/elsewhere\n\n")
        return urllib.response.addinfourl(io.BytesIO(b""), headers, request.full_url, status) if len(sent) == 1 else urllib.response.addinfourl(
            io.BytesIO(b""), email.message_from_string(""), request.full_url, 200)
    monkeypatch.setattr(urllib.request.HTTPHandler, "http_open", answer)
    monkeypatch.setattr(urllib.response.addinfourl, "msg", "", raising=False)
    assert rw.http_transport("http://metrics.invalid/api/v1/push", b"body", {}) == status and sent == [("POST", b"body")]

    requests = spark.createDataFrame([(0, 0, b"body")], "partition_id int, seq int, body binary")
    answers = lambda url, body, headers, left=[status, 204]: left.pop(0)  # the store answers again at its old place
    row = rw.deliver(requests, "http://metrics.invalid", answers, backoff_s=0.0).first()
    assert (row.status, row.attempts, row.delivered) == (204, 2, True)
    with pytest.raises(Exception, match="not delivered"):
        rw.deliver(requests, "http://metrics.invalid", lambda *_: status, max_attempts=2, backoff_s=0.0).collect()
