"""Prometheus remote-write (protocol 1.0) from a sample table.

Samples are hash-partitioned by series and sorted by (series, time) within each
partition, so every series lives in exactly one ordered stream. ``mapInArrow``
then walks each partition once, packing up to ``batch_size`` samples per
``WriteRequest`` (protobuf, snappy block compression) and numbering the
requests 0, 1, 2, ... Delivery sends a partition's requests one at a time in
that order, retrying 5xx and 429 with backoff and recording other 4xx.
"""

from __future__ import annotations

import json
import struct
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, functions as F

REQUEST_SCHEMA = "partition_id int, seq bigint, sample_count int, body binary"
OUTCOME_SCHEMA = "partition_id int, seq bigint, status int, attempts int, delivered boolean, error string"

HEADERS = {
    "Content-Encoding": "snappy",
    "Content-Type": "application/x-protobuf",
    "X-Prometheus-Remote-Write-Version": "0.1.0",
}


# --- protobuf wire encoding of WriteRequest / TimeSeries / Label / Sample ---

def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def _field_bytes(field: int, payload: bytes) -> bytes:
    return _varint(field << 3 | 2) + _varint(len(payload)) + payload


def encode_series(labels: list[tuple[str, str]], samples: list[tuple[float, int]]) -> bytes:
    """One ``TimeSeries`` message: labels (field 1) then samples (field 2)."""
    body = bytearray()
    for name, value in labels:
        body += _field_bytes(1, _field_bytes(1, name.encode()) + _field_bytes(2, value.encode()))
    for value, ts in samples:
        sample = b"\x09" + struct.pack("<d", value) + b"\x10" + _varint(ts)
        body += _field_bytes(2, sample)
    return bytes(body)


def encode_write_request(series: list[bytes]) -> bytes:
    return b"".join(_field_bytes(1, s) for s in series)


def snappy_block(data: bytes) -> bytes:
    return pa.Codec("snappy").compress(data, asbytes=True)


# --- sample table to write requests ---

def wire_labels(metric: Column, labels: Column) -> Column:
    """``__name__`` plus the labels, empty values omitted, sorted by name.

    ``labels`` is an array of (name, value) structs.
    """
    named = F.concat(F.array(F.struct(F.lit("__name__").alias("name"), metric.alias("value"))),
                     F.transform(labels, lambda l: F.struct(l["name"].alias("name"), l["value"].alias("value"))))
    kept = F.filter(named, lambda l: l["value"].isNotNull() & (l["value"] != F.lit("")))
    return F.array_sort(kept)


def encode_samples(values: np.ndarray, timestamps: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Encode many samples at once as ``TimeSeries.samples`` fields (field 2).

    Returns one byte string with the fields back to back and the offsets of
    each sample's field in it (length n + 1), so that any run of consecutive
    samples is one slice. Varints of the timestamps are built column-wise.
    """
    n = len(timestamps)
    x = timestamps.astype(np.int64).view(np.uint64).copy()
    varint = np.zeros((n, 10), np.uint8)
    vlen = np.ones(n, np.int64)
    for k in range(10):
        varint[:, k] = (x & np.uint64(0x7F)).astype(np.uint8)
        x >>= np.uint64(7)
        more = x != 0
        if not more.any():
            break
        varint[more, k] |= 0x80
        vlen += more
    msg_len = 10 + vlen  # 0x09 + 8 bytes of double + 0x10 + varint
    rows = np.zeros((n, 22), np.uint8)
    rows[:, 0] = 0x12
    rows[:, 1] = msg_len
    rows[:, 2] = 0x09
    rows[:, 3:11] = values.astype("<f8").view(np.uint8).reshape(n, 8)
    rows[:, 11] = 0x10
    rows[:, 12:22] = varint
    total = msg_len + 2
    blob = rows[np.arange(22)[None, :] < total[:, None]].tobytes()
    return blob, np.concatenate([[0], np.cumsum(total)])


def encode_labels(labels: list[tuple[str, str]]) -> bytes:
    return b"".join(_field_bytes(1, _field_bytes(1, k.encode()) + _field_bytes(2, v.encode())) for k, v in labels)


#: Runs are written out as about so many samples at a time, to bound a task's memory.
SAMPLES_AT_ONCE = 200_000


def _in_time_order(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray, np.ndarray]]:
    """Write out runs of samples: series keys, where each series starts, times and values.

    Runs come sorted by series and first time, but those of one series may
    overlap. Samples that a later run could still precede are held back.
    """
    held_key, held_ts, held_vals = None, np.empty(0, np.int64), np.empty(0)
    for batch in batches:
        keys = batch.column("_series").to_numpy(zero_copy_only=False)
        first = batch.column("timestamp_ms").fill_null(0).to_numpy(zero_copy_only=False)
        value = batch.column("value").fill_null(float("nan")).to_numpy(zero_copy_only=False)
        times, step = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("times", "step_ms"))
        block = np.cumsum(times) // SAMPLES_AT_ONCE
        bounds = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(keys)] if len(keys) else []
        for a, b in zip(bounds, bounds[1:]):
            n = times[a:b]
            row = np.repeat(np.arange(a, b), n)
            place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
            new = np.concatenate([[keys[a] != held_key], keys[a + 1:b] != keys[a:b - 1]]).astype(bool)
            names = [held_key, *keys[a:b][new].tolist()]
            series = np.concatenate([np.zeros(len(held_ts), np.int64), np.cumsum(new)[row - a]])
            ts = np.concatenate([held_ts, first[row] + place * step[row]])
            vals = np.concatenate([held_vals, value[row]])
            if ((np.diff(ts) < 0) & (np.diff(series) == 0)).any():
                order = np.lexsort((vals, ts, series))
                ts, vals = ts[order], vals[order]
            last = np.searchsorted(series, series[-1])
            done = last + np.searchsorted(ts[last:], first[b - 1])
            held_key, held_ts, held_vals = names[-1], ts[done:], vals[done:]
            if done:
                starts = np.flatnonzero(np.concatenate([[True], np.diff(series[:done]) > 0]))
                yield [names[k] for k in series[starts].tolist()], starts, ts[:done], vals[:done]
    if len(held_ts):
        yield [held_key], np.zeros(1, np.int64), held_ts, held_vals


def _pack_partition(batch_size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        state = {"seq": 0, "count": 0, "parts": []}
        out: dict[str, list] = {"partition_id": [], "seq": [], "sample_count": [], "body": []}

        def flush():
            if state["count"]:
                body = b"".join(_field_bytes(1, part) for part in state["parts"])
                out["partition_id"].append(pid)
                out["seq"].append(state["seq"])
                out["sample_count"].append(state["count"])
                out["body"].append(snappy_block(body))
                state["seq"] += 1
            state["count"], state["parts"] = 0, []

        def drain():
            batch = pa.RecordBatch.from_pydict(out, schema=_ARROW_REQUESTS)
            for v in out.values():
                v.clear()
            return batch

        cur_key, cur_labels = None, b""
        for keys, starts, ts, vals in _in_time_order(batches):
            blob, offs = encode_samples(vals, ts)
            for key, a, b in zip(keys, starts.tolist(), [*starts[1:].tolist(), len(ts)]):
                if key != cur_key:
                    cur_key = key
                    cur_labels = encode_labels([(x["name"], x["value"]) for x in json.loads(cur_key)])
                i = a
                while i < b:
                    take = min(b - i, batch_size - state["count"])
                    state["parts"].append(cur_labels + blob[offs[i]:offs[i + take]])
                    state["count"] += take
                    i += take
                    if state["count"] >= batch_size:
                        flush()
            if len(out["seq"]) >= 64:
                yield drain()
        flush()
        if out["seq"]:
            yield drain()
    return pack


_ARROW_REQUESTS = pa.schema([("partition_id", pa.int32()), ("seq", pa.int64()), ("sample_count", pa.int32()),
                             ("body", pa.binary())])


def write_requests(samples: DataFrame, num_partitions: int | None = None, batch_size: int = 500) -> DataFrame:
    """Encode samples into ordered remote-write requests.

    ``samples`` has ``metric``, ``labels`` (array of name/value structs),
    ``timestamp_ms`` and ``value``. With columns ``times`` and ``step_ms`` a row stands
    for a run of equal samples, which is written out only while it is encoded. Each series is hashed to one of
    ``num_partitions`` streams (the session's shuffle partitions by default); ``batch_size`` caps samples per request.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    num_partitions = num_partitions or int(samples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The series key is the JSON of its wire labels: only the key, time and value
    # cross into Python, and labels are decoded once per series run.
    run = ["times", "step_ms"] if "times" in samples.columns else [
        F.lit(n).cast("long").alias(c) for c, n in (("times", 1), ("step_ms", 0))]
    keyed = samples.select(F.to_json(wire_labels(F.col("metric"), F.col("labels"))).alias("_series"),
                           "timestamp_ms", "value", *run)
    ordered = keyed.repartition(num_partitions, "_series").sortWithinPartitions("_series", "timestamp_ms", "value")
    return ordered.mapInArrow(_pack_partition(batch_size), REQUEST_SCHEMA)


# --- delivery ---

class _StayHere(urllib.request.HTTPRedirectHandler):
    """Reports a redirect as the answer: following it would turn the POST into a GET without the samples."""

    def redirect_request(self, *args, **kwargs) -> None:
        return None


def http_transport(url: str, body: bytes, headers: dict[str, str], timeout: float = 30.0) -> int:
    """POST one request; returns the HTTP status (0 when the connection failed). Redirects are not followed."""
    req = urllib.request.Request(url, data=body, headers=headers, method="POST")
    try:
        with urllib.request.build_opener(_StayHere).open(req, timeout=timeout) as resp:
            return resp.status
    except urllib.error.HTTPError as e:
        return e.code
    except OSError:
        return 0


def accept_all(url: str, body: bytes, headers: dict[str, str]) -> int:
    """Transport of a dry run: every request counts as accepted and nothing is sent."""
    return 204


def _deliver_partition(url: str, transport: Callable, max_attempts: int, backoff_s: float, keep_body: bool):
    import pandas as pd

    def send(frames):
        for pdf in frames:
            rows = []
            for pid, seq, body in zip(pdf["partition_id"], pdf["seq"], pdf["body"]):
                attempts, status = 0, 0
                while True:
                    attempts += 1
                    status = transport(url, bytes(body), HEADERS)
                    # Only 2xx means delivered, and only 4xx that the store will never take it.
                    ok = 200 <= status < 300
                    retry = not ok and (status == 429 or not 400 <= status < 500)
                    if not retry or attempts >= max_attempts:
                        break
                    time.sleep(backoff_s * (2 ** (attempts - 1)))
                if retry:
                    # The task fails and Spark runs it again from its first request: nothing
                    # later of this partition is sent before this request has arrived.
                    raise RuntimeError(f"request {seq} of partition {pid} not delivered after {attempts} attempts (status {status})")
                err = None if ok else "rejected"
                rows.append((int(pid), int(seq), int(status), attempts, ok, err) + ((body,) if keep_body else ()))
            yield pd.DataFrame(rows, columns=["partition_id", "seq", "status", "attempts", "delivered", "error"]
                               + (["body"] if keep_body else []))
    return send


def deliver(requests: DataFrame, url: str, transport: Callable | None = None, max_attempts: int = 5,
            backoff_s: float = 0.5, keep_body: bool = False) -> DataFrame:
    """Send each partition's requests in ``seq`` order; one outcome row per request.

    The outcome table records what was delivered (2xx) and what a 4xx rejected (not
    retried). Any other answer, a redirect included, is tried again. A request that still fails after ``max_attempts`` fails its task,
    which Spark retries; delivery is at least once.
    ``requests`` must come straight from ``write_requests`` (same partitioning,
    ``seq`` order within each partition). ``keep_body`` adds each request's body,
    for an audit of what the store took (see ``read_requests``).
    """
    send = _deliver_partition(url, transport or http_transport, max_attempts, backoff_s, keep_body)
    return requests.mapInPandas(send, OUTCOME_SCHEMA + (", body binary" if keep_body else ""))


def send_samples(samples: DataFrame, outcomes: str, url: str, transport: Callable | None = None,
                 batch_size: int = 500, keep_body: bool = False) -> None:
    """Send samples to the store and write one outcome row per request."""
    sent = deliver(write_requests(samples, batch_size=batch_size), url, transport, keep_body=keep_body)
    sent.write.mode("overwrite").parquet(outcomes)


# --- reading requests back ---

def _read_varint(buf: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while buf[at] & 0x80:
        value |= (buf[at] & 0x7F) << shift
        shift, at = shift + 7, at + 1
    return value | buf[at] << shift, at + 1


def _message_fields(buf: bytes) -> Iterator[tuple[int, bytes | int]]:
    """Field number and content of each field; the messages here use wire types 0, 1 and 2."""
    at = 0
    while at < len(buf):
        tag, at = _read_varint(buf, at)
        if tag & 7 == 0:
            content, at = _read_varint(buf, at)
        else:
            size, at = (8, at) if tag & 7 == 1 else _read_varint(buf, at)
            content, at = buf[at:at + size], at + size
        yield tag >> 3, content


def decode_request(body: bytes) -> Iterator[tuple[list[tuple[str, str]], int, float]]:
    """Labels, time in ms and value of every sample in a request body."""
    size, _ = _read_varint(body, 0)
    for _, series in _message_fields(pa.Codec("snappy").decompress(body, decompressed_size=size, asbytes=True)):
        parts = list(_message_fields(series))
        pairs = [dict(_message_fields(part)) for field, part in parts if field == 1]
        labels = [(pair[1].decode(), pair.get(2, b"").decode()) for pair in pairs]
        for field, part in parts:
            if field == 2:
                sample = dict(_message_fields(part))
                time_ms = sample.get(2, 0)
                yield (labels, time_ms - (1 << 64) if time_ms >> 63 else time_ms,
                       struct.unpack("<d", sample[1])[0] if 1 in sample else 0.0)


def _unpack_bodies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for body in batch.column("body"):
            rows = [{"labels": [{"name": k, "value": v} for k, v in labels], "timestamp_ms": t, "value": x}
                    for labels, t, x in decode_request(body.as_py())]
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SAMPLES)


_ARROW_SAMPLES = pa.schema([
    ("labels", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))),
    ("timestamp_ms", pa.int64()), ("value", pa.float64())])


def read_requests(requests: DataFrame) -> DataFrame:
    """The samples held in request bodies (column ``body``): metric, other labels, time and value."""
    samples = requests.select("body").mapInArrow(
        _unpack_bodies, "labels array<struct<name:string,value:string>>, timestamp_ms long, value double")
    is_name = lambda label: label["name"] == F.lit("__name__")
    return samples.select(
        F.get(F.filter("labels", is_name), 0)["value"].alias("metric"),
        F.filter("labels", lambda label: ~is_name(label)).alias("labels"), "timestamp_ms", "value")


# Python workers receive this module's task functions by value, so executors
# need no copy of the package for them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
