"""Merged exponential histograms against plain Python; all exports are made up for the tests."""

import json
import os
import random
from collections import Counter, defaultdict

import pytest

from tests.builders import attr, records
from tests.conftest import data_root
from tests.test_app_metrics import SEC, T, export
from tracemetrics.operators import exponential_histograms as eh
from tracemetrics.plans import app
from tracemetrics.sources import tables


def histogram(points, temporality=2, name="rpc.server.duration"):
    return {"name": name, "unit": "ms", "exponentialHistogram": {"aggregationTemporality": temporality, "dataPoints": points}}


def point(t, counts, offset=0, scale=0, zero=0, start=T, method="m", **extra):
    found = {"startTimeUnixNano": str(start), "timeUnixNano": t, "count": str(sum(counts) + zero), "attributes": [attr("rpc.method", string=method)],
             "positive": {"bucketCounts": [str(c) for c in counts]}} | extra
    for name, value, target in (("scale", scale, found), ("zeroCount", zero, found), ("offset", offset, found["positive"])):
        if value:
            target[name] = value
    return found


def expected(values):
    """The merge as its definition states it, record by record and bucket by bucket."""
    series = defaultdict(dict)
    for value in values:
        try:
            doc = json.loads(value or "")
        except ValueError:
            continue
        for r in (doc or {}).get("resourceMetrics", []):
            own = {a["key"]: a["value"].get("stringValue") for a in reversed(r["resource"]["attributes"])}
            for m in (m for s in r["scopeMetrics"] for m in s["metrics"] if "exponentialHistogram" in m):
                for p in m["exponentialHistogram"]["dataPoints"]:
                    if p.get("timeUnixNano") is None:
                        continue
                    method = next((a["value"]["stringValue"] for a in p.get("attributes", []) if a["key"] == "rpc.method"), None)
                    counts = Counter({("count", 0): int(p.get("count", 0)), ("zero", 0): int(p.get("zeroCount", 0))})
                    for side in ("positive", "negative"):
                        for i, c in enumerate(p.get(side, {}).get("bucketCounts", [])):
                            counts[side, int(p[side].get("offset", 0)) + i] += int(c)
                    key = own.get("service.instance.id"), m["name"], method
                    series[key].setdefault(int(p["timeUnixNano"]), (own.get("service.name"), str(m["exponentialHistogram"]["aggregationTemporality"]),
                                                                    p.get("startTimeUnixNano"), int(p.get("scale", 0)), counts))

    def lowered(counts, steps):
        found = Counter()
        for (kind, i), c in counts.items():
            found[kind, i >> steps if kind in ("positive", "negative") else i] += c
        return found
    merged = defaultdict(list)
    for (_, metric, _), points in series.items():
        before = None
        for t, now in sorted(points.items()):
            service, temporality, start, scale, counts = now
            if before and temporality != "1" and str(start) == str(before[2]):
                low = min(scale, before[3])
                a, b = lowered(counts, scale - low), lowered(before[4], before[3] - low)
                if all(a[k] >= b[k] for k in b):
                    scale, counts = low, Counter({k: a[k] - b[k] for k in a})
            merged[service, metric, t // (300 * SEC) * 300].append((scale, counts))
            before = now
    result = {}
    for key, parts in merged.items():
        low, total = min(s for s, _ in parts), Counter()
        for scale, counts in parts:
            total.update(lowered(counts, scale - low))
        side = lambda name: sorted((i, c) for (kind, i), c in total.items() if kind == name and c)
        result[key] = low, total["count", 0], total["zero", 0], side("positive"), side("negative")
    return result


def as_dict(df):
    return {(r.service_name, r.metric_name, int(r.bucket_start.timestamp())): (r.scale, r["count"], r.zero_count, [tuple(b) for b in r.positive], [tuple(b) for b in r.negative])
            for r in df.collect()}


def test_merge_matches_plain_python(spark):
    rng = random.Random(7)
    values = []
    for instance in range(6):
        total, start, scale, offset = [0] * 12, T, 4, rng.randrange(-40, 40)
        for step in range(40):
            t = T + step * 30 * SEC
            if step == 25 and instance % 2:  # restart
                total, start = [0] * 12, t
            if step in (10, 30):  # values spread: the scale falls
                offset, total, scale = offset >> 1, [sum(c for i, c in enumerate(total) if (offset + i) >> 1 == (offset >> 1) + k) for k in range(12)], scale - 1
            total = [c + rng.randrange(4) for c in total]
            made = point(t if step % 3 else str(t), total, offset, scale, zero=step, start=start, negative={"offset": -3, "bucketCounts": [step]})
            made["count"] = sum(total) + 2 * step
            values.append(export(f"svc-{instance % 2}", f"i-{instance}", [histogram([made], 1 if instance == 5 else 2)]))
    values += values[::7] + [None, "", "null", '{"resourceMetrics": [', export("svc-0", "i-9", [histogram([{"count": "1"}])])]
    decoded = eh.decode_points(records(spark, values).repartition(5)).cache()
    got = as_dict(eh.merged_histograms(decoded.where("reason is null")))
    assert got == expected(values) and all(n == zero + sum(c for _, c in pos + neg) for _, n, zero, pos, neg in got.values())
    assert Counter(r.reason for r in decoded.where("reason is not null").collect()) == {"null_value": 1, "empty_value": 1, "bad_json": 2, "missing_time": 1}


def test_extreme_points(spark):
    far = point(T, [1, 2], offset=2**31 - 2, scale=20)
    values = [export("a", "1", [histogram([far, point(T, [3], offset=-(2**31), scale=-10, method="other")])]),
              export("b", "1", [histogram([point(T, [], method="none")])]), export("c", "1", [histogram([{**point(T, [1]), "scale": "high"}])])]
    got = as_dict(eh.merged_histograms(eh.decode_points(records(spark, values)).where("reason is null")))
    assert got == {("a", "rpc.server.duration", T // SEC): (-10, 6, 0, [(-(2**31), 3), (1, 3)], []), ("b", "rpc.server.duration", T // SEC): (0, 0, 0, [], [])}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_plain_python(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    values = [r.value for name in ("metric_batches", "rpc_metric_batches") for r in tables.read_table(spark, tables_dir, name).select("value").collect()]
    assert as_dict(app.exponential_histograms(spark, tables_dir)) == expected(values) != {}
