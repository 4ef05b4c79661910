"""Clock offsets against planted ones and against numpy; all spans are made up for the tests."""

import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from tests.builders import T0
from tests.conftest import data_root
from tracemetrics import schemas
from tracemetrics.operators.clocks import clock_offsets, host_calls
from tracemetrics.operators.graph import connected_groups
from tracemetrics.plans import spans as plans

MS = 1_000_000


def solved(calls):
    """Offsets in ms by dense least squares, for (caller, callee, gap) with the gap in ns."""
    hosts = sorted({h for call in calls for h in call[:2]})
    group = {h: h for h in hosts}
    for _ in hosts:
        for a, b, _ in calls:
            group[a] = group[b] = min(group[a], group[b])
    matrix = np.array([[(h == b) - (h == a) for h in hosts] for a, b, _ in calls], float)
    offsets = dict(zip(hosts, np.linalg.lstsq(matrix, np.array([g for *_, g in calls]), rcond=None)[0] / MS))
    mean = {g: np.mean([offsets[h] for h in hosts if group[h] == g]) for g in group.values()}
    n = Counter(h for call in calls for h in call[:2])
    return {h: (group[h], n[h], offsets[h] - mean[group[h]]) for h in hosts}


def check(df, expected):
    got = {r.host_name: (r.clock_group, r.calls, r.offset_ms) for r in df.collect()}
    assert {h: v[:2] for h, v in got.items()} == {h: v[:2] for h, v in expected.items()}
    assert max(abs(got[h][2] - v[2]) for h, v in expected.items()) < 1e-6


def test_planted_offsets_are_found_again(spark):
    rng, rows = random.Random(2), []
    truth = {f"h{k}": rng.randrange(-300 * MS, 300 * MS) for k in range(12)}
    links = [(f"h{k}", f"h{k + 1}") for k in range(8)] + [("h0", "h5"), ("h10", "h11")]  # h9 only calls itself
    for t in range(200):
        a, b = links[t % len(links)] if t % 10 else ("h9", "h9")
        start, way, work = 10**18 + rng.randrange(10**12), rng.randrange(9 * MS), rng.randrange(50 * MS)
        rows += [(f"t{t}", "c", "", "call", 3, start + truth[a], start + 2 * way + work + truth[a], "s", a, T0),
                 (f"t{t}", "d", "c", "serve", 2, start + way + truth[b], start + way + work + truth[b], "s", b, T0)]
    rows += rows[:50] + [("x", "c", "", "n", 3, 5, 9, "s", "h0", T0), ("x", "d", "c", "n", 2, 9, 5, "s", "h1", T0), ("x", "e", "c", "n", 2, 0, 5, "s", "h1", T0), ("x", "f", "c", "n", 2, 1, 5, "s", None, T0)]
    got = {r.host_name: r for r in clock_offsets(host_calls(spark.createDataFrame(rows, schemas.HOST_SPANS).repartition(5))).collect()}
    for group in ([f"h{k}" for k in range(9)], ["h10", "h11"]):
        mean = sum(truth[h] for h in group) / len(group)
        assert all(got[h].clock_group == group[0] and abs(got[h].offset_ms - (truth[h] - mean) / MS) < 1e-6 for h in group)
    assert len(got) == 11


def test_contradicting_calls_match_least_squares(spark):
    rng = random.Random(4)
    calls = [(f"h{rng.randrange(9)}", f"h{rng.randrange(9, 15)}", rng.randrange(-10**9, 10**9)) for _ in range(300)] + [("x", "y", 5)] * 1000 + [("y", "x", 5)]
    check(clock_offsets(spark.createDataFrame([(a, b, 2 * g) for a, b, g in calls], "caller string, callee string, gap long")), solved(calls))
    assert clock_offsets(spark.createDataFrame([], "caller string, callee string, gap long")).count() == 0


def test_groups_of_chains_and_loops(spark):
    pairs = [(k, k + 1) for k in range(100, 140)] + [(7, 7), (1, 2), (2, 1)]
    got = {r.node: r.group for r in connected_groups(spark.createDataFrame(pairs, "x long, y long")).collect()}
    assert got == {k: 100 for k in range(100, 141)} | {7: 7, 1: 1, 2: 1}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_least_squares(spark, folder):
    path = os.path.join(data_root(), folder)
    calls = duckdb.sql(f"""WITH s AS (SELECT DISTINCT * FROM '{path}/host_spans.parquet' WHERE start_ns <> 0 AND end_ns <> 0 AND end_ns >= start_ns)
        SELECT a.host_name, b.host_name, ((b.start_ns - a.start_ns) + (b.end_ns - a.end_ns)) / 2 FROM s a JOIN s b
        ON a.trace_id = b.trace_id AND b.parent_span_id = a.span_id AND a.kind = 3 AND b.kind = 2 AND a.host_name <> b.host_name""").fetchall()
    check(plans.host_clock_offsets(spark, path), solved(calls))
