import random

import pytest

from tests.builders import landed_span, spans_df
from tracemetrics.operators import graph, traces


def _nodes(spark, edges):
    rows = [landed_span(trace=t, span_id=s, parent=p) for t, s, p in edges]
    return spans_df(spark, rows)


def test_ancestry_chain_cycle_and_missing_parent(spark):
    edges = [("t", "a", ""), ("t", "b", "a"), ("t", "c", "b"), ("t", "d", "c"),
             ("t", "x", "y"), ("t", "y", "x"), ("t", "z", "x"),       # a cycle and a span hanging off it
             ("t", "o", "gone"),                                        # parent never arrived
             ("u", "a", "")]
    deep = [("deep", f"n{i}", f"n{i - 1}" if i else "") for i in range(300)]
    out = {(r.trace_id, r.span_id): r for r in graph.span_ancestry(_nodes(spark, edges + deep)).collect()}
    assert (out[("t", "d")].top_span_id, out[("t", "d")].depth, out[("t", "d")].top_is_root) == ("a", 3, True)
    assert (out[("t", "a")].top_span_id, out[("t", "a")].depth) == ("a", 0)
    for s in ("x", "y", "z"):
        assert out[("t", s)].top_span_id is None and out[("t", s)].depth is None
        assert out[("t", s)].top_is_root is False
    assert (out[("t", "o")].top_span_id, out[("t", "o")].depth, out[("t", "o")].top_is_root) == ("o", 0, False)
    assert (out[("deep", "n299")].top_span_id, out[("deep", "n299")].depth) == ("n0", 299)
    assert out[("u", "a")].depth == 0


def test_downstream_closure_shortest_hops(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("c", "d")], "client_service string, server_service string")
    got = {(r.service, r.downstream): r.hops for r in graph.downstream_closure(edges).collect()}
    assert got == {("a", "b"): 1, ("a", "c"): 1, ("a", "d"): 2, ("a", "a"): 2,
                   ("b", "c"): 1, ("b", "a"): 2, ("b", "d"): 2, ("b", "b"): 3,
                   ("c", "a"): 1, ("c", "d"): 1, ("c", "b"): 2, ("c", "c"): 2}


def test_service_graph_pairs(spark):
    h = 3_600_000_000_000 * 490_000  # an hour boundary
    rows = [
        landed_span(trace="t", span_id="c1", kind=3, service="web", start=h, end=h + 100),
        landed_span(trace="t", span_id="s1", parent="c1", kind=2, service="api", start=h + 10, end=h + 60,
                    status_code=2),
        landed_span(trace="t", span_id="p1", kind=4, service="api", start=h, end=h + 5),
        landed_span(trace="t", span_id="q1", parent="p1", kind=5, service="worker", start=h + 50, end=h + 90),
        landed_span(trace="t", span_id="db", parent="s1", kind=3, service="api", start=h + 20, end=h + 30),
        landed_span(trace="t", span_id="i1", parent="c1", kind=1, service="api", start=h + 20, end=h + 30),
    ]
    got = {(r.client_service, r.server_service, r.connection): (r.calls, r.failed, r.client_sum_ns, r.server_sum_ns)
           for r in traces.service_graph(spans_df(spark, rows)).collect()}
    assert got == {("web", "api", ""): (1, 1, 100, 50), ("api", "worker", "messaging"): (1, 0, 5, 40)}


def test_service_graph_counts_calls_whose_summed_times_exceed_a_long(spark):
    now = 1_772_000_000_000_000_000
    rows = [landed_span(trace=f"t{i}", span_id=s, parent=p, kind=k, service=v, start=start, end=now + 5)
            for i in range(7) for s, p, k, v, start in [("c", "", 3, "web", 0), ("s", "c", 2, "api", now)]]
    rows += [landed_span(trace=f"u{i}", span_id=s, parent=p, kind=k, service=v, start=start, end=now + 5)
             for i in range(5) for s, p, k, v, start in [("c", "", 3, "app", now), ("s", "c", 2, "api", 0)]]
    got = {r.client_service: (r.calls, r.client_sum_ns, r.server_sum_ns) for r in traces.service_graph(spans_df(spark, rows)).collect()}
    assert got == {"web": (7, None, 35), "app": (5, 25, 5 * (now + 5))}


def test_critical_path_credits_last_finishing_children(spark):
    rows = [
        landed_span(trace="t", span_id="r", service="web", start=0 + 10, end=100 + 10),
        landed_span(trace="t", span_id="a", parent="r", service="api", start=10 + 10, end=50 + 10),
        landed_span(trace="t", span_id="b", parent="r", service="db", start=20 + 10, end=90 + 10),
        landed_span(trace="t", span_id="c", parent="b", service="cache", start=30 + 10, end=60 + 10),
    ]
    got = {r.service_name: (r.critical_ns, r.depth) for r in graph.critical_path(spans_df(spark, rows)).collect()}
    # path r -> b -> c: r is credited 100 - 70, b 70 - 30, c 30
    assert got == {"web": (30, 0), "db": (40, 1), "cache": (30, 2)}


def test_critical_path_follows_calls_made_one_after_the_other(spark):
    rows = [landed_span(trace="t", span_id="r", service="web", start=100, end=200),
            landed_span(trace="t", span_id="s", parent="r", service="slow", start=102, end=182),
            landed_span(trace="t", span_id="q", parent="r", service="quick", start=183, end=199),
            # outlives its root: counts only up to the root's end, and so does its child
            landed_span(trace="u", span_id="r", service="web", start=100, end=200),
            landed_span(trace="u", span_id="a", parent="r", service="queue", start=150, end=5000),
            landed_span(trace="u", span_id="b", parent="a", service="worker", start=160, end=4000)]
    rows += [landed_span(trace="v", span_id="r", service="web", start=1000, end=2000)]
    rows += [landed_span(trace="v", span_id=f"c{i:02}", parent="r", service="db", start=1000 + 20 * i,
                         end=1010 + 20 * i) for i in range(50)]
    got = graph.critical_path(spans_df(spark, rows)).collect()
    by_span = {(r.trace_id, r.span_id): r.critical_ns for r in got}
    assert {k: v for k, v in by_span.items() if k[0] != "v"} == {
        ("t", "r"): 4, ("t", "s"): 80, ("t", "q"): 16, ("u", "r"): 50, ("u", "a"): 10, ("u", "b"): 40}
    assert by_span[("v", "r")] == 500 and sum(k[0] == "v" for k in by_span) == 51
    assert {r.service_share for r in got if r.service_name == "slow"} == {0.8}


def test_flame_graph_merges_paths_and_counts_overlapping_children_once(spark):
    call = lambda t, at: [
        landed_span(trace=t, span_id="r", service="web", name="page", start=at, end=at + 100),
        landed_span(trace=t, span_id="a", parent="r", service="api", name="get", start=at + 10, end=at + 50),
        landed_span(trace=t, span_id="b", parent="r", service="api", name="get", start=at + 30, end=at + 60),
        landed_span(trace=t, span_id="c", parent="b", service=None, name="query", start=at + 40, end=at + 90)]
    rows = call("t", 1000) + call("u", 5000) + [
        landed_span(trace="u", span_id="e", parent="r", service="api", name="put", start=0, end=7),
        landed_span(trace="u", span_id="x", parent="y"), landed_span(trace="u", span_id="y", parent="x"),
        landed_span(trace="w", span_id="o", parent="gone", service="api", name="get", start=5, end=9)]
    got = {tuple(tuple(step) for step in r.path): (r.spans, r.total_ns, r.self_ns)
           for r in graph.flame_graph(spans_df(spark, rows)).collect()}
    page, get = ("web", "page"), ("api", "get")
    # children cover 10 to 60 of a page; a query outlives its caller, which keeps 30 to 40 for itself
    assert got == {(page,): (2, 200, 100), (page, get): (4, 140, 100), (page, get, (None, "query")): (2, 100, 100),
                   (page, ("api", "put")): (1, 0, 0), (get,): (1, 4, 4)}


def test_root_cause_credits_origin(spark):
    rows = [
        landed_span(trace="t", span_id="r", service="web", status_code=2),
        landed_span(trace="t", span_id="a", parent="r", service="api", status_code=2),
        landed_span(trace="t", span_id="b", parent="a", service="db", status_code=2),
        landed_span(trace="t", span_id="c", parent="a", service="cache", status_code=0),
    ]
    out = graph.root_cause_candidates(spans_df(spark, rows)).collect()
    assert [(r.rank, r.service_name, r.origin_errors, r.propagated) for r in out] == [(1, "db", 1, 2)]


def test_trace_summary_orphans_and_root(spark):
    rows = [
        landed_span(trace="t", span_id="r2", start=50, end=60),
        landed_span(trace="t", span_id="r1", start=5, end=200, service="edge"),
        landed_span(trace="t", span_id="k", parent="r1", start=0, end=0),
        landed_span(trace="t", span_id="o", parent="missing", start=7, end=9, status_code=2),
    ]
    r = traces.trace_summary(spans_df(spark, rows)).collect()[0]
    assert (r.root_span_id, r.root_service, r.start_ns, r.end_ns, r.duration_ns) == ("r1", "edge", 5, 200, 195)
    assert (r.spans, r.orphans, r.error_spans, r.services) == (4, 1, 1, 2)
    assert traces.orphans(spans_df(spark, rows)).select("span_id").collect()[0][0] == "o"


@pytest.mark.parametrize("walk", [graph.critical_path, graph.flame_graph])
def test_finished_spans_are_not_stored_again_each_round(spark, monkeypatch, walk):
    # One deep chain and a cycle take many rounds; the many spans right below the root are done after the first.
    rows = [landed_span(trace="t", span_id="r", start=1, end=900)]
    rows += [landed_span(trace="t", span_id=f"w{i}", parent="r", start=10, end=100) for i in range(400)]
    rows += [landed_span(trace="t", span_id=f"d{i}", parent=f"d{i - 1}" if i else "r", start=20 + i, end=800 - i) for i in range(40)]
    rows += [landed_span(trace="t", span_id=a, parent=b) for a, b in ("xy", "yx")]
    stored, cut = [], graph.cut

    def counted(df, *args):
        table = cut(df, *args)
        stored.append(table.count())
        return table
    monkeypatch.setattr(graph, "cut", counted)
    assert walk(spans_df(spark, rows)).count() > 0
    assert sum(stored) < 8 * len(rows)


def test_small_traces_are_merged_without_walking_them(spark, monkeypatch):
    rows = [landed_span(trace=f"t{t:03}", span_id=f"s{i}", parent=f"s{(i - 1) // 2}" if i else "", name=f"n{i}", start=10 + i, end=90 - i)
            for t in range(300) for i in range(6)]
    stored, cut = [], graph.cut

    def counted(df, *args):
        table = cut(df, *args)
        stored.append(table.count())
        return table
    monkeypatch.setattr(graph, "cut", counted)
    assert sum(r.spans for r in graph.flame_graph(spans_df(spark, rows)).collect()) == len(rows)
    assert sum(stored) < len(rows) / 2


def test_flame_graph_is_the_same_for_merged_and_for_walked_traces(spark, monkeypatch):
    draw = random.Random(5)
    rows = []
    for t in range(60):
        for i in range(draw.randint(1, 25)):
            start = draw.choice([0, draw.randint(1, 100)])
            rows.append(landed_span(
                trace=f"t{t}", span_id=f"s{i}", parent=draw.choice(["", "gone", *[f"s{j}" for j in range(i + 2)]]),
                service=draw.choice(["web", "api", None]), name=draw.choice("ab"), start=start, end=start + draw.randint(-5, 60)))
    found = []
    for limit in (1000, 0):  # with 0 every trace counts as large
        monkeypatch.setattr(graph, "SMALL_TRACE", limit)
        found.append({str(r.path): (r.spans, r.total_ns, r.self_ns) for r in graph.flame_graph(spans_df(spark, rows)).collect()})
    assert len(found[0]) > 50 and found[0] == found[1]
