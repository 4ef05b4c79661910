"""Trace shapes against plain Python; all spans are made up for the tests."""

import os
import random
from collections import defaultdict

import pytest

from tests.builders import landed_span, spans_df
from tests.conftest import data_root
from tracemetrics.operators.shapes import trace_shapes
from tracemetrics.operators.spans import dedup_spans
from tracemetrics.plans import spans as plans
from tracemetrics.sources import tables


def expected(rows):
    """Shapes of traces by numbering each distinct subtree."""
    traces, shapes, numbers = defaultdict(dict), defaultdict(list), {}
    for r in rows:
        traces[r.trace_id][r.span_id] = r
    for trace, spans in traces.items():
        children, tops = defaultdict(list), []
        for r in spans.values():
            (children[r.parent_span_id] if r.parent_span_id and r.parent_span_id in spans else tops).append(r)
        order, level = [], [(r, 0) for r in tops]
        while level:
            order += level
            level = [(c, d + 1) for r, d in level for c in children[r.span_id]]
        if len(order) < len(spans):
            continue  # a cycle
        shape = {}
        for r, _ in reversed(order):
            key = (str((r.service_name, r.name, r.kind)), tuple(sorted(shape[c.span_id] for c in children[r.span_id])))
            shape[r.span_id] = numbers.setdefault(key, len(numbers))
        starts, ends = [r.start_ns for r in spans.values() if r.start_ns], [r.end_ns for r in spans.values() if r.end_ns]
        shapes[tuple(sorted(shape[r.span_id] for r in tops))].append(
            (trace, len(spans), max(d for _, d in order), any(r.status_code == 2 for r in spans.values()), max(ends) - min(starts) if starts and ends else None))
    result = {}
    for own in shapes.values():
        times = [t for *_, t in own if t is not None]
        result[min(own)[0]] = (len(own), own[0][1], own[0][2], sum(failed for *_, failed, _ in own), sum(times) / len(times) if times else None)
    return result


def as_dict(df):
    return {r.example_trace: (r.traces, r.spans, r.depth, r.error_traces, r.mean_duration_ns) for r in df.collect()}


def test_shapes_match_plain_python(spark):
    rng, rows = random.Random(5), []
    for t in range(300):
        size = rng.randrange(1, 7)
        for k in rng.sample(range(size), size):
            parent = "" if k == 0 or rng.random() < 0.05 else f"s{rng.randrange(k)}" if rng.random() < 0.97 else "lost"
            rows.append(landed_span(f"t{t}", f"s{k}", parent, rng.choice([2, 3]), start=rng.choice([0, 1000, 2000]), end=rng.randrange(3000, 9000),
                                    service=rng.choice(["a", None, ""]), name="n", status_code=rng.choice([0, 0, 2])))
    # The same paths from the top, but other trees; a cycle; a chain of 40 spans.
    for trace in ("x1", "x2"):
        names = {"r": "", "1": "r", "2": "r", "3": "1", "4": "1" if trace == "x2" else "2"}
        rows += [landed_span(trace, k, parent, service="s" if k == "r" else "child" if k in "12" else "leaf") for k, parent in names.items()]
    rows += [landed_span("c", "a", "b"), landed_span("c", "b", "a"), landed_span("c", "z")]
    rows += [landed_span("deep", f"s{k}", f"s{k - 1}" if k else "") for k in range(40)]
    df = spans_df(spark, rows).repartition(6)
    got = as_dict(trace_shapes(df))
    assert got == expected(df.collect()) and "c" not in got and {"x1", "x2", "deep"} <= set(got)
    assert trace_shapes(df.limit(0)).count() == 0 == trace_shapes(df.where("trace_id = 'c' and span_id <> 'z'")).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_plain_python(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    assert as_dict(plans.trace_shapes(spark, tables_dir)) == expected(dedup_spans(tables.spans(spark, tables_dir)).collect())
