"""How far the clocks of hosts are off, estimated from the calls between them.

A call's span on the caller's side encloses the one on the callee's side. If the
way there takes as long as the way back, both have the same middle, and what
parts the two middles is the difference of the hosts' clocks. The offsets that
agree best with all calls solve a linear system with a row per host. Its matrix
is the graph of calls, summed up per pair of hosts, and conjugate gradients solve
it with one join of hosts and pairs a step; only four sums reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tracemetrics.operators.graph import connected_groups, cut

#: Steps end when the squared residual has fallen by this factor; the clocks then agree to about 12 digits.
PRECISION = 1e-28


def host_calls(spans: DataFrame) -> DataFrame:
    """Calls between two hosts: ``caller``, ``callee`` and ``gap``, twice the distance of the spans' middles in ns."""
    rows = spans.where(F.col("kind").isin(2, 3) & F.col("host_name").isNotNull() & (F.col("start_ns") != 0) & (F.col("end_ns") != 0)
                       & (F.col("end_ns") >= F.col("start_ns"))).distinct()
    side = lambda kind, span, name: rows.where(F.col("kind") == kind).select(
        "trace_id", F.col(span).alias("call"), F.col("host_name").alias(name), F.col("start_ns").alias(f"{name}_start"), F.col("end_ns").alias(f"{name}_end"))
    calls = side(3, "span_id", "caller").join(side(2, "parent_span_id", "callee"), ["trace_id", "call"]).where("caller <> callee")
    return calls.select("caller", "callee", (F.col("callee_start") - F.col("caller_start") + F.col("callee_end") - F.col("caller_end")).alias("gap"))


def _solved(state: DataFrame, links: DataFrame) -> DataFrame:
    """``state`` (host, r) with the solution y of (1 - links) y = r; links has a row per direction."""
    state = state.select("host", F.lit(0.0).alias("y"), "r", F.col("r").alias("p"))
    first, y, r, p = None, F.col("y"), F.col("r"), F.col("p")
    while True:
        far = links.join(state.select(F.col("host").alias("other"), F.col("p").alias("far")), "other").groupBy("host").agg(F.sum(F.col("share") * F.col("far")).alias("far"))
        state = cut(state.join(far, "host").select("host", y.alias("y"), r.alias("r"), p.alias("p"), (p - F.col("far")).alias("q")))
        q = F.col("q")
        rr, pq, rq, qq = (x or 0.0 for x in state.agg(F.sum(r * r), F.sum(p * q), F.sum(r * q), F.sum(q * q)).first())
        first = rr if first is None else first
        if rr <= PRECISION * first or pq <= 0:
            return state
        step = rr / pq
        left = max(rr - 2 * step * rq + step * step * qq, 0.0)  # the squared residual after this step
        state = state.select("host", (y + step * p).alias("y"), (r - step * q).alias("r"), (r - step * q + left / rr * p).alias("p"))


def clock_offsets(calls: DataFrame) -> DataFrame:
    """Offset of every host in ``host_calls``: host_name, clock_group, calls and offset_ms.

    Hosts that calls join, directly or through others, form a group, named after
    its smallest host; offsets are relative to the mean clock of the group.
    """
    one = cut(calls.groupBy("caller", "callee").agg(F.count(F.lit(1)).alias("calls"), F.sum(F.col("gap").cast("decimal(38,0)")).alias("gap")))
    both = one.select(F.col("callee").alias("host"), F.col("caller").alias("other"), "calls", "gap").unionByName(
        one.select(F.col("caller").alias("host"), F.col("callee").alias("other"), "calls", (-F.col("gap")).alias("gap")))
    hosts = cut(both.groupBy("host").agg(F.sum("calls").alias("calls"), F.sum("gap").alias("gap")))
    # Dividing by the roots of both hosts' calls evens out busy and quiet hosts, which saves steps.
    root = F.sqrt("calls")
    links = both.groupBy("host", "other").agg(F.sum("calls").alias("n")).join(hosts.select("host", root.alias("a")), "host").join(
        hosts.select(F.col("host").alias("other"), root.alias("b")), "other").select("host", "other", (F.col("n") / F.col("a") / F.col("b")).alias("share"))
    solved = _solved(hosts.select("host", (F.col("gap").cast("double") / root).alias("r")), cut(links)).select("host", "y")
    raw = cut(solved.join(hosts, "host").join(connected_groups(one.select("caller", "callee")), F.col("host") == F.col("node")).select(
        "host", "group", "calls", (F.col("y") / root / 2e6).alias("offset_ms")))
    means = raw.groupBy("group").agg(F.avg("offset_ms").alias("mean"))
    return raw.join(means, "group").select(F.col("host").alias("host_name"), F.col("group").alias("clock_group"), "calls", (F.col("offset_ms") - F.col("mean")).alias("offset_ms"))
