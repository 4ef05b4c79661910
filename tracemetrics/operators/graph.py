"""Iterative graph operators on traces and the service graph.

Both walks are rounds of equi-joins driven by a small driver loop that only
reads a count per round. Span ancestry uses pointer jumping: every round each
unfinished span replaces its pointer by its pointer's pointer, so a chain of
depth d finishes in about log2(d) rounds, however deep or wide the trace. The
state is written to the session's checkpoint folder every round, which
cuts the lineage and survives lost executors.
"""

from __future__ import annotations

import sys
import uuid
from collections import defaultdict
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, functions as F

from tracemetrics.session import checkpoint_root

ANCESTRY_COLUMNS = ["trace_id", "span_id", "top_span_id", "depth", "top_is_root"]


def cut(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Store a round's state as a table in the shared checkpoint folder and go on from there.

    A reread table starts with a fresh plan, whereas ``checkpoint()`` carries the
    filters of all earlier rounds along, which makes planning slower every round.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/graph-{uuid.uuid4().hex}"
    # Unions and broadcast joins keep all their input partitions; without a bound they double every round.
    writer = df.coalesce(int(spark.conf.get("spark.sql.shuffle.partitions"))).write
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(nodes: DataFrame) -> DataFrame:
    """Store spans with a number of their own (``node``) and that of the span they link to (``up``, else NULL).

    ``nodes`` have ``trace_id``, ``span_id`` (unique per trace) and ``link``. Walks
    then carry short numbers from round to round instead of ids of 48 characters.
    """
    rows = cut(nodes.withColumn("node", F.monotonically_increasing_id()))
    ids = rows.select("trace_id", F.col("span_id").alias("link"), F.col("node").alias("up"))
    return cut(rows.join(ids, ["trace_id", "link"], "left").drop("link"))


def parent_link() -> Column:
    return F.when(F.col("parent_span_id") != F.lit(""), F.col("parent_span_id")).alias("link")


JOINED_UP = {"lo": F.greatest, "hi": F.least, "path": lambda own, above: F.concat(above, own)}


def climb(nodes: DataFrame, narrow: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Follow ``up`` from every node to the top of its chain: (node, top, depth, top_is_root).

    ``nodes`` is a stored table with ``node``, ``up`` and ``is_root``. Nodes whose chain
    never ends (a cycle, or a chain that runs into one) get NULL top and depth and
    ``top_is_root`` false. Of the columns in ``narrow``, ``lo`` and ``hi`` become the
    range common to the whole chain, and an array ``path`` is put after the paths
    of all nodes above. Columns in ``keep`` are passed on.

    Distances double each round. Only nodes still on their way are joined and
    stored again. Every chain that ends has a node that arrives in each round,
    so once a round brings nobody to the top, the rest goes round in cycles.
    """
    top = F.col("up").isNull()
    state = nodes.select("node", F.coalesce("up", "node").alias("anc"), F.when(top, 0).otherwise(1).alias("dist"),
                         top.alias("done"), F.when(top, F.col("is_root")).alias("root"), *narrow, *keep)
    arrived, pending = state.where("done"), state.where("not done")
    while not pending.isEmpty():
        seen = ["anc", "dist", "done", "root", *narrow]
        target = arrived.select("node", *seen).unionByName(pending.select("node", *seen)).select(
            F.col("node").alias("anc"), *[F.col(c).alias(f"t_{c}") for c in seen])
        jumped = cut(pending.join(target, "anc").select(
            "node", F.col("t_anc").alias("anc"), (F.col("dist") + F.col("t_dist")).alias("dist"), F.col("t_done").alias("done"),
            F.col("t_root").alias("root"), *[JOINED_UP[c](F.col(c), F.col(f"t_{c}")).alias(c) for c in narrow], *keep))
        pending = jumped.where("not done")
        if jumped.where("done").isEmpty():
            break
        arrived = arrived.unionByName(jumped.where("done"))
    done = F.col("done")
    return arrived.unionByName(pending).select(
        "node", F.when(done, F.col("anc")).alias("top"), F.when(done, F.col("dist")).cast("int").alias("depth"),
        F.when(done, F.col("root")).otherwise(F.lit(False)).alias("top_is_root"), *narrow, *keep)


def walk_to_top(nodes: DataFrame) -> DataFrame:
    """Follow parent links to the top of each chain.

    ``nodes`` has ``trace_id``, ``span_id``, ``parent_span_id`` and ``link`` (the
    parent id to follow, or NULL when the span has no link to follow). Ids must
    be unique per trace. Returns ``trace_id, span_id, top_span_id, depth,
    top_is_root``; see ``climb`` for chains that never end.
    """
    nodes = numbered(nodes.select("trace_id", "span_id", "link", (F.col("parent_span_id") == F.lit("")).alias("is_root")))
    ids = nodes.select("node", "trace_id", "span_id")
    tops = nodes.select(F.col("node").alias("top"), F.col("span_id").alias("top_span_id"))
    return climb(nodes).join(ids, "node").join(tops, "top", "left").select(*ANCESTRY_COLUMNS)


def span_ancestry(spans: DataFrame) -> DataFrame:
    """Depth and top span of every (de-duplicated) span."""
    return walk_to_top(spans.select("trace_id", "span_id", "parent_span_id", parent_link()))


def downstream_closure(edges: DataFrame) -> DataFrame:
    """All services reachable from each service, with the shortest hop count.

    Semi-naive breadth-first search: each round extends only the pairs found in
    the previous round by one edge and keeps the pairs not reached before.
    """
    e = edges.select(F.col("client_service").alias("service"), F.col("server_service").alias("next")).distinct()
    e = cut(e)
    reach = cut(e.select("service", F.col("next").alias("downstream"), F.lit(1).alias("hops")))
    frontier = reach
    hops = 1
    while True:
        hops += 1
        edge = e.select(F.col("service").alias("_via"), F.col("next").alias("_to"))
        step = frontier.join(edge, F.col("downstream") == F.col("_via")).select(
            "service", F.col("_to").alias("downstream")).distinct()
        fresh = step.join(reach, ["service", "downstream"], "left_anti").withColumn("hops", F.lit(hops))
        fresh = cut(fresh)
        if fresh.isEmpty():
            break
        reach = cut(reach.unionByName(fresh))
        frontier = fresh
    return reach


def connected_groups(pairs: DataFrame) -> DataFrame:
    """The smallest node that each node of undirected ``pairs`` (two columns) is joined to, directly or through others: (node, group).

    Every round a node takes the smallest group among its own and its
    neighbours', and then the group of that group, so long chains close quickly.
    """
    a, b = pairs.columns
    edges = cut(pairs.select(F.col(a).alias("node"), F.col(b).alias("other")).union(pairs.select(b, a)).distinct())
    groups = cut(edges.groupBy("node").agg(F.min("other").alias("other")).select("node", F.least("node", "other").alias("group")))
    while True:
        near = edges.join(groups.select(F.col("node").alias("other"), "group"), "other").groupBy("node").agg(F.min("group").alias("near"))
        found = cut(groups.join(near, "node").select("node", F.col("group").alias("before"), F.least("group", "near").alias("group")))
        if found.where("group <> before").isEmpty():
            return groups
        target = found.select(F.col("node").alias("group"), F.col("group").alias("_next"))
        groups = cut(found.join(target, "group").select("node", F.col("_next").alias("group")))


def _waited_for(children: DataFrame) -> DataFrame:
    """The children that their parent waited for, walking back from its end.

    The last child to end comes first; before it the last one that ended by its
    start, and so on. Each child's predecessor is found in one sorted pass over
    the starts and ends below a parent; the chain is then followed from its end
    with jumps that double, so n children in a row take about log2(n) rounds.
    """
    events = children.select("up", F.inline(F.array(
        F.struct(F.col("hi").alias("at"), F.lit(0).alias("starts"), "span_id", "node"),
        F.struct(F.col("lo").alias("at"), F.lit(1).alias("starts"), "span_id", "node"))))
    in_order = Window.partitionBy("up").orderBy("at", "starts", "span_id")
    ended = F.last(F.when(F.col("starts") == 0, F.col("node")), ignorenulls=True).over(
        in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # The last event below a parent is an end: that of the child it waited for last.
    last = F.max(F.when(F.col("starts") == 0, F.struct("at", "span_id", "node"))).over(Window.partitionBy("up"))["node"]
    state = cut(events.select("node", "starts", ended.alias("previous"), (F.col("node") == last).alias("waited")).where(
        F.col("starts") == 1).drop("starts"))
    settled = F.col("waited") & F.col("previous").isNull()
    found = state.where(settled)
    while True:  # a child that was waited for and has none before it needs no further look
        state = state.where(~settled)
        reached = state.where("waited").select(F.col("previous").alias("node"), F.lit(True).alias("_reached"))
        if reached.isEmpty():
            return found.select("node")
        jump = state.select(F.col("node").alias("previous"), F.col("previous").alias("_next"))
        state = cut(state.join(reached.distinct(), "node", "left").join(jump, "previous", "left").select(
            "node", F.col("_next").alias("previous"), (F.col("waited") | F.col("_reached").isNotNull()).alias("waited")))
        found = found.unionByName(state.where(settled))


def critical_path(spans: DataFrame) -> DataFrame:
    """Per trace, the spans that determined its duration, and each service's share of it.

    The path starts at the trace's root (parent id '', the earliest start). From a
    span's end it walks back through the children that the span waited for, each
    with its own children. A span counts only while all its ancestors run, and is
    credited with its time outside the children on the path, so the credits of a
    trace add up to the root's duration. ``service_share`` is the service's part of it.
    """
    base = numbered(spans.where((F.col("start_ns") != 0) & (F.col("end_ns") != 0)).select(
        "trace_id", "span_id", "parent_span_id", "service_name", F.col("start_ns").alias("lo"), F.col("end_ns").alias("hi"),
        (F.col("parent_span_id") == F.lit("")).alias("is_root"), parent_link()))
    roots = base.where("is_root").groupBy("trace_id").agg(
        F.min_by(F.struct(F.col("node").alias("top"), (F.col("hi") - F.col("lo")).alias("trace_ns")),
                 F.struct("lo", "span_id")).alias("root")).select("root.*")
    clipped = climb(base, narrow=("lo", "hi"), keep=("up", "span_id")).where("top_is_root and hi > lo")
    inside = cut(clipped.join(roots, "top").select("node", "up", "span_id", "lo", "hi", "trace_ns"))
    waited = _waited_for(inside.where("up is not null")).withColumn("_waited", F.lit(True))
    nodes = cut(inside.drop("span_id").join(waited, "node", "left").select(
        "node", F.col("up").alias("parent"), F.when(F.col("_waited"), F.col("up")).alias("up"),
        F.col("up").isNull().alias("is_root"), "lo", "hi", "trace_ns"))
    on_path = climb(nodes, keep=("parent", "lo", "hi", "trace_ns")).where("top_is_root")
    length = F.col("hi") - F.col("lo")
    below = on_path.groupBy(F.col("parent").alias("node")).agg(F.sum(length).alias("_below"))
    credited = on_path.join(below, "node", "left").withColumn("critical_ns", length - F.coalesce("_below", F.lit(0))).join(
        base.select("node", "trace_id", "span_id", "parent_span_id", "service_name"), "node")
    service = Window.partitionBy("trace_id", "service_name")
    return credited.select(
        "trace_id", "span_id", "parent_span_id", "service_name", "depth", F.col("lo").alias("start_ns"),
        F.col("hi").alias("end_ns"), "critical_ns", "trace_ns",
        (F.sum("critical_ns").over(service) / F.col("trace_ns")).alias("service_share"))


#: A span's time is cut into this many blocks, so that one with very many children is worked off by many tasks.
TIME_BLOCKS = 64


def _covered_by_children(nodes: DataFrame) -> DataFrame:
    """How much of each span's time its direct children cover: (node, covered_ns).

    ``nodes`` have a non-empty range ``lo`` to ``hi``. Overlapping children count
    once, and only while the span itself runs.
    """
    parents = nodes.select(F.col("node").alias("up"), F.col("lo").alias("_from"), F.col("hi").alias("_to"))
    inside = nodes.where("up is not null").select("up", "lo", "hi").join(parents, "up").select(
        F.col("up").alias("node"), F.greatest("lo", "_from").alias("lo"), F.least("hi", "_to").alias("hi"), "_from", "_to").where("lo < hi")
    inside = inside.withColumn("block", F.floor((F.col("lo") - F.col("_from")) / (F.col("_to") - F.col("_from")) * TIME_BLOCKS))
    span = ["node"]
    before = lambda keys, *order: Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    blocks = inside.groupBy(*span, "block").agg(F.max("hi").alias("_hi")).select(
        *span, "block", F.max("_hi").over(before(span, "block")).alias("_earlier"))
    done = F.greatest("lo", F.max("hi").over(before([*span, "block"], "lo", "hi")), "_earlier")
    return inside.join(blocks, [*span, "block"]).withColumn("new_ns", F.greatest(F.col("hi") - done, F.lit(0))).groupBy(*span).agg(
        F.sum("new_ns").alias("covered_ns"))


#: Traces of up to this many spans are merged in one go; larger ones are walked by joins that many tasks share.
SMALL_TRACE = 1000
#: Merged paths are handed on once they hold this many steps.
MERGED_STEPS = 100_000

STEP = pa.struct([("service_name", pa.string()), ("name", pa.string())])
SPAN_FIELDS = [("trace_id", pa.string()), ("span_id", pa.string()), ("link", pa.string()), ("service_name", pa.string()),
               ("name", pa.string()), ("lo", pa.int64()), ("hi", pa.int64())]
MERGED = pa.schema([("path", pa.list_(STEP)), ("spans", pa.int64()), ("total_ns", pa.int64()), ("self_ns", pa.int64()), *SPAN_FIELDS])
MERGED_DDL = ("path array<struct<service_name:string,name:string>>, spans bigint, total_ns bigint, self_ns bigint, "
              "trace_id string, span_id string, link string, service_name string, name string, lo bigint, hi bigint")


def _merge_trace(trace: list[tuple], merged: dict) -> int:
    """Add a whole trace's spans to ``merged`` (path: spans, total and own time) and return how many steps their paths have.

    Only spans below a top are visited, so those in or below a cycle stay out.
    """
    ids = {span[1] for span in trace}
    children = defaultdict(list)
    for span in trace:
        children[span[2] if span[2] in ids else None].append(span)
    steps, found = 0, [((), span) for span in children.pop(None, ())]
    while found:
        above, (_, span_id, _, service, name, lo, hi) = found.pop()
        path, below = (*above, (service, name)), children.get(span_id, ())
        covered, done = 0, lo
        for start, end in sorted((child[5], min(child[6], hi)) for child in below):
            start = max(start, done)
            if start < end:
                covered, done = covered + end - start, end
        sums = merged[path]
        sums[0], sums[1], sums[2] = sums[0] + 1, sums[1] + hi - lo, sums[2] + hi - lo - covered
        steps += len(path)
        found += [(path, child) for child in below]
    return steps


def _merge_small_traces(batches):
    """Merge the traces of a partition sorted by trace; spans of others are passed on as they are.

    Those are the spans of large traces and of the first and the last trace,
    which may go on in the neighbouring partitions.
    """
    def as_they_are(spans):
        while some := list(islice(spans, 10_000)):
            yield pa.RecordBatch.from_pylist([dict(zip(MERGED.names[4:], span)) for span in some], MERGED)

    def paths():
        return pa.RecordBatch.from_pylist([
            {"path": [dict(zip(("service_name", "name"), step)) for step in path], "spans": n, "total_ns": total, "self_ns": own}
            for path, (n, total, own) in merged.items()], MERGED)

    rows = (span for batch in batches for span in zip(*[column.to_pylist() for column in batch.columns]))
    merged, steps, before, first = defaultdict(lambda: [0, 0, 0]), 0, [], True
    for trace_id, spans in groupby(rows, key=lambda span: span[0]):
        if before:  # another trace follows, so this one is whole
            steps += _merge_trace(before, merged)
        before = list(islice(spans, SMALL_TRACE + 1))
        if first or len(before) > SMALL_TRACE:
            yield from as_they_are(chain(before, spans))
            before, first = [], False
        if steps > MERGED_STEPS:
            yield paths()
            merged.clear()
            steps = 0
    yield from as_they_are(iter(before))
    yield paths()


def flame_graph(spans: DataFrame) -> DataFrame:
    """All traces merged by call path: spans, their total time and the time outside their children.

    A path lists service and name of every span from the top of its trace down.
    Spans in or below a cycle of parent links have no path and are left out.
    Spans without both times, or that end before they start, count with no time.

    Spans are brought together by trace once, where small traces are merged
    right away. Large ones are spread over partitions and walked by joins.
    """
    timed = (F.col("start_ns") != 0) & (F.col("end_ns") > F.col("start_ns"))
    rows = spans.select("trace_id", "span_id", parent_link(), "service_name", "name",
                        F.when(timed, F.col("start_ns")).otherwise(0).alias("lo"), F.when(timed, F.col("end_ns")).otherwise(0).alias("hi"))
    merged = cut(rows.repartitionByRange("trace_id", "span_id").sortWithinPartitions("trace_id").mapInArrow(
        _merge_small_traces, MERGED_DDL))
    walked = _walked_flame_graph(merged.where("path is null").select(*rows.columns))
    return merged.where("path is not null").select(*walked.columns).unionByName(walked).groupBy("path").agg(
        *[F.sum(c).alias(c) for c in ("spans", "total_ns", "self_ns")])


def _walked_flame_graph(rows: DataFrame) -> DataFrame:
    """The flame graph of traces of any size, by joins."""
    nodes = numbered(rows.withColumn("is_root", F.col("link").isNull())).drop("trace_id", "span_id")
    # Paths would grow without end in a cycle, so such spans are found first.
    endless = cut(climb(nodes).where("depth is null").select("node"))
    tree = nodes.join(endless, "node", "left_anti")
    covered = _covered_by_children(tree.where("lo < hi"))
    paths = climb(tree.withColumn("path", F.array(F.struct("service_name", "name"))).withColumn(
        "ns", F.col("hi") - F.col("lo")), narrow=("path",), keep=("ns",))
    return paths.join(covered, "node", "left").groupBy("path").agg(
        F.count(F.lit(1)).alias("spans"), F.sum("ns").alias("total_ns"),
        F.sum(F.col("ns") - F.coalesce("covered_ns", F.lit(0))).alias("self_ns"))


def root_cause_candidates(spans: DataFrame) -> DataFrame:
    """Rank services per hour by the error chains they start.

    A failed span (status 2) whose children include no failed span is an origin
    of its error. Walking up through failed parents gives how many failed
    ancestors the error reached; an origin is credited 1 plus that number.
    Services are ranked per hour of the origin's end by their total credit.
    """
    from tracemetrics.functions.timefn import hour_start_ns
    failed = spans.where(F.col("status_code") == 2).select(
        "trace_id", "span_id", "parent_span_id", "service_name", "end_ns")
    failed_parents = failed.select("trace_id", F.col("span_id").alias("parent_span_id"),
                                   F.col("span_id").alias("link"))
    nodes = failed.join(failed_parents, ["trace_id", "parent_span_id"], "left").select(
        "trace_id", "span_id", "parent_span_id", "link")
    chains = walk_to_top(nodes)
    with_child = failed.select("trace_id", F.col("parent_span_id").alias("span_id")).distinct()
    origins = failed.join(with_child, ["trace_id", "span_id"], "left_anti").join(chains, ["trace_id", "span_id"])
    per = origins.groupBy(hour_start_ns("end_ns").alias("hour_start"), "service_name").agg(
        F.count(F.lit(1)).alias("origin_errors"),
        F.sum(F.coalesce(F.col("depth"), F.lit(0))).alias("propagated"),
    ).withColumn("score", F.col("origin_errors") + F.col("propagated"))
    w = Window.partitionBy("hour_start").orderBy(F.col("score").desc(), F.col("service_name").asc_nulls_last())
    return per.withColumn("rank", F.row_number().over(w)).select(
        "hour_start", "rank", "service_name", "origin_errors", "propagated", "score")


# Executors need no copy of this package: the functions that run there travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
