"""Trace-level analytics over de-duplicated spans.

Everything is an aggregation or an equi-join on trace and span ids. Joins use
(trace_id, span_id) as the key, never trace_id alone, so one huge trace is
spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tracemetrics.functions.attributes import attribute_text
from tracemetrics.functions.timefn import hour_start_ns

CALLER_KINDS = (3, 4)
CALLEE_KINDS = (2, 5)


def orphans(spans: DataFrame) -> DataFrame:
    """Spans with a non-empty parent id that matches no span of their trace."""
    ids = spans.select("trace_id", F.col("span_id").alias("parent_span_id")).distinct()
    return spans.where(F.col("parent_span_id") != F.lit("")).join(
        ids, ["trace_id", "parent_span_id"], "left_anti")


def trace_summary(spans: DataFrame) -> DataFrame:
    """One row per trace: counts, root span, time range and orphan count."""
    is_root = (F.col("parent_span_id") == F.lit("")) & (F.col("start_ns") != 0)
    summary = spans.groupBy("trace_id").agg(
        F.count(F.lit(1)).alias("spans"),
        F.count_distinct("service_name").alias("services"),
        F.min_by(F.when(is_root, F.struct("span_id", "service_name", "name")),
                 F.when(is_root, F.struct("start_ns", "span_id"))).alias("root"),
        F.min(F.when(F.col("start_ns") != 0, F.col("start_ns"))).alias("start_ns"),
        F.max(F.when(F.col("end_ns") != 0, F.col("end_ns"))).alias("end_ns"),
        F.count_if(F.col("status_code") == 2).alias("error_spans"),
    )
    orphan_counts = orphans(spans).groupBy("trace_id").agg(F.count(F.lit(1)).alias("orphans"))
    return summary.join(orphan_counts, "trace_id", "left").select(
        "trace_id", "spans", "services",
        F.col("root.span_id").alias("root_span_id"), F.col("root.service_name").alias("root_service"),
        F.col("root.name").alias("root_name"), "start_ns", "end_ns",
        (F.col("end_ns") - F.col("start_ns")).alias("duration_ns"), "error_spans",
        F.coalesce(F.col("orphans"), F.lit(0)).cast("long").alias("orphans"),
    )


def slowest_traces(summary: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` longest traces per root service (a top-k report)."""
    ok = summary.where(F.col("root_span_id").isNotNull() & F.col("duration_ns").isNotNull())
    w = Window.partitionBy("root_service").orderBy(F.col("duration_ns").desc(), F.col("trace_id").asc())
    return ok.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        "root_service", "rank", "trace_id", "duration_ns", "spans", "root_name")


def parent_child_pairs(spans: DataFrame, child_filter=None, parent_filter=None) -> DataFrame:
    """Join each span to its parent in the same trace (``p_*`` and ``c_*`` columns)."""
    cols = ["trace_id", "span_id", "parent_span_id", "service_name", "kind", "start_ns", "end_ns", "status_code"]
    parent = spans.select(*cols)
    child = spans.select(*cols)
    if parent_filter is not None:
        parent = parent.where(parent_filter)
    if child_filter is not None:
        child = child.where(child_filter)
    p = parent.select(*[F.col(c).alias("p_" + c) for c in cols])
    c = child.select(*[F.col(c).alias("c_" + c) for c in cols])
    return p.join(c, (F.col("p_trace_id") == F.col("c_trace_id")) & (F.col("p_span_id") == F.col("c_parent_span_id")))


def service_graph(spans: DataFrame) -> DataFrame:
    """Calls, failures and latency per caller and callee service per hour of the caller's end."""
    pairs = parent_child_pairs(
        spans,
        child_filter=F.col("kind").isin(list(CALLEE_KINDS)),
        parent_filter=F.col("kind").isin(list(CALLER_KINDS)),
    )
    return graph_edges(pairs)


def graph_calls(spans: DataFrame) -> DataFrame:
    """Every call between services, and from client spans to peers that send no spans.

    An untraced peer is named by the caller's ``peer.service`` attribute
    (connection 'virtual_node'), else by ``db.system`` ('database').
    """
    pairs = parent_child_pairs(spans, child_filter=F.col("kind").isin(list(CALLEE_KINDS)),
                               parent_filter=F.col("kind").isin(list(CALLER_KINDS)))
    traced = pairs.select(
        F.col("p_service_name").alias("client"), F.col("c_service_name").alias("server"), _connection(),
        F.col("p_start_ns").alias("start_ns"), F.col("p_end_ns").alias("end_ns"), _failed_pair().alias("failed"))
    callees = spans.where(F.col("kind").isin(list(CALLEE_KINDS))).select(
        "trace_id", F.col("parent_span_id").alias("span_id"))
    lone = spans.where(F.col("kind") == 3).join(callees, ["trace_id", "span_id"], "left_anti")
    peer, database = (F.nullif(attribute_text("attributes", key), F.lit("")) for key in ("peer.service", "db.system"))
    untraced = lone.select(
        F.col("service_name").alias("client"), F.coalesce(peer, database).alias("server"),
        F.when(peer.isNotNull(), F.lit("virtual_node")).otherwise(F.lit("database")).alias("connection"),
        "start_ns", "end_ns", (F.col("status_code") == 2).alias("failed")).where(F.col("server").isNotNull())
    return traced.unionByName(untraced).where((F.col("start_ns") != 0) & (F.col("end_ns") != 0))


def _failed_pair() -> Column:
    return (F.col("p_status_code") == 2) | (F.col("c_status_code") == 2)


def _connection() -> Column:
    messaging = (F.col("p_kind") == 4) & (F.col("c_kind") == 5)
    return F.when(messaging, F.lit("messaging")).otherwise(F.lit("")).alias("connection")


def graph_edges(pairs: DataFrame) -> DataFrame:
    return edge_totals(exact_edges(pairs))


def exact_edges(pairs: DataFrame) -> DataFrame:
    """Paired spans summed per hour and edge. The sums of times are exact decimals, so that they can be added up further."""
    def length(side: str) -> Column:
        return F.col(f"{side}_end_ns").cast("decimal(19,0)") - F.col(f"{side}_start_ns").cast("decimal(19,0)")
    return pairs.groupBy(
        hour_start_ns("p_end_ns").alias("hour_start"),
        F.col("p_service_name").alias("client_service"),
        F.col("c_service_name").alias("server_service"),
        _connection(),
    ).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(_failed_pair()).alias("failed"),
        F.sum(length("p")).alias("client_sum_ns"),
        F.sum(length("c")).alias("server_sum_ns"),
    )


def edge_totals(edges: DataFrame) -> DataFrame:
    """Edges with their sums of times as longs.

    A span that lacks its start or end counts with the whole time since 1970, so
    six of them in one hour exceed a long; such a sum is NULL rather than wrong.
    """
    return edges.withColumns({c: F.col(c).try_cast("long") for c in ("client_sum_ns", "server_sum_ns")})


def clock_skew_pairs(spans: DataFrame) -> DataFrame:
    """Parent/child service pairs whose children fall outside the parent's interval."""
    nonzero = (F.col("start_ns") != 0) & (F.col("end_ns") != 0)
    pairs = parent_child_pairs(spans, child_filter=nonzero & (F.col("kind") != 5), parent_filter=nonzero)
    skew = F.greatest(F.col("p_start_ns") - F.col("c_start_ns"), F.col("c_end_ns") - F.col("p_end_ns"), F.lit(0))
    skewed = (F.col("c_start_ns") < F.col("p_start_ns")) | (F.col("c_end_ns") > F.col("p_end_ns"))
    return pairs.groupBy(
        F.col("p_service_name").alias("parent_service"), F.col("c_service_name").alias("child_service"),
    ).agg(F.count(F.lit(1)).alias("pairs"), F.count_if(skewed).alias("skewed"), F.max(skew).alias("max_skew_ns"))


def duplicate_spans(spans: DataFrame) -> DataFrame:
    """Span ids landed more than once, with how many distinct versions the copies hold."""
    version = F.struct("name", "kind", "start_ns", "end_ns", "status_code", "service_name")
    return spans.groupBy("trace_id", "span_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(version).alias("versions"),
        F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"),
    ).where(F.col("copies") > 1)


def tail_sample(spans: DataFrame, slow_ns: int = 250_000_000, threshold: str = "e0000000000000") -> DataFrame:
    """Spans of the traces worth archiving, with the reason and the trace's weight.

    A trace is kept whole when it holds a failed span ('error'), lasts longer
    than ``slow_ns`` ('slow'), or the last 14 characters of its id reach
    ``threshold`` as text ('share'). The decision depends on the trace alone, so
    every run and every cluster keeps the same traces. ``weight`` is the number of
    traces that a kept one stands for, with ids taken as random hex digits.
    """
    id_space = 16 ** 14
    share_weight = id_space / (id_space - int(threshold, 16))
    duration = (F.max(F.when(F.col("end_ns") != 0, F.col("end_ns")))
                - F.min(F.when(F.col("start_ns") != 0, F.col("start_ns"))))
    reason = (F.when(F.count_if(F.col("status_code") == 2) > 0, F.lit("error"))
              .when(duration > slow_ns, F.lit("slow"))
              .when(F.lower(F.right("trace_id", F.lit(14))) >= F.lit(threshold), F.lit("share")))
    kept = spans.groupBy("trace_id").agg(reason.alias("reason")).where(F.col("reason").isNotNull())
    weight = F.when(F.col("reason") == "share", F.lit(share_weight)).otherwise(F.lit(1.0))
    return spans.join(kept, "trace_id").withColumn("weight", weight)
