"""Queries over the landed ``spans`` table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from tracemetrics.operators import approx, clocks, graph, prometheus, reports, shapes, spans as sp, temporality, traces
from tracemetrics.session import checkpoint_root
from tracemetrics.sources import tables

EXEMPLAR_SLOW_LE = ("250", "+Inf")


def _spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.spans(spark, tables_dir)


def _dedup(spark: SparkSession, tables_dir: str, by_content: bool = False) -> DataFrame:
    """Latest version of each span; ``by_content`` for queries that report attributes or events."""
    return sp.dedup_spans(_spans(spark, tables_dir), by_content)


def span_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The span table after merging the landed rows batch by batch: one latest version per span id."""
    from tracemetrics.plans.incremental import span_upsert_job
    return span_upsert_job(spark, tables_dir).select(
        "trace_id", "span_id", "parent_span_id", "name", "kind", "start_ns", "end_ns", "status_code",
        "service_name", "ingested_at")


def span_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.span_dimensions(_spans(spark, tables_dir))


def span_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.span_metrics(_spans(spark, tables_dir))


def span_exemplars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.span_exemplars(_spans(spark, tables_dir))


def weighted_exemplars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A few spans per hourly metric point, slow ones more likely, weighted so that totals can be estimated from them."""
    return sp.weighted_exemplars(_dedup(spark, tables_dir, by_content=True))


def event_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sp.event_metrics(_spans(spark, tables_dir))


def span_metrics_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temporality.cumulative_totals(span_metrics(spark, tables_dir))


def span_metrics_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prometheus.span_metrics_series(span_metrics_cumulative(spark, tables_dir))


def bucket_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prometheus.bucket_quantiles(span_metrics(spark, tables_dir))


def endpoint_red(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.endpoint_red(_dedup(spark, tables_dir, by_content=True))


def error_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.error_breakdown(_dedup(spark, tables_dir, by_content=True))


def exception_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.exception_top(_dedup(spark, tables_dir, by_content=True))


def trace_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.trace_summary(_dedup(spark, tables_dir))


def slowest_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.slowest_traces(trace_summary(spark, tables_dir))


def instance_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.instance_latency(_dedup(spark, tables_dir, by_content=True))


def orphan_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.orphans(_dedup(spark, tables_dir)).select(
        "trace_id", "span_id", "parent_span_id", "service_name", "name")


def duplicate_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.duplicate_spans(_spans(spark, tables_dir))


def span_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.span_ancestry(_dedup(spark, tables_dir))


def trace_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which request flows exist, and how common, failing and slow each is."""
    return shapes.trace_shapes(_dedup(spark, tables_dir))


def host_clock_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each host's clock is off, from the calls between hosts."""
    return clocks.clock_offsets(clocks.host_calls(tables.read_table(spark, tables_dir, "host_spans")))


def service_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.service_graph(_dedup(spark, tables_dir))


def service_graph_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service graph as cumulative metric series, databases and untraced peers included."""
    calls = traces.graph_calls(_dedup(spark, tables_dir, by_content=True))
    return prometheus.service_graph_series(temporality.cumulative_edges(calls))


def downstream_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = service_graph(spark, tables_dir).where(
        (F.col("calls") > 0) & F.col("client_service").isNotNull() & F.col("server_service").isNotNull())
    return graph.downstream_closure(edges)


def critical_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.critical_path(_dedup(spark, tables_dir))


def trace_flame_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each call path ran over all traces, its total time and the time spent in itself."""
    return graph.flame_graph(_dedup(spark, tables_dir))


def clock_skew_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traces.clock_skew_pairs(_dedup(spark, tables_dir))


def late_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_spans(_spans(spark, tables_dir))


def attribute_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.attribute_key_profile(_dedup(spark, tables_dir, by_content=True))


def service_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.service_inventory(_dedup(spark, tables_dir, by_content=True))


def service_name_hygiene(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.service_name_hygiene(_spans(spark, tables_dir))


def apdex_scores(spark: SparkSession, tables_dir: str, threshold_ms: float = 100.0) -> DataFrame:
    return reports.apdex_scores(_dedup(spark, tables_dir), threshold_ms)


def latency_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latency_anomalies(_dedup(spark, tables_dir))


def request_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.request_forecast(_dedup(spark, tables_dir))


def latency_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.latency_quantiles(_dedup(spark, tables_dir))


def latency_summary_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latency quantiles per service over the last six hours, for each hour, from stored five-minute sketches alone."""
    windows = f"{checkpoint_root(spark)}/latency-sketches-{uuid.uuid4().hex}"
    approx.store_sketches(approx.latency_sketches(_spans(spark, tables_dir)), windows)
    return approx.merged_quantiles(spark.read.parquet(windows))


def distinct_traces_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.distinct_traces(_spans(spark, tables_dir))


def attribute_cardinality_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.attribute_cardinality(_spans(spark, tables_dir))


def heavy_span_names_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.heavy_span_names(_spans(spark, tables_dir))


def exemplar_traces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exemplars of the slowest buckets joined to the summary of their whole trace.

    Only traces named by an exemplar are summarised: the de-duplicated spans are
    semi-joined to the exemplar trace ids before the per-trace aggregation.
    """
    ex = span_exemplars(spark, tables_dir).where(F.col("le").isin(*EXEMPLAR_SLOW_LE))
    ids = ex.select("trace_id").distinct()
    summary = traces.trace_summary(_dedup(spark, tables_dir).join(ids, "trace_id", "left_semi"))
    return ex.drop("duration_ns").join(summary.select("trace_id", "root_service", "root_name", "duration_ns", "spans", "error_spans"),
                   "trace_id").select(
        "window_start", *sp.DIMENSIONS, "le", "trace_id", "root_service", "root_name", "duration_ns", "spans",
        "error_spans")


def trace_export(spark: SparkSession, tables_dir: str, max_spans: int = 100) -> DataFrame:
    """Landed spans re-published as OTLP/JSON export messages of at most ``max_spans`` spans."""
    from tracemetrics.operators.export import encode_traces
    return encode_traces(_spans(spark, tables_dir), max_spans)


def database_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which statements each service sends to its databases, how often and how long they take."""
    return reports.database_load(_dedup(spark, tables_dir, by_content=True))


def trace_tail_sampling(spark: SparkSession, tables_dir: str, slow_ns: int = 250_000_000,
                        threshold: str = "e0000000000000") -> DataFrame:
    """Archive failed, slow and a share of all other traces whole, with all columns of their spans."""
    archive = f"{checkpoint_root(spark)}/trace-archive-{uuid.uuid4().hex}"
    traces.tail_sample(_dedup(spark, tables_dir, by_content=True), slow_ns, threshold).write.parquet(archive)
    return spark.read.parquet(archive).select(
        "trace_id", "span_id", "parent_span_id", "service_name", "name", "kind", "start_ns", "end_ns", "status_code",
        "reason", "weight")


# Reference SQL (DuckDB, tables as views under their names) for the queries
# whose result plain SQL states directly; tests compare the queries with it.

_DEDUP = """WITH d AS (
  SELECT * FROM spans QUALIFY row_number() OVER (
    PARTITION BY trace_id, span_id
    ORDER BY ingested_at DESC, end_ns DESC, start_ns DESC, status_code DESC, name DESC,
      service_name DESC NULLS LAST, kind DESC, parent_span_id DESC, status_message DESC NULLS LAST,
      scope_name DESC NULLS LAST, scope_version DESC NULLS LAST, len(attributes) DESC NULLS LAST,
      len(resource_attributes) DESC NULLS LAST, len(events) DESC NULLS LAST) = 1)
"""

_HOUR = "make_timestamp(((end_ns // 1000) // 3600000000) * 3600000000)"

SPAN_UPSERT_SQL = _DEDUP + """SELECT trace_id, span_id, parent_span_id, name, kind, start_ns, end_ns, status_code,
  service_name, ingested_at FROM d"""

DUPLICATE_SPANS_SQL = """SELECT trace_id, span_id, count(*) AS copies,
  count(DISTINCT (name, kind, start_ns, end_ns, status_code, service_name)) AS versions,
  min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
FROM spans GROUP BY trace_id, span_id HAVING count(*) > 1"""

ORPHAN_SPANS_SQL = _DEDUP + """SELECT c.trace_id, c.span_id, c.parent_span_id, c.service_name, c.name FROM d c
WHERE c.parent_span_id <> '' AND NOT EXISTS (
  SELECT 1 FROM d p WHERE p.trace_id = c.trace_id AND p.span_id = c.parent_span_id)"""

ENDPOINT_RED_SQL = _DEDUP + f"""SELECT {_HOUR} AS hour_start, service_name, name AS span_name,
  count(*) AS requests, count(*) FILTER (WHERE status_code = 2) AS errors,
  avg((end_ns - start_ns) / 1e6) AS mean_ms, max((end_ns - start_ns) / 1e6) AS max_ms
FROM d WHERE kind = 2 AND start_ns <> 0 AND end_ns <> 0 GROUP BY ALL"""

LATE_SPANS_SQL = f"""SELECT {_HOUR} AS hour_start, service_name, count(*) AS rows,
  count(*) FILTER (WHERE (epoch_us(ingested_at) - end_ns // 1000) / 1e6 > 300) AS late,
  count(*) FILTER (WHERE (epoch_us(ingested_at) - end_ns // 1000) / 1e6 < 0) AS early,
  max((epoch_us(ingested_at) - end_ns // 1000) / 1e6) AS max_delay_s
FROM spans WHERE end_ns <> 0 GROUP BY ALL"""

APDEX_SCORES_SQL = _DEDUP + f""", s AS (
  SELECT {_HOUR} AS hour_start, service_name, (end_ns - start_ns) / 1e6 AS ms, status_code FROM d
  WHERE kind = 2 AND start_ns <> 0 AND end_ns <> 0),
c AS (SELECT hour_start, service_name,
  count(*) FILTER (WHERE NOT (status_code = 2 OR ms > 400) AND ms <= 100) AS satisfied,
  count(*) FILTER (WHERE NOT (status_code = 2 OR ms > 400) AND ms > 100) AS tolerating,
  count(*) FILTER (WHERE status_code = 2 OR ms > 400) AS frustrated FROM s GROUP BY ALL)
SELECT *, (satisfied + tolerating / 2.0) / (satisfied + tolerating + frustrated) AS apdex FROM c"""

SERVICE_GRAPH_SQL = _DEDUP + """SELECT make_timestamp(((p.end_ns // 1000) // 3600000000) * 3600000000) AS hour_start,
  p.service_name AS client_service, c.service_name AS server_service,
  CASE WHEN p.kind = 4 AND c.kind = 5 THEN 'messaging' ELSE '' END AS connection,
  count(*) AS calls, count(*) FILTER (WHERE p.status_code = 2 OR c.status_code = 2) AS failed,
  TRY_CAST(sum(p.end_ns - p.start_ns) AS BIGINT) AS client_sum_ns, TRY_CAST(sum(c.end_ns - c.start_ns) AS BIGINT) AS server_sum_ns
FROM d p JOIN d c ON p.trace_id = c.trace_id AND c.parent_span_id = p.span_id
WHERE p.kind IN (3, 4) AND c.kind IN (2, 5) GROUP BY ALL"""

CLOCK_SKEW_PAIRS_SQL = _DEDUP + """SELECT p.service_name AS parent_service, c.service_name AS child_service,
  count(*) AS pairs,
  count(*) FILTER (WHERE c.start_ns < p.start_ns OR c.end_ns > p.end_ns) AS skewed,
  max(greatest(p.start_ns - c.start_ns, c.end_ns - p.end_ns, 0)) AS max_skew_ns
FROM d p JOIN d c ON p.trace_id = c.trace_id AND c.parent_span_id = p.span_id
WHERE c.kind <> 5 AND p.start_ns <> 0 AND p.end_ns <> 0 AND c.start_ns <> 0 AND c.end_ns <> 0 GROUP BY ALL"""

TRACE_SUMMARY_SQL = _DEDUP + """, ids AS (SELECT trace_id, span_id FROM d),
orph AS (SELECT c.trace_id, count(*) AS orphans FROM d c WHERE c.parent_span_id <> ''
  AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.trace_id = c.trace_id AND ids.span_id = c.parent_span_id) GROUP BY 1),
root AS (SELECT trace_id, span_id AS root_span_id, service_name AS root_service, name AS root_name FROM d
  WHERE parent_span_id = '' AND start_ns <> 0
  QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY start_ns, span_id) = 1),
agg AS (SELECT trace_id, count(*) AS spans, count(DISTINCT service_name) AS services,
  min(start_ns) FILTER (WHERE start_ns <> 0) AS start_ns, max(end_ns) FILTER (WHERE end_ns <> 0) AS end_ns,
  count(*) FILTER (WHERE status_code = 2) AS error_spans FROM d GROUP BY 1)
SELECT agg.trace_id, spans, services, root_span_id, root_service, root_name, start_ns, end_ns,
  end_ns - start_ns AS duration_ns, error_spans, coalesce(orphans, 0) AS orphans
FROM agg LEFT JOIN root USING (trace_id) LEFT JOIN orph USING (trace_id)"""

SERVICE_NAME_HYGIENE_SQL = """WITH r AS (
  SELECT service_name AS s,
    len(list_filter(coalesce(resource_attributes, []), lambda a: a.key = 'service.name')) AS n,
    list_filter(coalesce(resource_attributes, []), lambda a: a.key = 'service.name')[1] AS first FROM spans),
reasons AS (
  SELECT 'missing' AS reason FROM r WHERE s IS NULL
  UNION ALL SELECT 'empty' FROM r WHERE s = ''
  UNION ALL SELECT 'padded_or_cased' FROM r WHERE s <> lower(regexp_replace(s, '^\\s+|\\s+$', '', 'g'))
  UNION ALL SELECT 'repeated_key' FROM r WHERE n > 1
  UNION ALL SELECT 'not_text' FROM r WHERE first IS NOT NULL AND first.value.stringValue IS NULL)
SELECT reason, count(*) AS rows FROM reasons GROUP BY 1"""

SPAN_METRICS_SQL = """WITH s AS (
  SELECT make_timestamp(((end_ns // 1000) // 15000000) * 15000000) AS window_start,
    service_name, name AS span_name,
    CASE kind WHEN 1 THEN 'SPAN_KIND_INTERNAL' WHEN 2 THEN 'SPAN_KIND_SERVER' WHEN 3 THEN 'SPAN_KIND_CLIENT'
      WHEN 4 THEN 'SPAN_KIND_PRODUCER' WHEN 5 THEN 'SPAN_KIND_CONSUMER' ELSE 'SPAN_KIND_UNSPECIFIED' END AS span_kind,
    coalesce(
      (SELECT coalesce(a.value.stringValue, a.value.intValue, a.value.boolValue, a.value.doubleValue)
       FROM (SELECT unnest(list_filter(coalesce(attributes, []), lambda x: x.key = 'http.method')[1:1]) AS a)),
      (SELECT coalesce(a.value.stringValue, a.value.intValue, a.value.boolValue, a.value.doubleValue)
       FROM (SELECT unnest(list_filter(coalesce(resource_attributes, []), lambda x: x.key = 'http.method')[1:1]) AS a)),
      'GET') AS http_method,
    coalesce(
      (SELECT coalesce(a.value.stringValue, a.value.intValue, a.value.boolValue, a.value.doubleValue)
       FROM (SELECT unnest(list_filter(coalesce(attributes, []), lambda x: x.key = 'http.status_code')[1:1]) AS a)),
      (SELECT coalesce(a.value.stringValue, a.value.intValue, a.value.boolValue, a.value.doubleValue)
       FROM (SELECT unnest(list_filter(coalesce(resource_attributes, []), lambda x: x.key = 'http.status_code')[1:1])
             AS a))) AS http_status_code,
    greatest(end_ns - start_ns, 0) AS d
  FROM spans WHERE service_name IS NOT NULL AND start_ns <> 0 AND end_ns <> 0)
SELECT window_start, window_start + INTERVAL 15 SECOND AS window_end, service_name, span_name, span_kind,
  http_method, http_status_code, count(*) AS calls, sum(d)::BIGINT AS sum_ns,
  [count(*) FILTER (WHERE d <= 100000), count(*) FILTER (WHERE d <= 1000000),
   count(*) FILTER (WHERE d <= 2000000), count(*) FILTER (WHERE d <= 6000000),
   count(*) FILTER (WHERE d <= 10000000), count(*) FILTER (WHERE d <= 100000000),
   count(*) FILTER (WHERE d <= 250000000), count(*)] AS buckets
FROM s GROUP BY ALL"""


def latency_changepoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.latency_changepoints(_dedup(spark, tables_dir))


def root_cause_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.root_cause_candidates(_dedup(spark, tables_dir))

_TEXT = "coalesce(({a}).value.stringValue, ({a}).value.intValue, ({a}).value.boolValue, ({a}).value.doubleValue)"

ERROR_BREAKDOWN_SQL = _DEDUP + f""", s AS (
  SELECT {_HOUR} AS hour_start, service_name,
    list_filter(coalesce(attributes, []), lambda a: a.key = 'http.response.status_code')[1] AS st FROM d
  WHERE kind = 2 AND end_ns <> 0),
c AS (SELECT hour_start, service_name,
  CASE WHEN regexp_full_match(coalesce(st.value.intValue, st.value.stringValue), '[1-5][0-9][0-9]')
    THEN substr(coalesce(st.value.intValue, st.value.stringValue), 1, 1) || 'xx' ELSE 'none' END AS status_class
  FROM s)
SELECT hour_start, service_name, status_class, count(*) AS spans,
  count(*) / sum(count(*)) OVER (PARTITION BY hour_start, service_name) AS share
FROM c GROUP BY hour_start, service_name, status_class"""

EXCEPTION_TOP_SQL = _DEDUP + f""", e AS (
  SELECT service_name, unnest(events) AS ev FROM d),
x AS (
  SELECT service_name,
    {_TEXT.format(a="list_filter(coalesce(ev.attributes, []), lambda a: a.key = 'exception.type')[1]")} AS t,
    {_TEXT.format(a="list_filter(coalesce(ev.attributes, []), lambda a: a.key = 'exception.message')[1]")} AS m
  FROM e WHERE ev.name = 'exception'),
types AS (SELECT service_name, t AS exception_type, count(*) AS events FROM x WHERE t IS NOT NULL GROUP BY ALL),
msgs AS (SELECT service_name, t, m, count(*) AS n FROM x WHERE t IS NOT NULL AND m IS NOT NULL GROUP BY ALL),
top AS (SELECT service_name, t, m AS top_message FROM msgs
  QUALIFY row_number() OVER (PARTITION BY service_name, t ORDER BY n DESC, m) = 1),
ranked AS (SELECT types.*, row_number() OVER (PARTITION BY types.service_name
    ORDER BY events DESC, exception_type) AS rank FROM types)
SELECT r.service_name, r.rank::INT AS rank, r.exception_type, r.events, top.top_message FROM ranked r
LEFT JOIN top ON r.service_name IS NOT DISTINCT FROM top.service_name AND r.exception_type = top.t
WHERE r.rank <= 5"""

INSTANCE_LATENCY_SQL = _DEDUP + f""", s AS (
  SELECT {_HOUR} AS hour_start, service_name,
    (list_filter(coalesce(resource_attributes, []), lambda a: a.key = 'service.instance.id')[1]).value.stringValue
      AS instance_id, (end_ns - start_ns) / 1e6 AS ms
  FROM d WHERE kind = 2 AND start_ns <> 0 AND end_ns <> 0 AND service_name IS NOT NULL),
svc AS (SELECT hour_start, service_name, avg(ms) AS service_mean_ms FROM s GROUP BY ALL),
inst AS (SELECT hour_start, service_name, instance_id, count(*) AS requests, avg(ms) AS mean_ms FROM s GROUP BY ALL)
SELECT inst.*, service_mean_ms, CASE WHEN service_mean_ms <> 0 THEN mean_ms / service_mean_ms END AS ratio
FROM inst JOIN svc USING (hour_start, service_name)"""

ATTRIBUTE_KEY_PROFILE_SQL = _DEDUP + f""", a AS (
  SELECT service_name, trace_id, span_id, unnest(coalesce(attributes, [])) AS kv,
    generate_subscripts(coalesce(attributes, []), 1) AS pos FROM d),
per_span AS (
  SELECT service_name, trace_id, span_id, kv.key AS key, count(*) AS n,
    arg_min({_TEXT.format(a="kv")}, pos) AS first_text FROM a GROUP BY ALL)
SELECT service_name, key, count(*) AS spans, count(*) FILTER (WHERE n > 1) AS repeated,
  count(DISTINCT first_text) AS distinct_values, max(length(first_text))::INT AS max_length
FROM per_span GROUP BY service_name, key"""

SERVICE_INVENTORY_SQL = _DEDUP + """, s AS (
  SELECT service_name, start_ns, end_ns,
    (list_filter(coalesce(resource_attributes, []), lambda a: a.key = 'service.instance.id')[1]).value.stringValue AS inst,
    (list_filter(coalesce(resource_attributes, []), lambda a: a.key = 'service.version')[1]).value.stringValue AS ver,
    (list_filter(coalesce(resource_attributes, []), lambda a: a.key = 'telemetry.sdk.language')[1]).value.stringValue
      AS lang
  FROM d WHERE service_name IS NOT NULL)
SELECT service_name,
  make_timestamp(min(start_ns) FILTER (WHERE start_ns <> 0) // 1000) AS first_seen,
  make_timestamp(max(end_ns) FILTER (WHERE end_ns <> 0) // 1000) AS last_seen,
  count(*) AS spans, count(DISTINCT inst) AS instances,
  coalesce(array_to_string(list_sort(list_distinct(list(ver) FILTER (WHERE ver IS NOT NULL))), ','), '')
    AS versions,
  coalesce(array_to_string(list_sort(list_distinct(list(lang) FILTER (WHERE lang IS NOT NULL))), ','), '')
    AS languages
FROM s GROUP BY service_name"""

LATENCY_ANOMALIES_SQL = _DEDUP + """, per AS (
  SELECT service_name, make_timestamp(((end_ns // 1000) // 300000000) * 300000000) AS window_start,
    count(*) AS spans, avg((end_ns - start_ns) / 1e6) AS mean_ms
  FROM d WHERE kind = 2 AND start_ns <> 0 AND end_ns <> 0 AND service_name IS NOT NULL GROUP BY ALL),
b AS (SELECT *,
  count(mean_ms) OVER w AS nb, avg(mean_ms) OVER w AS base_mean, stddev_pop(mean_ms) OVER w AS base_std
  FROM per WINDOW w AS (PARTITION BY service_name ORDER BY window_start ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING))
SELECT service_name, window_start, spans, mean_ms, base_mean, base_std,
  CASE WHEN nb >= 6 AND base_std <> 0 THEN (mean_ms - base_mean) / base_std END AS z,
  coalesce(nb >= 6 AND base_std <> 0 AND abs((mean_ms - base_mean) / base_std) > 3, false) AS anomaly
FROM b"""

SLOWEST_TRACES_SQL = TRACE_SUMMARY_SQL.replace(
    "SELECT agg.trace_id, spans, services,", "SELECT * FROM (SELECT agg.trace_id, spans, services,", 1) + """)
WHERE root_span_id IS NOT NULL AND duration_ns IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY root_service ORDER BY duration_ns DESC, trace_id) <= 10"""
SLOWEST_TRACES_SQL = ("SELECT root_service, row_number() OVER (PARTITION BY root_service ORDER BY duration_ns DESC, "
                      "trace_id)::INT AS rank, trace_id, duration_ns, spans, root_name FROM (" + SLOWEST_TRACES_SQL + ")")

_DIMS_CTE = """WITH s AS (
  SELECT trace_id, span_id, end_ns, events, service_name, name AS span_name,
    CASE kind WHEN 1 THEN 'SPAN_KIND_INTERNAL' WHEN 2 THEN 'SPAN_KIND_SERVER' WHEN 3 THEN 'SPAN_KIND_CLIENT'
      WHEN 4 THEN 'SPAN_KIND_PRODUCER' WHEN 5 THEN 'SPAN_KIND_CONSUMER' ELSE 'SPAN_KIND_UNSPECIFIED' END AS span_kind,
    coalesce(
      (SELECT coalesce(a.value.stringValue, a.value.intValue, a.value.boolValue, a.value.doubleValue)
       FROM (SELECT unnest(list_filter(coalesce(attributes, []), lambda x: x.key = 'http.method')[1:1]) AS a)),
      (SELECT coalesce(a.value.stringValue, a.value.intValue, a.value.boolValue, a.value.doubleValue)
       FROM (SELECT unnest(list_filter(coalesce(resource_attributes, []), lambda x: x.key = 'http.method')[1:1])
             AS a)),
      'GET') AS http_method,
    coalesce(
      (SELECT coalesce(a.value.stringValue, a.value.intValue, a.value.boolValue, a.value.doubleValue)
       FROM (SELECT unnest(list_filter(coalesce(attributes, []), lambda x: x.key = 'http.status_code')[1:1]) AS a)),
      (SELECT coalesce(a.value.stringValue, a.value.intValue, a.value.boolValue, a.value.doubleValue)
       FROM (SELECT unnest(list_filter(coalesce(resource_attributes, []), lambda x: x.key = 'http.status_code')[1:1])
             AS a))) AS http_status_code,
    greatest(end_ns - start_ns, 0) AS duration_ns,
    make_timestamp(((end_ns // 1000) // 15000000) * 15000000) AS window_start
  FROM spans WHERE service_name IS NOT NULL AND start_ns <> 0 AND end_ns <> 0)
"""

SPAN_DIMENSIONS_SQL = _DIMS_CTE + """SELECT trace_id, span_id, service_name, span_name, span_kind, http_method,
  http_status_code FROM s"""

SPAN_EXEMPLARS_SQL = _DIMS_CTE + """, b AS (
  SELECT *, CASE WHEN duration_ns <= 100000 THEN '0.1' WHEN duration_ns <= 1000000 THEN '1'
    WHEN duration_ns <= 2000000 THEN '2' WHEN duration_ns <= 6000000 THEN '6' WHEN duration_ns <= 10000000 THEN '10'
    WHEN duration_ns <= 100000000 THEN '100' WHEN duration_ns <= 250000000 THEN '250' ELSE '+Inf' END AS le FROM s)
SELECT window_start, service_name, span_name, span_kind, http_method, http_status_code, le, trace_id, span_id,
  duration_ns, end_ns FROM b
QUALIFY row_number() OVER (PARTITION BY window_start, service_name, span_name, span_kind, http_method,
  http_status_code, le ORDER BY end_ns DESC, span_id DESC, trace_id DESC) = 1"""

EVENT_METRICS_SQL = _DIMS_CTE + """, e AS (SELECT *, unnest(events) AS ev FROM s WHERE len(events) > 0)
SELECT window_start, service_name, span_name, span_kind, http_method, http_status_code,
  (SELECT coalesce(a.value.stringValue, a.value.intValue, a.value.boolValue, a.value.doubleValue)
   FROM (SELECT unnest(list_filter(coalesce(ev.attributes, []), lambda x: x.key = 'exception.type')[1:1]) AS a))
    AS exception_type,
  (SELECT coalesce(a.value.stringValue, a.value.intValue, a.value.boolValue, a.value.doubleValue)
   FROM (SELECT unnest(list_filter(coalesce(ev.attributes, []), lambda x: x.key = 'exception.message')[1:1]) AS a))
    AS exception_message,
  count(*) AS events
FROM e GROUP BY ALL"""

DOWNSTREAM_CLOSURE_SQL = "WITH RECURSIVE g AS (" + SERVICE_GRAPH_SQL + """),
e AS (SELECT DISTINCT client_service AS s, server_service AS t FROM g
  WHERE calls > 0 AND client_service IS NOT NULL AND server_service IS NOT NULL),
reach(service, downstream, hops) AS (
  SELECT s, t, 1 FROM e
  UNION
  SELECT r.service, e.t, r.hops + 1 FROM reach r JOIN e ON r.downstream = e.s
  WHERE r.hops < (SELECT count(DISTINCT s) + count(DISTINCT t) FROM e))
SELECT service, downstream, min(hops)::INT AS hops FROM reach GROUP BY service, downstream"""

SPAN_ANCESTRY_SQL = "WITH RECURSIVE " + _DEDUP[len("WITH "):] + """, ids AS (SELECT trace_id, span_id, parent_span_id FROM d),
walk(trace_id, span_id, cur, depth, seen, cyc) AS (
  SELECT trace_id, span_id, span_id, 0, [span_id], false FROM ids
  UNION ALL
  SELECT w.trace_id, w.span_id, p.span_id, w.depth + 1, list_append(w.seen, p.span_id),
    list_contains(w.seen, p.span_id)
  FROM walk w JOIN ids c ON c.trace_id = w.trace_id AND c.span_id = w.cur
  JOIN ids p ON p.trace_id = w.trace_id AND p.span_id = c.parent_span_id
  WHERE c.parent_span_id <> '' AND NOT w.cyc),
per AS (
  SELECT trace_id, span_id, bool_or(cyc) AS cyc, arg_max(cur, depth) AS top, max(depth) AS depth FROM walk
  GROUP BY trace_id, span_id)
SELECT per.trace_id, per.span_id, CASE WHEN cyc THEN NULL ELSE top END AS top_span_id,
  CASE WHEN cyc THEN NULL ELSE depth END::INT AS depth,
  CASE WHEN cyc THEN false ELSE t.parent_span_id = '' END AS top_is_root
FROM per LEFT JOIN ids t ON t.trace_id = per.trace_id AND t.span_id = per.top"""

BUCKET_QUANTILES_SQL = "WITH m AS (" + SPAN_METRICS_SQL + """),
h AS (SELECT make_timestamp((epoch_us(window_start) // 3600000000) * 3600000000) AS hour_start, service_name,
    span_kind, [sum(buckets[1]), sum(buckets[2]), sum(buckets[3]), sum(buckets[4]), sum(buckets[5]),
                sum(buckets[6]), sum(buckets[7]), sum(buckets[8])]::DOUBLE[] AS c
  FROM m GROUP BY ALL),
q AS (SELECT h.*, c[8] AS total, qs.q, qs.q * c[8] AS rank,
    list_position(list_transform(c, lambda x: x >= qs.q * c[8]), true) AS i
  FROM h, (VALUES (0.5), (0.9), (0.99)) AS qs(q) WHERE c[8] > 0),
v AS (SELECT hour_start, service_name, span_kind, total, q,
    CASE WHEN i = 8 THEN 250.0 ELSE
      coalesce([0.1, 1, 2, 6, 10, 100, 250][i - 1], 0) + ([0.1, 1, 2, 6, 10, 100, 250][i]
        - coalesce([0.1, 1, 2, 6, 10, 100, 250][i - 1], 0))
        * (rank - coalesce(c[i - 1], 0)) / (c[i] - coalesce(c[i - 1], 0)) END AS value FROM q)
SELECT hour_start, service_name, span_kind, any_value(total)::BIGINT AS total,
  max(value) FILTER (WHERE q = 0.5) AS p50_ms, max(value) FILTER (WHERE q = 0.9) AS p90_ms,
  max(value) FILTER (WHERE q = 0.99) AS p99_ms
FROM v GROUP BY hour_start, service_name, span_kind"""

REQUEST_FORECAST_SQL = _DEDUP + """, hourly AS (
  SELECT service_name, (end_ns // 1000) // 3600000000 AS hr, count(*) AS y FROM d
  WHERE kind = 2 AND end_ns <> 0 AND service_name IS NOT NULL GROUP BY ALL),
f AS (SELECT service_name, min(hr) AS first_hr, max(hr) - min(hr) AS last_h,
    sum(y) AS sy, sum((hr - (SELECT min(hr) FROM hourly h2 WHERE h2.service_name = hourly.service_name)) * y) AS shy
  FROM hourly GROUP BY service_name),
fit AS (SELECT *, (last_h + 1)::DOUBLE AS n, last_h * (last_h + 1) / 2.0 AS sh,
    last_h * (last_h + 1) * (2 * last_h + 1) / 6.0 AS shh FROM f),
coef AS (SELECT *, CASE WHEN n > 1 THEN (n * shy - sh * sy) / (n * shh - sh * sh) ELSE 0.0 END AS slope FROM fit)
SELECT service_name, make_timestamp((first_hr + last_h + k) * 3600000000) AS hour_start, (last_h + k)::INT AS h,
  (sy - slope * sh) / n + slope * (last_h + k) AS predicted, slope, (sy - slope * sh) / n AS intercept
FROM coef, range(1, 7) AS g(k)"""

_DIMS = "service_name, span_name, span_kind, http_method, http_status_code"

SPAN_METRICS_CUMULATIVE_SQL = "WITH m AS (" + SPAN_METRICS_SQL + f"""),
c AS (SELECT *, epoch_us(window_start) // 15000000 AS n FROM m),
act AS (SELECT DISTINCT service_name, n FROM c),
g AS (SELECT service_name, n,
    CASE WHEN lag(n) OVER w IS NULL OR n - lag(n) OVER w > 20 THEN 1 ELSE 0 END AS new_run
  FROM act WINDOW w AS (PARTITION BY service_name ORDER BY n)),
runs AS (SELECT service_name, n,
    sum(new_run) OVER (PARTITION BY service_name ORDER BY n ROWS UNBOUNDED PRECEDING) AS run FROM g),
rl AS (SELECT service_name, run, max(n) AS run_last FROM runs GROUP BY ALL),
cr AS (SELECT c.*, runs.run FROM c JOIN runs USING (service_name, n)),
seg AS (SELECT {_DIMS}, run, min(n) AS first_n FROM cr GROUP BY ALL),
grid AS (
  SELECT seg.*, unnest(generate_series(first_n, least(rl.run_last + 20, (SELECT max(n) FROM c)))) AS n
  FROM seg JOIN rl USING (service_name, run)),
filled AS (
  SELECT grid.*, coalesce(cr.calls, 0) AS calls, coalesce(cr.sum_ns, 0)::HUGEINT AS s,
    coalesce(cr.buckets, [0, 0, 0, 0, 0, 0, 0, 0]) AS b
  FROM grid LEFT JOIN cr ON grid.service_name = cr.service_name AND grid.span_name = cr.span_name
    AND grid.span_kind = cr.span_kind AND grid.http_method = cr.http_method
    AND grid.http_status_code IS NOT DISTINCT FROM cr.http_status_code AND grid.run = cr.run AND grid.n = cr.n)
SELECT make_timestamp(n * 15000000) AS window_start, make_timestamp((n + 1) * 15000000) AS window_end, {_DIMS},
  make_timestamp(first_n * 15000000) AS run_start, (sum(calls) OVER w)::BIGINT AS calls_total,
  (sum(s) OVER w)::DECIMAL(38, 0) AS sum_ns_total,
  [(sum(b[1]) OVER w)::BIGINT, (sum(b[2]) OVER w)::BIGINT, (sum(b[3]) OVER w)::BIGINT, (sum(b[4]) OVER w)::BIGINT,
   (sum(b[5]) OVER w)::BIGINT, (sum(b[6]) OVER w)::BIGINT, (sum(b[7]) OVER w)::BIGINT,
   (sum(b[8]) OVER w)::BIGINT] AS buckets_total
FROM filled WINDOW w AS (PARTITION BY {_DIMS}, run ORDER BY n ROWS UNBOUNDED PRECEDING)"""

SPAN_METRICS_SERIES_SQL = "WITH c AS (" + SPAN_METRICS_CUMULATIVE_SQL + f"""),
b AS (SELECT *, unnest(list_zip(['0.1', '1', '2', '6', '10', '100', '250', '+Inf'], buckets_total)) AS z FROM c)
SELECT 'traces_span_metrics_calls_total' AS metric, {_DIMS}, NULL::VARCHAR AS le,
  epoch_ms(window_end) AS timestamp_ms, calls_total::DOUBLE AS value FROM c
UNION ALL SELECT 'traces_span_metrics_duration_milliseconds_bucket', {_DIMS}, z[1], epoch_ms(window_end), z[2]::DOUBLE
FROM b
UNION ALL SELECT 'traces_span_metrics_duration_milliseconds_sum', {_DIMS}, NULL, epoch_ms(window_end),
  sum_ns_total::DOUBLE / 1e6 FROM c
UNION ALL SELECT 'traces_span_metrics_duration_milliseconds_count', {_DIMS}, NULL, epoch_ms(window_end),
  calls_total::DOUBLE FROM c"""

EXEMPLAR_TRACES_SQL = ("WITH ex AS (" + SPAN_EXEMPLARS_SQL + "), ts AS (" + TRACE_SUMMARY_SQL + """)
SELECT ex.window_start, ex.service_name, ex.span_name, ex.span_kind, ex.http_method, ex.http_status_code, ex.le,
  ex.trace_id, ts.root_service, ts.root_name, ts.duration_ns, ts.spans, ts.error_spans
FROM ex JOIN ts ON ex.trace_id = ts.trace_id WHERE ex.le IN ('250', '+Inf')""")


DATABASE_LOAD_SQL = _DEDUP + """, a AS (
  SELECT *, list_filter(attributes, lambda x: x.key = 'db.system') AS sys,
    list_filter(attributes, lambda x: x.key = 'db.statement')[1].value AS st FROM d),
c AS (
  SELECT *, sys[1].value AS sv, greatest(end_ns - start_ns, 0) AS ns FROM a
  WHERE len(sys) > 0 AND start_ns <> 0 AND end_ns <> 0)
SELECT service_name, coalesce(sv.stringValue, sv.intValue, sv.boolValue, sv.doubleValue) AS db_system,
  regexp_replace(coalesce(st.stringValue, st.intValue, st.boolValue, st.doubleValue),
    '[0-9]([0-9, ]*[0-9])?', '?', 'g') AS statement,
  count(*) AS calls, count(*) FILTER (status_code = 2) AS failed, count(DISTINCT trace_id) AS traces,
  sum(ns)::BIGINT AS total_ns, max(ns) AS max_ns
FROM c GROUP BY ALL"""

TRACE_TAIL_SAMPLING_SQL = _DEDUP + """, t AS (
  SELECT trace_id, CASE WHEN count(*) FILTER (status_code = 2) > 0 THEN 'error'
    WHEN max(end_ns) FILTER (end_ns <> 0) - min(start_ns) FILTER (start_ns <> 0) > 250000000 THEN 'slow'
    WHEN lower(right(trace_id, 14)) >= 'e0000000000000' THEN 'share' END AS reason
  FROM d GROUP BY trace_id)
SELECT trace_id, span_id, parent_span_id, service_name, name, kind, start_ns, end_ns, status_code, reason,
  CASE reason WHEN 'share' THEN 8.0 ELSE 1.0 END::DOUBLE AS weight
FROM d JOIN t USING (trace_id) WHERE reason IS NOT NULL"""

SERVICE_GRAPH_SERIES_SQL = _DEDUP + """, e AS (
  SELECT *, list_filter(attributes, lambda x: x.key = 'peer.service')[1].value AS pv,
    list_filter(attributes, lambda x: x.key = 'db.system')[1].value AS dv FROM d),
x AS (
  SELECT *, nullif(coalesce(pv.stringValue, pv.intValue, pv.boolValue, pv.doubleValue), '') AS peer,
    nullif(coalesce(dv.stringValue, dv.intValue, dv.boolValue, dv.doubleValue), '') AS db FROM e),
calls AS (
  SELECT p.service_name AS client, c.service_name AS server,
    CASE WHEN p.kind = 4 AND c.kind = 5 THEN 'messaging' ELSE '' END AS connection, p.start_ns, p.end_ns,
    p.status_code = 2 OR c.status_code = 2 AS failed
  FROM d p JOIN d c ON c.trace_id = p.trace_id AND c.parent_span_id = p.span_id
  WHERE p.kind IN (3, 4) AND c.kind IN (2, 5)
  UNION ALL
  SELECT service_name, coalesce(peer, db), CASE WHEN peer IS NULL THEN 'database' ELSE 'virtual_node' END,
    start_ns, end_ns, status_code = 2
  FROM x WHERE kind = 3 AND coalesce(peer, db) IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM d c WHERE c.trace_id = x.trace_id AND c.parent_span_id = x.span_id AND c.kind IN (2, 5))),
w AS (
  SELECT *, struct_pack(client, server, connection)::VARCHAR AS edge, end_ns // 15000000000 AS n,
    greatest(end_ns - start_ns, 0) AS ns FROM calls WHERE start_ns <> 0 AND end_ns <> 0),
gaps AS (
  SELECT edge, n, n - lag(n) OVER (PARTITION BY edge ORDER BY n) AS gap FROM (SELECT DISTINCT edge, n FROM w)),
runs AS (
  SELECT edge, n, count(*) FILTER (gap IS NULL OR gap > 20) OVER (PARTITION BY edge ORDER BY n) AS run FROM gaps),
live AS (
  SELECT edge, run, min(n) AS first_n, unnest(range(min(n), least(max(n) + 20, (SELECT max(n) FROM w)) + 1)) AS at
  FROM runs GROUP BY edge, run),
tot AS (
  SELECT any_value(client) AS client, any_value(server) AS server, any_value(connection) AS connection,
    (live.at + 1) * 15000 AS timestamp_ms, count(*) AS calls, count(*) FILTER (failed) AS failed, sum(ns) / 1e9 AS seconds,
    count(*) FILTER (ns <= 100000) AS b0, count(*) FILTER (ns <= 1000000) AS b1,
    count(*) FILTER (ns <= 2000000) AS b2, count(*) FILTER (ns <= 6000000) AS b3,
    count(*) FILTER (ns <= 10000000) AS b4, count(*) FILTER (ns <= 100000000) AS b5,
    count(*) FILTER (ns <= 250000000) AS b6
  FROM live JOIN w ON w.edge = live.edge AND w.n BETWEEN live.first_n AND live.at GROUP BY live.edge, live.run, live.at)
SELECT 'traces_service_graph_request_' || s.m AS metric, client, server, connection, s.le, timestamp_ms, s.v AS value
FROM (SELECT *, unnest([
    {'m': 'total', 'le': NULL, 'v': calls::DOUBLE}, {'m': 'failed_total', 'le': NULL, 'v': failed::DOUBLE},
    {'m': 'client_seconds_sum', 'le': NULL, 'v': seconds}, {'m': 'client_seconds_count', 'le': NULL, 'v': calls::DOUBLE},
    {'m': 'client_seconds_bucket', 'le': '0.0001', 'v': b0::DOUBLE},
    {'m': 'client_seconds_bucket', 'le': '0.001', 'v': b1::DOUBLE},
    {'m': 'client_seconds_bucket', 'le': '0.002', 'v': b2::DOUBLE},
    {'m': 'client_seconds_bucket', 'le': '0.006', 'v': b3::DOUBLE},
    {'m': 'client_seconds_bucket', 'le': '0.01', 'v': b4::DOUBLE},
    {'m': 'client_seconds_bucket', 'le': '0.1', 'v': b5::DOUBLE},
    {'m': 'client_seconds_bucket', 'le': '0.25', 'v': b6::DOUBLE},
    {'m': 'client_seconds_bucket', 'le': '+Inf', 'v': calls::DOUBLE}]) AS s FROM tot)"""

TRACE_FLAME_GRAPH_SQL = "WITH RECURSIVE " + _DEDUP[len("WITH "):] + """, tree AS (
  SELECT trace_id, span_id, [struct_pack(service_name := service_name, name := name)] AS path FROM d
  WHERE parent_span_id = '' OR NOT EXISTS (FROM d p WHERE p.trace_id = d.trace_id AND p.span_id = d.parent_span_id)
  UNION ALL
  SELECT c.trace_id, c.span_id, list_append(t.path, struct_pack(service_name := c.service_name, name := c.name))
  FROM tree t JOIN d c ON c.trace_id = t.trace_id AND c.parent_span_id = t.span_id WHERE c.parent_span_id <> ''),
timed AS (SELECT * FROM d WHERE start_ns <> 0 AND end_ns <> 0 AND end_ns > start_ns),
child AS (SELECT p.trace_id, p.span_id, greatest(c.start_ns, p.start_ns) AS lo, least(c.end_ns, p.end_ns) AS hi
  FROM timed c JOIN timed p ON p.trace_id = c.trace_id AND p.span_id = c.parent_span_id
  WHERE c.parent_span_id <> '' AND greatest(c.start_ns, p.start_ns) < least(c.end_ns, p.end_ns)),
seen AS (SELECT *, max(hi) OVER (PARTITION BY trace_id, span_id ORDER BY lo, hi
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS done FROM child),
covered AS (SELECT trace_id, span_id, sum(greatest(0, hi - greatest(lo, coalesce(done, lo)))) AS ns FROM seen GROUP BY ALL)
SELECT path, count(*) AS spans, coalesce(sum(timed.end_ns - timed.start_ns), 0)::BIGINT AS total_ns,
  coalesce(sum(timed.end_ns - timed.start_ns - coalesce(covered.ns, 0)), 0)::BIGINT AS self_ns
FROM tree LEFT JOIN timed USING (trace_id, span_id) LEFT JOIN covered USING (trace_id, span_id) GROUP BY path"""
