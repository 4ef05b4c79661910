"""Queries over application metric exports, and the merged sample table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tracemetrics.operators import app_metrics as am
from tracemetrics.operators import exponential_histograms as eh
from tracemetrics.operators import prometheus, remote_write, temporality
from tracemetrics.plans import spans as span_plans
from tracemetrics.session import checkpoint_root
from tracemetrics.sources import tables


def points(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = tables.metric_records(spark, tables_dir)
    return am.decode_metrics(records)[0]


def app_metrics_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return points(spark, tables_dir).select(*am.POINT_COLUMNS)


def app_metrics_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return am.app_metrics_series(points(spark, tables_dir))


def delta_to_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return am.delta_to_cumulative(points(spark, tables_dir))


def gauge_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return am.gauge_rollup(points(spark, tables_dir))


def app_histogram_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return am.app_histogram_merge(points(spark, tables_dir))


def instance_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return am.instance_restarts(points(spark, tables_dir))


def exponential_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exponential histograms of both metric topics, merged per service, metric and five minutes.

    Every record is parsed once, into a table of points below the session's
    checkpoint folder; what could not be used lies beside it in ``rejects``.
    """
    base = f"{checkpoint_root(spark)}/exponential-histograms-{uuid.uuid4().hex}"
    records = tables.metric_records(spark, tables_dir).unionByName(tables.read_table(spark, tables_dir, "rpc_metric_batches"))
    eh.decode_points(records).write.parquet(f"{base}/points")
    points = spark.read.parquet(f"{base}/points")
    points.where("reason is not null").select("kafka_partition", "kafka_offset", "metric_name", "reason").write.parquet(f"{base}/rejects")
    return eh.merged_histograms(points.where("reason is null"))


def metrics_fanin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prometheus.metrics_fanin(span_plans.span_metrics_series(spark, tables_dir),
                                    am.app_metrics_samples(points(spark, tables_dir)))


def fanin_remote_write(spark: SparkSession, tables_dir: str, num_partitions: int | None = None,
                       batch_size: int = 500) -> DataFrame:
    """The merged samples as ordered remote-write requests (delivery is ``remote_write.deliver``)."""
    steps = temporality.cumulative_steps(span_plans.span_metrics(spark, tables_dir))
    runs = prometheus.span_sample_runs(steps).unionByName(
        prometheus.single_runs(am.app_metrics_samples(points(spark, tables_dir))))
    return remote_write.write_requests(runs, num_partitions, batch_size)


# Reference SQL (DuckDB, tables as views under their names): the records are parsed
# with DuckDB's own JSON functions, so comparing checks the decoding as well.

_ATTR_TEXT = ("coalesce((({a})->'value')->>'stringValue', (({a})->'value')->>'intValue', "
              "(({a})->'value')->>'boolValue', (({a})->'value')->>'doubleValue')")


def _first_attr(path: str, key: str) -> str:
    first = f"list_filter(coalesce(json_extract({path}, '$.attributes[*]'), []), lambda a: (a->>'key') = '{key}')[1]"
    return _ATTR_TEXT.format(a=first)


APP_METRICS_INGEST_SQL = f"""WITH r AS (
  SELECT kafka_partition, kafka_offset, value FROM metric_batches
  WHERE value IS NOT NULL AND NOT regexp_full_match(value, '\\s*') AND json_valid(value)
    AND json_type(value) = 'OBJECT'),
res AS (
  SELECT kafka_partition, kafka_offset, unnest(coalesce(json_extract(value, '$.resourceMetrics[*]'), [])) AS rm,
    generate_subscripts(coalesce(json_extract(value, '$.resourceMetrics[*]'), []), 1) AS ri FROM r),
sc AS (
  SELECT kafka_partition, kafka_offset, ri, {_first_attr("(rm->'resource')", 'service.name')} AS service_name,
    {_first_attr("(rm->'resource')", 'service.instance.id')} AS instance_id,
    unnest(coalesce(json_extract(rm, '$.scopeMetrics[*]'), [])) AS sm,
    generate_subscripts(coalesce(json_extract(rm, '$.scopeMetrics[*]'), []), 1) AS si FROM res),
me AS (
  SELECT kafka_partition, kafka_offset, ri, si, service_name, instance_id,
    unnest(coalesce(json_extract(sm, '$.metrics[*]'), [])) AS m,
    generate_subscripts(coalesce(json_extract(sm, '$.metrics[*]'), []), 1) AS mi FROM sc),
numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY ri, si, mi) - 1)::INT
      AS metric_index,
    CASE WHEN (m->'gauge') IS NOT NULL THEN 'gauge' WHEN (m->'sum') IS NOT NULL THEN 'sum'
      WHEN (m->'histogram') IS NOT NULL THEN 'histogram' WHEN (m->'summary') IS NOT NULL THEN 'summary' END AS metric_type,
    coalesce((m->'sum')->>'aggregationTemporality', (m->'histogram')->>'aggregationTemporality') AS temp_text
  FROM me),
pts AS (
  SELECT *, unnest(coalesce(json_extract(coalesce((m->'gauge'), (m->'sum'), (m->'histogram'), (m->'summary')),
                                         '$.dataPoints[*]'), [])) AS p,
    generate_subscripts(coalesce(json_extract(coalesce((m->'gauge'), (m->'sum'), (m->'histogram'), (m->'summary')),
                                              '$.dataPoints[*]'), []), 1) AS pi
  FROM numbered WHERE metric_type IS NOT NULL),
typed AS (
  SELECT kafka_partition, kafka_offset, metric_index, (pi - 1)::INT AS point_index, service_name, instance_id,
    (m->>'name') AS metric_name, (m->>'unit') AS unit, metric_type,
    CASE WHEN temp_text IN ('1', 'AGGREGATION_TEMPORALITY_DELTA') THEN 'delta'
      WHEN temp_text IN ('2', 'AGGREGATION_TEMPORALITY_CUMULATIVE') THEN 'cumulative' END AS temporality,
    CASE WHEN metric_type = 'sum' THEN lower((m->'sum')->>'isMonotonic') = 'true' END AS is_monotonic,
    TRY_CAST((p->>'startTimeUnixNano') AS BIGINT) AS start_ns, TRY_CAST((p->>'timeUnixNano') AS BIGINT) AS time_ns,
    TRY_CAST(coalesce((p->>'asInt'), (p->>'asDouble')) AS DOUBLE) AS value,
    TRY_CAST((p->>'count') AS BIGINT) AS count, TRY_CAST((p->>'sum') AS DOUBLE) AS sum,
    list_transform(coalesce(json_extract(p, '$.explicitBounds[*]'), []),
      lambda b: TRY_CAST(json_extract_string(b, '$') AS DOUBLE)) AS b,
    list_transform(coalesce(json_extract(p, '$.bucketCounts[*]'), []),
      lambda c: TRY_CAST(json_extract_string(c, '$') AS BIGINT)) AS bc,
    list_transform(coalesce(json_extract(p, '$.quantileValues[*]'), []),
      lambda q: {{'quantile': TRY_CAST((q->>'quantile') AS DOUBLE), 'value': TRY_CAST((q->>'value') AS DOUBLE)}}) AS qs,
    {_first_attr('p', 'http.route')} AS route
  FROM pts)
SELECT kafka_partition, kafka_offset, metric_index, point_index, service_name, instance_id, metric_name, unit,
  metric_type, temporality, is_monotonic, start_ns, time_ns, value, count, sum,
  CASE WHEN metric_type = 'histogram' THEN b END AS bounds,
  CASE WHEN metric_type = 'histogram' THEN bc END AS bucket_counts,
  CASE WHEN metric_type = 'summary' THEN qs END AS quantiles, route
FROM typed
WHERE time_ns IS NOT NULL AND NOT (metric_type = 'histogram' AND len(bc) <> len(b) + 1)"""

_DISTINCT_POINTS = "WITH pts AS (" + APP_METRICS_INGEST_SQL + """),
d AS (SELECT * FROM pts QUALIFY row_number() OVER (
  PARTITION BY instance_id, metric_name, route, time_ns ORDER BY kafka_partition, kafka_offset, point_index) = 1)
"""

GAUGE_ROLLUP_SQL = _DISTINCT_POINTS + """SELECT instance_id, metric_name,
  make_timestamp(((time_ns // 1000) // 300000000) * 300000000) AS bucket_start, count(*) AS points,
  min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value, arg_max(value, time_ns) AS last_value
FROM d WHERE (metric_type = 'gauge' OR (metric_type = 'sum' AND NOT is_monotonic)) AND NOT isnan(value)
GROUP BY ALL"""

INSTANCE_RESTARTS_SQL = _DISTINCT_POINTS + """, s AS (
  SELECT instance_id, time_ns, value, start_ns,
    lag(value) OVER w AS pv, lag(start_ns) OVER w AS ps, lag(time_ns) OVER w AS pt
  FROM d WHERE metric_type = 'sum' AND is_monotonic AND temporality = 'cumulative'
  WINDOW w AS (PARTITION BY instance_id, metric_name, route ORDER BY time_ns))
SELECT instance_id, make_timestamp(((time_ns // 1000) // 3600000000) * 3600000000) AS hour_start,
  count(*) AS restarts
FROM s WHERE pt IS NOT NULL AND (start_ns IS DISTINCT FROM ps OR value < pv) GROUP BY ALL"""

DELTA_TO_CUMULATIVE_SQL = _DISTINCT_POINTS + """SELECT instance_id, metric_name, route, time_ns,
  first_value(start_ns) OVER w AS start_ns, sum(value) OVER w AS value
FROM d WHERE metric_type = 'sum' AND is_monotonic AND temporality = 'delta'
WINDOW w AS (PARTITION BY instance_id, metric_name, route ORDER BY time_ns ROWS UNBOUNDED PRECEDING)"""

_POINTS_WITH_ATTRS = APP_METRICS_INGEST_SQL.replace(
    "  FROM pts)\nSELECT kafka_partition,",
    "    , coalesce(json_extract(p, '$.attributes[*]'), []) AS attrs\n  FROM pts)\nSELECT attrs, kafka_partition,")


def _num_text(x: str) -> str:
    return (f"CASE WHEN {x} = floor({x}) AND abs({x}) < 1e15 THEN ({x})::BIGINT::VARCHAR "
            f"ELSE ({x})::VARCHAR END")


APP_METRICS_SERIES_SQL = "WITH pts AS (" + _POINTS_WITH_ATTRS + f"""),
named AS (
  SELECT *, regexp_replace(metric_name, '[^a-zA-Z0-9_]', '_', 'g')
      || CASE unit WHEN 'By' THEN '_bytes' WHEN 'ms' THEN '_milliseconds' WHEN 's' THEN '_seconds' ELSE '' END
      || CASE WHEN metric_type = 'sum' AND is_monotonic AND temporality = 'cumulative' THEN '_total' ELSE '' END
      AS pname,
    list_filter(list_concat(
      list_transform(attrs, lambda a: {{'k': regexp_replace(a->>'key', '[^a-zA-Z0-9_]', '_', 'g'),
        'v': {_ATTR_TEXT.format(a='a')}}}),
      [{{'k': 'job', 'v': service_name}}, {{'k': 'instance', 'v': instance_id}}]), lambda e: e.v IS NOT NULL) AS lab,
    time_ns // 1000000 AS timestamp_ms
  FROM pts WHERE NOT (metric_type IN ('sum', 'histogram') AND temporality = 'delta')),
samples AS (
  SELECT pname AS metric, lab, timestamp_ms, value FROM named WHERE metric_type IN ('gauge', 'sum')
  UNION ALL
  SELECT pname || '_bucket', list_append(lab, {{'k': 'le', 'v': z[1]}}), timestamp_ms, z[2]::DOUBLE
  FROM (SELECT *, unnest(list_zip(
      list_append(list_transform(bounds, lambda b: {_num_text('b')}), '+Inf'),
      list_transform(generate_series(1, len(bucket_counts)), lambda i: list_sum(bucket_counts[1:i])))) AS z
    FROM named WHERE metric_type = 'histogram')
  UNION ALL
  SELECT pname, list_append(lab, {{'k': 'quantile', 'v': {_num_text('q.quantile')}}}), timestamp_ms, q.value
  FROM (SELECT *, unnest(quantiles) AS q FROM named WHERE metric_type = 'summary')
  UNION ALL
  SELECT pname || '_sum', lab, timestamp_ms, sum FROM named WHERE metric_type IN ('histogram', 'summary')
  UNION ALL
  SELECT pname || '_count', lab, timestamp_ms, count::DOUBLE FROM named WHERE metric_type IN ('histogram', 'summary'))
SELECT metric, array_to_string(list_transform(list_sort(lab), lambda e: e.k || '=' || e.v), ',') AS labels,
  timestamp_ms, value FROM samples"""

APP_HISTOGRAM_MERGE_SQL = _DISTINCT_POINTS + """, h AS (
  SELECT *, lag(bounds) OVER w AS pb, lag(bucket_counts) OVER w AS pc, lag(count) OVER w AS pcount,
    lag(sum) OVER w AS psum, lag(start_ns) OVER w AS pstart, lag(time_ns) OVER w AS pt
  FROM d WHERE metric_type = 'histogram'
  WINDOW w AS (PARTITION BY instance_id, metric_name, route ORDER BY time_ns)),
x AS (
  SELECT *, (pt IS NULL OR bounds IS NOT DISTINCT FROM pb) AS same_bounds,
    (temporality = 'delta' OR pt IS NULL OR start_ns IS DISTINCT FROM pstart
     OR coalesce(list_bool_or(list_transform(generate_series(1, len(bucket_counts)),
                                             lambda i: bucket_counts[i] < pc[i])), false)
     OR coalesce(count < pcount, false)) AS as_given
  FROM h),
dl AS (
  SELECT service_name, metric_name, route, bounds,
    make_timestamp(((time_ns // 1000) // 300000000) * 300000000) AS bucket_start,
    CASE WHEN as_given THEN count ELSE count - pcount END AS dcount,
    CASE WHEN as_given THEN sum ELSE sum - psum END AS dsum,
    CASE WHEN as_given THEN bucket_counts
      ELSE list_transform(generate_series(1, len(bucket_counts)), lambda i: bucket_counts[i] - pc[i]) END AS dc
  FROM x WHERE same_bounds),
pos AS (
  SELECT service_name, metric_name, route, bounds, bucket_start, z[1] AS i, sum(z[2]) AS c FROM (
    SELECT *, unnest(list_zip(generate_series(1, len(dc)), dc)) AS z FROM dl) GROUP BY ALL),
lists AS (
  SELECT service_name, metric_name, route, bounds, bucket_start, list(c::BIGINT ORDER BY i) AS bucket_counts
  FROM pos GROUP BY ALL),
tot AS (
  SELECT service_name, metric_name, route, bounds, bucket_start, sum(dcount)::BIGINT AS count, sum(dsum) AS sum
  FROM dl GROUP BY ALL)
SELECT tot.*, lists.bucket_counts FROM tot JOIN lists ON tot.service_name IS NOT DISTINCT FROM lists.service_name
  AND tot.metric_name = lists.metric_name AND tot.route IS NOT DISTINCT FROM lists.route
  AND tot.bounds = lists.bounds AND tot.bucket_start = lists.bucket_start"""


def _metrics_fanin_sql() -> str:
    from tracemetrics.plans.spans import SPAN_METRICS_SERIES_SQL
    return "WITH s AS (" + SPAN_METRICS_SERIES_SQL + "), a AS (" + APP_METRICS_SERIES_SQL + """)
SELECT 'spanmetrics' AS source, metric, array_to_string(list_transform(list_sort(list_filter([
    {'k': 'service_name', 'v': service_name}, {'k': 'span_name', 'v': span_name}, {'k': 'span_kind', 'v': span_kind},
    {'k': 'http_method', 'v': http_method}, {'k': 'http_status_code', 'v': http_status_code}, {'k': 'le', 'v': le},
    {'k': 'job', 'v': service_name}], lambda e: e.v IS NOT NULL)), lambda e: e.k || '=' || e.v), ',') AS labels,
  timestamp_ms, value FROM s
UNION ALL SELECT 'otlp', metric, labels, timestamp_ms, value FROM a"""


METRICS_FANIN_SQL = _metrics_fanin_sql()
