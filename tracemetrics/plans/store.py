"""Queries over samples read back from the metric store."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tracemetrics.operators import approx, store
from tracemetrics.session import checkpoint_root
from tracemetrics.sources import tables


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.stored_samples(spark, tables_dir)


def counter_increase(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.counter_increase(_samples(spark, tables_dir))


def sample_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.sample_duplicates(_samples(spark, tables_dir))


def stale_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.stale_series(_samples(spark, tables_dir))


def series_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.series_cardinality(_samples(spark, tables_dir))


def series_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series that appear and vanish per metric and hour, compared through stored hourly summaries."""
    summaries = f"{checkpoint_root(spark)}/active-series-{uuid.uuid4().hex}"
    approx.active_series(_samples(spark, tables_dir)).write.parquet(summaries)
    return approx.series_churn(spark.read.parquet(summaries))


def downsample_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.downsample_samples(_samples(spark, tables_dir))


def stored_histogram_quantile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.stored_histogram_quantile(_samples(spark, tables_dir))


def path_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.path_reconciliation(_samples(spark, tables_dir))


def series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store.series_gaps(_samples(spark, tables_dir))


def exemplar_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each exemplar's series said when the example span ran."""
    return store.exemplar_samples(tables.read_table(spark, tables_dir, "stored_exemplars"), _samples(spark, tables_dir))


# Reference SQL (DuckDB, tables as views under their names); tests compare the queries with it.

_KEYED = """WITH k AS (
  SELECT metric, labels, timestamp_ms, value,
    concat_ws(',', metric, array_to_string(list_transform(list_sort(labels),
      lambda l: l.name || '=' || coalesce(l.value, '')), ',')) AS series
  FROM stored_samples)
"""

_COLLAPSED = _KEYED + """, c AS (
  SELECT series, any_value(metric) AS metric, any_value(labels) AS labels, timestamp_ms,
    coalesce(max(value) FILTER (WHERE NOT isnan(value)), 'NaN'::DOUBLE) AS value
  FROM k GROUP BY series, timestamp_ms)
"""

SAMPLE_DUPLICATES_SQL = _KEYED + """, g AS (
  SELECT metric, series, timestamp_ms, count(*) AS n,
    count(DISTINCT CASE WHEN isnan(value) THEN 'NaN' ELSE value::VARCHAR END) AS vals
  FROM k GROUP BY ALL)
SELECT metric, sum(n)::BIGINT AS samples, count(*) FILTER (WHERE n > 1) AS duplicated,
  count(*) FILTER (WHERE vals > 1) AS conflicting FROM g GROUP BY metric"""

STALE_SERIES_SQL = _COLLAPSED + """SELECT series, any_value(metric) AS metric,
  count(*) FILTER (WHERE NOT isnan(value)) AS samples, count(*) FILTER (WHERE isnan(value)) AS stale_markers,
  min(timestamp_ms) FILTER (WHERE NOT isnan(value)) AS first_ms,
  max(timestamp_ms) FILTER (WHERE NOT isnan(value)) AS last_ms,
  isnan(arg_max(value, timestamp_ms)) AS ends_stale
FROM c GROUP BY series"""

SERIES_CARDINALITY_SQL = _KEYED + """SELECT metric, make_timestamp((timestamp_ms // 3600000) * 3600000000) AS hour_start,
  count(DISTINCT series) FILTER (WHERE NOT isnan(value)) AS active,
  count(*) FILTER (WHERE NOT isnan(value)) AS samples
FROM k GROUP BY ALL HAVING count(*) FILTER (WHERE NOT isnan(value)) > 0"""

#: Exact counts; the query's sketches are exact too up to 16,384 series per metric and hour.
SERIES_CHURN_SQL = _KEYED + """, a AS (
  SELECT DISTINCT metric, series, timestamp_ms // 3600000 AS hour FROM k WHERE NOT isnan(value)), b AS (
  SELECT metric, series, hour, true AS now FROM a UNION ALL SELECT metric, series, hour + 1, false FROM a), s AS (
  SELECT metric, series, hour, bool_or(now) AS active, bool_or(NOT now) AS before FROM b GROUP BY ALL)
SELECT metric, make_timestamp(hour * 3600000000) AS hour_start, (count(*) FILTER (WHERE active))::DOUBLE AS active,
  (count(*) FILTER (WHERE active AND NOT before))::DOUBLE AS born, (count(*) FILTER (WHERE NOT active))::DOUBLE AS gone
FROM s GROUP BY ALL"""

DOWNSAMPLE_SAMPLES_SQL = _COLLAPSED + """SELECT series, (timestamp_ms // 300000) * 300000 AS bucket_start_ms,
  count(*) AS count, min(value) AS min_value, max(value) AS max_value, arg_max(value, timestamp_ms) AS last_value
FROM c WHERE NOT isnan(value) GROUP BY ALL"""

SERIES_GAPS_SQL = _COLLAPSED + """, p AS (
  SELECT series, value, timestamp_ms,
    lag(value) OVER (PARTITION BY series ORDER BY timestamp_ms) AS pv,
    lag(timestamp_ms) OVER (PARTITION BY series ORDER BY timestamp_ms) AS pt FROM c)
SELECT series, count(*) AS gaps, max(timestamp_ms - pt) AS longest_ms FROM p
WHERE pt IS NOT NULL AND NOT isnan(value) AND NOT isnan(pv) AND timestamp_ms - pt > 60000 GROUP BY series"""

COUNTER_INCREASE_SQL = _COLLAPSED + """, p AS (
  SELECT series, value, timestamp_ms, lag(value) OVER (PARTITION BY series ORDER BY timestamp_ms) AS pv,
    lag(timestamp_ms) OVER (PARTITION BY series ORDER BY timestamp_ms) AS pt
  FROM c WHERE metric LIKE 'traces\\_span\\_metrics\\_%' ESCAPE '\\' AND (metric LIKE '%\\_total' ESCAPE '\\'
    OR metric LIKE '%\\_bucket' ESCAPE '\\' OR metric LIKE '%\\_sum' ESCAPE '\\' OR metric LIKE '%\\_count' ESCAPE '\\'))
SELECT series, make_timestamp((timestamp_ms // 3600000) * 3600000000) AS hour_start,
  sum(CASE WHEN value < pv THEN value ELSE value - pv END) AS increase,
  count(*) FILTER (WHERE value < pv) AS resets, count(*) AS pairs
FROM p WHERE pt IS NOT NULL AND NOT isnan(value) AND NOT isnan(pv) GROUP BY ALL"""

_PAIRS = """, p AS (
  SELECT series, metric, labels, value, timestamp_ms,
    lag(value) OVER (PARTITION BY series ORDER BY timestamp_ms) AS pv,
    lag(timestamp_ms) OVER (PARTITION BY series ORDER BY timestamp_ms) AS pt FROM c),
inc AS (
  SELECT series, metric, labels, timestamp_ms, CASE WHEN value < pv THEN value ELSE value - pv END AS increase
  FROM p WHERE pt IS NOT NULL AND NOT isnan(value) AND NOT isnan(pv))
"""


def _label(name: str, col: str = "labels") -> str:
    return f"(list_filter({col}, lambda l: l.name = '{name}')[1]).value"


PATH_RECONCILIATION_SQL = _COLLAPSED + _PAIRS + f""", job AS (
  SELECT {_label('serviceName')} AS service_name,
    make_timestamp((timestamp_ms // 3600000) * 3600000000) AS hour_start,
    sum(value) FILTER (WHERE NOT isnan(value)) AS job_requests
  FROM c WHERE metric = 'flink_http_server_requests_seconds_count' GROUP BY ALL),
col AS (
  SELECT {_label('service_name')} AS service_name,
    make_timestamp((timestamp_ms // 3600000) * 3600000000) AS hour_start, sum(increase) AS collector_calls
  FROM inc WHERE metric = 'traces_span_metrics_calls_total' AND {_label('span_kind')} = 'SPAN_KIND_SERVER'
  GROUP BY ALL),
j AS (
  SELECT coalesce(job.service_name, col.service_name) AS service_name,
    coalesce(job.hour_start, col.hour_start) AS hour_start,
    coalesce(job_requests, 0) AS job_requests, coalesce(collector_calls, 0) AS collector_calls
  FROM job FULL JOIN col ON job.service_name IS NOT DISTINCT FROM col.service_name AND job.hour_start = col.hour_start)
SELECT service_name, hour_start, job_requests, collector_calls, collector_calls - job_requests AS diff FROM j
WHERE job_requests <> 0 OR collector_calls <> 0"""

STORED_HISTOGRAM_QUANTILE_SQL = _COLLAPSED + _PAIRS + f""", b AS (
  SELECT {_label('service_name')} AS service_name, (timestamp_ms // 300000) * 300000 AS bucket_start_ms,
    CASE WHEN {_label('le')} = '+Inf' THEN 'Infinity'::DOUBLE ELSE TRY_CAST({_label('le')} AS DOUBLE) END AS le,
    sum(increase) AS c
  FROM inc WHERE metric = 'traces_span_metrics_duration_milliseconds_bucket' GROUP BY ALL),
ordered AS (
  SELECT *, lag(le) OVER w AS prev_le, lag(c) OVER w AS prev_c,
    max(c) FILTER (WHERE le = 'Infinity'::DOUBLE) OVER (PARTITION BY service_name, bucket_start_ms) AS total,
    max(le) FILTER (WHERE le <> 'Infinity'::DOUBLE) OVER (PARTITION BY service_name, bucket_start_ms) AS top_le
  FROM b WHERE le IS NOT NULL WINDOW w AS (PARTITION BY service_name, bucket_start_ms ORDER BY le)),
q AS (
  SELECT service_name, bucket_start_ms, total, quantile, le, prev_le, c, prev_c, top_le FROM ordered,
    (VALUES (0.5), (0.99)) AS qs(quantile)
  WHERE total > 0 AND c >= quantile * total
  QUALIFY row_number() OVER (PARTITION BY service_name, bucket_start_ms, quantile ORDER BY le) = 1),
v AS (
  SELECT service_name, bucket_start_ms, total, quantile,
    CASE WHEN le = 'Infinity'::DOUBLE THEN top_le
      ELSE coalesce(prev_le, 0) + (le - coalesce(prev_le, 0)) * (quantile * total - coalesce(prev_c, 0))
        / (c - coalesce(prev_c, 0)) END AS value
  FROM q)
SELECT service_name, bucket_start_ms, any_value(total) AS total,
  max(value) FILTER (WHERE quantile = 0.5) AS p50_ms, max(value) FILTER (WHERE quantile = 0.99) AS p99_ms
FROM v GROUP BY service_name, bucket_start_ms"""

EXEMPLAR_SAMPLES_SQL = """WITH e AS (SELECT DISTINCT * REPLACE (list_sort(labels) AS labels) FROM stored_exemplars),
s AS (SELECT metric, list_sort(labels) AS labels, timestamp_ms AS sample_ms,
    coalesce(max(value) FILTER (NOT isnan(value)), 'NaN'::DOUBLE) AS sample_value FROM stored_samples GROUP BY ALL)
SELECT e.*, sample_ms, sample_value,
  CASE WHEN sample_ms IS NULL THEN 'none' WHEN isnan(sample_value) THEN 'stale' ELSE 'live' END AS state
FROM e ASOF LEFT JOIN s ON e.metric = s.metric AND to_json(e.labels) = to_json(s.labels) AND e.timestamp_ms >= s.sample_ms"""
