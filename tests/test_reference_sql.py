"""Each query against its reference SQL, on a scale and on the odd-rows copy."""

import os

import pytest

from tests.conftest import data_root
from tests.support import assert_same, assert_same_multiset, duck, spark_rows
from tracemetrics.plans import backfill as bf
from tracemetrics.plans import spans as sp
from tracemetrics.plans import store as st

CASES = [
    ("span_upsert", sp.span_upsert, sp.SPAN_UPSERT_SQL, ["trace_id", "span_id"]),
    ("duplicate_spans", sp.duplicate_spans, sp.DUPLICATE_SPANS_SQL, ["trace_id", "span_id"]),
    ("orphan_spans", sp.orphan_spans, sp.ORPHAN_SPANS_SQL, ["trace_id", "span_id"]),
    ("endpoint_red", sp.endpoint_red, sp.ENDPOINT_RED_SQL, ["hour_start", "service_name", "span_name"]),
    ("late_spans", sp.late_spans, sp.LATE_SPANS_SQL, ["hour_start", "service_name"]),
    ("apdex_scores", sp.apdex_scores, sp.APDEX_SCORES_SQL, ["hour_start", "service_name"]),
    ("service_graph", sp.service_graph, sp.SERVICE_GRAPH_SQL,
     ["hour_start", "client_service", "server_service", "connection"]),
    ("clock_skew_pairs", sp.clock_skew_pairs, sp.CLOCK_SKEW_PAIRS_SQL, ["parent_service", "child_service"]),
    ("trace_summary", sp.trace_summary, sp.TRACE_SUMMARY_SQL, ["trace_id"]),
    ("service_name_hygiene", sp.service_name_hygiene, sp.SERVICE_NAME_HYGIENE_SQL, ["reason"]),
    ("span_metrics", sp.span_metrics, sp.SPAN_METRICS_SQL,
     ["window_start", "service_name", "span_name", "span_kind", "http_method", "http_status_code"]),
    ("span_dimensions", sp.span_dimensions, sp.SPAN_DIMENSIONS_SQL, ["trace_id", "span_id"]),
    ("span_exemplars", sp.span_exemplars, sp.SPAN_EXEMPLARS_SQL,
     ["window_start", "service_name", "span_name", "span_kind", "http_method", "http_status_code", "le"]),
    ("event_metrics", sp.event_metrics, sp.EVENT_METRICS_SQL,
     ["window_start", "service_name", "span_name", "span_kind", "http_method", "http_status_code", "exception_type",
      "exception_message"]),
    ("span_ancestry", sp.span_ancestry, sp.SPAN_ANCESTRY_SQL, ["trace_id", "span_id"]),
    ("bucket_quantiles", sp.bucket_quantiles, sp.BUCKET_QUANTILES_SQL, ["hour_start", "service_name", "span_kind"]),
    ("request_forecast", sp.request_forecast, sp.REQUEST_FORECAST_SQL, ["service_name", "hour_start"]),
    ("span_metrics_cumulative", sp.span_metrics_cumulative, sp.SPAN_METRICS_CUMULATIVE_SQL,
     ["window_start", "service_name", "span_name", "span_kind", "http_method", "http_status_code"]),
    ("span_metrics_series", sp.span_metrics_series, sp.SPAN_METRICS_SERIES_SQL,
     ["metric", "service_name", "span_name", "span_kind", "http_method", "http_status_code", "le", "timestamp_ms"]),
    ("exemplar_traces", sp.exemplar_traces, sp.EXEMPLAR_TRACES_SQL,
     ["window_start", "service_name", "span_name", "span_kind", "http_method", "http_status_code", "le"]),
    ("error_breakdown", sp.error_breakdown, sp.ERROR_BREAKDOWN_SQL, ["hour_start", "service_name", "status_class"]),
    ("exception_top", sp.exception_top, sp.EXCEPTION_TOP_SQL, ["service_name", "rank"]),
    ("instance_latency", sp.instance_latency, sp.INSTANCE_LATENCY_SQL, ["hour_start", "service_name", "instance_id"]),
    ("attribute_key_profile", sp.attribute_key_profile, sp.ATTRIBUTE_KEY_PROFILE_SQL, ["service_name", "key"]),
    ("service_inventory", sp.service_inventory, sp.SERVICE_INVENTORY_SQL, ["service_name"]),
    ("latency_anomalies", sp.latency_anomalies, sp.LATENCY_ANOMALIES_SQL, ["service_name", "window_start"]),
    ("slowest_traces", sp.slowest_traces, sp.SLOWEST_TRACES_SQL, ["root_service", "rank"]),
    ("path_reconciliation", st.path_reconciliation, st.PATH_RECONCILIATION_SQL, ["service_name", "hour_start"]),
    ("stored_histogram_quantile", st.stored_histogram_quantile, st.STORED_HISTOGRAM_QUANTILE_SQL,
     ["service_name", "bucket_start_ms"]),
    ("sample_duplicates", st.sample_duplicates, st.SAMPLE_DUPLICATES_SQL, ["metric"]),
    ("stale_series", st.stale_series, st.STALE_SERIES_SQL, ["series"]),
    ("series_churn", st.series_churn, st.SERIES_CHURN_SQL, ["metric", "hour_start"]),
    ("series_cardinality", st.series_cardinality, st.SERIES_CARDINALITY_SQL, ["metric", "hour_start"]),
    ("downsample_samples", st.downsample_samples, st.DOWNSAMPLE_SAMPLES_SQL, ["series", "bucket_start_ms"]),
    ("series_gaps", st.series_gaps, st.SERIES_GAPS_SQL, ["series"]),
    ("trace_flame_graph", sp.trace_flame_graph, sp.TRACE_FLAME_GRAPH_SQL, ["path"]),
    ("database_load", sp.database_load, sp.DATABASE_LOAD_SQL, ["service_name", "db_system", "statement"]),
    ("trace_tail_sampling", sp.trace_tail_sampling, sp.TRACE_TAIL_SAMPLING_SQL, ["trace_id", "span_id"]),
    ("service_graph_series", sp.service_graph_series, sp.SERVICE_GRAPH_SERIES_SQL,
     ["metric", "client", "server", "connection", "le", "timestamp_ms"]),
    ("request_metrics_backfill", bf.request_metrics_backfill, bf.REQUEST_METRICS_BACKFILL_SQL, bf.SAMPLE_KEY),
    ("exemplar_samples", st.exemplar_samples, st.EXEMPLAR_SAMPLES_SQL, ["metric", "labels", "timestamp_ms", "value", "trace_id", "span_id"]),
    ("counter_increase", st.counter_increase, st.COUNTER_INCREASE_SQL, ["series", "hour_start"]),
]


# Queries whose output is a large multiple of their input (samples per series per window).
LARGE_OUTPUT = {"span_metrics_series", "service_graph_series"}


def folders():
    root = data_root()
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("tables_dir", folders())
@pytest.mark.parametrize("name,query,sql,key", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, tables_dir, name, query, sql, key):
    if name in LARGE_OUTPUT and tables_dir != folders()[-1]:
        pytest.skip("compared on the odd-rows copy only; its input is compared at every scale")
    expected = duck(tables_dir, sql)
    actual = spark_rows(query(spark, tables_dir))
    if name == "span_upsert":
        assert_same(actual, expected, key)
    elif name in ("orphan_spans", "span_dimensions"):
        assert_same_multiset(actual, expected, list(expected[0].keys()) if expected else key)
    else:
        assert_same(actual, expected, key)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_app_metrics_ingest_matches_reference_sql(spark, scale):
    from tracemetrics.plans import app
    root = data_root()
    tables_dir = os.path.join(root, scale)
    if not os.path.isdir(tables_dir):
        tables_dir = os.path.join(os.path.dirname(root.rstrip("/")), scale)
    expected = duck(tables_dir, app.APP_METRICS_INGEST_SQL)
    actual = spark_rows(app.app_metrics_ingest(spark, tables_dir))
    assert_same(actual, expected, ["kafka_partition", "kafka_offset", "metric_index", "point_index"])


@pytest.mark.parametrize("name,key", [
    ("gauge_rollup", ["instance_id", "metric_name", "bucket_start"]),
    ("instance_restarts", ["instance_id", "hour_start"]),
])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_app_reports_match_reference_sql(spark, scale, name, key):
    from tracemetrics.plans import app
    tables_dir = os.path.join(data_root(), scale)
    expected = duck(tables_dir, getattr(app, name.upper() + "_SQL"))
    actual = spark_rows(getattr(app, name)(spark, tables_dir))
    assert_same(actual, expected, key)


def test_delta_to_cumulative_matches_reference_sql(spark):
    from tracemetrics.plans import app
    tables_dir = os.path.join(data_root(), "sf0.001")  # the scale whose exports include delta sums
    expected = duck(tables_dir, app.DELTA_TO_CUMULATIVE_SQL)
    actual = spark_rows(app.delta_to_cumulative(spark, tables_dir))
    assert len(expected) > 0
    assert_same(actual, expected, ["instance_id", "metric_name", "route", "time_ns"])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_app_metrics_series_matches_reference_sql(spark, scale):
    from tracemetrics.plans import app
    tables_dir = os.path.join(data_root(), scale)
    expected = duck(tables_dir, app.APP_METRICS_SERIES_SQL)
    actual = spark_rows(app.app_metrics_series(spark, tables_dir))
    assert_same_multiset(actual, expected, ["metric", "labels", "timestamp_ms", "value"])


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_app_histogram_merge_matches_reference_sql(spark, scale):
    from tracemetrics.plans import app
    tables_dir = os.path.join(data_root(), scale)
    expected = duck(tables_dir, app.APP_HISTOGRAM_MERGE_SQL)
    actual = spark_rows(app.app_histogram_merge(spark, tables_dir))
    assert_same(actual, expected, ["service_name", "metric_name", "route", "bounds", "bucket_start"])


def test_metrics_fanin_matches_reference_sql(spark):
    from tracemetrics.plans import app
    tables_dir = folders()[-1]  # the odd-rows copy: the output is large at every scale
    expected = duck(tables_dir, app.METRICS_FANIN_SQL)
    actual = spark_rows(app.metrics_fanin(spark, tables_dir))
    assert_same_multiset(actual, expected, ["source", "metric", "labels", "timestamp_ms", "value"])
