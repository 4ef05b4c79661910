"""Delivery to the metric store: nothing is lost or changed by failures and restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import attr_row, landed_span, span, spans_df
from tracemetrics import schemas
from tracemetrics.operators import reports, traces
from tracemetrics.plans import backfill


def _store_down_while(flag):
    """A made-up metric store that answers 503 as long as the file ``flag`` exists."""
    def transport(url, body, headers):
        return 503 if os.path.exists(flag) else 204
    return transport


def _land(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


def test_backfill_finds_only_missing_samples(spark):
    series = spark.createDataFrame(
        [("m", "shop", "SERVER", "200", 1000, 1.0), ("m", "shop", "SERVER", "", 1000, 1.0),
         ("m", "shop", "SERVER", "200", 2000, 1.0), ("m", "Shop", "SERVER", "200", 1000, 1.0)],
        "metric string, service_name string, span_kind string, status string, timestamp_ms long, value double")
    labels = [("instance", "i"), ("serviceName", "shop"), ("spanKind", "SERVER")]
    stored = spark.createDataFrame(
        [("m", labels + [("status", "200")], 1000, 9.0)] * 2 + [("m", labels, 1000, 1.0)]
        + [("m", labels + [("status", "200")], 2000, float("nan"))], schemas.STORED_SAMPLES)
    missing = backfill.missing_samples(series, stored).collect()
    assert sorted((r.service_name, r.status, r.timestamp_ms) for r in missing) == [
        ("Shop", "200", 1000), ("shop", "200", 2000)]


def test_database_load_groups_statements_by_shape(spark):
    def call(span_id, statement, **more):
        return landed_span(span_id=span_id, kind=3, attributes=[
            attr_row("db.system", "mysql"), attr_row("db.statement", statement)], **more)
    rows = [call("a", "SELECT * FROM t WHERE id IN (4, 15)", start=10, end=30),
            call("b", "SELECT * FROM t WHERE id IN (7)", start=30, end=10, status_code=2),
            call("c", "SELECT 1", start=0, end=5), landed_span(span_id="d")]
    (row,) = reports.database_load(spans_df(spark, rows)).collect()
    assert row.asDict() == {"service_name": "svc", "db_system": "mysql", "statement": "SELECT * FROM t WHERE id IN (?)",
                            "calls": 2, "failed": 1, "traces": 1, "total_ns": 20, "max_ns": 20}


def test_tail_sampling_keeps_traces_whole(spark):
    low, high = "0" * 32, "0" * 18 + "F" * 14
    rows = [landed_span(trace=t, span_id=s, start=1, end=1 + ns, status_code=code) for t, s, ns, code in [
        (low, "a", 10, 0), (high, "a", 10, 0), (high, "b", 10, 0), ("1" * 32, "a", 10, 2), ("1" * 32, "b", 10, 0),
        ("2" * 32, "a", 250_000_001, 0), ("3" * 32, "a", 250_000_000, 0)]]
    got = {(r.trace_id, r.span_id): (r.reason, r.weight) for r in traces.tail_sample(spans_df(spark, rows)).collect()}
    assert got == {(high, "a"): ("share", 8.0), (high, "b"): ("share", 8.0), ("1" * 32, "a"): ("error", 1.0),
                   ("1" * 32, "b"): ("error", 1.0), ("2" * 32, "a"): ("slow", 1.0)}
