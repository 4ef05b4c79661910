"""Streaming reports equal their batch computation over the settled part of the topic."""

import datetime as dt
import os
import time

import pytest
from pyspark.sql import Window, functions as F

from tests.builders import  records, span
from tests.conftest import data_root
from tracemetrics import schemas
from tracemetrics.operators import decode as dec
from tracemetrics.operators import request_metrics as rm
from tracemetrics.streaming import jobs


def _records(spark, scale="sf0.01"):
    tables_dir = os.path.join(data_root(), scale)
    recs = spark.read.schema(schemas.RECORDS).parquet(os.path.join(tables_dir, "trace_batches.parquet"))
    return tables_dir, recs, recs.agg(F.max("kafka_timestamp")).first()[0]


def _rows(df, cols):
    return sorted(map(str, df.select(*cols).collect()))


def test_sliding_rates_and_alerts(spark):
    tables_dir, recs, latest = _records(spark)
    spans = dec.decode_traces(recs, full=False).spans.where(F.col("kind") == 2)
    cutoff = F.lit(latest - dt.timedelta(seconds=60))
    batch = spans.groupBy(F.window("kafka_timestamp", "60 seconds", "15 seconds").alias("w"), "service_name").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(rm.error_status("http_status")).alias("errors"))
    batch = batch.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "service_name", "requests", "errors")
    streamed = jobs.sliding_request_rate(spark, tables_dir)
    cols = ["window_start", "service_name", "requests", "errors"]
    assert _rows(streamed.where(F.col("window_end") <= cutoff), cols) == _rows(
        batch.where(F.col("window_end") <= cutoff), cols)
    alerts = jobs.error_ratio_alerts(spark, tables_dir, min_requests=2, max_ratio=0.0)
    tumbling = spans.groupBy(F.window("kafka_timestamp", "60 seconds").alias("w"), "service_name").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(rm.error_status("http_status")).alias("errors")).where(
        (F.col("requests") >= 2) & (F.col("errors") > 0) & (F.col("w.end") <= cutoff))
    got = alerts.where(F.col("window_start") + F.expr("INTERVAL 60 SECONDS") <= cutoff)
    assert _rows(got, ["window_start", "service_name", "requests", "errors"]) == _rows(
        tumbling.select(F.col("w.start").alias("window_start"), "service_name", "requests", "errors"),
        ["window_start", "service_name", "requests", "errors"])


def test_activity_sessions(spark):
    tables_dir, recs, latest = _records(spark)
    spans = dec.decode_traces(recs, full=False).spans
    gap = F.unix_micros("kafka_timestamp") - F.lag(F.unix_micros("kafka_timestamp")).over(
        Window.partitionBy("service_name").orderBy("kafka_timestamp"))
    marked = spans.withColumn("_new", F.when(gap.isNull() | (gap > 300_000_000), 1).otherwise(0))
    marked = marked.withColumn("_s", F.sum("_new").over(
        Window.partitionBy("service_name").orderBy("kafka_timestamp", "kafka_partition", "kafka_offset",
                                                   "span_index").rowsBetween(Window.unboundedPreceding, 0)))
    sessions = marked.groupBy("service_name", "_s").agg(
        F.min("kafka_timestamp").alias("session_start"),
        (F.max("kafka_timestamp") + F.expr("INTERVAL 5 MINUTES")).alias("session_end"),
        F.count(F.lit(1)).alias("spans"),
        F.count_distinct("kafka_partition", "kafka_offset").alias("records"))
    cutoff = F.lit(latest - dt.timedelta(seconds=60))
    streamed = jobs.service_activity_sessions(spark, tables_dir)
    cols = ["service_name", "session_start", "session_end", "spans", "records"]
    assert _rows(streamed.where(F.col("session_end") <= cutoff), cols) == _rows(
        sessions.where(F.col("session_end") <= cutoff), cols)


def test_service_graph_stream(spark):
    tables_dir, recs, latest = _records(spark)
    decoded = dec.decode_traces(recs, extra=True).spans.withColumn(
        "status_code", F.col("status.code").try_cast("int"))
    # A copy read within ten minutes of the previous one is ignored.
    previous = F.lag(F.unix_micros("kafka_timestamp")).over(Window.partitionBy("trace_id", "span_id").orderBy(
        "kafka_timestamp", "kafka_partition", "kafka_offset"))
    first = decoded.withColumn("_p", previous).where(
        F.col("_p").isNull() | (F.unix_micros("kafka_timestamp") - F.col("_p") > 600_000_000))
    cols = ["trace_id", "span_id", "parent_span_id", "service_name", "kind", "start_ns", "end_ns", "status_code",
            "kafka_timestamp"]
    p = first.where(F.col("kind").isin(3, 4)).select(*[F.col(c).alias("p_" + c) for c in cols])
    c = first.where(F.col("kind").isin(2, 5)).select(*[F.col(c).alias("c_" + c) for c in cols])
    pairs = p.join(c, (F.col("p_trace_id") == F.col("c_trace_id")) & (F.col("c_parent_span_id") == F.col("p_span_id"))
                   & (F.abs(F.unix_micros("c_kafka_timestamp") - F.unix_micros("p_kafka_timestamp"))
                      <= 600_000_000))
    from tracemetrics.operators.traces import graph_edges
    batch = graph_edges(pairs)
    streamed = jobs.service_graph_stream(spark, tables_dir)
    cutoff = F.lit(latest - dt.timedelta(minutes=11))
    settled = (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")) <= cutoff
    cols = ["hour_start", "client_service", "server_service", "connection", "calls", "failed", "client_sum_ns",
            "server_sum_ns"]
    assert _rows(streamed.where(settled), cols) == _rows(batch.where(settled), cols)
