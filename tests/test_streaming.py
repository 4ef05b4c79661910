import datetime as dt
import os
import time

from pyspark.sql import functions as F

from tests.builders import doc, records, resource, span
from tests.conftest import data_root
from tracemetrics import schemas
from tracemetrics.operators import decode as dec
from tracemetrics.operators import request_metrics as rm
from tracemetrics.streaming import jobs

EPOCH = 1_700_000_040


def _write_file(spark, folder, index, seconds):
    rows = []
    for j, s in enumerate(seconds):
        ts = dt.datetime.fromtimestamp(EPOCH + s, dt.timezone.utc).replace(tzinfo=None)
        rows.append((0, index * 100 + j, ts, None, doc(resource("svc", [span()]))))
    spark.createDataFrame(rows, schemas.RECORDS).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)  # file modification times order the replay


def _windows(spark, out):
    rows = spark.read.parquet(out).collect()
    return sorted((int(r.window_start.timestamp()) - EPOCH, r.request_count) for r in rows)


def test_stream_equals_batch_on_closed_windows(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    streamed = jobs.request_metrics_stream(spark, tables_dir)
    again = jobs.request_metrics_stream(spark, tables_dir)  # a rerun resumes and adds nothing
    records = spark.read.schema(schemas.RECORDS).parquet(os.path.join(tables_dir, "trace_batches.parquet"))
    latest = records.agg(F.max("kafka_timestamp")).first()[0]
    batch = rm.request_metrics(dec.decode_traces(records, full=False).spans, time_col="kafka_timestamp")
    cutoff = latest - dt.timedelta(seconds=60)
    closed = batch.where(F.col("window_end") <= F.lit(cutoff))
    key = ["window_start", "service_name", "status", "request_count", "sum_ns"]
    s = sorted(tuple(r) for r in streamed.where(F.col("window_end") <= F.lit(cutoff)).select(*key).collect())
    b = sorted(tuple(r) for r in closed.select(*key).collect())
    assert s == b and len(b) > 0
    assert again.count() == streamed.count()


def test_span_landing_is_exactly_once(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    landed = jobs.span_landing_stream(spark, tables_dir)
    n = landed.count()
    assert jobs.span_landing_stream(spark, tables_dir).count() == n
    records = spark.read.schema(schemas.RECORDS).parquet(os.path.join(tables_dir, "trace_batches.parquet"))
    decoded = dec.decode_traces(records).spans.select(*dec.SPAN_COLUMNS)
    assert landed.drop("span_date").exceptAll(decoded).count() == 0 and n == decoded.count()
