"""Streaming jobs that end in the metric store.

Every micro-batch is first written to a table folder named by its batch id and
then sent from there. The stream's checkpoint moves on only when both have
succeeded, so a batch whose delivery failed, or that was cut off by a stop, is
written and sent again: the table holds each row once, and the store receives
each sample at least once. Batches are sent one after the other, and a later
batch of request metrics holds later windows only, so a series arrives in time
order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tracemetrics import schemas
from tracemetrics.operators import app_metrics as am
from tracemetrics.operators import decode as dec
from tracemetrics.operators import prometheus
from tracemetrics.operators import remote_write as rw
from tracemetrics.operators import request_metrics as rm
from tracemetrics.operators.temporality import STEP_SCHEMA
from tracemetrics.plans import requests
from tracemetrics.sources.topic import read_table_stream
from tracemetrics.streaming import jobs

SAMPLE_SCHEMA = "metric string, labels array<struct<name:string,value:string>>, timestamp_ms long, value double"
#: The shared table stores runs of equal samples (see ``prometheus.span_sample_runs``).
RUN_SCHEMA = SAMPLE_SCHEMA + ", times long, step_ms long"
OUTCOMES_WITH_BODY = rw.OUTCOME_SCHEMA + ", body binary"


# --- request metrics ---------------------------------------------------------------------

def start_request_delivery(records: DataFrame, base: str, url: str, transport: Callable | None = None,
                           trigger: str | None = None, watermark: str = "60 seconds",
                           keep_body: bool = False) -> StreamingQuery:
    """Window trace records on arrival time and send each closed window's samples to the store.

    Below ``base``: ``request_metrics`` (the rows) and ``outcomes`` (what became of each request).
    """
    spans = dec.decode_traces(records, full=False).spans.withWatermark(jobs.ARRIVAL, watermark)

    def write_and_send(metrics: DataFrame, batch_id: int) -> None:
        table = f"{base}/request_metrics/batch_id={batch_id}"
        metrics.write.mode("overwrite").parquet(table)
        closed = metrics.sparkSession.read.schema(requests.METRICS_SCHEMA).parquet(table)
        rw.send_samples(requests.request_samples(requests.request_series_rows(closed)),
                        f"{base}/outcomes/batch_id={batch_id}", url, transport, keep_body=keep_body)

    metrics = rm.request_metrics(spans, time_col=jobs.ARRIVAL)
    return jobs._writer(metrics, f"{base}/_checkpoints/metrics", trigger).foreachBatch(write_and_send).start()


def accepted_request_series(spark: SparkSession, base: str) -> DataFrame:
    """The distinct request samples in the requests that the store accepted (sent with ``keep_body``)."""
    if not jobs._exists(spark, f"{base}/outcomes"):
        outcomes = spark.createDataFrame([], OUTCOMES_WITH_BODY)
    else:
        outcomes = spark.read.schema(OUTCOMES_WITH_BODY).parquet(f"{base}/outcomes")
    samples = rw.read_requests(outcomes.where("delivered"))

    def label(name: str):
        found = F.get(F.filter("labels", lambda e: e["name"] == F.lit(name)), 0)["value"]
        return F.coalesce(found, F.lit(""))
    return samples.select("metric", label("serviceName").alias("service_name"), label("spanKind").alias("span_kind"),
                          label("status").alias("status"), "timestamp_ms", "value").distinct()


def request_metrics_delivery(spark: SparkSession, tables_dir: str, url: str = "",
                             transport: Callable | None = None) -> DataFrame:
    """Replay the trace topic into the metric store and return the samples that it accepted.

    Without a ``url`` or ``transport`` it is a dry run that accepts everything.
    """
    base = jobs._folder(spark, "request_metrics_delivery", tables_dir)
    records = read_table_stream(spark, tables_dir, "trace_batches")
    rejects = jobs.start_trace_rejects(records, f"{base}/rejects", f"{base}/_checkpoints/rejects", "availableNow")
    query = start_request_delivery(records, base, url, transport or (None if url else rw.accept_all),
                                   "availableNow", keep_body=True)
    query.awaitTermination()
    rejects.awaitTermination()
    jobs.record_progress(spark, query, f"{base}/progress", "request_metrics_delivery")
    return accepted_request_series(spark, base)


# --- span and application metrics through one sample table -------------------------------------

def start_collector_metrics(spans: DataFrame, metric_records: DataFrame, base: str, url: str,
                            transport: Callable | None = None, trigger: str | None = None, watermark_s: int = 60,
                            ttl: int = 20, keep_body: bool = False) -> tuple[StreamingQuery, StreamingQuery]:
    """Feed span metrics and application metrics into one sample table and send it to the store.

    Below ``base``: ``samples`` (the shared table, by source and batch), ``outcomes``
    (what became of each request), ``rejects`` (metric records and points that
    could not be used) and the state of the cumulative span metrics.
    """
    def publish(samples: DataFrame, source: str, batch_id: int) -> None:
        part = f"source={source}/batch_id={batch_id}"
        samples.write.mode("overwrite").parquet(f"{base}/samples/{part}")
        landed = samples.sparkSession.read.schema(RUN_SCHEMA).parquet(f"{base}/samples/{part}")
        rw.send_samples(landed, f"{base}/outcomes/{part}", url, transport, keep_body=keep_body)

    fold = jobs._fold_batches(f"{base}/span_metrics", ttl, watermark_s)

    def span_batch(batch: DataFrame, batch_id: int) -> None:
        fold(batch, batch_id)
        totals = f"{base}/span_metrics/totals/batch_id={batch_id}"
        if jobs._exists(batch.sparkSession, totals):
            steps = batch.sparkSession.read.schema(STEP_SCHEMA).parquet(totals)
            publish(prometheus.span_sample_runs(steps), "spanmetrics", batch_id)

    def metric_batch(records: DataFrame, batch_id: int) -> None:
        records = records.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            points, rejects = am.decode_metrics(records)
            rejects.write.mode("overwrite").parquet(f"{base}/rejects/batch_id={batch_id}")
            publish(prometheus.single_runs(am.app_metrics_samples(points)), "otlp", batch_id)
        finally:
            records.unpersist()

    return (jobs._writer(spans, f"{base}/_checkpoints/spans", trigger).foreachBatch(span_batch).start(),
            jobs._writer(metric_records, f"{base}/_checkpoints/metrics", trigger).foreachBatch(metric_batch).start())


def shared_samples(spark: SparkSession, base: str) -> DataFrame:
    """The shared sample table, one row per sample with its source."""
    if not jobs._exists(spark, f"{base}/samples"):
        return spark.createDataFrame([], f"source string, {SAMPLE_SCHEMA}")
    runs = spark.read.schema(f"{RUN_SCHEMA}, source string, batch_id long").parquet(f"{base}/samples")
    # Few small rows stand for many samples, so they are dealt out before they are written out one by one.
    dealt = runs.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    return prometheus.every_sample(dealt).select("source", "metric", "labels", "timestamp_ms", "value")


def collector_metrics_delivery(spark: SparkSession, tables_dir: str, url: str = "",
                               transport: Callable | None = None) -> DataFrame:
    """Replay spans and metric exports into the shared sample table and the metric store; return the table.

    Without a ``url`` or ``transport`` it is a dry run that accepts everything.
    """
    base = jobs._folder(spark, "collector_metrics_delivery", tables_dir)
    queries = start_collector_metrics(
        read_table_stream(spark, tables_dir, "spans", schemas.SPANS),
        read_table_stream(spark, tables_dir, "metric_batches"), base, url,
        transport or (None if url else rw.accept_all), "availableNow")
    for query in queries:
        query.awaitTermination()
    return shared_samples(spark, base)
