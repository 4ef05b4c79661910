"""Find and send the request samples that the metric store lacks, for instance after an outage."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tracemetrics.functions.series import label_value
from tracemetrics.operators import remote_write as rw
from tracemetrics.plans import requests
from tracemetrics.session import checkpoint_root
from tracemetrics.sources import tables

SAMPLE_KEY = ["metric", "service_name", "span_kind", "status", "timestamp_ms"]


def missing_samples(series: DataFrame, stored: DataFrame) -> DataFrame:
    """Request samples without a stored sample of the same metric, labels and time.

    A stored NaN does not count as a value, a label that is missing there equals
    the empty text, and further labels such as the instance are ignored.
    """
    def label(name: str):
        return F.coalesce(label_value(F.col("labels"), name), F.lit(""))
    present = stored.where(~F.isnan("value")).select(
        "metric", label("serviceName").alias("service_name"), label("spanKind").alias("span_kind"),
        label("status").alias("status"), "timestamp_ms")
    return series.join(present, SAMPLE_KEY, "left_anti").select(*series.columns)


def request_metrics_backfill(spark: SparkSession, tables_dir: str, url: str = "",
                             transport: Callable | None = None) -> DataFrame:
    """Send the missing request samples to the store, in time order per series, and return them.

    Each run keeps its samples, rejected records and delivery outcomes in a folder
    of its own. Without a ``url`` or ``transport`` it is a dry run.
    """
    base = f"{checkpoint_root(spark)}/request-backfill-{uuid.uuid4().hex}"
    requests.write_request_metrics_job(tables.trace_records(spark, tables_dir),
                                       f"{base}/request_metrics", f"{base}/rejects")
    metrics = spark.read.schema(requests.METRICS_SCHEMA).parquet(f"{base}/request_metrics")
    series = requests.request_series_rows(metrics)
    missing_samples(series, tables.stored_samples(spark, tables_dir)).write.parquet(f"{base}/missing")
    missing = spark.read.schema(series.schema).parquet(f"{base}/missing")
    rw.send_samples(requests.request_samples(missing), f"{base}/outcomes", url,
                    transport or (None if url else rw.accept_all))
    return missing


# Reference SQL (DuckDB, tables as views under their names).

def _stored_label(name: str) -> str:
    return f"coalesce(list_filter(labels, lambda l: l.name = '{name}')[1].value, '')"


REQUEST_METRICS_BACKFILL_SQL = "WITH series AS (" + requests.REQUEST_SERIES_SQL + f"""),
present AS (
  SELECT metric, {_stored_label('serviceName')} AS service_name, {_stored_label('spanKind')} AS span_kind,
    {_stored_label('status')} AS status, timestamp_ms FROM stored_samples WHERE NOT isnan(value))
SELECT * FROM series ANTI JOIN present USING (metric, service_name, span_kind, status, timestamp_ms)"""
