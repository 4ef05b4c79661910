"""Batch readers for the landed tables, each with an explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tracemetrics import schemas

TABLE_SCHEMAS = {
    "trace_batches": schemas.RECORDS,
    "metric_batches": schemas.RECORDS,
    "rpc_metric_batches": schemas.RECORDS,
    "spans": schemas.SPANS,
    "host_spans": schemas.HOST_SPANS,
    "stored_samples": schemas.STORED_SAMPLES,
    "stored_exemplars": schemas.STORED_EXEMPLARS,
    "events": schemas.EVENTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``tables_dir`` with its declared schema (no inference)."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def trace_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the ``traces`` topic as landed by a queue consumer."""
    return read_table(spark, tables_dir, "trace_batches")


def metric_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the application metrics topic."""
    return read_table(spark, tables_dir, "metric_batches")


def spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "spans")


def stored_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stored_samples")
