"""Written intermediate tables, document tables with odd columns, and connected components."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import tracemetrics
from tracemetrics.session import checkpoint_root

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let Spark hand this package to its executors, once per application, in case they lack it."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        root = os.path.dirname(os.path.dirname(os.path.abspath(tracemetrics.__file__)))
        context.addPyFile(shutil.make_archive(os.path.join(tempfile.mkdtemp(), "tracemetrics"), "zip", root, "tracemetrics"))
        _shipped.add(context.applicationId)


def in_tasks(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package at hand on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def written(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` once below the session's ``spark.checkpoint.dir`` and read it back.

    It cuts the lineage, fixes row order and generated ids, and survives the
    loss of executors. Each call writes a folder of its own.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    writer = df.write.option("compression", "zstd")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node of undirected ``edges (a, b)``: (node, component).

    Large-star and small-star steps in turn: each node's larger neighbours, then
    its smaller ones, are tied to the smallest node seen. Edges never multiply,
    and paths shrink to stars in a number of steps that grows with the logarithm
    of their length. Loops are ignored; nodes that have only loops are left out.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    size = edges.count()
    state = None
    while size:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")).where("a <> b")
        edges = written(small.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.hash("a", "b").cast("long")), F.sum(F.xxhash64("b", "a") % 1_000_003)).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
