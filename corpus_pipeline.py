"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents that it
keeps; the last returns the pieces of packed sequences. Every stage's result is
written as Parquet and read again by the next. Every row is judged by itself:
ids may be missing or repeat.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemetrics.llm.decontamination import benchmark_overlap
from tracemetrics.llm.line_spread import without_boilerplate
from tracemetrics.llm.near_duplicates import near_duplicates
from tracemetrics.llm.packing import packed_sequences, piece_digests
from tracemetrics.llm.quality_rules import judged_quality
from tracemetrics.llm.tables import table, written
from tracemetrics.session import checkpoint_root


#: Column with a key of each row's own.
ROW = "_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as a written table with the column ROW: numbers that stay the same however often the table is read."""
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the weakly supervised quality rules keep."""
    rows = _numbered(docs)
    kept = judged_quality(rows, id_col=ROW).where("kept").select(F.col("doc_id").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that many sites share; those left without a word go."""
    cleaned = without_boilerplate(_numbered(docs), id_col=ROW).where(F.col("text").rlike(r"\S"))
    return cleaned.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows = _numbered(docs)
    kept = near_duplicates(rows, threshold=0.8, id_col=ROW).where("kept").select(F.col("doc_id").alias(ROW))
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    rows = _numbered(docs)
    found = benchmark_overlap(rows, table(spark, tables_dir, "benchmark"), id_col=ROW).where(F.size("spans") > 0)
    return rows.join(found.select(F.col("doc_id").alias(ROW)), ROW, "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return piece_digests(packed_sequences(docs))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of ``tables_dir``; results lie below the session's ``spark.checkpoint.dir``."""
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
