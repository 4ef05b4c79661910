"""Token counts per document in flat, unindexed token files.

A file is nothing but ids, each document closed by an end-of-document id. Blocks
of a file are searched on their own with numpy; a prefix scan over the blocks'
last separators then gives the length of documents that cross block borders.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemetrics.llm.tables import in_tasks

BLOCK_IDS = 1 << 20
#: Blocks that one task reads, one after the other, when there are many.
TASK_BLOCKS = 64


def _opened(file: str) -> pa.NativeFile:
    """A file of the shared storage, by the path that Spark gives it."""
    scheme, _, rest = file.partition(":")
    authority, _, path = rest.removeprefix("//").partition("/") if rest.startswith("//") else ("", "", rest.lstrip("/"))
    store, name = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}://{authority}/{quote(path)}")
    return store.open_input_file(name)


def _separators(end: int, width: int, block_ids: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, block, first in zip(*(column.to_pylist() for column in batch.columns)):
                with _opened(file) as source:
                    content = source.read_at(block_ids * width, first * width)
                ids = np.frombuffer(content, f"<u{width}", len(content) // width)
                yield pa.RecordBatch.from_arrays([
                    pa.array([file]), pa.array([block], pa.int32()), pa.array([first], pa.int64()), pa.array([len(ids)], pa.int64()),
                    pa.array([np.flatnonzero(ids == end) + first], pa.list_(pa.int64()))], ["file", "block", "first_id", "n_ids", "separators"])

    return run


def document_token_counts(spark: SparkSession, path: str, end_id: int, width: int = 2, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Every document of the flat files below ``path``: file, document (from 0), start and n_tokens with its end id.

    ``width`` is the bytes of an id (1, 2, 4 or 8; little-endian, unsigned).
    Ids after a file's last separator form a last document that is not closed
    (``closed`` false); separators in a row make documents of one token; empty
    files have none. Files may have any size: each task reads its own byte ranges
    from the shared storage, which must be one that Arrow can open (local, HDFS,
    S3, GCS, Azure). Hidden files and those beginning with _ are skipped.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(F.col("path").alias("file"), "length")
    size = block_ids * width
    count = files.agg(F.sum(F.ceil(F.col("length") / size))).first()[0] or 0
    tasks = max(1, min(count, max(spark.sparkContext.defaultParallelism, count // TASK_BLOCKS)))
    blocks = (files.select("file", F.posexplode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long"))).alias("block", "at"))
              .select("file", "block", (F.col("at") / width).cast("long").alias("first_id")).repartition(tasks, "file", "block"))
    scanned = in_tasks(blocks, _separators(end_id, width, block_ids), "file string, block int, first_id long, n_ids long, separators array<long>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("file").orderBy("block")
    stitched = (scanned
                .withColumn("closed_before", F.coalesce(F.sum(F.size("separators")).over(before), F.lit(0)))
                .withColumn("last_end", F.coalesce(F.max(F.try_element_at("separators", F.lit(-1))).over(before), F.lit(-1).cast("long")))
                .withColumn("is_last", F.lead("block").over(whole).isNull()))
    end_of_file = F.col("first_id") + F.col("n_ids") - 1
    open_tail = F.col("is_last") & (F.coalesce(F.try_element_at("separators", F.lit(-1)), F.col("last_end")) < end_of_file)
    ends = F.concat(F.transform("separators", lambda x: F.struct(x.alias("end"), F.lit(True).alias("closed"))),
                    F.when(open_tail, F.array(F.struct(end_of_file.alias("end"), F.lit(False).alias("closed")))).otherwise(F.array()))
    earlier = F.concat(F.array("last_end"), "separators")
    return (stitched.select("file", "closed_before", earlier.alias("earlier"), F.posexplode(ends).alias("k", "own"))
            .select("file", (F.col("closed_before") + F.col("k")).alias("document"), (F.get("earlier", F.col("k")) + 1).alias("start"),
                    (F.col("own.end") - F.get("earlier", F.col("k"))).alias("n_tokens"), F.col("own.closed").alias("closed")))
