"""Incremental batch jobs that merge into keyed tables.

A run appends its changes in a folder of its own version (``v=<n>``) and then a
commit marker; readers and later runs only trust committed versions, so a run
that stopped midway is simply redone and a run that completed is skipped.
Version numbers come from the caller (a batch or run id) and grow, which is
what makes retries idempotent.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from tracemetrics.operators import decode as dec
from tracemetrics.operators import request_metrics as rm
from tracemetrics.operators.spans import dedup_spans
from tracemetrics.sources import tables


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    fs, p = _fs(spark, f"{base}/_commits")
    if not fs.exists(p):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(p) if s.getPath().getName().isdigit())


def is_committed(spark: SparkSession, base: str, version: int) -> bool:
    fs, p = _fs(spark, f"{base}/_commits/{version}")
    return fs.exists(p)


def commit(spark: SparkSession, base: str, version: int) -> None:
    fs, p = _fs(spark, f"{base}/_commits/{version}")
    fs.create(p, True).close()


#: Changes kept side by side before they are stored merged.
MERGE_AFTER = 10


class ChangeTable:
    """A keyed table stored as changes: a run writes what it changes, not the whole table.

    Readers merge the changes. When ``merge_after`` of them have gathered, they
    are stored merged once, and reads start from there.
    """

    def __init__(self, spark: SparkSession, base: str, merge_after: int = MERGE_AFTER):
        self.spark, self.base, self.merge_after = spark, base, merge_after

    def merged(self, changes: DataFrame) -> DataFrame:
        """One row per key from the rows of several changes."""
        raise NotImplementedError

    def _folders(self) -> list[str]:
        stored = committed_versions(self.spark, f"{self.base}/merged")[-1:]
        later = [v for v in committed_versions(self.spark, self.base) if not stored or v > stored[0]]
        return [f"{self.base}/merged/v={v}" for v in stored] + [f"{self.base}/changes/v={v}" for v in later]

    def current(self) -> DataFrame | None:
        folders = self._folders()
        if not folders:
            return None
        rows = self.spark.read.parquet(*folders)
        return self.merged(rows) if len(folders) > 1 else rows

    def append(self, changes: DataFrame, version: int) -> None:
        """Commit the changes of one version; they hold one row per key."""
        changes.write.mode("overwrite").parquet(f"{self.base}/changes/v={version}")
        commit(self.spark, self.base, version)
        if len(self._folders()) > self.merge_after:
            self.current().write.mode("overwrite").parquet(f"{self.base}/merged/v={version}")
            commit(self.spark, f"{self.base}/merged", version)


class SpanTable(ChangeTable):
    """Span rows keyed by (trace_id, span_id); merging keeps the latest version of each span."""

    def merged(self, changes: DataFrame) -> DataFrame:
        return dedup_spans(changes, by_content=True)

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one batch; re-applying a committed batch id is a no-op."""
        if not is_committed(self.spark, self.base, batch_id):
            self.append(self.merged(batch), batch_id)

    def merge_new_files(self, spans: DataFrame) -> None:
        """Merge the rows of input files that no earlier run has applied.

        ``spans`` must come straight from a file reader. A file counts as new
        when its path or modification time is; merging rows again is harmless.
        """
        versions = committed_versions(self.spark, self.base)
        file = ["file_path", "file_modification_time"]
        spans = spans.select("*", *(F.col(f"_metadata.{name}") for name in file))
        found = spans.select(*file).distinct()
        if versions:
            applied = self.spark.read.parquet(*(f"{self.base}/files/v={v}" for v in versions))
            found = found.join(applied, file, "left_anti")
        version = versions[-1] + 1 if versions else 0
        found.write.mode("overwrite").parquet(f"{self.base}/files/v={version}")
        found = self.spark.read.schema(found.schema).parquet(f"{self.base}/files/v={version}")
        if not versions or not found.isEmpty():
            self.merge(spans.join(found, file, "left_semi").drop(*file), version)


class RequestMetricsTable(ChangeTable):
    """The request_metrics table kept up to date from the trace topic, run by run.

    Each run takes the records after the offsets already applied (optionally
    only up to given offsets per partition), appends its windows (counts and
    sums of equal keys add up) and records the offsets it applied and the
    records it rejected in the same committed version.
    """

    def merged(self, changes: DataFrame) -> DataFrame:
        added = changes.groupBy("window_start", "window_end", "service_name", "span_kind", "status").agg(
            F.sum("request_count").alias("request_count"), F.sum("sum_ns").alias("sum_ns"))
        return added.withColumn("sum_seconds", F.col("sum_ns") / F.lit(1e9)).select(*rm.COLUMNS)

    def _latest(self) -> int | None:
        versions = committed_versions(self.spark, self.base)
        return versions[-1] if versions else None

    def offsets(self) -> DataFrame | None:
        v = self._latest()
        return None if v is None else self.spark.read.parquet(f"{self.base}/offsets/v={v}")

    def next_run(self) -> int:
        latest = self._latest()
        return 1 if latest is None else latest + 1

    def rejects(self) -> DataFrame | None:
        versions = committed_versions(self.spark, self.base)
        return self.spark.read.parquet(*(f"{self.base}/rejects/v={v}" for v in versions)) if versions else None

    def run(self, records: DataFrame, run_id: int, until: DataFrame | None = None) -> None:
        """Apply one run. ``until`` (kafka_partition, until_offset) bounds the run per partition."""
        if is_committed(self.spark, self.base, run_id):
            return
        prev_offsets = self.offsets()
        new = records
        if prev_offsets is not None:
            # One row per topic partition: a small, bounded side.
            new = new.join(F.broadcast(prev_offsets), "kafka_partition", "left").where(
                F.col("applied").isNull() | (F.col("kafka_offset") > F.col("applied"))).drop("applied")
        if until is not None:
            new = new.join(F.broadcast(until), "kafka_partition").where(
                F.col("kafka_offset") <= F.col("until_offset")).drop("until_offset")
        if prev_offsets is not None and new.isEmpty():
            return
        decoded = dec.decode_traces(new, full=False)
        items = decoded.items.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            decoded.rejects.write.mode("overwrite").parquet(f"{self.base}/rejects/v={run_id}")
            applied = new.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("applied"))
            if prev_offsets is not None:
                applied = prev_offsets.unionByName(applied).groupBy("kafka_partition").agg(
                    F.max("applied").alias("applied"))
            applied.write.mode("overwrite").parquet(f"{self.base}/offsets/v={run_id}")
            self.append(rm.request_metrics(rm.with_end_time(decoded.spans)).select(*rm.COLUMNS), run_id)
        finally:
            items.unpersist()


def request_metrics_upsert(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Apply what is new in the trace topic to the request_metrics table in ``runs`` offset slices, then read it."""
    import os
    from tracemetrics.session import job_folder
    base = job_folder(spark, "request_metrics_upsert", os.path.abspath(tables_dir), str(runs))
    table = RequestMetricsTable(spark, base)
    records = tables.trace_records(spark, tables_dir)
    ends = records.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("last"))
    for i in range(1, runs + 1):
        until = ends.select("kafka_partition",
                            F.floor(F.col("last") * F.lit(i) / F.lit(runs)).cast("long").alias("until_offset"))
        table.run(records, table.next_run(), until)
    return table.current()


def span_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge newly landed span files into the keyed span table, then read it."""
    import os
    from tracemetrics.session import job_folder
    table = SpanTable(spark, job_folder(spark, "span_upsert", os.path.abspath(tables_dir)))
    table.merge_new_files(tables.spans(spark, tables_dir))
    return table.current()
