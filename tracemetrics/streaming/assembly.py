"""Whole traces from a stream: spans are kept by trace id until the trace falls quiet.

A trace's spans arrive in several records. Keyed state collects them, and a timer
on the watermark of arrival times closes a part of a trace once no span of it
has arrived for a while. The state and the timers live in the stream's
checkpoint, and the file sink commits whole batches, so each part leaves once.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from tracemetrics.operators import decode as dec
from tracemetrics.sources.topic import read_table_stream
from tracemetrics.streaming import jobs

OUTPUT = ("kind string, trace_id string, first_us long, last_us long, span_ids array<string>, services array<string>, complete boolean, "
          "kafka_partition int, kafka_offset long, reason string")
_NAMES = [field.split()[0] for field in OUTPUT.split(", ")]
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def _output(**values: Any) -> Row:
    return Row(**{name: values.get(name) for name in _NAMES})


class TraceAssembler(StatefulProcessor):
    """Collects the spans of one trace and emits a row for each part, after ``quiet_ms`` without a span.

    Rows behind the watermark and rejected ones pass straight through, as rows of
    their own kind.
    """

    def __init__(self, quiet_ms: int):
        self.quiet_ms = quiet_ms

    def init(self, handle) -> None:
        self.handle = handle
        self.spans = handle.getListState("spans", "at_us long, span_id string, parent_span_id string, service_name string")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        watermark_us, fresh = timerValues.getCurrentWatermarkInMs() * 1000, []
        for row in rows:
            if row.reason is None and row.at_us >= watermark_us:
                fresh.append((row.at_us, row.span_id, row.parent_span_id, row.service_name))
            else:
                yield _output(kind="late" if row.reason is None else "reject", kafka_partition=row.kafka_partition, kafka_offset=row.kafka_offset, reason=row.reason)
        if fresh:
            if not self.spans.exists():
                self.handle.registerTimer(min(fresh)[0] // 1000 + self.quiet_ms)
            self.spans.appendList(fresh)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs()
        parts: list[list[tuple]] = []
        for span in sorted(self.spans.get(), key=lambda s: s[0]):
            if not parts or span[0] - parts[-1][-1][0] > self.quiet_ms * 1000:
                parts.append([])
            parts[-1].append(tuple(span))
        closes = lambda part: part[-1][0] // 1000 + self.quiet_ms
        still_open = [part for part in parts if closes(part) > watermark]
        self.spans.clear()
        if still_open:
            self.spans.put([span for part in still_open for span in part])
            self.handle.registerTimer(closes(still_open[0]))
        for part in parts[:len(parts) - len(still_open)]:
            ids = {span_id for _, span_id, _, _ in part}
            parents = {parent or "" for _, _, parent, _ in part}
            yield _output(kind="trace", trace_id=key[0], first_us=part[0][0], last_us=part[-1][0], span_ids=sorted(ids),
                          services=sorted({service for *_, service in part if service is not None}), complete="" in parents and parents - {""} <= ids)

    def close(self) -> None:
        pass


def start_trace_assembly(records: DataFrame, out: str, checkpoint: str, trigger: str | None = None, quiet_s: int = 300,
                         watermark: str = "60 seconds") -> StreamingQuery:
    """Append each trace of the topic to ``out`` once, after ``quiet_s`` seconds without a span of it.

    ``out`` is partitioned by kind: ``trace`` rows, ``late`` ones (spans whose record
    was behind the watermark when it was read) and ``reject`` ones (records and
    spans that could not be decoded). A trace that goes on after the pause leaves
    in several parts. State is kept in RocksDB, on disk beyond what fits memory.
    """
    spark = records.sparkSession
    items = dec.decode_traces(records.withWatermark(jobs.ARRIVAL, watermark)).items
    usable = (F.col("trace_id") != "") & (F.col("span_id") != "")
    own_key = F.concat_ws("/", F.lit("reject"), "kafka_partition", "kafka_offset", "span_index")
    # The arrival time goes in as a number, so that late rows reach the assembler and are counted there.
    rows = items.where(F.col("reason").isNotNull() | usable).select(
        F.when(F.col("reason").isNull(), F.col("trace_id")).otherwise(own_key).alias("trace_id"), "span_id", "parent_span_id", "service_name",
        F.unix_micros(jobs.ARRIVAL).alias("at_us"), "kafka_partition", "kafka_offset", "reason")
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKS_DB)  # a query keeps the settings that it starts with
    try:
        traces = rows.groupBy("trace_id").transformWithState(TraceAssembler(quiet_s * 1000), OUTPUT, "append", "eventTime")
        return jobs._file_sink(traces, out, checkpoint, trigger, ["kind"])
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)


def _rows(spark: SparkSession, out: str, kind: str) -> DataFrame:
    rows = spark.read.schema(OUTPUT).parquet(out) if jobs._exists(spark, out) else spark.createDataFrame([], OUTPUT)
    return rows.where(F.col("kind") == kind)


def assembled_traces(spark: SparkSession, out: str) -> DataFrame:
    """The traces that have left so far."""
    return _rows(spark, out, "trace").select(
        "trace_id", F.timestamp_micros("first_us").alias("first_arrival"), F.timestamp_micros("last_us").alias("last_arrival"), "span_ids", "services", "complete")


def late_records(spark: SparkSession, out: str) -> int:
    """Records dropped as late, over the whole life of the job."""
    return _rows(spark, out, "late").select("kafka_partition", "kafka_offset").distinct().count()


def rejected(spark: SparkSession, out: str) -> DataFrame:
    """Position and reason of what could not be decoded."""
    return _rows(spark, out, "reject").select("kafka_partition", "kafka_offset", "reason")


def trace_assembly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the trace topic and return the traces that fell quiet before its end."""
    base = jobs._folder(spark, "trace_assembly_stream", tables_dir)
    start_trace_assembly(read_table_stream(spark, tables_dir, "trace_batches"), f"{base}/traces", f"{base}/_checkpoints/traces", "availableNow").awaitTermination()
    return assembled_traces(spark, f"{base}/traces")


# Python workers receive the assembler by value, so executors need no copy of the package for it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
