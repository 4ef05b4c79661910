"""Landed spans published to a trace topic as a stream, and read back from it."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tracemetrics import schemas
from tracemetrics.functions.timefn import utc_date
from tracemetrics.operators import spans as sp
from tracemetrics.operators.decode import SPAN_KIND_NUMBERS
from tracemetrics.operators.export import encode_traces, write_messages
from tracemetrics.session import checkpoint_root
from tracemetrics.sources.topic import read_records_stream, read_table_stream
from tracemetrics.streaming import jobs

COLUMNS = ["trace_id", "span_id", "parent_span_id", "service_name", "name", "kind", "start_ns", "end_ns", "duration_ns",
           "http_status"]
METRICS = ("window_start timestamp, window_end timestamp, service_name string, span_name string, span_kind string, http_method string, "
           "http_status_code string, calls long, sum_ns long, buckets array<long>")


def _publish(batch: DataFrame, batch_id: int, records: str, max_spans: int, brokers: str | None, topic: str) -> None:
    spark, folder = batch.sparkSession, f"{records}/batch_id={batch_id}"
    if not jobs._exists(spark, f"{folder}/_SUCCESS"):
        # One topic partition per writing task; offsets go on from batch to batch.
        row = F.monotonically_increasing_id()
        per_batch = 1 << 33
        encode_traces(batch, max_spans).select(
            F.spark_partition_id().alias("kafka_partition"), (row % per_batch + batch_id * per_batch).alias("kafka_offset"),
            F.current_timestamp().alias("kafka_timestamp"), F.lit(None).cast("string").alias("record_key"), "value",
        ).write.mode("overwrite").parquet(folder)
    if brokers:
        write_messages(spark.read.schema(schemas.RECORDS).parquet(folder).select("value"), brokers=brokers, topic=topic)


def start_span_export(spans: DataFrame, records: str, checkpoint: str, trigger: str | None = None, max_spans: int = 100,
                      brokers: str | None = None, topic: str = "traces") -> StreamingQuery:
    """Publish a stream of spans as OTLP/JSON messages of at most ``max_spans`` spans.

    Each micro-batch becomes a folder of topic records below ``records``, which
    ``read_records_stream`` reads like a topic (``<records>/*``). A retried batch whose folder is
    complete keeps it, so that folder holds every span once. With ``brokers`` the
    stored messages are also sent to a Kafka ``topic``, at least once.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        _publish(batch, batch_id, records, max_spans, brokers, topic)
    return jobs._writer(spans, checkpoint, trigger).foreachBatch(publish).start()


def start_span_fanout(spans: DataFrame, records: str, metrics: str, checkpoint: str, trigger: str | None = None, max_spans: int = 100,
                      brokers: str | None = None, topic: str = "traces") -> StreamingQuery:
    """Send a stream of spans to both outputs of a collector: the trace topic and the span metrics.

    ``records`` is as in ``start_span_export``. ``metrics`` gets the span metrics of
    each micro-batch in a folder of its own, so a late span adds a row to its
    window and a retried batch replaces its rows; ``span_metrics_table`` adds them up.
    """
    def send(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _publish(batch, batch_id, records, max_spans, brokers, topic)
            sp.span_metrics(batch).write.mode("overwrite").parquet(f"{metrics}/batch_id={batch_id}")
        finally:
            batch.unpersist()
    return jobs._writer(spans, checkpoint, trigger).foreachBatch(send).start()


def span_metrics_table(spark: SparkSession, metrics: str) -> DataFrame:
    """The span metrics of all micro-batches: one row per window and dimension set."""
    table = spark.read.schema(METRICS).parquet(metrics) if jobs._exists(spark, metrics) else spark.createDataFrame([], METRICS)
    bucket = [F.sum(F.col("buckets")[k]) for k in range(len(sp.BUCKET_LE))]
    return table.groupBy("window_start", "window_end", *sp.DIMENSIONS).agg(F.sum("calls").alias("calls"), F.sum("sum_ns").alias("sum_ns"), F.array(*bucket).alias("buckets"))


def trace_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send all landed spans to both outputs and count what each of them holds per day, service and kind."""
    base = jobs._folder(spark, "trace_fanout", tables_dir)
    start_span_fanout(read_table_stream(spark, tables_dir, "spans", schemas.SPANS), f"{base}/topic", f"{base}/span_metrics",
                      f"{base}/_checkpoints/fanout", "availableNow").awaitTermination()
    jobs.start_span_landing(read_records_stream(spark, path=f"{base}/topic/*"), f"{base}/spans", f"{base}/rejects",
                            f"{base}/_checkpoints/landing", "availableNow").awaitTermination()
    number = F.element_at(F.create_map(*(F.lit(x) for pair in SPAN_KIND_NUMBERS.items() for x in pair)), F.col("span_kind"))
    group = ["output", "span_date", "service_name", "kind"]
    landed = jobs.landed_spans(spark, f"{base}/spans").select(F.lit("topic").alias("output"), *group[1:], F.lit(1).cast("long").alias("spans"))
    counted = span_metrics_table(spark, f"{base}/span_metrics").select(
        F.lit("spanmetrics").alias("output"), utc_date("window_start").alias("span_date"), "service_name", number.alias("kind"), F.col("calls").alias("spans"))
    return landed.unionByName(counted).groupBy(*group).agg(F.sum("spans").alias("spans"))


TRACE_FANOUT_SQL = """WITH own AS (
  SELECT *, list_filter(coalesce(resource_attributes, []), lambda a: a.key = 'service.name')[1].value AS named,
    date '1970-01-01' + (end_ns // 86400000000000)::INT AS span_date FROM spans)
SELECT 'topic' AS output, span_date, coalesce(named.stringValue, named.intValue, 'UNKNOWN') AS service_name, kind, count(*) AS spans
FROM own GROUP BY ALL
UNION ALL SELECT 'spanmetrics', span_date, service_name, kind, count(*) FROM own
WHERE service_name IS NOT NULL AND start_ns <> 0 AND end_ns <> 0 GROUP BY ALL"""


def trace_export_kafka(spark: SparkSession, tables_dir: str, max_spans: int = 100) -> DataFrame:
    """Send all landed spans through a trace topic and return them as the trace decoder lands them."""
    base = f"{checkpoint_root(spark)}/trace-export-{uuid.uuid4().hex}"
    start_span_export(read_table_stream(spark, tables_dir, "spans", schemas.SPANS), f"{base}/topic",
                      f"{base}/_checkpoints/export", "availableNow", max_spans).awaitTermination()
    jobs.start_span_landing(read_records_stream(spark, path=f"{base}/topic/*"), f"{base}/spans", f"{base}/rejects",
                            f"{base}/_checkpoints/landing", "availableNow").awaitTermination()
    return jobs.landed_spans(spark, f"{base}/spans").select(*COLUMNS)
