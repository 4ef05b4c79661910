"""Streaming jobs.

Each ``start_*`` function wires a streaming DataFrame of topic records to its
sink and returns the running ``StreamingQuery``. Sinks are exactly-once: either
the file sink (whose commit log ignores a re-run batch) or ``foreachBatch``
writing one folder per batch id with overwrite, so a retried batch replaces
its own output. Each ``(spark, tables_dir)`` function replays a landed topic
table through the job to the end (``availableNow``) under a checkpoint folder
that is stable for that input, then reads the sink back; running it again
resumes from the checkpoint and changes nothing.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from tracemetrics import schemas
from tracemetrics.functions.attributes import attribute_int_or_string
from tracemetrics.functions.timefn import utc_date, utc_date_ns
from tracemetrics.operators import app_metrics as am
from tracemetrics.operators import decode as dec
from tracemetrics.operators import request_metrics as rm
from tracemetrics.operators import spans as sp
from tracemetrics.operators import temporality, traces
from tracemetrics.session import job_folder
from tracemetrics.sources.topic import read_table_stream

ARRIVAL = "kafka_timestamp"


def _writer(df: DataFrame, checkpoint: str, trigger: str | None, mode: str = "append"):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if trigger == "availableNow":
        w = w.trigger(availableNow=True)
    elif trigger:
        w = w.trigger(processingTime=trigger)
    return w


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: str | None, partition_by: list[str] = ()):
    w = _writer(df, checkpoint, trigger).format("parquet").option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.start()


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Rows dropped as late by the stateful operators, over the query's recent progress."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []):
            total += int(op.get("numRowsDroppedByWatermark", 0) or 0)
    return total


def record_progress(spark: SparkSession, query: StreamingQuery, path: str, job: str) -> None:
    """Append the run's totals (batches, input rows, rows dropped as late) to a progress table."""
    progress = query.recentProgress
    row = (job, query.id and str(query.id), len(progress), sum(int(p.get("numInputRows", 0)) for p in progress),
           dropped_by_watermark(query))
    spark.createDataFrame([row], "job string, query_id string, batches int, input_rows long, dropped_late long") \
        .write.mode("append").parquet(path)


def _replay(spark: SparkSession, tables_dir: str, table: str, schema=None) -> DataFrame:
    return read_table_stream(spark, tables_dir, table, schema)


def _folder(spark: SparkSession, job: str, tables_dir: str) -> str:
    """The folder of one replay. A table file that was replaced is other input and starts anew; a folder of part files may grow."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in fs.listStatus(path) if f.isFile())
    return job_folder(spark, job, os.path.abspath(tables_dir), *files)


# --- request metrics on arrival time -------------------------------------------------

def start_request_metrics(records: DataFrame, out: str, checkpoint: str, trigger: str | None = None,
                          watermark: str = "60 seconds", window: str = "15 seconds") -> StreamingQuery:
    """Append closed 15 s arrival-time windows of server-span metrics to ``out``."""
    spans = dec.decode_traces(records, full=False).spans
    metrics = rm.request_metrics(spans.withWatermark(ARRIVAL, watermark), time_col=ARRIVAL, window=window)
    return _file_sink(metrics.withColumn("window_date", utc_date("window_start")), out, checkpoint, trigger,
                      ["window_date"])


def start_trace_rejects(records: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    rejects = dec.decode_traces(records, full=False).rejects
    return _file_sink(rejects.withColumn("reject_date", utc_date(ARRIVAL)), out, checkpoint, trigger,
                      ["reject_date"])


def request_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the trace topic through the streaming flagship and read its table back."""
    base = _folder(spark, "request_metrics_stream", tables_dir)
    q = start_request_metrics(_replay(spark, tables_dir, "trace_batches"), f"{base}/request_metrics",
                              f"{base}/_checkpoints/request_metrics", "availableNow")
    r = start_trace_rejects(_replay(spark, tables_dir, "trace_batches"), f"{base}/rejects",
                            f"{base}/_checkpoints/rejects", "availableNow")
    q.awaitTermination()
    r.awaitTermination()
    record_progress(spark, q, f"{base}/progress", "request_metrics_stream")
    return spark.read.parquet(f"{base}/request_metrics").select(*rm.COLUMNS)


# --- landing decoded spans -------------------------------------------------------------

LANDED_COLUMNS = [*dec.SPAN_COLUMNS, "span_date"]
LANDED_SCHEMA = ("kafka_partition int, kafka_offset long, span_index int, trace_id string, span_id string, parent_span_id string, "
                 "service_name string, name string, kind int, start_ns long, end_ns long, duration_ns long, http_status string, "
                 "span_date date, batch_id long")


def _land(decoded: dec.Decoded, out: str, quarantine: str, batch_id: int) -> None:
    landed = decoded.spans.withColumn("span_date", utc_date_ns("end_ns")).select(*LANDED_COLUMNS, F.lit(batch_id).alias("batch_id"))
    (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("span_date", "batch_id")
     .parquet(out))
    decoded.rejects.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")


def start_span_landing(records: DataFrame, out: str, quarantine: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Land every decoded span in a folder partitioned by span_date; rejects go to quarantine.

    Each micro-batch is decoded once. Its files lie in partitions of its own
    batch id, so a retried batch replaces what it wrote before.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        decoded = dec.decode_traces(batch)
        items = decoded.items.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            _land(decoded, out, quarantine, batch_id)
        finally:
            items.unpersist()
    return _writer(records, checkpoint, trigger).foreachBatch(land).start()


def landed_spans(spark: SparkSession, out: str) -> DataFrame:
    """The spans landed in ``out`` so far."""
    landed = spark.read.schema(LANDED_SCHEMA).parquet(out) if _exists(spark, out) else spark.createDataFrame([], LANDED_SCHEMA)
    return landed.select(*LANDED_COLUMNS)


def span_landing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _folder(spark, "span_landing_stream", tables_dir)
    start_span_landing(_replay(spark, tables_dir, "trace_batches"), f"{base}/spans", f"{base}/quarantine",
                       f"{base}/_checkpoints", "availableNow").awaitTermination()
    return landed_spans(spark, f"{base}/spans")


# --- application metrics into the shared sample table --------------------------------------

def start_app_metrics(records: DataFrame, samples_out: str, quarantine: str, checkpoint: str,
                      trigger: str | None = None):
    points, rejects = am.decode_metrics(records)
    samples_q = _file_sink(am.app_metrics_series(points), samples_out, f"{checkpoint}/samples", trigger)
    rejects_q = _file_sink(rejects, quarantine, f"{checkpoint}/quarantine", trigger)
    return samples_q, rejects_q


def app_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _folder(spark, "app_metrics_stream", tables_dir)
    qs = start_app_metrics(_replay(spark, tables_dir, "metric_batches"), f"{base}/samples", f"{base}/quarantine",
                           f"{base}/_checkpoints", "availableNow")
    for q in qs:
        q.awaitTermination()
    return spark.read.parquet(f"{base}/samples").select("metric", "labels", "timestamp_ms", "value")


# --- rates, alerts and sessions on arrival time ------------------------------------------------

def _server_spans(records: DataFrame, watermark: str) -> DataFrame:
    spans = dec.decode_traces(records, full=False).spans
    return spans.withWatermark(ARRIVAL, watermark).where(F.col("kind") == 2)


def sliding_rates(spans: DataFrame, length: str = "60 seconds", slide: str = "15 seconds",
                  seconds: float = 60.0) -> DataFrame:
    agg = spans.groupBy(F.window(ARRIVAL, length, slide).alias("w"), "service_name").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(rm.error_status("http_status")).alias("errors"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "service_name",
                      "requests", "errors", (F.col("requests") / F.lit(seconds)).alias("rate_per_s"))


def start_sliding_request_rate(records: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    return _file_sink(sliding_rates(_server_spans(records, "60 seconds")), out, checkpoint,
                      trigger)


def sliding_request_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _folder(spark, "sliding_request_rate", tables_dir)
    q = start_sliding_request_rate(_replay(spark, tables_dir, "trace_batches"), f"{base}/rates",
                                   f"{base}/_checkpoints/rates", "availableNow")
    q.awaitTermination()
    record_progress(spark, q, f"{base}/progress", "sliding_request_rate")
    return spark.read.parquet(f"{base}/rates").select(
        "window_start", "window_end", "service_name", "requests", "errors", "rate_per_s")


def error_alerts(spans: DataFrame, min_requests: int = 20, max_ratio: float = 0.05,
                 window: str = "60 seconds") -> DataFrame:
    agg = spans.groupBy(F.window(ARRIVAL, window).alias("w"), "service_name").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(rm.error_status("http_status")).alias("errors"))
    ratio = F.col("errors") / F.col("requests")
    return agg.where((F.col("requests") >= min_requests) & (ratio > max_ratio)).select(
        F.col("w.start").alias("window_start"), "service_name", "requests", "errors", ratio.alias("ratio"))


def start_error_ratio_alerts(records: DataFrame, out: str, checkpoint: str, trigger: str | None = None,
                             min_requests: int = 20, max_ratio: float = 0.05) -> StreamingQuery:
    alerts = error_alerts(_server_spans(records, "60 seconds"), min_requests, max_ratio)
    return _file_sink(alerts, out, checkpoint, trigger)


def error_ratio_alerts(spark: SparkSession, tables_dir: str, min_requests: int = 20,
                       max_ratio: float = 0.05) -> DataFrame:
    base = _folder(spark, f"error_ratio_alerts_{min_requests}_{max_ratio}", tables_dir)
    q = start_error_ratio_alerts(_replay(spark, tables_dir, "trace_batches"), f"{base}/alerts",
                                 f"{base}/_checkpoints/alerts", "availableNow", min_requests, max_ratio)
    q.awaitTermination()
    record_progress(spark, q, f"{base}/progress", "error_ratio_alerts")
    return spark.read.parquet(f"{base}/alerts").select("window_start", "service_name", "requests", "errors", "ratio")


def activity_sessions(records: DataFrame, gap: str = "5 minutes", watermark: str = "60 seconds") -> DataFrame:
    counts = dec.record_service_counts(records).withWatermark(ARRIVAL, watermark)
    agg = counts.groupBy("service_name", F.session_window(ARRIVAL, gap).alias("s")).agg(
        F.sum("spans").alias("spans"), F.count(F.lit(1)).alias("records"))
    return agg.select("service_name", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                      "spans", "records")


def start_service_activity_sessions(records: DataFrame, out: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    return _file_sink(activity_sessions(records), out, checkpoint, trigger)


def service_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _folder(spark, "service_activity_sessions", tables_dir)
    q = start_service_activity_sessions(_replay(spark, tables_dir, "trace_batches"), f"{base}/sessions",
                                        f"{base}/_checkpoints/sessions", "availableNow")
    q.awaitTermination()
    return spark.read.parquet(f"{base}/sessions").select(
        "service_name", "session_start", "session_end", "spans", "records")


# --- service graph from the topic ----------------------------------------------------------------

EDGE_SCHEMA = ("hour_start timestamp, client_service string, server_service string, connection string, "
               "calls bigint, failed bigint, client_sum_ns decimal(30,0), server_sum_ns decimal(30,0)")


GRAPH_SPAN = ["trace_id", "span_id", "parent_span_id", "service_name", "kind", "start_ns", "end_ns", "status_code"]
SEEN_SPANS = ("trace_id string, span_id string, parent_span_id string, service_name string, kind int, start_ns long, "
              "end_ns long, status_code int, kafka_partition int, kafka_offset long, at_us long, fresh boolean, "
              "late boolean, used boolean")


def _graph_batches(base: str, wait_s: int):
    wait = wait_s * 1_000_000

    def apply(records: DataFrame, batch_id: int) -> None:
        spark = records.sparkSession
        committed = [int(x) for x in _committed(spark, base)]
        if batch_id in committed:
            return
        spans = dec.decode_traces(records, full=True, extra=True).spans.withColumn(
            "status_code", F.col("status.code").try_cast("int"))
        rows = spans.select(*GRAPH_SPAN, "kafka_partition", "kafka_offset", F.unix_micros(ARRIVAL).alias("at_us"),
                            F.lit(True).alias("fresh"), F.lit(False).alias("late"), F.lit(True).alias("used"))
        if committed:
            before = spark.read.schema(SEEN_SPANS).parquet(f"{base}/seen/v={max(committed)}")
            latest = before.agg(F.max("at_us")).first()[0]
            if latest is not None:
                rows = rows.withColumn("late", F.col("at_us") < F.lit(latest - wait))
                # Records still to come are at most one wait old and look back one more.
                before = before.where((F.col("at_us") >= F.lit(latest - 2 * wait)) & ~F.col("late"))
                rows = rows.unionByName(before.withColumn("fresh", F.lit(False)))
        # A fresh span is ignored when a copy was read within the wait before it (or, out of order, just after it).
        in_order = Window.partitionBy("trace_id", "span_id", "late").orderBy("at_us", "fresh", "kafka_partition",
                                                                           "kafka_offset")
        after_copy = F.col("at_us") - F.lag("at_us").over(in_order) <= wait
        before_copy = ~F.lead("fresh").over(in_order) & (F.lead("at_us").over(in_order) - F.col("at_us") <= wait)
        repeated = F.coalesce(after_copy, F.lit(False)) | F.coalesce(before_copy, F.lit(False))
        rows = rows.withColumn("used", F.when(F.col("fresh"), ~repeated & ~F.col("late")).otherwise(F.col("used")))
        rows.write.mode("overwrite").parquet(f"{base}/seen/v={batch_id}")

        used = spark.read.schema(SEEN_SPANS).parquet(f"{base}/seen/v={batch_id}").where("used")

        def side(prefix: str, kinds: tuple[int, ...]) -> DataFrame:
            return used.where(F.col("kind").isin(*kinds)).select(
                *[F.col(c).alias(prefix + c) for c in [*GRAPH_SPAN, "at_us", "fresh"]])
        pairs = side("p_", traces.CALLER_KINDS).join(
            side("c_", traces.CALLEE_KINDS),
            (F.col("p_trace_id") == F.col("c_trace_id")) & (F.col("p_span_id") == F.col("c_parent_span_id"))
            & (F.col("p_fresh") | F.col("c_fresh")) & (F.abs(F.col("p_at_us") - F.col("c_at_us")) <= wait))
        traces.exact_edges(pairs).write.mode("overwrite").parquet(f"{base}/edges/batch_id={batch_id}")
        _touch(spark, f"{base}/_commits/{batch_id}")
    return apply


def start_service_graph(records: DataFrame, base: str, trigger: str | None = None,
                        wait_s: int = 600) -> StreamingQuery:
    """Pair callers and callees whose records arrive within ``wait_s`` of each other; hourly edges per batch.

    A span read again within ``wait_s`` of its last copy is ignored, however the
    input is cut into batches; a later copy counts again. Records more than
    ``wait_s`` behind the latest one of earlier batches are dropped and marked
    late. Each batch keeps the spans that later records may still meet in a
    snapshot versioned by its id, and is applied once.
    """
    return _writer(records, f"{base}/_checkpoints/records", trigger).foreachBatch(_graph_batches(base, wait_s)).start()


def late_graph_records(spark: SparkSession, base: str) -> int:
    """Records that the service graph dropped as late, over the whole life of the job."""
    if not _committed(spark, base):
        return 0
    return spark.read.schema(SEEN_SPANS).parquet(f"{base}/seen").where("late").select(
        "kafka_partition", "kafka_offset").distinct().count()


def graph_table(spark: SparkSession, base: str) -> DataFrame:
    """The edges of all batches, summed per hour and edge."""
    if not _committed(spark, base):
        return traces.edge_totals(spark.createDataFrame([], EDGE_SCHEMA))
    edges = spark.read.schema(EDGE_SCHEMA).parquet(f"{base}/edges")
    return traces.edge_totals(edges.groupBy("hour_start", "client_service", "server_service", "connection").agg(
        *[F.sum(c).alias(c) for c in ["calls", "failed", "client_sum_ns", "server_sum_ns"]]))


def service_graph_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _folder(spark, "service_graph_stream", tables_dir)
    q = start_service_graph(_replay(spark, tables_dir, "trace_batches"), base, "availableNow")
    q.awaitTermination()
    record_progress(spark, q, f"{base}/progress", "service_graph_stream")
    return graph_table(spark, base)


# --- cumulative span metrics on arrival time ------------------------------------------------

def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _touch(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, True).close()


def _fold_batches(base: str, ttl: int, watermark_s: int, seconds: int = 15):
    width_us = seconds * 1_000_000

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if _exists(spark, f"{base}/_commits/{batch_id}"):
            return  # already applied: a retried batch changes nothing
        prev = [int(x) for x in _committed(spark, base) if int(x) < batch_id]
        if prev:
            v = max(prev)
            series = spark.read.parquet(f"{base}/state/series/v={v}")
            services = spark.read.parquet(f"{base}/state/services/v={v}")
            pending = spark.read.parquet(f"{base}/state/pending/v={v}")
            meta = spark.read.parquet(f"{base}/state/meta/v={v}").first()
            wm_prev, dropped_prev = meta["watermark_us"], meta["dropped"]
        else:
            series, services = temporality.empty_state(spark)
            pending, wm_prev, dropped_prev = None, None, 0
        cells = temporality.delta_cells(sp.span_metrics(batch, seconds, time=F.col("ingested_at")), seconds)
        # One-row summaries of the batch: its latest arrival and its rows behind the old watermark.
        arrival_us = F.unix_micros("ingested_at")
        late_cond = (F.lit(wm_prev is not None) & (
            (F.call_function("div", arrival_us, F.lit(width_us)) + 1) * F.lit(width_us) <= F.lit(wm_prev or 0)))
        stats = batch.agg(F.max(arrival_us).alias("latest"), F.count_if(late_cond).alias("late")).first()
        if wm_prev is not None:
            cells = cells.where((F.col("n") + 1) * F.lit(width_us) > F.lit(wm_prev))
        if pending is not None:
            cells = pending.unionByName(cells)
        latest = stats["latest"]
        wm_new = wm_prev if latest is None else max(wm_prev or latest - watermark_s * 1_000_000,
                                                    latest - watermark_s * 1_000_000)
        if wm_new is None:
            return
        closed_through = wm_new // width_us - 1  # windows ending at or before the watermark
        cells = cells.persist(StorageLevel.MEMORY_AND_DISK)
        closed = cells.where(F.col("n") <= closed_through)
        still_open = cells.where(F.col("n") > closed_through)
        folded = temporality.fold(series, services, closed, ttl, seconds, last_window=closed_through, persist=True)
        folded.series_state.write.mode("overwrite").parquet(f"{base}/state/series/v={batch_id}")
        folded.service_state.write.mode("overwrite").parquet(f"{base}/state/services/v={batch_id}")
        still_open.write.mode("overwrite").parquet(f"{base}/state/pending/v={batch_id}")
        spark.createDataFrame([(wm_new, dropped_prev + int(stats["late"]))], "watermark_us long, dropped long") \
            .write.mode("overwrite").parquet(f"{base}/state/meta/v={batch_id}")
        folded.steps.write.mode("overwrite").parquet(f"{base}/totals/batch_id={batch_id}")
        folded.release()
        cells.unpersist()
        _touch(spark, f"{base}/_commits/{batch_id}")
    return apply


def _committed(spark: SparkSession, base: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{base}/_commits")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.getPath().getName().isdigit()]


def start_span_metrics_stream(spans: DataFrame, base: str, trigger: str | None = None,
                              watermark_s: int = 60, ttl: int = 20) -> StreamingQuery:
    """Fold arriving spans into cumulative span-metric totals once per micro-batch.

    Each micro-batch aggregates its spans into 15 s arrival-time deltas, drops
    (and counts) rows whose window the watermark had already closed, adds the
    rest to the deltas of still-open windows, and folds the windows the new
    watermark closes into the totals, reporting idle series up to the
    watermark. Pending deltas, totals and the watermark form a snapshot
    versioned by batch id; a batch whose commit marker exists is skipped, so a
    retried batch is applied once. The stream checkpoint tracks the input.
    """
    return _writer(spans, f"{base}/_checkpoints/spans", trigger).foreachBatch(
        _fold_batches(base, ttl, watermark_s)).start()


def dropped_late_spans(spark: SparkSession, base: str) -> int:
    versions = [int(x) for x in _committed(spark, base)]
    if not versions:
        return 0
    return int(spark.read.parquet(f"{base}/state/meta/v={max(versions)}").first()["dropped"])


def streamed_totals(spark: SparkSession, base: str) -> DataFrame:
    """The cumulative totals that the span-metrics stream has reported so far."""
    if not _committed(spark, base):
        return spark.createDataFrame([], temporality.OUTPUT_SCHEMA)
    steps = spark.read.schema(temporality.STEP_SCHEMA).parquet(f"{base}/totals")
    return temporality.every_window(steps.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))).select(*temporality.OUTPUT_COLUMNS)


def span_metrics_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _folder(spark, "span_metrics_stream", tables_dir)
    q = start_span_metrics_stream(read_table_stream(spark, tables_dir, "spans", schemas.SPANS), base, "availableNow")
    q.awaitTermination()
    record_progress(spark, q, f"{base}/progress", "span_metrics_stream")
    return streamed_totals(spark, base)


# --- one trace input fanned out to landing and span metrics ---------------------------------------

def _fanout_batches(landing: str, metrics_base: str, ttl: int, watermark_s: int):
    fold = _fold_batches(metrics_base, ttl, watermark_s)

    def apply(records: DataFrame, batch_id: int) -> None:
        decoded = dec.decode_traces(records, full=True, extra=True)
        items, spans = decoded.items.persist(StorageLevel.MEMORY_AND_DISK), decoded.spans
        try:
            _land(decoded, f"{landing}/spans", f"{landing}/quarantine", batch_id)
            # The collector path counts a span when it arrives, under its resource's service. The decoder
            # says UNKNOWN where there is none; a service may really have that name.
            arriving = spans.where(attribute_int_or_string("resource_attributes", "service.name").isNotNull()).select(
                "trace_id", "span_id", "parent_span_id", "name", "kind", "start_ns", "end_ns",
                "service_name", "resource_attributes", "attributes", F.col(ARRIVAL).alias("ingested_at"))
            fold(arriving, batch_id)
        finally:
            items.unpersist()
    return apply


def start_trace_fanout(records: DataFrame, landing: str, metrics_base: str, trigger: str | None = None,
                       ttl: int = 20, watermark_s: int = 60) -> StreamingQuery:
    """Decode each micro-batch of trace records once and feed both consumers.

    The decoded spans are landed by date (and bad input quarantined) like those of
    ``start_span_landing``, and folded into cumulative span metrics on arrival time, whose
    snapshot is versioned by the same batch id. Retried batches overwrite their
    own landing folders and are skipped by the fold.
    """
    return _writer(records, f"{landing}/_checkpoints/records", trigger).foreachBatch(
        _fanout_batches(landing, metrics_base, ttl, watermark_s)).start()
