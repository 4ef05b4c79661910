import os

import pytest
from pyspark.sql import functions as F

from tests.builders import landed_span, spans_df
from tests.support import assert_same, duck, spark_rows
from tests.test_reference_sql import folders
from tracemetrics import schemas
from tracemetrics.operators.decode import decode_traces
from tracemetrics.sources import tables
from tracemetrics.streaming import export

SAME = ["trace_id", "span_id", "parent_span_id", "name", "kind", "start_ns", "end_ns"]


@pytest.mark.parametrize("tables_dir", folders())
def test_published_spans_come_back_once_each(spark, tables_dir):
    spans = tables.spans(spark, tables_dir).select(*SAME, (F.col("end_ns") - F.col("start_ns")).alias("duration_ns"))
    back = export.trace_export_kafka(spark, tables_dir)
    assert back.columns == export.COLUMNS
    back = back.select(*spans.columns)
    assert back.count() == spans.count() > 0 and back.exceptAll(spans).isEmpty() and spans.exceptAll(back).isEmpty()


@pytest.mark.parametrize("tables_dir", folders())
def test_both_outputs_of_the_fanout_hold_every_span(spark, tables_dir):
    assert_same(spark_rows(export.trace_fanout(spark, tables_dir)), duck(tables_dir, export.TRACE_FANOUT_SQL), ["output", "span_date", "service_name", "kind"])


def test_fanout_survives_restarts_and_counts_late_spans(spark, workdir):
    for part in range(3):
        spans_df(spark, [landed_span(span_id=f"{part}-{i}", service="UNKNOWN" if i else None, end=2_000_000_000 - part) for i in range(4)]).write.mode("append").parquet(f"{workdir}/in")
        for _ in range(2):
            stream = spark.readStream.schema(schemas.SPANS).parquet(f"{workdir}/in")
            export.start_span_fanout(stream, f"{workdir}/topic", f"{workdir}/metrics", f"{workdir}/c", "availableNow").awaitTermination()
    rows = export.span_metrics_table(spark, f"{workdir}/metrics").collect()
    assert [(r.service_name, r.calls, r.buckets[-1], r.sum_ns) for r in rows] == [("UNKNOWN", 9, 9, 9 * 10**9 - 9)]
    assert read_records(spark, f"{workdir}/topic/*").select("trace_id", "span_id").distinct().count() == 12


def read_records(spark, path):
    return decode_traces(spark.read.schema(schemas.RECORDS).parquet(path)).spans
