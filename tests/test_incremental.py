import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from tracemetrics.operators.spans import dedup_spans
from tracemetrics.plans.incremental import SpanTable, request_metrics_upsert, span_upsert_job
from tracemetrics.sources import tables


def _rows(df, cols):
    return sorted(map(str, df.select(*cols).collect()))


def test_span_merge_is_idempotent_and_split_independent(spark, workdir):
    spans = tables.spans(spark, os.path.join(data_root(), "sf0.001"))
    cols = ["trace_id", "span_id", "name", "end_ns", "start_ns", "status_code", "service_name", "ingested_at"]
    expected = _rows(dedup_spans(spans), cols)
    table = SpanTable(spark, os.path.join(workdir, "a"), merge_after=2)
    halves = spans.randomSplit([0.5, 0.5], seed=7)
    table.merge(halves[1], 0)
    table.merge(halves[0], 1)
    table.merge(halves[0], 1)  # a retried batch id changes nothing
    table.merge(halves[0], 2)  # re-applying the same rows under a new id changes nothing either
    assert _rows(table.current(), cols) == expected
    assert os.listdir(f"{workdir}/a/merged/_commits") and len(os.listdir(f"{workdir}/a/changes")) == 3


def _half(df, path, first):
    df.where(F.pmod(F.xxhash64("value" if "value" in df.columns else "span_id"), F.lit(2)) == (0 if first else 1)).coalesce(1).write.mode("append").parquet(path)


def test_span_upsert_takes_up_files_that_land_later(spark, workdir):
    spans = tables.spans(spark, os.path.join(data_root(), "sf0.001"))
    cols = ["trace_id", "span_id", "name", "end_ns", "service_name"]
    _half(spans, f"{workdir}/spans.parquet", True)
    assert span_upsert_job(spark, workdir).count() < dedup_spans(spans).count()
    _half(spans, f"{workdir}/spans.parquet", False)
    for _ in range(2):  # the second time there is nothing new
        assert _rows(span_upsert_job(spark, workdir), cols) == _rows(dedup_spans(spans), cols)
