"""Streams over a table of one file and over the same table as a folder of part files."""

import os
import shutil

import pytest

from tests.conftest import data_root
from tracemetrics.sources import tables
from tracemetrics.streaming import jobs


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("query", [jobs.request_metrics_stream, jobs.span_landing_stream, jobs.service_graph_stream])
def test_stream_reads_part_files(spark, workdir, query):
    source = os.path.join(data_root(), "sf0.001")
    for name in ("trace_batches", "spans"):
        tables.read_table(spark, source, name).repartition(3).write.parquet(f"{workdir}/parts/{name}.parquet")
        os.makedirs(f"{workdir}/single", exist_ok=True)
        shutil.copy(f"{source}/{name}.parquet", f"{workdir}/single/{name}.parquet")
    parts = query(spark, f"{workdir}/parts")
    assert parts.count() > 0 and _rows(parts) == _rows(query(spark, f"{workdir}/single"))
