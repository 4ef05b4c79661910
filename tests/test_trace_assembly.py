"""Traces assembled from a stream against plain Python; all records are made up for the tests."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import T0, attr, doc, resource, span
from tracemetrics import schemas
from tracemetrics.streaming import assembly, jobs

MINUTE = 60_000_000
START = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def record(spans):
    """Spans as (trace, span, parent, service)."""
    made = [resource(service, [span(traceId=trace, spanId=own, parentSpanId=parent)]) for trace, own, parent, service in spans]
    return doc(*made)


def test_replaced_table_is_read_anew(spark, workdir):
    for spans in ([("t", "a", "", "x")], [("t", "a", "", "x"), ("u", "b", "", "x")]):
        values = [(0, 0, T0, None, record(spans)), (0, 1, T0 + dt.timedelta(hours=1), None, record([("end", "e", "", "x")]))]
        kinds = [pa.int32(), pa.int64(), pa.timestamp("us", "UTC"), pa.string(), pa.string()]
        pq.write_table(pa.table([pa.array(c, k) for c, k in zip(zip(*values), kinds)], schemas.RECORDS.names), f"{workdir}/trace_batches.parquet")
        assert assembly.trace_assembly_stream(spark, workdir).count() == len(spans)
        assert jobs.span_landing_stream(spark, workdir).count() == len(spans) + 1
    assert assembly.trace_assembly_stream(spark, workdir).count() == 2
