import os

import pytest

from tests.conftest import data_root
from tracemetrics.plans import spans


@pytest.mark.parametrize("query", [spans.service_graph, spans.trace_summary, spans.orphan_spans, spans.apdex_scores])
def test_scalar_reports_read_no_nested_column(spark, query):
    plan = query(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan or "FileScan" in plan
    assert "attributes" not in plan and "events" not in plan
