import os
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tests.conftest import data_root
from tracemetrics.operators import approx
from tracemetrics.plans import spans as sp
from tracemetrics.sources import tables


def test_quantile_rank_error_within_one_percent(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    dedup = sp.span_upsert(spark, tables_dir).where(
        (F.col("kind") == 2) & (F.col("start_ns") != 0) & (F.col("end_ns") != 0))
    exact = {}
    for r in dedup.select(F.unix_micros(F.date_trunc("hour", F.timestamp_micros(
            F.call_function("div", "end_ns", F.lit(1000))))).alias("h"), "service_name",
            (F.col("end_ns") - F.col("start_ns")).alias("d")).collect():
        exact.setdefault((r.h, r.service_name), []).append(r.d)
    out = sp.latency_quantiles_approx(spark, tables_dir).collect()
    assert len(out) == len(exact)
    for r in out:
        ds = np.array(exact[(int(r.hour_start.timestamp() * 1e6), r.service_name)])
        n = len(ds)
        assert r.spans == n
        for q, v in ((0.5, r.p50_ns), (0.95, r.p95_ns), (0.99, r.p99_ns)):
            assert (ds <= v).sum() >= (q - 0.01) * n - 1e-9
            assert (ds < v).sum() <= (q + 0.01) * n + 1e-9


def test_stored_sketches_merge_to_quantiles_of_longer_periods(spark, tmp_path):
    # Made-up latencies; every third span of "b" is no server span, and the last row has no start.
    rng = np.random.default_rng(1)
    start, minute, hour = 1_700_006_400, 60, 3600
    rows = [(("a", "b", None)[k % 3], 3 if k % 9 == 1 else 2, (start + int(m) * minute) * 10**9, int(d)) for k, (m, d) in enumerate(
        zip(rng.integers(0, 1440, 60_000), rng.lognormal(15, 2, 60_000)))]
    spans = spark.createDataFrame([(s, kind, end - d, end) for s, kind, end, d in rows] + [("a", 2, 0, start * 10**9)],
                                  "service_name string, kind int, start_ns long, end_ns long")
    exact = {}
    for service, kind, end, d in rows:
        for k in range(6 if kind == 2 else 0):
            exact.setdefault((service, end // 10**9 // hour * hour + k * hour), []).append(d)
    folder = str(tmp_path / "sketches")
    for _ in range(2):  # storing the same windows again changes nothing
        approx.store_sketches(approx.latency_sketches(spans), folder)
    out = approx.merged_quantiles(spark.read.parquet(folder)).collect()
    assert len(out) == len(exact)
    for r in out:
        ds = np.array(exact[(r.service_name, int(r.hour_start.timestamp()))])
        assert r.spans == len(ds)
        for q, v in ((0.5, r.p50_ns), (0.95, r.p95_ns), (0.99, r.p99_ns)):
            assert (ds <= v).sum() >= (q - 0.005) * len(ds) and (ds < v).sum() <= (q + 0.005) * len(ds)


def test_series_churn_beyond_the_exact_size(spark):
    # Series 0 to 59,999 in the first hour, 20,000 to 79,999 in the second, none in the third, one in the fifth.
    hour = 3_600_000
    rows = [(0, 0, 60_000), (1, 20_000, 80_000), (4, 7, 8)]
    samples = spark.createDataFrame(rows, "hour long, low long, high long").select(
        F.lit("m").alias("metric"), (F.col("hour") * hour).alias("timestamp_ms"), F.lit(1.0).alias("value"),
        F.explode(F.sequence("low", F.col("high") - 1)).alias("n")).withColumn(
        "labels", F.array(F.struct(F.lit("n").alias("name"), F.col("n").cast("string").alias("value"))))
    stale = samples.where("timestamp_ms = 0").limit(1).withColumn("value", F.lit(float("nan"))).withColumn("timestamp_ms", F.lit(9 * hour))
    out = {int(r.hour_start.timestamp()) // 3600: (r.active, r.born, r.gone)
           for r in approx.series_churn(approx.active_series(samples.union(stale))).collect()}
    expected = {0: (60_000, 60_000, 0), 1: (60_000, 20_000, 20_000), 2: (0, 0, 60_000), 4: (1, 1, 0), 5: (0, 0, 1)}
    assert out.keys() == expected.keys()
    for k, counts in expected.items():
        assert np.allclose(out[k], counts, rtol=0, atol=0.05 * (80_000 if k == 1 else max(counts)))


def test_distinct_traces_within_five_percent(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    rows = tables.spans(spark, tables_dir).where(F.col("end_ns") != 0)
    exact = {(r.h, r.service_name): (r.n, r.t) for r in rows.groupBy(
        F.date_trunc("hour", F.timestamp_micros(F.call_function("div", "end_ns", F.lit(1000)))).alias("h"),
        "service_name").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("trace_id").alias("t")).collect()}
    for r in sp.distinct_traces_approx(spark, tables_dir).collect():
        n, t = exact[(r.hour_start, r.service_name)]
        assert r.rows == n and abs(r.traces - t) <= 0.05 * t


def test_heavy_hitters_against_exact_counts(spark):
    # Made-up names: one dominant route, a few medium ones and a long tail of raw ids.
    names = ["GET /hot"] * 3000 + ["GET /warm"] * 300 + ["GET /mild"] * 80 + ["GET /rare"] * 20
    names += [f"GET /items/{i}" for i in range(5000)]
    rows = [("svc", n) for n in names] + [(None, "x")] * 50
    df = spark.createDataFrame(rows, "service_name string, name string").repartition(7)
    from tracemetrics.operators.approx import heavy_span_names
    out = {(r.service_name, r.span_name): r for r in heavy_span_names(df).collect()}
    counts = Counter(names)
    big_n = len(names)
    for name, c in counts.items():
        if c >= 0.01 * big_n:
            assert ("svc", name) in out
        if c < 0.005 * big_n:
            assert ("svc", name) not in out
    for (svc, name), r in out.items():
        true = counts[name] if svc == "svc" else 50
        total = big_n if svc == "svc" else 50
        assert abs(r.est_count - true) <= total / 51 + 1e-9
    assert (None, "x") in out and out[(None, "x")].share == 1.0
