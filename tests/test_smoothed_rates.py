"""Moving averages against the step-by-step definition; all counts are made up for the tests."""

import datetime as dt
import math
import os
import random
from collections import defaultdict

from tests.builders import T0
from tracemetrics.operators.request_metrics import smoothed_rates

STEP = dt.timedelta(seconds=15)


def check(got, counts):
    """``counts``: requests by service and window start."""
    expected, services = {}, defaultdict(dict)
    for (service, start), n in counts.items():
        services[service][start] = n / 15
    for service, rates in services.items():
        now, averages = min(rates), None
        while now <= max(rates):
            x = rates.get(now, 0.0)
            averages = [x] * 3 if averages is None else [old + (1 - math.exp(-15 / (60 * m))) * (x - old) for m, old in zip((1, 5, 15), averages)]
            if now in rates:
                expected[service, now] = [x, *averages]
            now += STEP
    rows = {(r.service_name, r.window_start): [r.rate, r.rate_1m, r.rate_5m, r.rate_15m] for r in got.collect()}
    assert rows.keys() == expected.keys()
    assert all(math.isclose(a, b, rel_tol=1e-9) for k in expected for a, b in zip(rows[k], expected[k]))


def test_averages_match_the_definition(spark):
    rng, rows = random.Random(6), []
    for service, share, length in (("busy", 0.9, 9000), ("rare", 0.003, 30000), ("", 0.5, 10)):  # up to five days
        rows += [(service, T0 + k * STEP, rng.randrange(1, 50)) for k in range(length) if k == 0 or rng.random() < share]
    rows += [("two", T0, 30), ("two", T0 + 4 * STEP, 30)]
    counts = {(s, t): n for s, t, n in rows}
    got = smoothed_rates(spark.createDataFrame(rows, "service_name string, window_start timestamp, request_count long").repartition(5))
    check(got, counts)
    b = math.exp(-0.25)
    assert math.isclose(got.where("service_name = 'two'").agg({"window_start": "max", "rate_1m": "min"}).first()["min(rate_1m)"], min(2.0, 2 * b ** 4 + 2 * (1 - b)))
