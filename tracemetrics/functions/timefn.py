"""Time conversions. Instants travel as epoch nanoseconds in longs; timestamps
are derived (truncated to microseconds) only to bucket and report."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

NS_PER_US = 1000
US_PER_S = 1_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column | str, n: int) -> Column:
    """Exact integer floor division of a long (no trip through doubles)."""
    x = _col(x)
    return F.call_function("div", x - F.pmod(x, F.lit(n)), F.lit(n))


def ns_to_timestamp(ns: Column | str) -> Column:
    """Epoch nanoseconds to a timestamp, truncated to microseconds."""
    return F.timestamp_micros(floor_div(ns, NS_PER_US))


def floor_ts(ts: Column | str, seconds: int) -> Column:
    """Epoch-aligned start of the ``seconds``-long bucket holding ``ts``."""
    us = F.unix_micros(_col(ts))
    width = F.lit(seconds * US_PER_S)
    return F.timestamp_micros(us - F.pmod(us, width))


def hour_start_ns(ns: Column | str) -> Column:
    return floor_ts(ns_to_timestamp(ns), 3600)


def bucket_start_ns(ns: Column | str, seconds: int) -> Column:
    return floor_ts(ns_to_timestamp(ns), seconds)


def ms_floor(ms: Column | str, width_ms: int) -> Column:
    ms = _col(ms)
    return ms - F.pmod(ms, F.lit(width_ms))


def hour_start_ms(ms: Column | str) -> Column:
    return F.timestamp_millis(ms_floor(ms, 3_600_000))


def utc_date_ns(ns: Column | str) -> Column:
    """UTC calendar date of epoch nanoseconds, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(ns, 86_400 * 1_000_000_000).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.call_function("div", F.unix_micros(_col(ts)), F.lit(86_400 * US_PER_S)).cast("int"))
