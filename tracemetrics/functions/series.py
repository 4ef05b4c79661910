"""Prometheus series helpers: series keys, name sanitizing and number formatting."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def label_text(labels: Column) -> Column:
    """Labels (array of name/value structs) sorted by (name, value) as ``name=value`` joined by ','."""
    return F.array_join(
        F.transform(F.array_sort(labels), lambda l: F.concat(l["name"], F.lit("="), F.coalesce(l["value"], F.lit("")))),
        ",")


def series_key(metric: Column, labels: Column) -> Column:
    """The metric name followed by its sorted labels, comma separated."""
    return F.concat_ws(",", metric, label_text(labels))


def label_value(labels: Column, name: str) -> Column:
    """Value of the first label called ``name``."""
    return F.get(F.filter(labels, lambda l: l["name"] == F.lit(name)), 0)["value"]


def sanitize(name: Column) -> Column:
    return F.regexp_replace(name, "[^a-zA-Z0-9_]", "_")


def shortest_decimal(x: Column) -> Column:
    """Plain decimal text without exponent or trailing zeros: 1.0 -> '1', 1e-4 -> '0.0001'."""
    as_dec = x.try_cast("decimal(38,18)").cast("string")
    trimmed = F.regexp_replace(F.regexp_replace(as_dec, "0+$", ""), r"\.$", "")
    return (F.when(F.isnan(x), F.lit("NaN"))
            .when(x == F.lit(float("inf")), F.lit("+Inf"))
            .when(x == F.lit(float("-inf")), F.lit("-Inf"))
            .otherwise(F.coalesce(trimmed, x.cast("string"))))


def non_nan_max(value: Column) -> Column:
    """Largest value, a number beating NaN (Spark orders NaN above every number)."""
    return F.coalesce(F.max(F.when(~F.isnan(value), value)), F.max(value))
