"""Lookups in OTLP attribute lists.

Attributes stay ordered arrays rather than maps: duplicate keys are legal on the
wire and the first occurrence wins, which a map cannot express.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def first_attribute(attrs: Column | str, key: str) -> Column:
    """The first ``{key, value}`` entry whose key equals ``key`` exactly, else NULL."""
    attrs = F.col(attrs) if isinstance(attrs, str) else attrs
    return F.get(F.filter(attrs, lambda a: a["key"] == F.lit(key)), 0)


def value_text(value: Column) -> Column:
    """Text of the field that is set in an attribute value."""
    return F.coalesce(value["stringValue"], value["intValue"], value["boolValue"], value["doubleValue"])


def attribute_text(attrs: Column | str, key: str) -> Column:
    """Text of the first attribute keyed ``key``; NULL when absent."""
    return value_text(first_attribute(attrs, key)["value"])


def attribute_string(attrs: Column | str, key: str) -> Column:
    """``stringValue`` of the first attribute keyed ``key``."""
    return first_attribute(attrs, key)["value"]["stringValue"]


def key_count(attrs: Column | str, key: str) -> Column:
    attrs = F.col(attrs) if isinstance(attrs, str) else attrs
    return F.size(F.filter(F.coalesce(attrs, F.array()), lambda a: a["key"] == F.lit(key)))


def attribute_int_or_string(attrs: Column | str, key: str) -> Column:
    """``intValue``, else ``stringValue``, of the first attribute keyed ``key``."""
    v = first_attribute(F.coalesce(F.col(attrs) if isinstance(attrs, str) else attrs, F.array()), key)["value"]
    return F.coalesce(v["intValue"], v["stringValue"])
