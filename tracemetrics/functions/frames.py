"""DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (a NULL key is its own group).

    Right-side keys are renamed first, so both sides may derive from the same plan.
    """
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[F.col(c) for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "left_anti", "anti"):
        return joined
    if how in ("full", "outer", "full_outer"):
        key_cols = [F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys]
    elif how in ("right", "right_outer"):
        key_cols = [F.col(f"_r_{k}").alias(k) for k in keys]
    else:
        key_cols = [F.col(k) for k in keys]
    rest = [F.col(c) for c in left.columns if c not in keys] + [
        F.col(c) for c in right.columns if c not in keys]
    return joined.select(*key_cols, *rest)
