"""Null-aware value expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; every other value, null included, is unchanged."""
    return F.when(~F.isnan(c), c)


def keyed(cols: Sequence[str]) -> Column:
    """True when every key column is non-null."""
    cond = F.lit(True)
    for name in cols:
        cond = cond & F.col(name).isNotNull()
    return cond


def clamp(c: Column, lower: Column | float | None, upper: Column | float | None) -> Column:
    """Clamp into ``[lower, upper]``; null stays null and a null bound is no bound.

    Unlike ``least(greatest(c, lo), hi)``, this never turns a null value into
    a bound.
    """
    lo = lower if isinstance(lower, Column) else F.lit(lower)
    hi = upper if isinstance(upper, Column) else F.lit(upper)
    return F.when(c.isNull(), c).when(lo.isNotNull() & (c < lo), lo).when(hi.isNotNull() & (c > hi), hi).otherwise(c)
