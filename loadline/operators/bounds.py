"""Range repair and IQR winsorizing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.columns import (
    AVAILABILITY,
    AVAILABILITY_LIMIT,
    AVAILABILITY_RANGE,
    AVAILABILITY_REPLACEMENT,
    CAPACITY,
    DEMAND,
    IQR_K,
)
from loadline.functions import clamp
from loadline.operators.quantiles import exact_quantiles

FENCE_COLUMNS = ("column_name", "q1", "q3", "iqr", "lower", "upper")


def replace_over_limit(
    df: DataFrame,
    col: str = AVAILABILITY,
    limit: float = AVAILABILITY_LIMIT,
    value: float = AVAILABILITY_REPLACEMENT,
) -> DataFrame:
    """Values strictly above ``limit`` become ``value``; no row is removed."""
    c = F.col(col)
    return df.withColumn(col, F.when(c > F.lit(limit), F.lit(value)).otherwise(c))


def clip_range(df: DataFrame, col: str, lower: float | None, upper: float | None) -> DataFrame:
    """Clamp ``col`` into ``[lower, upper]``; null stays null."""
    return df.withColumn(col, clamp(F.col(col), lower, upper))


def repair_availability(df: DataFrame, col: str = AVAILABILITY) -> DataFrame:
    """Availability above 100 becomes 99.99, then everything is clamped to [99, 100]."""
    lo, hi = AVAILABILITY_RANGE
    return clip_range(replace_over_limit(df, col), col, lo, hi)


def iqr_fences(
    df: DataFrame, cols: Sequence[str] = (DEMAND, CAPACITY), k: float = IQR_K
) -> DataFrame:
    """Global exact quartiles and Tukey fences, one row per column.

    ``lower = q1 - k * iqr`` and ``upper = q3 + k * iqr`` with no floor at
    zero; all null for a column with no value.
    """
    q = exact_quantiles(df, cols, {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select(
        "column_name",
        "q1",
        "q3",
        iqr.alias("iqr"),
        (F.col("q1") - F.lit(k) * iqr).alias("lower"),
        (F.col("q3") + F.lit(k) * iqr).alias("upper"),
    )


def winsorize_iqr(
    df: DataFrame,
    cols: Sequence[str] = (DEMAND, CAPACITY),
    fences: DataFrame | None = None,
    k: float = IQR_K,
) -> DataFrame:
    """Clip each column to its own fences; nothing is removed.

    ``fences`` (as from :func:`iqr_fences`) may be fitted on other rows, such
    as the training period; by default they come from ``df`` itself. A column
    without fences (no values) is left unchanged.
    """
    f = fences if fences is not None else iqr_fences(df, cols, k)
    one_row = f.agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("lower"))).alias(f"_lo_{i}") for i, c in enumerate(cols)],
        *[F.max(F.when(F.col("column_name") == c, F.col("upper"))).alias(f"_hi_{i}") for i, c in enumerate(cols)],
    )
    # A global aggregate is exactly one row: safe to broadcast at any scale.
    joined = df.crossJoin(F.broadcast(one_row))
    out = joined.withColumns({c: clamp(F.col(c), F.col(f"_lo_{i}"), F.col(f"_hi_{i}")) for i, c in enumerate(cols)})
    return out.select(*df.columns)
