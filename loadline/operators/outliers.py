"""Readings out of line with the recent past of their own series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from loadline.columns import DATE, DEMAND, IQR_K, SERIES_KEYS
from loadline.operators.series import over_series

#: Readings that a reading is compared with: eight weeks of them.
RECENT_READINGS = 56


def _quantile(values: Column, size: int, p: float) -> Column:
    """The linearly interpolated ``p``-quantile of a sorted array of ``size`` values."""
    at = int(p * (size - 1))
    return F.get(values, at) + (p * (size - 1) - at) * (F.get(values, at + 1) - F.get(values, at))


def unusual_readings(df: DataFrame, value: str = DEMAND, keys: Sequence[str] = SERIES_KEYS, readings: int = RECENT_READINGS, k: float = IQR_K) -> DataFrame:
    """Rows whose ``value`` lies outside the quartile fences of the ``readings`` rows before it in its series.

    Rows of a series are ordered by date, then value; rows with fewer rows before them, a null key or a null value are not
    judged. Adds ``lower`` and ``upper``, the fences. Later readings never change the result.
    """
    known = df.where(F.col(value).isNotNull())

    def build(w: WindowSpec) -> dict[str, Column]:
        return {"_recent": F.collect_list(value).over(w.rowsBetween(-readings, -1))}

    found = over_series(known, build, keys=keys, order=[F.col(DATE), F.col(value)], reach=readings)
    ordered = found.where(F.size("_recent") == readings).withColumn("_recent", F.sort_array("_recent"))
    q1, q3 = (_quantile(F.col("_recent"), readings, p) for p in (0.25, 0.75))
    fenced = ordered.withColumns({"lower": q1 - k * (q3 - q1), "upper": q3 + k * (q3 - q1)}).drop("_recent")
    return fenced.where((F.col(value) < F.col("lower")) | (F.col(value) > F.col("upper")))
