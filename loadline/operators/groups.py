"""Telling groups that one task can hold from larger ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of one group that a task may hold.
GROUP_ROWS = 1_000_000

#: Parts that groups are dealt into by a hash of their keys.
PARTS = 1 << 16


def in_large_group(df: DataFrame, keys: Sequence[str], most: int = GROUP_ROWS) -> Column | None:
    """True for the rows of every group of ``keys`` with more than ``most`` rows, and of a few others; None if there are no such groups.

    Where groups are small, counting each of them would shuffle nearly as many rows as the table has.
    So rows are counted by parts, each of many groups: a part with few rows has small groups only.
    """
    part = F.pmod(F.xxhash64(*keys), F.lit(PARTS))
    crowded = df.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows")).where(F.col("_rows") > most).collect()
    return part.isin([r["_part"] for r in crowded]) if crowded else None
