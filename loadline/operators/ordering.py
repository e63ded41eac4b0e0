"""Global ordering with dense row positions, computed without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadline.columns import DATE, MEASURES, SERIES_KEYS
from loadline.storage import staged

_ROW_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def sort_series_order() -> list[Column]:
    """Region, service_type and date ascending, nulls last, then the measures."""
    return [F.col(c).asc_nulls_last() for c in (*SERIES_KEYS, DATE, *MEASURES)]


def with_positions(df: DataFrame, order: Sequence[Column], num_partitions: int | None = None, name: str = "position") -> DataFrame:
    """Add ``name``: each row's 1-based place in ``order`` over the whole frame.

    Rows are range-partitioned and sorted, into ``num_partitions`` parts or as many
    as their size asks for. The count of each part (one small row a part, broadcast)
    gives the next ones their starting offset, and a row's place in its part
    completes the position. No task ever holds more than one part.
    """
    parts = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = parts.sortWithinPartitions(*order).withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # Range boundaries are sampled anew each time a plan runs, so counts and rows must come from one written copy.
    ranged = staged(ranged, "positions")
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    out = ranged.join(F.broadcast(offsets), "_pid")
    ordinal = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    return out.select((F.col("_off") + ordinal + 1).cast("bigint").alias(name), *df.columns)


def first_rows(df: DataFrame, order: Sequence[Column], n: int, name: str = "position") -> DataFrame:
    """The first ``n`` rows in ``order`` with their 1-based position (a top-n, not a sort)."""
    top = df.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("bigint").alias(name), *df.columns)
