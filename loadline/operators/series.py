"""Ordered per-series computations that stay balanced under skew.

Lags, rolling means and date steps look at neighbouring rows of one series. A plain
window partitioned by the series key puts each series on one task, which suits series of
up to a bucket's size. :func:`over_series` gives the rows of longer ones their positions in one
order over all of these and cuts them into buckets of equal size. Each bucket carries a copy of
the ``reach`` rows before it, so that look-backs across the cut stay exact, and no task
has to hold a longer series.

Rows with a null key form no series; they are set aside and get null results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadline.columns import DATE, SERIES_KEYS, TIEBREAK
from loadline.functions import keyed
from loadline.operators.groups import GROUP_ROWS, in_large_group
from loadline.operators.ordering import with_positions

#: Rows in a bucket, and of the longest series that is not cut into buckets.
DEFAULT_BUCKET_ROWS = GROUP_ROWS


def series_order(date: str = DATE, tiebreak: Sequence[str] = TIEBREAK) -> list[Column]:
    """Row order within a series: date, then the tie-break columns, ascending, nulls last."""
    return [F.col(date).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]]


def over_series(
    df: DataFrame,
    build: Callable[[WindowSpec], dict[str, Column]],
    keys: Sequence[str] = SERIES_KEYS,
    order: Sequence[Column] | None = None,
    reach: int = 7,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
    date: str = DATE,
) -> DataFrame:
    """Add the columns ``build(w)`` computes over each series' rows in order.

    ``build`` receives a window spec ``w`` holding one series in ``order``
    (default :func:`series_order`) and returns output names mapped to window
    expressions that look back at most ``reach`` rows. Results are null on
    rows with a null key. The output has the input columns, then the new ones.
    """
    order = list(order) if order is not None else series_order(date)
    rows = df.where(keyed(keys))
    large = in_large_group(rows, keys, bucket_rows)
    short = rows if large is None else rows.where(~large)
    # A short series lies whole in one bucket, found by its keys.
    exprs = build(Window.partitionBy("_bucket", *keys).orderBy(*order))
    found = short.withColumn("_bucket", F.xxhash64(*keys)).withColumns(exprs).select(*df.columns, *exprs)
    if large is not None:
        found = found.unionByName(_in_buckets(rows.where(large), build, keys, order, reach, bucket_rows))
    return found.unionByName(df.where(~keyed(keys)), allowMissingColumns=True)


def _in_buckets(
    df: DataFrame, build: Callable[[WindowSpec], dict[str, Column]], keys: Sequence[str], order: Sequence[Column], reach: int, bucket_rows: int
) -> DataFrame:
    placed = with_positions(df, [*map(F.col, keys), *order], name="_place")
    # A bucket holds at least the look-back, so the carried rows all come from the bucket just before.
    size = max(bucket_rows, reach)
    carried = F.pmod("_place", F.lit(size)) >= size - reach
    copies = placed.withColumn("_copy", F.explode(F.when(carried, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
    copies = copies.withColumn("_bucket", F.floor(F.col("_place") / size) + F.col("_copy"))
    exprs = build(Window.partitionBy("_bucket", *keys).orderBy("_place"))
    return copies.withColumns(exprs).where(F.col("_copy") == 0).select(*df.columns, *exprs)
