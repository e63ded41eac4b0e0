"""Missing-value fills: series medians, capacity ratio and unit-price cost."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.columns import (
    CAPACITY,
    CAPACITY_RATIO,
    COMPUTE_PRICE,
    COMPUTE_SERVICE,
    COST,
    DEFAULT_PRICE,
    DEMAND,
    SERIES_KEYS,
    SERVICE,
)
from loadline.functions import keyed
from loadline.operators.joins import salted_left_join
from loadline.operators.quantiles import exact_quantiles
from loadline.storage import staged


def series_medians(
    df: DataFrame,
    value: str = DEMAND,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Exact median of ``value`` per series with both keys non-null.

    Columns: the keys, ``demand_count`` (non-null values) and ``median_demand``
    (mean of the two middle values for an even count; null for no value).
    Keys compare exactly: case and spaces matter.
    """
    q = exact_quantiles(df.where(keyed(keys)), [value], {"median": 0.5}, group_cols=keys)
    return q.select(*keys, F.col("n").alias("demand_count"), F.col("median").alias("median_demand"))


def impute_group_median(
    df: DataFrame,
    value: str = DEMAND,
    keys: Sequence[str] = SERIES_KEYS,
    keep_unkeyed: bool = False,
    medians: DataFrame | None = None,
) -> DataFrame:
    """Fill a missing ``value`` with the median of its series.

    On a row with a null key there is no series. By default its value becomes
    null even when present (grouped fills leave such rows out entirely);
    ``keep_unkeyed=True`` keeps the observed value instead. ``medians``, as
    returned by :func:`series_medians`, may be given to fit on other rows.
    """
    med = medians if medians is not None else series_medians(df, value, keys)
    med = med.select(*keys, F.col("median_demand").alias("_median"))
    # Null keys never match. The join is salted, so a series holding a large
    # share of the rows (or the null-key rows) is spread over many tasks.
    joined = salted_left_join(df, med, list(keys))
    filled = F.coalesce(F.col(value), F.col("_median"))
    other = F.col(value) if keep_unkeyed else F.lit(None).cast("double")
    out = joined.withColumn(value, F.when(keyed(keys), filled).otherwise(other))
    return out.select(*df.columns)


def impute_written(df: DataFrame, value: str = DEMAND, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """:func:`impute_group_median` for a written table, which is cheap to read again.

    Only rows that lack the value meet the medians in a join; all others stay where they are.
    The medians, one row a series, are written once, however often the result is read.
    """
    lacking = keyed(keys) & F.col(value).isNull()
    filled = impute_group_median(df.where(lacking), value, keys, medians=staged(series_medians(df, value, keys), "medians"))
    return df.where(~lacking).withColumn(value, F.when(keyed(keys), F.col(value))).unionByName(filled)


def fill_capacity(df: DataFrame, ratio: float = CAPACITY_RATIO, demand: str = DEMAND, capacity: str = CAPACITY) -> DataFrame:
    """A missing capacity becomes ``ratio`` times the same row's demand."""
    return df.withColumn(capacity, F.coalesce(F.col(capacity), F.col(demand) * F.lit(ratio)))


def fill_cost(
    df: DataFrame,
    prices: Mapping[str, float] | None = None,
    default_price: float = DEFAULT_PRICE,
    unreadable_col: str | None = None,
    demand: str = DEMAND,
    cost: str = COST,
    service: str = SERVICE,
) -> DataFrame:
    """A missing cost becomes demand times the unit price of the row's service.

    ``prices`` maps exact service names to prices (Compute by default); any
    other service, other spellings and null included, pays ``default_price``.
    Rows flagged in ``unreadable_col`` keep their null cost.
    """
    table = dict(prices) if prices is not None else {COMPUTE_SERVICE: COMPUTE_PRICE}
    price = F.lit(default_price)
    for name, p in reversed(list(table.items())):
        price = F.when(F.col(service) == F.lit(name), F.lit(p)).otherwise(price)
    fillable = F.col(cost).isNull()
    if unreadable_col:
        fillable = fillable & ~F.coalesce(F.col(unreadable_col), F.lit(False))
    return df.withColumn(cost, F.when(fillable, F.col(demand) * price).otherwise(F.col(cost)))
