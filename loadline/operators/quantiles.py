"""Exact and approximate quantiles that scale to billions of values.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one hash map and merges a global quantile on a single task, so memory grows
with the data. :func:`exact_quantiles` finds the same linearly interpolated
quantile by ordering each group's values, where one task can hold them. For whole tables
and larger groups it takes two steps of counting:

1. Equal values are counted together, before the shuffle, and then by narrow ranges
   of values. The ranges' counts tell which of them holds each wanted rank.
2. Only the values in those ranges are ordered exactly.

Each window runs over counts, not rows: of a group's ranges in the first step, of which
a column has some ten thousand, and of the values of one range in the second. A hot
value or a hot group collapses before either, and no task orders all values of a column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadline.operators.groups import GROUP_ROWS, in_large_group
from loadline.operators.joins import null_safe_join

#: Salt buckets of the first sketch merge level.
SKETCH_SALTS = 1024

#: Ranges for each factor of e between values; a range spans 0.1 percent.
RANGES = 1 << 10

_COL = "column_name"


def kll_rank_error(k: int) -> float:
    """Normalized rank error of a KLL sketch with parameter ``k`` (99% confidence).

    The published single-quantile bound of the DataSketches KLL sketch:
    ``2.296 / k ** 0.9723``.
    """
    return 2.296 / k**0.9723


def _long_values(df: DataFrame, group_cols: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per (input row, value column): the group keys, the column name, the value."""
    pairs = [F.struct(F.lit(c).alias(_COL), F.col(c).cast("double").alias("v")) for c in columns]
    return df.select(*group_cols, F.inline(F.array(*pairs)))


def _interpolate(v0: Column, v1: Column, frac: Column) -> Column:
    return F.when(frac == 0, v0).otherwise(v0 + frac * (v1 - v0))


def _ranks(p: float, n: Column) -> tuple[Column, Column, Column]:
    """Ranks ``floor(h)``, ``floor(h) + 1`` (capped at ``n - 1``) and ``h - floor(h)`` for ``h = p (n - 1)``."""
    h = F.lit(p) * (n - 1)
    k0 = F.floor(h).cast("bigint")
    return k0, F.least(k0 + 1, n - 1), h - F.floor(h)


def _two_level_sketch(df: DataFrame, keys: Sequence[str], value: Column, k: int, counts: dict[str, Column]) -> DataFrame:
    """Per group of ``keys``: summed ``counts`` and a merged KLL sketch of ``value``.

    The first level groups by a salt taken from the input partition, so each
    map task builds one partial sketch per group and each merge task combines
    at most a share of them; the second level merges at most ``SKETCH_SALTS``.
    """
    salted = df.withColumn("_salt", F.pmod(F.spark_partition_id(), F.lit(SKETCH_SALTS)))
    first = salted.groupBy(*keys, "_salt").agg(
        F.kll_sketch_agg_double(value, F.lit(k)).alias("_sk"), *[c.alias(n) for n, c in counts.items()]
    )
    return first.groupBy(*keys).agg(F.kll_merge_agg_double("_sk").alias("_sk"), *[F.sum(n).alias(n) for n in counts])


def _quantile_at(sketch: Column, rank: float) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit(rank))


def value_range(v: Column) -> Column:
    """The number of the range that a double lies in; larger values never have a smaller one."""
    # Logarithms of doubles lie between -745 and 710; infinity and NaN share the last range.
    size = F.floor((F.least(F.ln(F.abs(v)), F.lit(1000.0)) + 1000) * RANGES)
    return F.when(v > 0, size).when(v < 0, -size).otherwise(0)


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Mapping[str, float], group_cols: Sequence[str] = (), group_rows: int = GROUP_ROWS
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``columns``, per group.

    Returns one row per group present in ``df`` and value column, with the
    group columns, ``column_name``, ``n`` (non-null values) and one double
    column per entry of ``probs`` (output name to probability). With the ``n``
    sorted values ``v``, the ``p``-quantile is ``v[k] + (h - k) * (v[k+1] - v[k])``
    for ``h = p * (n - 1)`` and ``k = floor(h)``; null when ``n`` is 0. Null
    values are ignored; a null group key is a group. Groups of more than ``group_rows`` rows are
    spread over many tasks.
    """
    if not group_cols:
        return _by_counting(df, columns, probs, group_cols)
    large = in_large_group(df, group_cols, group_rows)
    if large is None:
        return _by_ordering(df, columns, probs, group_cols)
    return _by_ordering(df.where(~large), columns, probs, group_cols).unionByName(_by_counting(df.where(large), columns, probs, group_cols))


def _by_ordering(df: DataFrame, columns: Sequence[str], probs: Mapping[str, float], group_cols: Sequence[str]) -> DataFrame:
    """Quantiles of groups that a task can hold: values are shuffled once."""
    keys = [*group_cols, _COL]
    ranks = {name: _ranks(float(p), F.col("n")) for name, p in probs.items()}
    group, v = Window.partitionBy(*keys), F.col("v")
    rows = _long_values(df, group_cols, columns).withColumns(
        {"_place": F.row_number().over(group.orderBy(v.asc_nulls_last())) - 1, "n": F.count(v).over(group)}
    )
    at = lambda rank: F.max(F.when(F.col("_place") == rank, v))
    picked = rows.groupBy(*keys, "n").agg(*[at(rank).alias(f"_{i}_{name}") for name, (low, high, _) in ranks.items() for i, rank in enumerate((low, high))])
    return _interpolated(picked, keys, ranks)


def _interpolated(picked: DataFrame, keys: Sequence[str], ranks: Mapping[str, tuple[Column, Column, Column]]) -> DataFrame:
    return picked.select(*keys, "n", *[_interpolate(F.col(f"_0_{name}"), F.col(f"_1_{name}"), part).alias(name) for name, (_, _, part) in ranks.items()])


def _by_counting(df: DataFrame, columns: Sequence[str], probs: Mapping[str, float], group_cols: Sequence[str]) -> DataFrame:
    """Quantiles of a whole table or of groups of any size, by counts of values and of their ranges."""
    keys = [*group_cols, _COL]
    ranks = {name: _ranks(float(p), F.col("n")) for name, p in probs.items()}
    first, end = F.col("_end") - F.col("_count"), F.col("_end")
    holds = lambda rank: (first <= rank) & (rank < end)

    rows = _long_values(df, group_cols, columns).withColumn("_near", value_range(F.col("v")))
    # The ranges of a whole table are few, so each row is counted in its range and only the rows of wanted ranges are shuffled.
    # Groups may be many and have few values each: there, equal values are counted together once, for both steps.
    counts = rows.groupBy(*keys, "_near", "v").agg(F.count("v").alias("_count")) if group_cols else rows.select(*keys, "_near", "v", F.when(F.col("v").isNull(), 0).otherwise(1).alias("_count"))
    group = Window.partitionBy(*keys)
    near = counts.groupBy(*keys, "_near").agg(F.sum("_count").alias("_count"))
    near = near.select(*keys, "_near", "_count", F.sum("_count").over(group).alias("n"), F.sum("_count").over(group.orderBy("_near")).alias("_end"))
    wanted = F.col("n") == 0
    for low, high, _ in ranks.values():
        wanted = wanted | holds(low) | holds(high)
    near = near.where(wanted).select(*keys, "_near", "n", first.alias("_before"))
    if group_cols:
        values = null_safe_join(counts, near, [*keys, "_near"])
    else:
        # At most two ranges for each probability and column.
        values = counts.join(F.broadcast(near), [*keys, "_near"]).groupBy(*keys, "_near", "n", "_before", "v").agg(F.sum("_count").alias("_count"))

    values = values.withColumn("_end", F.col("_before") + F.sum("_count").over(Window.partitionBy(*keys, "_near").orderBy("v")))
    at = lambda rank: F.max(F.when(holds(rank), F.col("v")))
    picked = values.groupBy(*keys, "n").agg(*[at(rank).alias(f"_{i}_{name}") for name, (low, high, _) in ranks.items() for i, rank in enumerate((low, high))])
    return _interpolated(picked, keys, ranks)


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Mapping[str, float],
    group_cols: Sequence[str] = (),
    sketch_k: int = 2000,
) -> DataFrame:
    """Quantiles from mergeable KLL sketches, in one pass.

    Same output shape as :func:`exact_quantiles`; the rank error is about
    ``kll_rank_error(sketch_k)`` (0.14% for the default), and counts are
    exact. Sketches are merged in two levels, so no task receives one per
    input partition.
    """
    names = list(probs)
    keys = [*group_cols, _COL]
    long = _long_values(df, group_cols, columns)
    sk = _two_level_sketch(long, keys, F.col("v"), sketch_k, {"n": F.count("v")})
    outs = [F.when(F.col("n") > 0, _quantile_at(F.col("_sk"), float(probs[n]))).alias(n) for n in names]
    return sk.select(*keys, F.col("n").cast("bigint").alias("n"), *outs)
