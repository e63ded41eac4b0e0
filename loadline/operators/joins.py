"""Joins that attach per-group statistics to rows without hot-key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Copies of the statistics side, and so the number of tasks a hot key spreads over.
DEFAULT_SALTS = 32


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null; the keys appear once, from ``left``."""
    renamed = right.select(*[F.col(k).alias(f"_right_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_right_{k}" for k in keys])


def salted_left_join(
    rows: DataFrame, stats: DataFrame, keys: Sequence[str], salts: int = DEFAULT_SALTS, null_safe: bool = False
) -> DataFrame:
    """``rows`` left-joined to ``stats`` on ``keys``, skew-safe.

    Each row takes a salt from a hash of the whole row and its input
    partition (so identical copies arriving in different splits differ too)
    and ``stats`` is copied once per salt, so the rows of one key - even a key
    holding a large share of all rows, or rows whose key is null - are split
    over ``salts`` tasks. Every copy of ``stats`` is the same, so whichever
    salt a row takes, the result is the same.
    When ``stats`` is small the adaptive planner broadcasts it instead.
    With ``null_safe`` a null key matches a null key. Result columns: those
    of ``rows``, then the non-key columns of ``stats``.
    """
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *[F.col(c) for c in rows.columns]), F.lit(salts)).cast("int")
    salted = rows.withColumn("_salt", salt)
    copies = stats.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    if null_safe:
        return null_safe_join(salted, copies, [*keys, "_salt"], "left").drop("_salt")
    return salted.join(copies, [*keys, "_salt"], "left").drop("_salt")
