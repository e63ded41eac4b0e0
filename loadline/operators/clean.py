"""Row-level cleaning: date parsing, numeric coercion and exact-copy removal."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.columns import COST, DATE, DATE_LAYOUTS, MEASURES
from loadline.functions import decimal_text_to_double, is_decimal_text, parse_day_timestamp

#: Flag column carried from coercion to the cost fill: the cost was text but no number.
UNREADABLE_COST = "_cost_unreadable"


def parse_dates(df: DataFrame, col: str = DATE, layouts: Sequence[str] = DATE_LAYOUTS) -> DataFrame:
    """Turn text in one of ``layouts`` into a zone-less timestamp; anything else is null."""
    return df.withColumn(col, parse_day_timestamp(F.col(col), layouts))


def drop_invalid_dates(df: DataFrame, col: str = DATE) -> DataFrame:
    """Keep only rows whose date parsed; repeated rows are kept."""
    return df.where(F.col(col).isNotNull())


def coerce_numeric(
    df: DataFrame,
    cols: Sequence[str] = MEASURES,
    flag_unreadable_cost: bool = False,
) -> DataFrame:
    """Text measures to doubles: plain decimal numbers keep their value, the rest is null.

    With ``flag_unreadable_cost`` the frame gains ``_cost_unreadable``: true
    where the cost was non-null text that is no number. The clean job uses it
    so that such a cost counts apart from a missing one and is never filled.
    """
    out = df
    if flag_unreadable_cost:
        out = out.withColumn(UNREADABLE_COST, F.col(COST).isNotNull() & ~is_decimal_text(F.col(COST)))
    return out.withColumns({c: decimal_text_to_double(F.col(c)) for c in cols})


def drop_exact_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct row (or distinct ``cols``), null equal to null.

    Runs as a hash aggregate with map-side combining, so a value repeated
    across a large share of the rows collapses before the shuffle.
    """
    return df.dropDuplicates(list(cols)) if cols else df.dropDuplicates()
