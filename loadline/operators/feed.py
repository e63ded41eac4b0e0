"""Arrival-log operators: redelivery removal and newest reading per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.columns import DATE, FEED_META_COLUMNS, MEASURES, SERIES_KEYS, USAGE_COLUMNS
from loadline.functions import decimal_text_to_double, parse_day_timestamp

FEED_COLUMNS = (*FEED_META_COLUMNS, *USAGE_COLUMNS)


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``record_id``: its earliest delivery, ties to the smallest ``delivery_id``.

    The minimum of a struct led by ``(arrived_at, delivery_id)`` is taken with
    map-side partial aggregation, so a record redelivered many times collapses
    before the shuffle.
    """
    rest = [c for c in FEED_COLUMNS if c not in ("record_id", "arrived_at", "delivery_id")]
    first = feed.groupBy("record_id").agg(F.min(F.struct("arrived_at", "delivery_id", *rest)).alias("_f"))
    return first.select(*[F.col("record_id") if c == "record_id" else F.col(f"_f.{c}") for c in FEED_COLUMNS])


def reading_key_columns(df: DataFrame) -> DataFrame:
    """Parse the reading date and coerce the eight measures of arrival-log rows."""
    return df.withColumn(DATE, parse_day_timestamp(F.col(DATE))).withColumns(
        {c: decimal_text_to_double(F.col(c)) for c in MEASURES}
    )


def latest_readings(first: DataFrame) -> DataFrame:
    """Newest reading per (region, service_type, date) among first deliveries.

    ``first`` holds one row per record (see :func:`first_deliveries`), dates
    parsed and measures coerced. Rows with any null key part are skipped; the
    winner has the latest first arrival, ties to the larger ``record_id``.
    """
    keys = [*SERIES_KEYS, DATE]
    cand = first.where(F.col(DATE).isNotNull() & F.col(SERIES_KEYS[0]).isNotNull() & F.col(SERIES_KEYS[1]).isNotNull())
    best = cand.groupBy(*keys).agg(F.max(F.struct("arrived_at", "record_id", *MEASURES)).alias("_b"))
    return best.select(*keys, "_b.record_id", "_b.arrived_at", *[F.col(f"_b.{c}") for c in MEASURES])
