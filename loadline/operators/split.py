"""Chronological train/test split at an interpolated date quantile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadline.columns import DATE, SPLIT_QUANTILE
from loadline.functions import micros_to_timestamp, timestamp_to_micros
from loadline.operators.quantiles import approx_quantiles, exact_quantiles


def date_quantile(df: DataFrame, q: float = SPLIT_QUANTILE, date: str = DATE) -> DataFrame:
    """One row, ``cutoff``: the interpolated ``q``-quantile of ``date`` over all rows.

    Every row counts (repeats and null keys too), so this is a quantile over
    rows, not distinct dates, and it may fall within a day.
    """
    micros = df.select(timestamp_to_micros(F.col(date)).cast("double").alias("_us"))
    cut = exact_quantiles(micros, ["_us"], {"_q": q})
    return cut.select(micros_to_timestamp(F.col("_q")).alias("cutoff"))


def approx_date_quantile(df: DataFrame, q: float = SPLIT_QUANTILE, date: str = DATE, sketch_k: int = 2000) -> DataFrame:
    """One row, ``cutoff``: a ``q``-quantile of ``date`` from a KLL sketch (rank error about 0.14%)."""
    micros = df.select(timestamp_to_micros(F.col(date)).cast("double").alias("_us"))
    cut = approx_quantiles(micros, ["_us"], {"_q": q}, sketch_k=sketch_k)
    return cut.select(micros_to_timestamp(F.col("_q")).alias("cutoff"))


def time_split(
    df: DataFrame, cutoff: DataFrame | None = None, date: str = DATE, q: float = SPLIT_QUANTILE
) -> DataFrame:
    """Add ``split``: ``'train'`` for dates on or before the cutoff, else ``'test'``.

    ``cutoff`` is a one-row frame from :func:`date_quantile`, by default over
    ``df`` itself. A one-row frame is broadcast at any scale.
    """
    cut = cutoff if cutoff is not None else date_quantile(df, q, date)
    joined = df.crossJoin(F.broadcast(cut.select(F.col("cutoff").alias("_cutoff"))))
    label = F.when(F.col(date) <= F.col("_cutoff"), F.lit("train")).otherwise(F.lit("test"))
    return joined.withColumn("split", label).drop("_cutoff")


def train_rows(split_df: DataFrame) -> DataFrame:
    """Rows labelled train, without the label."""
    return split_df.where(F.col("split") == "train").drop("split")


def test_rows(split_df: DataFrame) -> DataFrame:
    """Rows labelled test, without the label."""
    return split_df.where(F.col("split") == "test").drop("split")
