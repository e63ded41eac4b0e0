"""Readers for the three usage tables: raw text, typed export and arrival log.

Every reader binds columns by name, keeps unknown columns after the known
ones, and normalises missing values the way the table's consumers expect:
missing-value tokens become null in text input, NaN becomes null in typed
input. Nothing here triggers a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.columns import FEED_META_COLUMNS, MEASURES, MISSING_TOKENS, USAGE_COLUMNS
from loadline.functions import nan_to_null, null_missing_tokens


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _text_columns(df: DataFrame, text_cols: Sequence[str], tokens: Sequence[str]) -> DataFrame:
    missing = [c for c in text_cols if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    known = [null_missing_tokens(F.col(c).cast("string"), tokens).alias(c) for c in text_cols]
    extra = [c for c in df.columns if c not in text_cols]
    return df.select(*known, *extra)


def read_raw_usage(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    tokens: Sequence[str] = MISSING_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Load a raw usage file as text, by header name, tokens turned into nulls.

    ``fmt`` is ``"parquet"`` (text columns) or ``"csv"`` (headered, RFC 4180
    quoting). CSV is read without type inference, so every column is text,
    and columns are bound by their header names, not by position. A value
    equal to one of ``tokens`` becomes null; everything else, junk included,
    is kept untrimmed. A CSV file is read by many tasks, unless ``multi_line`` says that
    quoted text may hold line breaks. Further columns pass through unchanged.
    """
    if fmt == "csv":
        df = (
            spark.read.option("header", True)
            .option("inferSchema", False)
            .option("escape", '"')
            .option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    elif fmt == "parquet":
        df = spark.read.parquet(path)
    else:
        raise ValueError(f"unsupported raw format {fmt!r}")
    return _text_columns(df, USAGE_COLUMNS, tokens)


def read_usage_typed(spark: SparkSession, path: str) -> DataFrame:
    """Load the typed usage export; NaN in any measure becomes null."""
    df = spark.read.parquet(path)
    extra = [c for c in df.columns if c not in USAGE_COLUMNS]
    return df.select(
        F.col("date").cast("timestamp_ntz").alias("date"),
        "region",
        "service_type",
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in MEASURES],
        *extra,
    )


def read_usage_feed(spark: SparkSession, path: str, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Load the arrival log: delivery metadata plus the eleven raw text columns.

    The text columns get the missing-token rule of :func:`read_raw_usage`; with no
    ``tokens`` they stay as delivered.
    """
    df = spark.read.parquet(path)
    return feed_text_columns(df, tokens)


def feed_text_columns(df: DataFrame, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """Apply the missing-token rule to an arrival-log frame (batch or stream)."""
    meta = [F.col(c) for c in FEED_META_COLUMNS]
    text = [(null_missing_tokens(F.col(c).cast("string"), tokens) if tokens else F.col(c).cast("string")).alias(c) for c in USAGE_COLUMNS]
    return df.select(*meta, *text)
