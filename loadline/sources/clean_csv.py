"""The clean table as headered CSV: a sorted, replace-on-write sink and a strict reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadline.columns import CLEAN_TIMESTAMP_FORMAT, DATE, MEASURES, USAGE_COLUMNS

#: Read-side null marker. The parser reports an unquoted empty field as this
#: value (and Spark then maps it to null) while a quoted ``""`` stays the empty
#: string, so nulls and empty text both survive the round trip.
_NULL_MARKER = "\u0000"

#: Text may hold line breaks, so a file is read by one task; this bounds its size.
ROWS_PER_FILE = 1_000_000


def write_clean_csv(df: DataFrame, path: str, sort_cols: list | None = None) -> None:
    """Write ``df`` as headered, gzipped CSV at ``path``, replacing any earlier output.

    Rows are written in ``sort_cols`` order (each part file holds one
    contiguous range, part files in order). Nulls become empty fields, empty
    strings are quoted, text keeps its leading and trailing spaces,
    timestamps use one fixed microsecond layout and doubles their shortest
    round-trip spelling.
    """
    out = df.orderBy(*sort_cols) if sort_cols else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", CLEAN_TIMESTAMP_FORMAT)
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("compression", "gzip")
        .csv(path)
    )


def strict_clean_timestamp(c):
    """Parse the written timestamp layout; any other non-null text fails the job.

    The fixed-layout parser is strict (no 2024-02-30) and zone-free. Under ANSI
    mode it raises on bad text itself; otherwise the explicit check does.
    """
    parsed = F.to_timestamp_ntz(c, F.lit(CLEAN_TIMESTAMP_FORMAT))
    bad = c.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit("unparseable date in clean table: "), c))).otherwise(parsed)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by :func:`write_clean_csv` back with its types.

    The date is parsed strictly: a non-null date in any other layout stops the
    job instead of being dropped. Measures are read as doubles; empty fields
    are null. Further columns stay text.
    """
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .csv(path)
    )
    extra = [c for c in df.columns if c not in USAGE_COLUMNS]
    return df.select(
        strict_clean_timestamp(F.col(DATE)).cast("timestamp_ntz").alias(DATE),
        "region",
        "service_type",
        *[F.col(c).try_cast("double").alias(c) for c in MEASURES],
        *extra,
    )
