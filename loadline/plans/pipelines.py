"""The three stages of preparing daily usage: clean, audit and featurize.

Each stage is a function of DataFrames; the job functions in
:mod:`loadline.plans.raw` and :mod:`loadline.plans.typed` bind them to tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadline.columns import CAPACITY, DATE, DATE_LAYOUTS, DEMAND, SERIES_KEYS, USAGE_COLUMNS
from loadline.operators.audit import QUARTILES, series_with_gaps
from loadline.operators.bounds import iqr_fences, repair_availability, winsorize_iqr
from loadline.operators.clean import (
    UNREADABLE_COST,
    coerce_numeric,
    drop_exact_duplicates,
    drop_invalid_dates,
    parse_dates,
)
from loadline.operators.features import calendar_features, completeness, history_features
from loadline.operators.impute import fill_capacity, fill_cost, impute_written
from loadline.operators.quantiles import exact_quantiles
from loadline.operators.split import date_quantile, time_split
from loadline.storage import staged

REPORT_SCHEMA = "check string, column_name string, region string, service_type string, metric string, value double"


@dataclass
class CleanStages:
    """The clean table and the counts that describe what cleaning did.

    ``clean_rows`` is known once the deduplicated rows have been staged.
    """

    table: DataFrame
    report: DataFrame
    clean_rows: int | None = None


def repair_typed(df: DataFrame, unreadable_col: str | None = None) -> DataFrame:
    """Median imputation, capacity and cost fills, availability repair and IQR clipping.

    Each statistic is computed over all rows reaching its step: medians over
    the deduplicated rows, fences over the filled and repaired ones. Capacity
    and cost are filled from imputed but unclipped demand; cost is never
    clipped. ``df`` is read several times, so it should be a written table. The fences, one row
    a column, are computed once, however often the result is read.
    """
    imputed = impute_written(df)
    repaired = repair_availability(fill_cost(fill_capacity(imputed), unreadable_col=unreadable_col))
    fences = iqr_fences(repaired)
    return winsorize_iqr(repaired, fences=df.sparkSession.createDataFrame(fences.collect(), fences.schema))


def stage_distinct(raw: DataFrame, stage_dir: str, layouts: Sequence[str] = DATE_LAYOUTS) -> CleanStages:
    """Write the distinct parsed rows with their copies, and count what was dropped.

    Rows whose date did not parse are staged too, under a null date, so every
    count comes from the staged data, exactly, even when tasks are retried. The
    returned table holds the valid rows, not yet repaired.
    """
    spark = raw.sparkSession
    typed = coerce_numeric(parse_dates(raw, layouts=layouts), flag_unreadable_cost=True)
    copies = typed.groupBy(*typed.columns).agg(F.count(F.lit(1)).alias("_copies"))
    path = f"{stage_dir.rstrip('/')}/distinct_rows"
    copies.write.mode("overwrite").option("compression", "zstd").parquet(path)
    rows = spark.read.schema(copies.schema).parquet(path)
    valid = F.col(DATE).isNotNull()
    counts = rows.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.sum(F.when(~valid, F.col("_copies"))), F.lit(0)).alias("invalid_date_rows"),
        F.count_if(valid).alias("clean_rows"),
    ).first()
    raw_rows, invalid, n = int(counts["raw_rows"]), int(counts["invalid_date_rows"]), int(counts["clean_rows"])
    report = spark.createDataFrame(
        [(raw_rows, invalid, raw_rows - invalid - n, n)],
        "raw_rows bigint, invalid_date_rows bigint, duplicate_rows bigint, clean_rows bigint",
    )
    return CleanStages(table=rows.where(valid).drop("_copies"), report=report, clean_rows=n)


def clean_raw(raw: DataFrame, stage_dir: str | None = None, layouts: Sequence[str] = DATE_LAYOUTS) -> CleanStages:
    """Clean raw text rows (missing tokens already null) into the typed clean table.

    Order: parse dates and drop the invalid ones, coerce the measures, remove
    exact copies (comparing parsed values, with an unreadable cost counting
    apart from a missing one), then :func:`repair_typed`. With ``stage_dir``
    (a folder in shared storage) the distinct rows are written there as
    Parquet with their copy counts and read back: every later statistic reads
    them again, a lost executor then recomputes from that table instead of
    from the raw text, and the report's counts come from it in one small
    aggregate.
    """
    if stage_dir:
        distinct = stage_distinct(raw, stage_dir, layouts)
        table = repair_typed(distinct.table, unreadable_col=UNREADABLE_COST).drop(UNREADABLE_COST)
        return CleanStages(table=table, report=distinct.report, clean_rows=distinct.clean_rows)
    dated = parse_dates(raw, layouts=layouts)
    typed = coerce_numeric(drop_invalid_dates(dated), flag_unreadable_cost=True)
    distinct = staged(drop_exact_duplicates(typed), "distinct")
    table = repair_typed(distinct, unreadable_col=UNREADABLE_COST).drop(UNREADABLE_COST)
    counts = dated.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col(DATE).isNull()).alias("invalid_date_rows"),
    )
    clean_rows = distinct.agg(F.count(F.lit(1)).alias("clean_rows"))
    report = counts.crossJoin(clean_rows).select(
        "raw_rows",
        "invalid_date_rows",
        (F.col("raw_rows") - F.col("invalid_date_rows") - F.col("clean_rows")).alias("duplicate_rows"),
        "clean_rows",
    )
    return CleanStages(table=table, report=report)


def clean_typed(df: DataFrame) -> DataFrame:
    """Clean an already typed table: remove exact copies, then :func:`repair_typed`."""
    return repair_typed(staged(drop_exact_duplicates(df), "distinct"))


def audit_report(df: DataFrame, n_columns: int = len(USAGE_COLUMNS)) -> DataFrame:
    """One long report table: shape, missing values, gap series and distributions.

    Rows are ``(check, column_name, region, service_type, metric, value)``
    with unused columns null and every value a double.
    """
    null = F.lit(None).cast("string")
    measured = (DEMAND, CAPACITY)

    def entry(check: str, column, metric: str, value) -> Column:
        return F.struct(
            F.lit(check).alias("check"),
            (F.lit(column) if column else null).alias("column_name"),
            null.alias("region"),
            null.alias("service_type"),
            F.lit(metric).alias("metric"),
            value.cast("double").alias("value"),
        )

    # Shape, missing values and moments come from one aggregate pass.
    singles = [F.count(F.lit(1)).alias("_rows")]
    singles += [F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in USAGE_COLUMNS]
    for c in measured:
        v = F.col(c)
        singles += [F.avg(v).alias(f"_mean_{c}"), F.stddev_samp(v).alias(f"_std_{c}"), F.min(v).alias(f"_min_{c}"), F.max(v).alias(f"_max_{c}")]
    entries = [entry("shape", None, "n_rows", F.col("_rows")), entry("shape", None, "n_columns", F.lit(n_columns))]
    entries += [entry("nulls", c, "null_count", F.col(f"_null_{c}")) for c in USAGE_COLUMNS]
    for c in measured:
        entries += [entry("distribution", c, m, F.col(f"_{m}_{c}")) for m in ("mean", "std", "min", "max")]
    summary = df.agg(*singles).select(F.inline(F.array(*entries)))

    quart = exact_quantiles(df, measured, QUARTILES)
    pairs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in ("count", *QUARTILES)]
    quart = quart.withColumnRenamed("n", "count").select("column_name", F.inline(F.array(*pairs))).select(
        F.lit("distribution").alias("check"), "column_name", null.alias("region"), null.alias("service_type"), "metric", "value"
    )
    gaps = series_with_gaps(df).select(
        F.lit("gaps").alias("check"),
        null.alias("column_name"),
        *SERIES_KEYS,
        F.lit("has_gap").alias("metric"),
        F.lit(1.0).alias("value"),
    )
    return summary.unionByName(quart).unionByName(gaps)


def featurize(df: DataFrame) -> DataFrame:
    """Calendar fields, demand history, the chronological split label and ``is_complete``.

    The cutoff is the 0.8 date quantile over all rows, warm-up and null-key
    rows included; nothing is dropped here.
    """
    feats = history_features(calendar_features(df))
    return time_split(feats, cutoff=date_quantile(df)).withColumn("is_complete", completeness())
