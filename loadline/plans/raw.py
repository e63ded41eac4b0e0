"""Jobs over the raw daily usage file, ``usage_raw``.

Each job takes the session and the folder holding the tables and returns a
DataFrame. Jobs that must write the clean table put it under the shared
checkpoint folder (``spark.checkpoint.dir``), replacing the previous copy.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadline.columns import DATE, DEMAND, FILE_DATE_LAYOUTS, MEASURES, SERIES_KEYS, USAGE_COLUMNS
from loadline.functions import decimal_text_to_double, keyed, parse_day_timestamp
from loadline.operators.audit import null_profile
from loadline.operators.clean import coerce_numeric as coerce_numeric_op
from loadline.operators.clean import drop_invalid_dates
from loadline.operators.clean import parse_dates as parse_dates_op
from loadline.operators.features import history_features
from loadline.operators.impute import impute_written
from loadline.operators.ordering import first_rows, sort_series_order
from loadline.plans.pipelines import CleanStages, audit_report, clean_raw, featurize, stage_distinct
from loadline.session import table_job_dir
from loadline.sources import read_clean_csv, read_raw_usage, table_path, write_clean_csv
from loadline.sources.files import path_exists, write_text
from loadline.storage import staged

log = logging.getLogger(__name__)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """``usage_raw`` of the folder, as Parquet or else as a CSV file with one line a row."""
    path = table_path(data_dir, "usage_raw")
    return read_raw_usage(spark, path) if path_exists(spark, path) else read_raw_usage(spark, csv_path(data_dir), "csv")


def csv_path(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/usage_raw.csv"


def write_clean(stages: CleanStages, out_dir: str) -> None:
    """Write the clean table (sorted CSV) and its report, replacing earlier output.

    The report holds the row counts before and after cleaning and the missing
    values per column of the written rows, counted while they are written;
    both are saved as JSON beside the table and logged.
    """
    spark = stages.table.sparkSession
    # Counted above the sort, in the write's result stage, where Spark applies
    # each task's metrics once even when tasks are retried.
    nulls = Observation("clean_nulls")
    ordered = stages.table.orderBy(*sort_series_order()).observe(
        nulls, *[F.count_if(F.col(c).isNull()).alias(c) for c in USAGE_COLUMNS]
    )
    write_clean_csv(ordered, f"{out_dir}/table")
    counts = nulls.get
    report = {
        "rows": stages.report.first().asDict(),
        "null_counts": {c: int(counts[c]) for c in USAGE_COLUMNS},
    }
    write_text(spark, f"{out_dir}/report.json", json.dumps(report, indent=2))
    log.info("clean job: %s", report)


def run_clean_job(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Clean ``usage_raw``, write it under the job's folder and reload it strictly."""
    out_dir = table_job_dir(spark, job, data_dir)
    write_clean(clean_raw(_raw(spark, data_dir), stage_dir=f"{out_dir}/stage"), out_dir)
    return read_clean_csv(spark, f"{out_dir}/table")


def clean_rows(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """The reloaded clean table, parsed once for steps that read it several times."""
    return staged(run_clean_job(spark, data_dir, job), f"{job}-rows")


def read_raw_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw file as text by header name, missing-value tokens as null."""
    return _raw(spark, data_dir)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the date parsed; invalid dates become null."""
    return parse_dates_op(_raw(spark, data_dir))


def drop_invalid_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose date parses, date as a timestamp."""
    return drop_invalid_dates(parse_dates_op(_raw(spark, data_dir)))


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with the eight measures as doubles; unreadable text is null."""
    return coerce_numeric_op(_raw(spark, data_dir))


def null_profile_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the raw file, tokens counted as missing."""
    return null_profile(_raw(spark, data_dir), list(USAGE_COLUMNS))


def preview_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five raw rows as loaded, for a first look; which five is not fixed."""
    return _raw(spark, data_dir).limit(5)


def clean_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table, written in series and date order and read back."""
    return run_clean_job(spark, data_dir, "clean_usage")


def write_clean_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and return the rows read back from storage."""
    return run_clean_job(spark, data_dir, "write_clean_usage")


def reload_clean_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written clean table read back with the strict date parse."""
    return run_clean_job(spark, data_dir, "reload_clean_usage")


def distinct_rows(spark: SparkSession, data_dir: str, job: str) -> CleanStages:
    """The raw file's distinct valid rows, staged, with the counts of what was dropped."""
    return stage_distinct(_raw(spark, data_dir), f"{table_job_dir(spark, job, data_dir)}/stage")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, rows dropped for their date, copies removed, rows out."""
    return distinct_rows(spark, data_dir, "cleaning_report").report


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw file and of the clean table; repairs drop no row."""
    shape = lambda stage, rows: F.struct(F.lit(stage).alias("stage"), F.col(rows).alias("n_rows"), F.lit(len(USAGE_COLUMNS)).cast("int").alias("n_columns"))
    return distinct_rows(spark, data_dir, "table_shape").report.select(F.inline(F.array(shape("raw", "raw_rows"), shape("clean", "clean_rows"))))


def clean_csv_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table of a raw CSV file, ``usage_raw.csv``, whose dates come in several layouts.

    Text may hold line breaks, so each file of a CSV folder is read by one task.
    """
    raw = read_raw_usage(spark, csv_path(data_dir), "csv", multi_line=True)
    out_dir = table_job_dir(spark, "clean_csv_usage", data_dir)
    write_clean(clean_raw(raw, f"{out_dir}/stage", FILE_DATE_LAYOUTS), out_dir)
    return read_clean_csv(spark, f"{out_dir}/table")


def quarantine_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with text that the clean job cannot read, written to a table of their own.

    ``unreadable_columns`` names the columns; ``is_dropped`` tells whether cleaning drops the row.
    """
    raw = _raw(spark, data_dir).select(*USAGE_COLUMNS)
    day = parse_day_timestamp(F.col(DATE))
    parsed = {DATE: day} | {c: decimal_text_to_double(F.col(c)) for c in MEASURES}
    unreadable = F.concat_ws(",", *[F.when(F.col(c).isNotNull() & value.isNull(), F.lit(c)) for c, value in parsed.items()])
    found = raw.withColumns({"unreadable_columns": unreadable, "is_dropped": day.isNull()}).where("unreadable_columns != ''")
    path = f"{table_job_dir(spark, 'quarantine_usage', data_dir)}/table"
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(found.schema).parquet(path)


def audit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape, missing values, gap series and distributions of the reloaded clean table."""
    clean = clean_rows(spark, data_dir, "audit_usage")
    return audit_report(clean)


def featurize_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row with calendar fields, history features, split and completeness."""
    clean = clean_rows(spark, data_dir, "featurize_usage")
    return featurize(clean)


def prepare_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, write, reload, featurize and keep the rows with complete history."""
    clean = clean_rows(spark, data_dir, "prepare_usage")
    return featurize(clean).where(F.col("is_complete"))


def preview_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five complete feature rows in series and date order."""
    clean = clean_rows(spark, data_dir, "preview_features")
    complete = featurize(clean).where(F.col("is_complete"))
    return first_rows(complete, sort_series_order(), 5)


def filled_demand_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed row's filled (unclipped) demand with its seven-reading mean."""
    rows = distinct_rows(spark, data_dir, "filled_demand_rolling")
    imputed = impute_written(rows.table)
    feats = history_features(imputed, lags=(), rolling=(("rolling_mean_7", 7, True),))
    return feats.where(keyed(SERIES_KEYS)).select(*SERIES_KEYS, "date", DEMAND, "rolling_mean_7")
