"""Batch jobs over the arrival log, ``usage_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadline.columns import USAGE_COLUMNS
from loadline.operators.as_known import features_as_known as as_known
from loadline.operators.feed import first_deliveries, latest_readings, reading_key_columns
from loadline.plans.pipelines import clean_raw
from loadline.plans.raw import write_clean
from loadline.session import table_job_dir
from loadline.sources import read_clean_csv, read_usage_feed, table_path


def usage_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arrival log with missing-value tokens as null."""
    return read_usage_feed(spark, table_path(data_dir, "usage_feed"))


def dedup_feed_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One delivery per record: its first arrival, with all text as delivered."""
    return first_deliveries(read_usage_feed(spark, table_path(data_dir, "usage_feed"), tokens=()))


def latest_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest reading per region, service and date, as one batch over the whole log."""
    return latest_readings(reading_key_columns(first_deliveries(usage_feed(spark, data_dir))))


def clean_feed_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean job over the log's reading columns, one raw line per delivery."""
    raw = usage_feed(spark, data_dir).select(*USAGE_COLUMNS)
    out_dir = table_job_dir(spark, "clean_feed_usage", data_dir)
    write_clean(clean_raw(raw, stage_dir=f"{out_dir}/stage"), out_dir)
    return read_clean_csv(spark, f"{out_dir}/table")


def features_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each newest reading with the history features that were known before its date."""
    return as_known(reading_key_columns(first_deliveries(usage_feed(spark, data_dir))))
