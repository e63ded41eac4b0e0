"""Streaming jobs bound to a tables folder: ``job(spark, data_dir) -> DataFrame``.

Each job keeps one folder for its input under the shared checkpoint folder. A call
streams the files of ``<data_dir>/usage_feed.parquet*`` that no earlier call has
taken in and returns the job's output table once the stream has caught up, so a job that
was stopped goes on where it was. Written files are not read again when they change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadline.session import table_job_dir
from loadline.sources import table_path
from loadline.streaming import feed


def _source(data_dir: str) -> str:
    # A glob, because the file stream source watches folders or patterns.
    return table_path(data_dir, "usage_feed") + "*"


def _dirs(spark: SparkSession, job: str, data_dir: str) -> feed.StreamDirs:
    return feed.StreamDirs(table_job_dir(spark, job, data_dir))


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record emitted once, at its first delivery."""
    return feed.stream_first_deliveries(spark, _source(data_dir), _dirs(spark, "stream_dedup_feed", data_dir))


def stream_clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's first delivery, cleaned row by row, appended as it arrives."""
    return feed.stream_clean_readings(spark, _source(data_dir), _dirs(spark, "stream_clean_feed", data_dir))


def upsert_latest_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of newest readings per region, service and date, merged batch by batch."""
    return feed.stream_latest_readings(spark, _source(data_dir), _dirs(spark, "upsert_latest_usage", data_dir))


def stream_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag and rolling demand features of the streamed latest-reading table."""
    latest = feed.stream_latest_readings(spark, _source(data_dir), _dirs(spark, "stream_history_features", data_dir))
    return feed.latest_history_features(latest)


def stream_series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series of the streamed latest-reading table whose readings skip more than a day."""
    latest = feed.stream_latest_readings(spark, _source(data_dir), _dirs(spark, "stream_series_gaps", data_dir))
    return feed.latest_gap_series(latest)


def incremental_clean_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean table kept current batch by batch over the arrival log's reading lines."""
    return feed.stream_incremental_clean(spark, _source(data_dir), _dirs(spark, "incremental_clean_usage", data_dir))


def stream_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running missing-value counts per column of the arrival log."""
    return feed.stream_null_counts(spark, _source(data_dir), _dirs(spark, "stream_null_profile", data_dir))
