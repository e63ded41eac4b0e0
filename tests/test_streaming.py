"""Streaming jobs end where the batch jobs over the whole log end.

The test lands the ``odd`` arrival log as several files in arrival order and
streams them one file per micro-batch, stopping half way and restarting from
the checkpoint.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from loadline.operators.feed import first_deliveries, latest_readings, reading_key_columns
from loadline.sources import read_usage_feed, table_path
from loadline.plans import feed as feed_jobs
from loadline.streaming import feed, jobs
from tests.conftest import data_root

PARTS = 6


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """The log cut into PARTS files by arrival time, written oldest first."""
    root = tmp_path_factory.mktemp("landing")
    raw = spark.read.parquet(table_path(str(data_root() / "odd"), "usage_feed"))
    bounds = raw.select(F.percentile_approx(F.col("batch_id"), [i / PARTS for i in range(1, PARTS)], 10000)).first()[0]
    pieces, lo = [], None
    for hi in [*bounds, None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("batch_id") > lo)
        if hi is not None:
            cond = cond & (F.col("batch_id") <= hi)
        pieces.append(raw.where(cond))
        lo = hi
    return root, pieces, raw


def _land(root, pieces, upto):
    for i in range(upto):
        target = root / "in" / f"part-{i:03d}"
        if not target.exists():
            pieces[i].coalesce(1).write.parquet(str(target))


def _run_twice(spark, landed, tmp_path, job):
    root, pieces, _ = landed
    dirs = feed.StreamDirs(str(tmp_path / "job"))
    source = str(root / "in" / "*")
    _land(root, pieces, PARTS // 2)
    job(spark, source, dirs, max_files_per_trigger=1)
    _land(root, pieces, PARTS)
    return job(spark, source, dirs, max_files_per_trigger=1)


def batch_feed(spark):
    return read_usage_feed(spark, table_path(str(data_root() / "odd"), "usage_feed"))


def test_stream_dedup_matches_batch(spark, landed, tmp_path):
    got = _run_twice(spark, landed, tmp_path, feed.stream_first_deliveries)
    assert_same_rows(got.toPandas(), first_deliveries(read_usage_feed(spark, table_path(str(data_root() / "odd"), "usage_feed"), tokens=())).toPandas(), "dedup")


def test_stream_clean_matches_batch(spark, landed, tmp_path):
    got = _run_twice(spark, landed, tmp_path, feed.stream_clean_readings)
    expected = feed.clean_reading_rows(first_deliveries(batch_feed(spark)))
    assert_same_rows(got.toPandas(), expected.toPandas(), "clean")


def test_replayed_batch_leaves_upsert_unchanged(spark, tmp_path):
    dirs = feed.StreamDirs(str(tmp_path / "job"))
    cand = latest_readings(reading_key_columns(first_deliveries(batch_feed(spark))))
    feed.merge_latest(spark, cand, dirs, 0)
    once = spark.read.parquet(dirs.output).toPandas()
    feed.merge_latest(spark, cand, dirs, 0)
    assert_same_rows(spark.read.parquet(dirs.output).toPandas(), once, "replay")


def test_incremental_clean_matches_batch_clean(spark, landed, tmp_path):
    from loadline.columns import USAGE_COLUMNS
    from loadline.plans.pipelines import clean_raw

    got = _run_twice(spark, landed, tmp_path, feed.stream_incremental_clean)
    expected = clean_raw(batch_feed(spark).select(*USAGE_COLUMNS)).table
    assert_same_rows(got.toPandas(), expected.toPandas(), "incremental clean")


def test_registered_jobs_go_on_where_they_stopped(spark, scratch_dir):
    log = spark.read.parquet(table_path(str(data_root() / "odd"), "usage_feed"))
    folder = f"{scratch_dir}/growing"
    put = lambda part, name: part.coalesce(1).write.parquet(f"{folder}/{name}")
    half = log.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    put(log.where(F.col("batch_id") <= half), "usage_feed.parquet")
    first = jobs.stream_dedup_feed(spark, folder).count()
    assert jobs.stream_dedup_feed(spark, folder).count() == first
    latest = jobs.upsert_latest_usage(spark, folder).count()
    put(log.where(F.col("batch_id") > half), "usage_feed.parquet-2")
    again = jobs.stream_dedup_feed(spark, folder)
    assert first < again.count() == log.select("record_id").distinct().count()
    assert latest < jobs.upsert_latest_usage(spark, folder).count() == feed_jobs.latest_usage(spark, str(data_root() / "odd")).count()
