"""Arrival-log text, late redeliveries and dates with stray endings. All rows are made up for the test."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from loadline.columns import FEED_SCHEMA, USAGE_COLUMNS
from loadline.functions import parse_day_timestamp
from loadline.plans.feed import dedup_feed_redeliveries
from loadline.streaming.feed import StreamDirs, stream_first_deliveries, stream_latest_readings

START = datetime(2024, 9, 3)
TEXT = ("2024-09-02", "NA", "", "nan", "1.0", None, "None", "n/a", " 5", "NULL", "<NA>")


def delivery(number, record, days):
    return (number, record, number, START + timedelta(days=days), *TEXT)


def test_text_stays_as_delivered_and_late_copies_go(spark, tmp_path):
    folder = tmp_path / "log"
    for number, record, days in ((1, 7, 0), (2, 7, 30), (3, 8, 31)):
        spark.createDataFrame([delivery(number, record, days)], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/usage_feed.parquet")
    want = [(1, 7, *TEXT), (3, 8, *TEXT)]
    picked = ["delivery_id", "record_id", *USAGE_COLUMNS]
    assert sorted(map(tuple, dedup_feed_redeliveries(spark, str(folder)).select(picked).collect())) == want
    streamed = stream_first_deliveries(spark, f"{folder}/usage_feed.parquet", StreamDirs(str(tmp_path / "state")), max_files_per_trigger=1)
    assert sorted(r.record_id for r in streamed.collect()) == [7, 8]
    assert {tuple(r) for r in streamed.select(*USAGE_COLUMNS).collect()} == {TEXT}


def test_stream_goes_on_after_a_batch_without_keys(spark, tmp_path):
    source, dirs = f"{tmp_path}/log", StreamDirs(str(tmp_path / "state"))
    spark.createDataFrame([delivery(1, 1, 0)], FEED_SCHEMA).write.mode("append").parquet(source)
    assert stream_latest_readings(spark, source, dirs).count() == 0
    keyed = (2, 2, 2, START, "2024-09-02", "emea-west1", "Compute", *TEXT[3:])
    spark.createDataFrame([keyed], FEED_SCHEMA).write.mode("append").parquet(source)
    assert [r.record_id for r in stream_latest_readings(spark, source, dirs).collect()] == [2]


def test_dates_with_stray_endings_are_null(spark):
    texts = ["2024-01-05", "2024-01-05\n", "2024-01-05\r", "2024-01-05 ", "2024-01-05 10:00:00 ", "2024-1-5 10:00:00"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_day_timestamp(F.col("t"))).collect()
    assert [r[0] for r in got] == [datetime(2024, 1, 5), None, None, None, None, datetime(2024, 1, 5, 10)]
