"""Structured Streaming jobs over the arrival log.

The log arrives as Parquet files of deliveries. Every job reads it with
``readStream``, processes each micro-batch in ``foreachBatch`` and keeps its
results in tables under a job folder in shared storage, next to the stream's
checkpoint. Each micro-batch writes only its own ``_epoch`` partition (or
replaces whole partitions idempotently), so a batch re-run after a failure
neither loses nor repeats output, and a restarted query resumes after the last
committed batch.

Redelivery removal keeps a table of the records already emitted and looks every
delivery up among all of them, however long ago they came.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadline.columns import CLEAN_SCHEMA, DATE, FEED_SCHEMA, MEASURES, MISSING_TOKENS, SERIES_KEYS, USAGE_COLUMNS
from loadline.operators.audit import null_profile, series_with_gaps
from loadline.operators.bounds import repair_availability
from loadline.operators.clean import UNREADABLE_COST, coerce_numeric, drop_exact_duplicates, drop_invalid_dates, parse_dates
from loadline.operators.feed import FEED_COLUMNS, first_deliveries, latest_readings, reading_key_columns
from loadline.operators.features import history_features
from loadline.operators.impute import fill_capacity, fill_cost
from loadline.operators.ordering import sort_series_order
from loadline.plans.pipelines import repair_typed
from loadline.sources.clean_csv import read_clean_csv, write_clean_csv
from loadline.sources.tables import feed_text_columns
from loadline.streaming.storage import path_exists, read_epochs_before, remove_own_path, write_epoch

@dataclass(frozen=True)
class StreamDirs:
    """Where one streaming job keeps its checkpoint, state and output."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def seen(self) -> str:
        return f"{self.root}/seen"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def staging(self) -> str:
        return f"{self.root}/staging"


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None, tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """The arrival log as a stream, with missing-value ``tokens`` already null.

    ``source`` is a folder or glob of Parquet files; new files are picked up
    in the order they appear.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return feed_text_columns(reader.parquet(source), tokens)


def _run(stream: DataFrame, dirs: StreamDirs, handle, output_mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", dirs.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def new_first_deliveries(batch: DataFrame, seen: DataFrame) -> DataFrame:
    """First deliveries in ``batch`` of records not emitted by earlier micro-batches."""
    firsts = first_deliveries(batch)
    return firsts.join(seen.select("record_id"), "record_id", "left_anti")


def _emit_first(spark: SparkSession, batch: DataFrame, epoch: int, dirs: StreamDirs) -> DataFrame:
    """Record this micro-batch's new first deliveries in the seen table and return them."""
    fresh = new_first_deliveries(batch, read_epochs_before(spark, dirs.seen, epoch, FEED_SCHEMA))
    write_epoch(fresh, dirs.seen, epoch)
    return spark.read.schema(FEED_SCHEMA).parquet(f"{dirs.seen}/_epoch={epoch}")


def _read_output(spark: SparkSession, table: str, schema) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table).drop("_epoch")


def stream_first_deliveries(
    spark: SparkSession, source: str, dirs: StreamDirs, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Emit each record once, at its first delivery; returns everything emitted so far, text as delivered."""

    def handle(batch: DataFrame, epoch: int) -> None:
        _emit_first(spark, batch, epoch, dirs)

    _run(feed_stream(spark, source, max_files_per_trigger, tokens=()), dirs, handle)
    return _read_output(spark, dirs.seen, FEED_SCHEMA).select(*FEED_COLUMNS)


def clean_reading_rows(first: DataFrame) -> DataFrame:
    """Row-by-row cleaning of first deliveries: nothing that needs the whole history.

    Parse and validate the date, coerce the measures, fill capacity and cost
    (an unreadable cost stays null) and repair availability.
    """
    typed = coerce_numeric(drop_invalid_dates(parse_dates(first)), flag_unreadable_cost=True)
    cleaned = repair_availability(fill_cost(fill_capacity(typed), unreadable_col=UNREADABLE_COST))
    return cleaned.select("record_id", "arrived_at", *USAGE_COLUMNS)


CLEAN_FEED_SCHEMA = "record_id bigint, arrived_at timestamp_ntz, date timestamp_ntz, region string, service_type string, " + ", ".join(
    f"{c} double" for c in MEASURES
)


def stream_clean_readings(
    spark: SparkSession, source: str, dirs: StreamDirs, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append each record's cleaned first delivery to the output as it arrives."""

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh = _emit_first(spark, batch, epoch, dirs)
        write_epoch(clean_reading_rows(fresh), dirs.output, epoch)

    _run(feed_stream(spark, source, max_files_per_trigger), dirs, handle)
    return _read_output(spark, dirs.output, CLEAN_FEED_SCHEMA)


LATEST_COLUMNS = (*SERIES_KEYS, DATE, "record_id", "arrived_at", *MEASURES)


def newest_per_key(df: DataFrame) -> DataFrame:
    """One row per (region, service_type, date): latest first arrival, ties to the larger record."""
    keys = [*SERIES_KEYS, DATE]
    best = df.groupBy(*keys).agg(F.max(F.struct("arrived_at", "record_id", *MEASURES)).alias("_b"))
    return best.select(*keys, "_b.record_id", "_b.arrived_at", *[F.col(f"_b.{c}") for c in MEASURES])


def merge_latest(spark: SparkSession, candidates: DataFrame, dirs: StreamDirs, epoch: int) -> None:
    """Merge candidate readings into the latest-reading table, partitioned by reading day.

    Only the day partitions the batch touches are read and rewritten. The
    merged partitions are staged first (the table cannot be read while it is
    overwritten) and the stage, made by this call, is removed afterwards.
    A batch stopped after its stage was finished is replayed from it, since the table
    may then lack a day that was being replaced. Merging a batch twice changes nothing.
    """
    table, stage = dirs.output, f"{dirs.staging}/_epoch={epoch}"
    if not path_exists(spark, f"{stage}/_SUCCESS"):
        cand = candidates.withColumn("_day", F.to_date(DATE))
        if path_exists(spark, table):
            # Distinct reading days of one batch: bounded by the calendar span of the log.
            days = F.broadcast(cand.select("_day").distinct())
            current = spark.read.schema(cand.schema).parquet(table).join(days, "_day", "left_semi")
            cand = current.unionByName(cand)
        newest_per_key(cand).withColumn("_day", F.to_date(DATE)).repartition("_day").write.mode("overwrite").parquet(stage)
    staged = T.StructType([*candidates.select(*LATEST_COLUMNS).schema, T.StructField("_day", T.DateType())])
    (
        spark.read.schema(staged).parquet(stage)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_day")
        .parquet(table)
    )
    remove_own_path(spark, stage)


def stream_latest_readings(
    spark: SparkSession, source: str, dirs: StreamDirs, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep a table of the newest reading per region, service and date; returns it."""

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh = _emit_first(spark, batch, epoch, dirs)
        cand = latest_readings(reading_key_columns(fresh))
        merge_latest(spark, cand, dirs, epoch)
        # The seen table is written before the merge; a failed merge is redone on replay.

    _run(feed_stream(spark, source, max_files_per_trigger), dirs, handle)
    schema = "region string, service_type string, date timestamp_ntz, record_id bigint, arrived_at timestamp_ntz, " + ", ".join(
        f"{c} double" for c in MEASURES
    )
    return _read_output(spark, dirs.output, schema).drop("_day").select(*LATEST_COLUMNS)


def latest_history_features(latest: DataFrame) -> DataFrame:
    """Lag and rolling demand features over the latest-reading table."""
    feats = history_features(latest, lags=(1, 7), rolling=(("rolling_mean_7", 7, True),))
    return feats.select(*SERIES_KEYS, DATE, "demand_units", "lag_1", "lag_7", "rolling_mean_7")


def latest_gap_series(latest: DataFrame) -> DataFrame:
    """Series of the latest-reading table with a step longer than one day."""
    return series_with_gaps(latest)


def stream_null_counts(spark: SparkSession, source: str, dirs: StreamDirs, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running missing-value counts per column of the log, updated after each batch.

    A native streaming aggregate holds the counts in the stream's state; each
    batch replaces the output table with the current totals.
    """
    stream = feed_stream(spark, source, max_files_per_trigger)
    counts = stream.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in FEED_COLUMNS])

    def handle(totals: DataFrame, epoch: int) -> None:
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in FEED_COLUMNS]
        totals.select(F.inline(F.array(*pairs))).write.mode("overwrite").parquet(dirs.output)

    _run(counts, dirs, handle, output_mode="complete")
    if not path_exists(spark, dirs.output):
        return null_profile(spark.createDataFrame([], FEED_SCHEMA))
    return spark.read.parquet(dirs.output)


def stream_incremental_clean(
    spark: SparkSession, source: str, dirs: StreamDirs, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the clean table current as deliveries arrive, one raw line per delivery.

    Each micro-batch parses and coerces its lines, keeps the distinct rows not
    seen in earlier batches (a set difference against the staged rows, so
    redeliveries collapse as copies) and appends them to the staged table.
    Medians and fences need the whole history, so the repair steps are then
    refit over all staged rows and the clean table is replaced. After the last
    batch the table equals the batch clean job over the whole log.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        lines = batch.select(*USAGE_COLUMNS)
        fresh = drop_exact_duplicates(coerce_numeric(drop_invalid_dates(parse_dates(lines)), flag_unreadable_cost=True))
        rows = fresh.schema
        fresh = fresh.subtract(read_epochs_before(spark, dirs.seen, epoch, rows))
        write_epoch(fresh, dirs.seen, epoch)
        staged = spark.read.schema(T.StructType([*rows, T.StructField("_epoch", T.LongType())])).parquet(dirs.seen)
        staged = staged.where(F.col("_epoch") <= epoch).drop("_epoch")
        table = repair_typed(staged, unreadable_col=UNREADABLE_COST).drop(UNREADABLE_COST)
        write_clean_csv(table, dirs.output, sort_series_order())

    _run(feed_stream(spark, source, max_files_per_trigger), dirs, handle)
    if not path_exists(spark, dirs.output):
        return spark.createDataFrame([], CLEAN_SCHEMA)
    return read_clean_csv(spark, dirs.output)
