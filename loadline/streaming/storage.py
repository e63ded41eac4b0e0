"""Small helpers for the tables that streaming jobs keep in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from loadline.sources.files import path_exists, remove_own_path

__all__ = ["path_exists", "read_epochs_before", "remove_own_path", "write_epoch"]


def write_epoch(df: DataFrame, table: str, epoch: int) -> None:
    """Write ``df`` as partition ``_epoch=<epoch>`` of ``table``, replacing that partition.

    A micro-batch that is run again after a failure rewrites the same
    partition, so output is neither lost nor repeated.
    """
    df.write.mode("overwrite").parquet(f"{table}/_epoch={epoch}")


def read_epochs_before(spark: SparkSession, table: str, epoch: int, schema: StructType) -> DataFrame:
    """Rows of ``table`` written by micro-batches before ``epoch``; none if it holds no file yet."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(StructType([*schema, StructField("_epoch", LongType())])).parquet(table)
    return df.where(df["_epoch"] < epoch).drop("_epoch")
