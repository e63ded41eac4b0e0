"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadline.session import job_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and return a DataFrame that reads it.

    Later steps start from the written rows, so a lost executor costs only the
    tasks it was running.
    """
    path = job_dir(df.sparkSession, f"llm-{name}", fresh=True)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
