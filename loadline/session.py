"""Session settings the library relies on."""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import SparkSession

#: Configuration naming the shared folder for checkpoints and job output.
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can read and write.

    Jobs put intermediate tables, the clean table and stream state under it. It is
    ``spark.checkpoint.dir``, or the checkpoint folder set on the SparkContext;
    where neither is set, a folder beside the warehouse tables.
    """
    path = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getCheckpointDir()
    path = path or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_loadline"
    return str(path).rstrip("/")


def job_dir(spark: SparkSession, job: str, fresh: bool = False) -> str:
    """Folder for ``job``'s output under the shared folder.

    The same folder is reused (and its tables replaced) on every run unless
    ``fresh`` asks for a new, uniquely named one.
    """
    base = f"{shared_dir(spark)}/loadline/{job}"
    return f"{base}/run-{uuid.uuid4().hex}" if fresh else base


def table_job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder for the tables that ``job`` keeps for the input in ``data_dir``.

    Running the job again on the same input replaces them; other inputs have
    folders of their own.
    """
    return f"{job_dir(spark, job)}/input-{zlib.crc32(data_dir.rstrip('/').encode()):08x}"
