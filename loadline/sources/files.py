"""Plain file operations on the cluster's file system (local, HDFS or object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job created earlier in the same run (a staging copy)."""
    hpath, fs = _fs_path(spark, path)
    fs.delete(hpath, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file, replacing it (reports, not data)."""
    hpath, fs = _fs_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read one small text file written by :func:`write_text`."""
    hpath, fs = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
