"""Small file-system helpers over Hadoop's FileSystem API.

They work on any Hadoop-supported store (local, HDFS, object stores), so the
snapshot store and schema checks behave the same on a laptop and a cluster.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_names(spark: SparkSession, path: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is absent)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        if dirs_only and not status.isDirectory():
            continue
        out.append(status.getPath().getName())
    return sorted(out)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one that exists)."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def delete_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created (recursive)."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
