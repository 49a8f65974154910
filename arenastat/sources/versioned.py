"""Versioned Parquet tables: each write adds a complete new version folder.

A table is a folder of ``version=NNNNNNNNNN`` subfolders. A version counts only
once its write has committed (the ``_SUCCESS`` marker), so readers never see a
half-written table and an interrupted write is simply ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Version numbers of ``table`` whose write has committed, in increasing order."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{_PREFIX}{version:010d}"


def read_latest_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest committed version of ``table``, or None when it has none."""
    versions = committed_versions(spark, table)
    return spark.read.parquet(version_path(table, versions[-1])) if versions else None


def write_new_version(df: DataFrame, table: str) -> str:
    """Write ``df`` as the next version of ``table`` and return that version's path."""
    versions = committed_versions(df.sparkSession, table)
    path = version_path(table, (versions[-1] + 1) if versions else 1)
    df.write.mode("overwrite").parquet(path)
    return path
