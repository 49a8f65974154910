"""Shared working folders for intermediate and exported tables.

Work that must survive the loss of an executor is written below the session's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster names shared
storage that every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for ``name`` below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/arenastat/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write a table to ``path`` (a new shared folder by default) and read it back, which ends its lineage."""
    path = path or scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
