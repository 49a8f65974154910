"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``; among rows that still tie, any one.

    Written as ``row_number() = 1`` so that Spark applies a per-partition group
    limit before the shuffle: only one candidate per key and task is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


# Columns that pick among copies still tied on storage time and file, so that
# the kept copy is the same on every run: smallest values first, NULL first.
# After them, a copy lacking picks, bans or ward data comes first, if the caller reads those columns at all.
TIE_BREAK = ("region", "queue_type", "map_id", "length", "end_time")
PRESENCE_TIE_BREAK = ("champion_ids", "banned_champions", "data")
STORAGE_KEYS = ("match_id", "ingested_at", "source_file")


def _one_stored(df: DataFrame, columns: Sequence[str] | None, ingested: Column) -> DataFrame:
    """One row per ``match_id``; only ``columns``, keys and tie-break values are read and shuffled."""
    carried = df.columns if columns is None else columns
    kept = df.select(*dict.fromkeys([*STORAGE_KEYS, *TIE_BREAK, *carried]))
    present = [F.col(c).isNotNull().asc() for c in PRESENCE_TIE_BREAK if c in carried]
    order = [ingested, F.col("source_file").asc(), *(F.col(c).asc_nulls_first() for c in TIE_BREAK), *present]
    first = first_per_key(kept, ["match_id"], order)
    return first if columns is not None else first.select(*df.columns)


def latest_stored(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``match_id``: the latest ``ingested_at``, ties to the smallest ``source_file``.

    With ``columns``, only those (plus the keys) are carried through the shuffle.
    """
    return _one_stored(df, columns, F.col("ingested_at").desc())


def earliest_stored(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``match_id``: the earliest ``ingested_at``, ties to the smallest ``source_file``."""
    return _one_stored(df, columns, F.col("ingested_at").asc())


# The fields that tell copies of a match apart once storage time and file tie, in the order they are compared.
COPY_FIELDS = ("region", "queue_type", "length", "end_time", "champion_ids", "banned_champions", "data")


def newest_copy(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` of one row per ``match_id``: the latest ``ingested_at``, ties to the smallest ``source_file``,
    then to the smallest value of each of :data:`COPY_FIELDS` among ``columns`` (NULL first, nested values element
    by element), so the result never depends on how the rows are stored."""
    kept = df.select(*dict.fromkeys([*STORAGE_KEYS, *columns]))
    ties = [F.col(c).asc_nulls_first() for c in COPY_FIELDS if c in columns]
    return first_per_key(kept, ["match_id"], [F.col("ingested_at").desc(), F.col("source_file").asc(), *ties])
