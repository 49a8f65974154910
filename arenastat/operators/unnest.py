"""Row generators: one row per pick, ban or ward of a match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_picks(m: DataFrame, keep: list[str] | None = None, with_slot: bool = False) -> DataFrame:
    """One row per non-null element of ``champion_ids`` as ``champion_id``; repeats kept.

    ``slot`` (1-based position in the array, null elements still taking a place)
    is added with ``with_slot``. Null and empty arrays give no rows.
    """
    keep = keep if keep is not None else [c for c in m.columns if c != "champion_ids"]
    if with_slot:
        out = m.select(*keep, F.posexplode("champion_ids").alias("pos", "champion_id"))
        out = out.withColumn("slot", (F.col("pos") + 1).cast("int")).drop("pos")
    else:
        out = m.select(*keep, F.explode("champion_ids").alias("champion_id"))
    return out.filter(F.col("champion_id").isNotNull())


def explode_bans(m: DataFrame, keep: list[str] | None = None, with_slot: bool = False) -> DataFrame:
    """One row per element of ``banned_champions`` whose ``championID`` is not null."""
    keep = keep if keep is not None else [c for c in m.columns if c != "banned_champions"]
    if with_slot:
        out = m.select(*keep, F.posexplode("banned_champions").alias("pos", "ban"))
        out = out.withColumn("slot", (F.col("pos") + 1).cast("int")).drop("pos")
    else:
        out = m.select(*keep, F.explode("banned_champions").alias("ban"))
    out = out.withColumn("champion_id", F.col("ban.championID")).drop("ban")
    return out.filter(F.col("champion_id").isNotNull())


def explode_wards(m: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per element of ``data.wardFrames`` with ``ward_index`` (1-based), times and coordinates."""
    keep = keep if keep is not None else [c for c in m.columns if c != "data"]
    out = m.select(*keep, F.posexplode("data.wardFrames").alias("pos", "ward"))
    return out.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("ward_index"),
        F.col("ward.startTime").alias("startTime"),
        F.col("ward.endTime").alias("endTime"),
        F.col("ward.x").alias("x"),
        F.col("ward.y").alias("y"),
    )
