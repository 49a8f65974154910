"""Assigning each match to the game patch that was live on its date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def patch_periods(calendar: DataFrame) -> DataFrame:
    """Patch calendar as periods: ``patch_version``, ``released_on``, ``next_released_on`` (NULL for the last)."""
    w = Window.orderBy("released_on")
    return calendar.select(
        "patch_version",
        "released_on",
        F.lead("released_on").over(w).alias("next_released_on"),
        F.row_number().over(w).alias("patch_order"),
    )


def assign_patch(df: DataFrame, date: str, calendar: DataFrame) -> DataFrame:
    """Add ``patch_version``: the patch with the latest release on or before ``date``.

    Rows dated before the first release (or with a NULL date) are dropped. The calendar, a dimension of a few dozen
    rows, is broadcast and each row joins the one period that holds its date. The join compares dates that are worked out
    once for each row; a search inside an array of releases would repeat their parsing for every release.
    """
    ended = F.coalesce(F.col(date) >= F.col("next_released_on"), F.lit(False))
    live = (F.col(date) >= F.col("released_on")) & ~ended
    return df.join(F.broadcast(patch_periods(calendar)), live).select(*df.columns, "patch_version", "patch_order")


def nearest_patch(df: DataFrame, date: str, calendar: DataFrame) -> DataFrame:
    """Add ``nearest_patch``, the patch released the fewest days from ``date``, and ``days_from_patch`` (negative
    before the release). Ties go to the earlier release, then to the smaller version text; without patches both are NULL.

    The calendar, a dimension of a few dozen rows, reaches every row as one array.
    """
    releases = calendar.filter(F.col("released_on").isNotNull()).agg(F.collect_list(F.struct("released_on", "patch_version")))

    def distance(patch: Column) -> Column:
        days = F.datediff(F.col(date), patch["released_on"])
        return F.struct(F.abs(days), patch["released_on"], patch["patch_version"].alias("patch_version"), days.alias("days"))

    nearest = F.array_min(F.transform("_releases", distance))
    found = df.withColumn("_releases", releases.scalar()).withColumn("_nearest", nearest)
    return found.select(
        *df.columns, F.col("_nearest.patch_version").alias("nearest_patch"), F.col("_nearest.days").alias("days_from_patch")
    )
