"""Typed, labelled view of match records shared by the analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat import config
from arenastat import functions as AF

COHORT_REGIONS = config.RICH_ENGLISH + config.POOR_NONENGLISH
CONTINENT_REGIONS = tuple(r for members in config.CONTINENTS.values() for r in members)
GAME_QUEUES = tuple(config.GAME_TYPES.values())


def filter_region_group(m: DataFrame, group: str) -> DataFrame:
    """Rows whose region is exactly one of the group's server codes (``rich_english`` or ``poor_nonenglish``)."""
    return m.filter(F.col("region").isin(*config.REGION_GROUPS[group]))


def filter_queue(m: DataFrame, queue: str) -> DataFrame:
    """Rows whose queue text equals ``queue`` exactly."""
    return m.filter(F.col("queue_type") == queue)


def in_cohorts(m: DataFrame) -> DataFrame:
    """Rows of the four cohorts, with ``cohort``. Filters are on the raw columns so they reach the scan."""
    return m.filter(F.col("region").isin(*COHORT_REGIONS) & F.col("queue_type").isin(*GAME_QUEUES)).withColumn(
        "cohort", AF.cohort()
    )


def in_continents(m: DataFrame) -> DataFrame:
    """Rows of North and South America servers, any queue, with ``continent``."""
    return m.filter(F.col("region").isin(*CONTINENT_REGIONS)).withColumn("continent", AF.continent())


def in_game_types(m: DataFrame) -> DataFrame:
    """Ranked and unranked rows, any region, with ``game_type``."""
    return m.filter(F.col("queue_type").isin(*GAME_QUEUES)).withColumn("game_type", AF.game_type())


def with_length(m: DataFrame, name: str = "length_s") -> DataFrame:
    """Add the length in seconds (NULL when missing or NaN)."""
    return m.withColumn(name, AF.length_seconds("length"))


def with_local_start(m: DataFrame) -> DataFrame:
    """Add ``length_s``, ``start_local``, ``start_date``, ``start_hour`` and ``hour_of_week``.

    Rows whose end time is bad or whose length is missing get NULLs here and are
    dropped by the analyses that need a start.
    """
    m = with_length(m)
    start = AF.start_local("end_time", F.col("length_s"))
    return (
        m.withColumn("start_local", start)
        .withColumn("start_date", F.col("start_local").cast("date"))
        .withColumn("start_hour", F.hour("start_local"))
        .withColumn("hour_of_week", AF.hour_of_week("start_local"))
    )


def with_start(m: DataFrame) -> DataFrame:
    """As :func:`with_local_start`, keeping only rows with a usable local start."""
    return with_local_start(m).filter(F.col("start_local").isNotNull())
