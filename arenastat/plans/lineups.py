"""Line-ups: groups of champions that often appear together in a match."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat import config
from arenastat.operators.dedupe import newest_copy
from arenastat.plans.common import in_cohorts
from arenastat.sources.scratch import written
from arenastat.sources.tables import read_match_log

SMALLEST = 3
FEWEST_MATCHES = 10
FEWEST_PERCENT = 1


def lineups(m: DataFrame) -> DataFrame:
    """All sets of at least three champions that appear together in at least 10 matches and 1 % of a cohort's matches.

    Every match counts once, by its newest copy. The sets are found by FP-growth, cohort by cohort: matches are dealt
    to tasks by champion, already cut down to the champions that are frequent by themselves, so no set of champions is
    counted that cannot be frequent.
    """
    ids = F.array_distinct(F.filter("champion_ids", lambda c: c.isNotNull()))
    newest = in_cohorts(newest_copy(m, ["region", "queue_type", "champion_ids"]))
    matches = written(newest.select("cohort", F.coalesce(ids, F.array().cast("array<string>")).alias("items")), "picks")
    totals = {r.cohort: r["count"] for r in matches.groupBy("cohort").count().collect()}
    found = None
    for cohort in config.COHORTS:
        total = totals.get(cohort, 0)
        fewest = max(FEWEST_MATCHES, -(-total * FEWEST_PERCENT // 100))
        if fewest > total:
            continue
        # Half a match below the limit, so that rounding of the share never leaves out a set that just reaches it.
        model = FPGrowth(itemsCol="items", minSupport=(fewest - 0.5) / total).fit(matches.where(F.col("cohort") == cohort))
        sets = model.freqItemsets.where((F.size("items") >= SMALLEST) & (F.col("freq") >= fewest)).select(
            F.lit(cohort).alias("cohort"),
            F.array_sort("items").alias("champions"),
            F.size("items").alias("size"),
            F.col("freq").alias("matches"),
            (F.col("freq") / total).alias("support"),
        )
        found = sets if found is None else found.unionByName(sets)
    if found is None:
        schema = "cohort string, champions array<string>, size int, matches bigint, support double"
        return m.sparkSession.createDataFrame([], schema)
    return found


def frequent_lineups(spark: SparkSession, tables: str) -> DataFrame:
    """All groups of three or more champions that often appear together in a match, per cohort."""
    return lineups(read_match_log(spark, tables))
