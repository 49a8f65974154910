"""Changes and differences in champion choice: when a champion's popularity shifted, and whether cohorts choose alike."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenastat import config
from arenastat.operators.distributions import chi_squared_test, pairs_frame
from arenastat.operators.patches import nearest_patch
from arenastat.plans.activity import daily_pick_counts_from
from arenastat.plans.common import in_cohorts
from arenastat.plans.duckdb_sql import with_matches
from arenastat.sources.tables import read_match_log, read_table


def change_points(daily: DataFrame, calendar: DataFrame) -> DataFrame:
    """The date on which each champion's share of picks shifted most, per cohort, with the nearest patch.

    ``daily`` holds picks per cohort, date and champion. Of a cohort's ``T`` picks a champion has ``t``; before a
    date the figures are ``A`` and ``a``. The change date is the one where ``a - A*t/T``, the picks beyond what its
    overall share gives, is farthest from 0 (the earliest of equals). Distances are compared as whole numbers,
    ``|a*T - A*t|``, so ties are exact.

    The daily counts are read three times and therefore checkpointed first; their number, like that of the pairs of
    champion and date made here, is set by the calendar and the roster.
    """
    daily = daily.checkpoint()
    by_date = Window.partitionBy("cohort").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    dates = daily.groupBy("cohort", "date").agg(F.sum("n").alias("_n")).select(
        "cohort", "date",
        F.coalesce(F.sum("_n").over(by_date), F.lit(0)).alias("all_before"),
        F.sum("_n").over(Window.partitionBy("cohort")).alias("all"),
    )
    champions = daily.groupBy("cohort", "champion_id").agg(F.sum("n").alias("own"))
    grid = champions.join(dates, "cohort").join(daily, ["cohort", "date", "champion_id"], "left")
    before = Window.partitionBy("cohort", "champion_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    followed = grid.withColumn("own_before", F.coalesce(F.sum("n").over(before), F.lit(0))).filter("all_before > 0")

    def exact(c: str) -> Column:
        return F.col(c).cast("decimal(18,0)")

    distance = F.abs(exact("own_before") * exact("all") - exact("all_before") * exact("own"))
    point = F.struct((-distance).alias("_order"), "date", "own_before", "own", "all_before", "all")
    best = followed.groupBy("cohort", "champion_id").agg(F.min(point).alias("_p")).select("cohort", "champion_id", "_p.*")
    shares = best.select(
        "cohort", "champion_id", F.col("date").alias("change_date"),
        (F.col("own_before") - F.col("all_before").cast("double") * F.col("own") / F.col("all")).alias("excess"),
        (F.col("own_before") / F.col("all_before")).alias("share_before"),
        ((F.col("own") - F.col("own_before")) / (F.col("all") - F.col("all_before"))).alias("share_after"),
    )
    return nearest_patch(shares, "change_date", calendar)


def choice_counts(m: DataFrame) -> DataFrame:
    """Picks and bans per cohort and champion, from one pass: ``(kind, cohort, champion_id, n)``."""
    def choices(kind: str, ids: Column) -> Column:
        return F.coalesce(F.transform(ids, lambda c: F.struct(F.lit(kind).alias("kind"), c.alias("champion_id"))), F.array())

    bans = F.transform("banned_champions", lambda b: b["championID"])
    made = in_cohorts(m).select("cohort", F.inline(F.concat(choices("picks", F.col("champion_ids")), choices("bans", bans))))
    return made.filter(F.col("champion_id").isNotNull()).groupBy("kind", "cohort", "champion_id").agg(F.count(F.lit(1)).alias("n"))


def choice_tests(m: DataFrame) -> DataFrame:
    """Chi-squared tests of picks and of bans between the compared pairs of cohorts."""
    pairs = [(kind, *pair) for kind in ("picks", "bans") for pair in config.DURATION_PAIRS]
    tests = chi_squared_test(
        choice_counts(m), "cohort", "champion_id", pairs_frame(m.sparkSession, pairs, ["kind"]), pair_keys=["kind"]
    )
    return tests.withColumnRenamed("categories", "champions")


# ---- queries over a tables folder -----------------------------------------


def champion_change_points(spark: SparkSession, tables: str) -> DataFrame:
    """The date on which each champion's popularity shifted most in each cohort, and the game patch nearest to it."""
    return change_points(daily_pick_counts_from(read_match_log(spark, tables)), read_table(spark, tables, "patch_calendar"))


def champion_choice_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Whether cohorts choose different champions: chi-squared tests of picks and of bans between them."""
    return choice_tests(read_match_log(spark, tables))


# ---- what the analysis returns, as a DuckDB statement over the same tables ----

CHAMPION_CHANGE_POINTS_SQL = with_matches("""
WITH daily AS (
  SELECT cohort, date, champion_id, count(*) AS n
  FROM (SELECT cohort, start_date AS date, unnest(champion_ids) AS champion_id FROM s WHERE cohort IS NOT NULL)
  WHERE champion_id IS NOT NULL GROUP BY ALL
),
points AS (
  SELECT d.cohort, c.champion_id, d.date,
    CAST(coalesce((SELECT sum(n) FROM daily x WHERE x.cohort = d.cohort AND x.date < d.date), 0) AS HUGEINT) AS all_before,
    CAST((SELECT sum(n) FROM daily x WHERE x.cohort = d.cohort) AS HUGEINT) AS everything,
    CAST(coalesce((SELECT sum(n) FROM daily x
                   WHERE x.cohort = d.cohort AND x.champion_id = c.champion_id AND x.date < d.date), 0) AS HUGEINT) AS own_before,
    CAST((SELECT sum(n) FROM daily x WHERE x.cohort = d.cohort AND x.champion_id = c.champion_id) AS HUGEINT) AS own
  FROM (SELECT DISTINCT cohort, date FROM daily) d JOIN (SELECT DISTINCT cohort, champion_id FROM daily) c USING (cohort)
),
best AS (
  SELECT * FROM points WHERE all_before > 0
  QUALIFY row_number() OVER (PARTITION BY cohort, champion_id
                             ORDER BY abs(own_before * everything - all_before * own) DESC, date) = 1
)
SELECT cohort, champion_id, date AS change_date, own_before - all_before * own / everything AS excess,
  own_before / all_before AS share_before, (own - own_before) / (everything - all_before) AS share_after,
  patch_version AS nearest_patch, CAST(date - released_on AS INTEGER) AS days_from_patch
FROM best LEFT JOIN patch_calendar ON released_on IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cohort, champion_id ORDER BY abs(date - released_on), released_on, patch_version) = 1
""")
