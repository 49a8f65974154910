"""Who wins: champions and sides by cohort and game patch, and how many players come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenastat.functions.probability import normal_two_sided
from arenastat.operators.dedupe import newest_copy
from arenastat.operators.patches import assign_patch
from arenastat.plans.common import in_cohorts, with_start
from arenastat.plans.duckdb_sql import MATCHES_CTE
from arenastat.sources.tables import read_match_log, read_table

SIDES = ("blue", "red")


def decided_matches(results: DataFrame, m: DataFrame, calendar: DataFrame, columns: list[str]) -> DataFrame:
    """Matches that a side won, with ``cohort``, ``patch_version``, ``winning_side`` and other ``columns`` of the results.

    Cohort and date come from the match's newest stored copy; matches without either are dropped before the join.
    """
    newest = newest_copy(m, ["region", "queue_type", "length", "end_time"])
    dated = assign_patch(with_start(in_cohorts(newest)), "start_date", calendar).select("match_id", "cohort", "patch_version")
    decided = results.filter(F.col("winning_side").isin(*SIDES)).select("match_id", "winning_side", *columns)
    return dated.join(decided, "match_id").drop("match_id")


def win_rates(results: DataFrame, m: DataFrame, calendar: DataFrame) -> DataFrame:
    """How often each champion was played and won, per cohort and patch; a champion played twice in a match counts twice."""
    matches = decided_matches(results, m, calendar, ["players"])
    players = matches.select("cohort", "patch_version", "winning_side", F.inline("players"))
    played = players.filter(F.col("champion_id").isNotNull() & F.col("side").isin(*SIDES))
    counts = played.groupBy("cohort", "patch_version", "champion_id").agg(
        F.count(F.lit(1)).alias("played"), F.sum((F.col("side") == F.col("winning_side")).cast("long")).alias("wins")
    )
    return counts.withColumn("win_rate", F.col("wins") / F.col("played"))


def side_balance(results: DataFrame, m: DataFrame, calendar: DataFrame) -> DataFrame:
    """How often the blue side won, per cohort and patch, and how likely a fair map gives so uneven a result."""
    counts = decided_matches(results, m, calendar, []).groupBy("cohort", "patch_version").agg(
        F.count(F.lit(1)).alias("matches"), F.sum((F.col("winning_side") == "blue").cast("long")).alias("blue_wins")
    )
    z = (2 * F.col("blue_wins") - F.col("matches")) / F.sqrt("matches")
    return counts.select("*", (F.col("blue_wins") / F.col("matches")).alias("blue_share"), normal_two_sided(z).alias("p_value"))


def retention(results: DataFrame) -> DataFrame:
    """Of the players whose first active week is ``first_week``, how many play in each week after it.

    Weeks are those of the UTC date, from Monday. One row per player and active week is shuffled, whatever the number
    of matches; a player's weeks are few.
    """
    day = F.floor(F.unix_micros("ended_at") / 86_400_000_000).cast("int")
    # 1970 began on a Thursday, three days after a Monday.
    played = results.select(F.floor((day + 3) / 7).cast("int").alias("week"), F.explode("players.player_id").alias("player_id"))
    active = played.filter(F.col("week").isNotNull() & F.col("player_id").isNotNull()).distinct()
    since = active.withColumn("first", F.min("week").over(Window.partitionBy("player_id")))
    counts = since.groupBy("first", (F.col("week") - F.col("first")).alias("week")).agg(F.count(F.lit(1)).alias("active"))
    joined = F.first("active").over(Window.partitionBy("first").orderBy("week"))
    return counts.withColumn("joined", joined).select(
        F.date_from_unix_date(F.col("first") * 7 - 3).alias("first_week"), "week", "joined", "active",
        (F.col("active") / F.col("joined")).alias("retention"),
    )


# ---- queries over a tables folder -----------------------------------------


def _tables(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_table(spark, tables, "match_results"), read_match_log(spark, tables), read_table(spark, tables, "patch_calendar")


def champion_win_rates(spark: SparkSession, tables: str) -> DataFrame:
    """How often each champion wins in each cohort and game patch, to judge which are too strong or too weak."""
    return win_rates(*_tables(spark, tables))


def side_win_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the map is fair: how often the blue side wins in each cohort and patch, and whether that could be chance."""
    return side_balance(*_tables(spark, tables))


def player_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many of the players who first appear in one week still play in the weeks after it."""
    return retention(read_table(spark, tables, "match_results"))


# ---- what each analysis returns, as DuckDB statements over the same tables ----

_DECIDED = "WITH newest AS (\n" + """  SELECT * FROM match_log
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC, source_file, region NULLS FIRST,
    queue_type NULLS FIRST, length NULLS FIRST, end_time NULLS FIRST) = 1
),""" + MATCHES_CTE.replace("FROM match_log", "FROM newest") + """,
decided AS (
  SELECT s.cohort, p.patch_version, r.winning_side, r.players
  FROM match_results r JOIN s USING (match_id) ASOF JOIN (SELECT DISTINCT * FROM patch_calendar) p ON s.start_date >= p.released_on
  WHERE r.winning_side IN ('blue', 'red') AND s.cohort IS NOT NULL
)"""

CHAMPION_WIN_RATES_SQL = _DECIDED + """
SELECT cohort, patch_version, p.champion_id AS champion_id, count(*) AS played,
  count(*) FILTER (p.side = winning_side) AS wins, count(*) FILTER (p.side = winning_side) / count(*) AS win_rate
FROM (SELECT cohort, patch_version, winning_side, unnest(players) AS p FROM decided)
WHERE p.champion_id IS NOT NULL AND p.side IN ('blue', 'red') GROUP BY ALL
"""

PLAYER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT CAST(date_trunc('week', timezone('UTC', CAST(ended_at AS TIMESTAMPTZ))) AS DATE) AS monday, unnest(players).player_id AS player_id
  FROM match_results WHERE ended_at IS NOT NULL
),
since AS (SELECT *, min(monday) OVER (PARTITION BY player_id) AS first_week FROM active WHERE player_id IS NOT NULL),
counts AS (SELECT first_week, CAST((monday - first_week) // 7 AS INTEGER) AS week, count(*) AS active FROM since GROUP BY ALL)
SELECT first_week, week, first(active ORDER BY week) OVER (PARTITION BY first_week ORDER BY week) AS joined, active,
  active / first(active ORDER BY week) OVER (PARTITION BY first_week ORDER BY week) AS retention
FROM counts
"""
