"""Ratings of players from the results of their matches, day by day."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenastat.plans.results import SIDES
from arenastat.sources.scratch import scratch_dir
from arenastat.sources.tables import read_table

START = 1500.0
# The most that one match can change a rating.
STEP = 24.0
# With so many points more, a side is expected to win ten times as often as it loses.
TENFOLD = 400.0

# So many players share a bucket of the ratings that are carried from day to day.
BUCKET_PLAYERS = 50_000

CARRIED = "player_id bigint, day int, matches bigint, wins bigint, rating double"


def rated_players(results: DataFrame) -> DataFrame:
    """One row per player of each match that counts: match_id, day (since 1970, UTC), player_id, blue and won (0 or 1).

    Hidden accounts and players without a side are left out. A match counts if it has an end, a winner and players
    on both sides, none of them twice.
    """
    players = F.filter("players", lambda p: p["player_id"].isNotNull() & p["side"].isin(*SIDES))
    known = results.filter(F.col("ended_at").isNotNull() & F.col("winning_side").isin(*SIDES)).select(
        "match_id", F.floor(F.unix_micros("ended_at") / 86_400_000_000).cast("int").alias("day"), "winning_side", players.alias("players")
    )
    both = F.size(F.array_distinct("players.side")) == len(SIDES)
    once = F.size(F.array_distinct("players.player_id")) == F.size("players")
    return known.filter(both & once).select("match_id", "day", "winning_side", F.inline("players")).select(
        "match_id", "day", "player_id", (F.col("side") == "blue").cast("int").alias("blue"),
        (F.col("side") == F.col("winning_side")).cast("int").alias("won"),
    )


def _with_change(rows: DataFrame) -> DataFrame:
    """Add what each match changes each player's rating by, given all ratings before it."""
    match = Window.partitionBy("match_id")
    blue, red = (F.avg(F.when(F.col("blue") == side, F.col("rating"))).over(match) for side in (1, 0))
    lead = F.when(F.col("blue") == 1, blue - red).otherwise(red - blue)
    return rows.withColumn("change", STEP * (F.col("won") - 1 / (1 + F.pow(F.lit(10.0), -lead / TENFOLD))))


def _after_day(matches: DataFrame, before: DataFrame, buckets: int) -> DataFrame:
    """Every player's latest rating after a day, from its ``matches`` and the ratings from ``before`` it."""
    rows = matches.join(before.select("player_id", "rating"), "player_id", "left").fillna(START, "rating")
    today = _with_change(rows).repartition(buckets, "player_id").groupBy("player_id").agg(
        F.first("day").alias("day"), F.count(F.lit(1)).alias("matches"), F.sum("won").alias("wins"),
        (F.first("rating") + F.sum("change")).alias("rating"),
    )
    latest = [F.coalesce(today[c], before[c]).alias(c) for c in before.columns]
    return before.join(today, before["player_id"] == today["player_id"], "full").select(*latest)


def ratings_by_day(results: DataFrame) -> DataFrame:
    """Each player's matches, wins and rating after each day with a match that counts.

    Matches of a day all use the ratings from before it, so that days follow one another. The matches are laid out by
    day first, and each is then read on its own day only. The ratings carried from day to day are bucketed by player:
    they are not shuffled again to meet the players of a day.
    """
    spark = results.sparkSession
    work, run = scratch_dir(spark, "ratings"), uuid.uuid4().hex
    rows = rated_players(results)
    rows.repartitionByRange("day", "match_id").write.partitionBy("day").parquet(f"{work}/matches")
    matches = spark.read.schema(rows.schema).parquet(f"{work}/matches")
    days, players = matches.agg(F.sort_array(F.collect_set("day")), F.approx_count_distinct("player_id")).first()
    buckets = players // BUCKET_PLAYERS + 1

    def carried(ratings: DataFrame, name: str) -> DataFrame:
        table = f"ratings_{run}_{name}"
        ratings.write.bucketBy(buckets, "player_id").option("path", f"{work}/ratings/after={name}").saveAsTable(table)
        tables.append(table)
        return spark.table(table)

    tables: list[str] = []
    try:
        latest = carried(spark.createDataFrame([], CARRIED), "0")
        for i, day in enumerate(days, 1):
            latest = carried(_after_day(matches.filter(F.col("day") == day), latest, buckets), str(i))
    finally:
        for table in tables:
            spark.sql(f"DROP TABLE {table}")  # forgets the name; the files stay
    number = F.array_position(F.lit(days).cast("array<int>"), F.col("day"))
    return spark.read.schema(f"{CARRIED}, after int").parquet(f"{work}/ratings").filter(F.col("after") == number).select(
        "player_id", F.date_from_unix_date("day").alias("date"), "matches", "wins", "rating"
    )


def player_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Rate every player by the results of their matches, day by day, to see who improves and who declines."""
    return ratings_by_day(read_table(spark, tables, "match_results"))
