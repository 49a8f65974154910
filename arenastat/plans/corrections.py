"""Keeping published daily pick counts right when a delivery adds or replaces matches.

A delivery is compared with the stored matches by match_id. Only matches that it adds or replaces are counted: their
old picks with -1, their new ones with +1. The sums of these signs are the corrections to the published counts, so
the work follows the delivery, not the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.operators.dedupe import first_per_key, newest_copy
from arenastat.operators.unnest import explode_picks
from arenastat.plans.activity import daily_pick_counts_from
from arenastat.plans.common import in_cohorts, with_start
from arenastat.plans.duckdb_sql import MATCHES_CTE
from arenastat.plans.feed import MERGED_COLUMNS, PARSED_FEED_CTES, STORED_FIELDS, feed_rows, ingest_feed, typed_rows
from arenastat.sources.scratch import scratch_dir, written
from arenastat.sources.tables import read_match_log, read_table
from arenastat.sources.versioned import read_latest_version, write_new_version

COUNT_KEYS = ["cohort", "date", "champion_id"]
COUNTED_FIELDS = ["region", "queue_type", "length", "end_time", "champion_ids"]


def publish(m: DataFrame, matches: str, counts: str) -> None:
    """Write the first version of the match table and of the daily pick counts taken from it."""
    write_new_version(typed_rows(newest_copy(m, STORED_FIELDS)).select(*MERGED_COLUMNS), matches)
    write_new_version(daily_pick_counts_from(read_latest_version(m.sparkSession, matches)), counts)


def delivered_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The delivered matches that are new or were received after the stored copy, with that copy's fields as ``_old``.

    Of several lines for a match the one received last counts, then the one with the largest feed_id.
    """
    newest = first_per_key(delivered, ["match_id"], [F.col("loaded_at").desc(), F.col("_feed_id").desc()])
    old = stored.select("match_id", F.col("loaded_at").alias("_stored_at"), F.struct(*COUNTED_FIELDS).alias("_old"))
    later = F.col("_stored_at").isNull() | (F.col("loaded_at") > F.col("_stored_at"))
    return newest.join(old, "match_id", "left").filter(later).select(*MERGED_COLUMNS, "_old")


def count_corrections(changes: DataFrame) -> DataFrame:
    """What the changed matches add to or take from the daily pick counts: ``(cohort, date, champion_id, change)``."""
    def side(row: str, sign: int) -> F.Column:
        return F.struct(*[F.col(f"{row}{c}").alias(c) for c in COUNTED_FIELDS], F.lit(sign).alias("_sign"))

    both = changes.select(F.inline(F.array(side("_old.", -1), side("", 1))))
    dated = with_start(in_cohorts(both)).select("cohort", F.col("start_date").alias("date"), "_sign", "champion_ids")
    picks = explode_picks(dated, keep=["cohort", "date", "_sign"])
    return picks.groupBy(*COUNT_KEYS).agg(F.sum("_sign").alias("change")).filter(F.col("change") != 0)


def apply_delivery(spark: SparkSession, feed: DataFrame, matches: str, counts: str, work: str) -> DataFrame:
    """Merge raw landing lines into the match table and bring the published counts up to date.

    ``matches`` and ``counts`` are versioned tables and get a new version each; ``work``, a new folder, gets the
    ``accepted`` rows, the ``quarantine`` of rejected lines with their reasons, the ``changes`` and the
    ``corrections``. Returns every count that changed: ``n_before`` and ``n_after``. Applied again, the same lines
    change nothing.
    """
    ingest_feed(spark, feed, f"{work}/accepted", f"{work}/quarantine")
    stored, published = read_latest_version(spark, matches), read_latest_version(spark, counts)
    delivered = feed_rows(spark.read.parquet(f"{work}/accepted"))
    changes = written(delivered_changes(stored, delivered), "changes", f"{work}/changes")
    kept = stored.join(changes.select("match_id"), "match_id", "left_anti").select(*MERGED_COLUMNS)
    write_new_version(kept.unionByName(changes.select(*MERGED_COLUMNS)), matches)

    corrected = published.join(count_corrections(changes), COUNT_KEYS, "full").select(
        *COUNT_KEYS,
        F.coalesce("n", F.lit(0)).cast("long").alias("n_before"),
        (F.coalesce("n", F.lit(0)) + F.coalesce("change", F.lit(0))).cast("long").alias("n_after"),
    )
    corrected = written(corrected, "corrections", f"{work}/corrections")
    write_new_version(corrected.filter("n_after > 0").select(*COUNT_KEYS, F.col("n_after").alias("n")), counts)
    return corrected.filter("n_before != n_after")


# ---- query over a tables folder --------------------------------------------


def delivery_corrections(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """How a raw delivery changes the daily pick counts already published from the stored matches.

    ``out`` (a new shared folder by default) gets the versioned tables ``matches`` and ``daily_pick_counts`` and
    the delivery's own tables below ``delivery``.
    """
    out = out or scratch_dir(spark, "delivery")
    matches, counts = f"{out}/matches", f"{out}/daily_pick_counts"
    publish(read_match_log(spark, tables), matches, counts)
    return apply_delivery(spark, read_table(spark, tables, "match_feed"), matches, counts, f"{out}/delivery")


# ---- what the query returns, as a DuckDB statement over the same tables ----

DELIVERY_CORRECTIONS_SQL = "WITH " + PARSED_FEED_CTES.lstrip() + """,
before AS (
  SELECT match_id, region, queue_type, length, end_time, champion_ids, ingested_at FROM match_log
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC, source_file, region NULLS FIRST,
    queue_type NULLS FIRST, length NULLS FIRST, end_time NULLS FIRST, champion_ids NULLS FIRST) = 1
),
delivered AS (
  SELECT * FROM acc QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY received_at DESC, feed_id DESC) = 1
),
changed AS (
  SELECT d.* FROM delivered d LEFT JOIN before b USING (match_id) WHERE b.match_id IS NULL OR d.received_at > b.ingested_at
),
match_log AS (
  SELECT 1 AS n_before, 0 AS n_after, region, queue_type, length, end_time, champion_ids FROM before
  UNION ALL
  SELECT 0, 1, region, queue_type, length, end_time, champion_ids FROM before ANTI JOIN changed USING (match_id)
  UNION ALL
  SELECT 0, 1, region, queue_type, CAST(length AS VARCHAR), end_time, champion_ids FROM changed
),""" + MATCHES_CTE + """
SELECT cohort, date, champion_id, CAST(sum(n_before) AS BIGINT) AS n_before, CAST(sum(n_after) AS BIGINT) AS n_after
FROM (SELECT cohort, start_date AS date, n_before, n_after, unnest(champion_ids) AS champion_id FROM s WHERE cohort IS NOT NULL)
WHERE champion_id IS NOT NULL
GROUP BY ALL HAVING sum(n_before) <> sum(n_after)
"""
