"""The nine match analyses: durations, start hours, longest matches, picks, bans,
ward positions and distinct end times.

Each cohort, continent or game type is a grouping column rather than its own
scan, so one pass over the match log serves every group. All aggregates are
partial (map-side) before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat import config
from arenastat import functions as AF
from arenastat.operators.histograms import frequency
from arenastat.operators.running import carried_running_totals
from arenastat.operators.unnest import explode_bans, explode_picks, explode_wards
from arenastat.plans.duckdb_sql import with_matches
from arenastat.plans.common import filter_queue, in_cohorts, in_continents, in_game_types, with_length, with_start
from arenastat.sources.scratch import scratch_dir, written
from arenastat.sources.tables import read_match_log
from arenastat.sources.tsv import tsv_line, write_lines, write_tsv


# ---- frames in, frames out -------------------------------------------------


def duration_histogram(m: DataFrame) -> DataFrame:
    """Matches per duration rounded to the minute, per cohort: ``(cohort, minutes, n)``."""
    kept = with_length(in_cohorts(m)).filter(F.col("length_s").isNotNull())
    return frequency(kept.withColumn("minutes", AF.duration_minutes("length_s")), ["cohort"], "minutes")


def hour_of_day_histogram(m: DataFrame) -> DataFrame:
    """Matches per local start hour (0-23), North and South America: ``(continent, hour, n)``."""
    kept = with_start(in_continents(m)).withColumnRenamed("start_hour", "hour")
    return frequency(kept, ["continent"], "hour")


def hour_of_week_histogram(m: DataFrame) -> DataFrame:
    """Matches per local start hour of the week (0-167): ``(continent, hour_of_week, n)``."""
    return frequency(with_start(in_continents(m)), ["continent"], "hour_of_week")


def longest_by_region(m: DataFrame) -> DataFrame:
    """Longest length in seconds per game type and raw region, never below 0 (NaN counts as 0)."""
    kept = in_game_types(m).filter(F.col("region").isNotNull())
    kept = kept.withColumn("_len", AF.length_number("length")).filter(F.col("_len").isNotNull())
    clamped = F.greatest(F.nanvl(F.col("_len"), F.lit(0.0)), F.lit(0.0))
    return kept.groupBy("game_type", "region").agg(F.max(clamped).alias("max_length"))


def queue_pick_counts_from(m: DataFrame, queue: str = config.PICK_COUNT_QUEUE) -> DataFrame:
    """Picks per champion in one queue, all regions: ``(champion_id, n)``."""
    picks = explode_picks(filter_queue(m, queue).select("champion_ids"), keep=[])
    return frequency(picks, [], "champion_id")


def daily_pick_counts_from(m: DataFrame) -> DataFrame:
    """Picks per cohort, local start date and champion: ``(cohort, date, champion_id, n)``."""
    kept = with_start(in_cohorts(m)).select("cohort", F.col("start_date").alias("date"), "champion_ids")
    return frequency(explode_picks(kept, keep=["cohort", "date"]), ["cohort", "date"], "champion_id")


def daily_ban_counts_from(m: DataFrame) -> DataFrame:
    """Bans per cohort, local start date and champion: ``(cohort, date, champion_id, n)``."""
    kept = with_start(in_cohorts(m)).select("cohort", F.col("start_date").alias("date"), "banned_champions")
    return frequency(explode_bans(kept, keep=["cohort", "date"]), ["cohort", "date"], "champion_id")


def running_totals(daily: DataFrame) -> DataFrame:
    """Running totals per cohort carried over the cohort's active dates."""
    return carried_running_totals(daily, ["cohort"], "date", "champion_id")


def ward_rows_in_cohorts(m: DataFrame) -> DataFrame:
    """Wards of cohort matches with a length, with start and end as fractions of the length."""
    kept = with_length(in_cohorts(m)).filter(F.col("length_s").isNotNull()).select("cohort", "length_s", "data")
    wards = explode_wards(kept, keep=["cohort", "length_s"]).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    return wards.select(
        "cohort",
        AF.match_fraction("startTime", "length_s").alias("start_frac"),
        AF.match_fraction("endTime", "length_s").alias("end_frac"),
        "x",
        "y",
    )


def ward_positions(m: DataFrame) -> DataFrame:
    """All ward positions sharing a start and end fraction, per cohort, sorted by x then y as text."""
    wards = ward_rows_in_cohorts(m)
    return wards.groupBy("cohort", "start_frac", "end_frac").agg(
        F.sort_array(F.collect_list(F.struct("x", "y"))).alias("positions"),
        F.count(F.lit(1)).alias("n"),
    )


def distinct_end_times_from(m: DataFrame) -> DataFrame:
    """Every distinct raw ``end_time`` text, with the constant marker 1."""
    return (
        m.select("end_time")
        .filter(F.col("end_time").isNotNull())
        .distinct()
        .withColumn("marker", F.lit(1))
    )


# ---- exports ---------------------------------------------------------------


def export_durations(h: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One folder per cohort of ``minutes TAB n`` lines."""
    write_tsv(h, path, ["minutes", "n"], ["cohort"], mode, order_by=["minutes"])


def export_hour_of_day(h: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One folder per continent of ``HH TAB n`` lines, the hour as two digits."""
    write_tsv(h, path, [F.lpad(F.col("hour").cast("string"), 2, "0"), "n"], ["continent"], mode, order_by=["hour"])


def export_hour_of_week(h: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One folder per continent of ``hour_of_week TAB n`` lines."""
    write_tsv(h, path, ["hour_of_week", "n"], ["continent"], mode, order_by=["hour_of_week"])


def export_longest(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One folder per game type of ``region TAB max_length`` lines."""
    write_tsv(df, path, ["region", "max_length"], ["game_type"], mode, order_by=["region"])


def export_queue_picks(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless ``champion_id TAB n`` lines."""
    write_tsv(df, path, ["champion_id", "n"], [], mode, order_by=["champion_id"])


def export_running_totals(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One folder per cohort of ``yyyy-MM-dd TAB champion_id TAB n`` lines."""
    write_tsv(
        df, path, [F.date_format("date", "yyyy-MM-dd"), "champion_id", "n"], ["cohort"], mode,
        order_by=["date", "champion_id"],
    )


def ward_position_line(df: DataFrame) -> DataFrame:
    """``start end TAB x y x y ...`` per row, no trailing space; a NULL fraction writes as empty text."""
    key = F.concat_ws(" ", F.coalesce(F.col("start_frac").cast("string"), F.lit("")),
                      F.coalesce(F.col("end_frac").cast("string"), F.lit("")))
    value = F.array_join(F.transform("positions", lambda p: F.concat_ws(" ", p["x"], p["y"])), " ")
    return df.select("cohort", "start_frac", "end_frac", F.concat_ws("\t", key, value).alias("line"))


def export_ward_positions(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One folder per cohort of ``start end TAB x y x y ...`` lines."""
    lines = ward_position_line(df)
    write_lines(lines, path, F.col("line"), ["cohort"], mode, order_by=["start_frac", "end_frac"])


def export_end_times(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Headerless ``end_time TAB 1`` lines."""
    write_lines(df, path, tsv_line("end_time", "marker"), [], mode, order_by=["end_time"])


def export_ward_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One folder per cohort of ``start end TAB x y`` lines, one ward each; a NULL fraction writes as empty text."""
    fractions = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("start_frac", "end_frac")]
    write_lines(df, path, tsv_line(F.concat_ws(" ", *fractions), F.concat_ws(" ", "x", "y")), ["cohort"], mode)


# ---- queries over a tables folder: each exports its result to ``out``, by default a new shared folder ----


def _exported(result: DataFrame, export: Callable[[DataFrame, str], None], out: str | None) -> DataFrame:
    """Compute a result once, export it and return its rows."""
    rows = written(result, "result")
    export(rows, out or scratch_dir(result.sparkSession, "export"))
    return rows


def game_durations_by_cohort(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Matches per rounded minute of length, for each of the four cohorts."""
    return _exported(duration_histogram(read_match_log(spark, tables)), export_durations, out)


def start_hour_by_continent(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Matches per local start hour of the day, North and South America."""
    return _exported(hour_of_day_histogram(read_match_log(spark, tables)), export_hour_of_day, out)


def start_hour_of_week_by_continent(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Matches per local start hour of the week, North and South America."""
    return _exported(hour_of_week_histogram(read_match_log(spark, tables)), export_hour_of_week, out)


def longest_match_by_region(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Longest match in seconds per raw region, within ranked and within unranked play."""
    return _exported(longest_by_region(read_match_log(spark, tables)), export_longest, out)


def queue_pick_counts(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Picks per champion in queue 9 across all regions."""
    return _exported(queue_pick_counts_from(read_match_log(spark, tables)), export_queue_picks, out)


def daily_pick_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Picks per champion on each local start date, per cohort."""
    return daily_pick_counts_from(read_match_log(spark, tables))


def daily_ban_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bans per champion on each local start date, per cohort."""
    return daily_ban_counts_from(read_match_log(spark, tables))


def running_pick_totals(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Running pick totals per champion by local start date, carried over idle dates, per cohort."""
    return _exported(running_totals(daily_pick_counts(spark, tables)), export_running_totals, out)


def running_ban_totals(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Running ban totals per champion by local start date, carried over idle dates, per cohort."""
    return _exported(running_totals(daily_ban_counts(spark, tables)), export_running_totals, out)


def ward_positions_by_cohort(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Ward positions grouped by start and end fraction of the match, per cohort."""
    return _exported(ward_positions(read_match_log(spark, tables)), export_ward_positions, out)


def ward_positions_long_export(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Every ward position of each cohort on its own row, so that no row grows with the number of wards."""
    return _exported(ward_rows_in_cohorts(read_match_log(spark, tables)), export_ward_lines, out)


def distinct_end_times(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Distinct raw end time texts, each with marker 1."""
    return _exported(distinct_end_times_from(read_match_log(spark, tables)), export_end_times, out)


# ---- what each analysis returns, as DuckDB statements over the same tables ----


GAME_DURATIONS_BY_COHORT_SQL = with_matches("""
SELECT cohort, minutes, count(*) AS n FROM m
WHERE cohort IS NOT NULL AND len IS NOT NULL
GROUP BY cohort, minutes
""")

START_HOUR_BY_CONTINENT_SQL = with_matches("""
SELECT continent, start_hour AS hour, count(*) AS n FROM s
WHERE continent IS NOT NULL
GROUP BY continent, start_hour
""")

START_HOUR_OF_WEEK_BY_CONTINENT_SQL = with_matches("""
SELECT continent, hour_of_week, count(*) AS n FROM s
WHERE continent IS NOT NULL
GROUP BY continent, hour_of_week
""")

LONGEST_MATCH_BY_REGION_SQL = with_matches("""
SELECT game_type, region,
       max(CASE WHEN isnan(len_raw) OR len_raw < 0 THEN 0.0 ELSE len_raw END) AS max_length
FROM m
WHERE game_type IS NOT NULL AND region IS NOT NULL AND len_raw IS NOT NULL
GROUP BY game_type, region
""")

QUEUE_PICK_COUNTS_SQL = """
SELECT champion_id, count(*) AS n
FROM (SELECT unnest(champion_ids) AS champion_id FROM match_log WHERE queue_type = '9')
WHERE champion_id IS NOT NULL
GROUP BY champion_id
"""

DAILY_PICK_COUNTS_SQL = with_matches("""
SELECT cohort, date, champion_id, count(*) AS n
FROM (SELECT cohort, start_date AS date, unnest(champion_ids) AS champion_id FROM s WHERE cohort IS NOT NULL)
WHERE champion_id IS NOT NULL
GROUP BY cohort, date, champion_id
""")

DAILY_BAN_COUNTS_SQL = with_matches("""
SELECT cohort, date, champion_id, count(*) AS n
FROM (SELECT cohort, start_date AS date, unnest(banned_champions).championID AS champion_id
      FROM s WHERE cohort IS NOT NULL)
WHERE champion_id IS NOT NULL
GROUP BY cohort, date, champion_id
""")

_RUNNING_BODY = """
WITH daily AS (
  SELECT cohort, date, champion_id, count(*) AS n
  FROM (SELECT cohort, start_date AS date, {element} AS champion_id FROM s WHERE cohort IS NOT NULL)
  WHERE champion_id IS NOT NULL
  GROUP BY cohort, date, champion_id
),
active AS (SELECT DISTINCT cohort, date FROM daily),
firsts AS (SELECT cohort, champion_id, min(date) AS first_date FROM daily GROUP BY cohort, champion_id)
SELECT a.cohort, a.date, f.champion_id,
       CAST((SELECT sum(d.n) FROM daily d
             WHERE d.cohort = a.cohort AND d.champion_id = f.champion_id AND d.date <= a.date) AS BIGINT) AS n
FROM active a JOIN firsts f ON a.cohort = f.cohort AND f.first_date <= a.date
"""

RUNNING_PICK_TOTALS_SQL = with_matches(_RUNNING_BODY.format(element="unnest(champion_ids)"))

RUNNING_BAN_TOTALS_SQL = with_matches(_RUNNING_BODY.format(element="unnest(banned_champions).championID"))

WARD_POSITIONS_BY_COHORT_SQL = with_matches("""
WITH w AS (
  SELECT cohort, len, unnest(data.wardFrames) AS wf FROM m
  WHERE cohort IS NOT NULL AND len IS NOT NULL
)
SELECT cohort,
  floor(CASE WHEN len = 0 THEN NULL ELSE wf.startTime / len END * 1000 + 0.5) / 1000 AS start_frac,
  floor(CASE WHEN len = 0 THEN NULL ELSE wf.endTime / len END * 1000 + 0.5) / 1000 AS end_frac,
  list_sort(list({'x': wf.x, 'y': wf.y})) AS positions,
  count(*) AS n
FROM w WHERE wf.x IS NOT NULL AND wf.y IS NOT NULL
GROUP BY ALL
""")

WARD_POSITIONS_LONG_EXPORT_SQL = with_matches("""
WITH w AS (SELECT cohort, len, unnest(data.wardFrames) AS wf FROM m WHERE cohort IS NOT NULL AND len IS NOT NULL)
SELECT cohort,
  floor(CASE WHEN len = 0 THEN NULL ELSE wf.startTime / len END * 1000 + 0.5) / 1000 AS start_frac,
  floor(CASE WHEN len = 0 THEN NULL ELSE wf.endTime / len END * 1000 + 0.5) / 1000 AS end_frac,
  wf.x AS x, wf.y AS y
FROM w WHERE wf.x IS NOT NULL AND wf.y IS NOT NULL
""")

DISTINCT_END_TIMES_SQL = """
SELECT DISTINCT end_time, 1 AS marker FROM match_log WHERE end_time IS NOT NULL
"""
