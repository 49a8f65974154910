"""Ward placement: typed ward rows, a map grid, lifetimes and timing within the match.

The long form (one row per ward) is the scalable shape for ward data: every
analysis here aggregates it with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenastat import functions as AF
from arenastat.operators.dedupe import latest_stored
from arenastat.operators.distributions import bucketed_median
from arenastat.operators.histograms import with_share
from arenastat.operators.unnest import explode_wards
from arenastat.plans.common import in_cohorts
from arenastat.plans.duckdb_sql import with_matches
from arenastat.sources.tables import read_match_log

GRID_CELL = 500
# Width of the coarse bins through which the exact median lifetime is found.
LIFETIME_BIN_SECONDS = 1.0


def finite_number(c: str) -> F.Column:
    v = F.col(c).try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def ward_rows_from(m: DataFrame) -> DataFrame:
    """One row per ward of every match row, with typed times, coordinates, fractions and cohort."""
    base = m.select(
        "match_id", AF.cohort().alias("cohort"), AF.length_seconds("length").alias("_len"), "data"
    )
    wards = explode_wards(base, keep=["match_id", "cohort", "_len"])
    return wards.select(
        "match_id",
        "ward_index",
        "cohort",
        F.col("startTime").alias("start_time"),
        F.col("endTime").alias("end_time"),
        F.col("x").try_cast("double").alias("x"),
        F.col("y").try_cast("double").alias("y"),
        AF.match_fraction("startTime", "_len").alias("start_frac"),
        AF.match_fraction("endTime", "_len").alias("end_frac"),
    )


def cohort_wards(m: DataFrame) -> DataFrame:
    """Wards of deduplicated cohort matches, with the match length (NULL when missing)."""
    latest = latest_stored(m, ["region", "queue_type", "length", "data"])
    kept = in_cohorts(latest).select("match_id", "cohort", AF.length_seconds("length").alias("length_s"), "data")
    return explode_wards(kept, keep=["match_id", "cohort", "length_s"])


def density_grid(m: DataFrame, cell: int = GRID_CELL) -> DataFrame:
    """Ward counts and distinct matches per ``cell``-unit map square, per cohort."""
    wards = cohort_wards(m).select(
        "cohort", "match_id", finite_number("x").alias("_x"), finite_number("y").alias("_y")
    ).filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    cells = wards.select(
        "cohort",
        "match_id",
        F.floor(F.col("_x") / cell).try_cast("int").alias("cell_x"),
        F.floor(F.col("_y") / cell).try_cast("int").alias("cell_y"),
    )
    per_match = cells.groupBy("cohort", "cell_x", "cell_y", "match_id").agg(F.count(F.lit(1)).alias("_w"))
    return per_match.groupBy("cohort", "cell_x", "cell_y").agg(
        F.sum("_w").cast("long").alias("wards"), F.count(F.lit(1)).alias("matches")
    )


def lifetime_summary(m: DataFrame) -> DataFrame:
    """Per cohort: wards, timed wards, mean, median and longest lifetime, and the share outliving the match."""
    wards = cohort_wards(m).filter(F.col("length_s").isNotNull())
    timed = F.col("startTime").isNotNull() & F.col("endTime").isNotNull()
    life = F.when(timed, F.col("endTime") - F.col("startTime"))
    tagged = wards.select("cohort", "length_s", "endTime", timed.alias("_timed"), life.alias("lifetime"))
    # One table of wards per cohort and lifetime (NULL for untimed wards) gives every
    # statistic. It holds one row per distinct lifetime, a number set by the time
    # resolution rather than by the number of wards, and is written once because
    # the median reads it again.
    freq = tagged.groupBy("cohort", "lifetime").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum((F.col("_timed") & (F.col("endTime") > F.col("length_s"))).cast("long")).alias("_outlive"),
    ).checkpoint()
    timed_n = F.when(F.col("lifetime").isNotNull(), F.col("_n")).otherwise(0)
    totals = freq.groupBy("cohort").agg(
        F.sum("_n").alias("wards"),
        F.sum(timed_n).cast("long").alias("timed_wards"),
        F.try_divide(F.sum(F.col("_n") * F.col("lifetime")), F.sum(timed_n).cast("double")).alias("mean_lifetime"),
        F.max("lifetime").alias("max_lifetime"),
        F.sum("_outlive").alias("_outlive"),
    )
    median = bucketed_median(freq, ["cohort"], "lifetime", LIFETIME_BIN_SECONDS, n="_n")
    stats = totals.join(median.withColumnRenamed("median", "median_lifetime"), "cohort", "left")
    return stats.select(
        "cohort",
        "wards",
        "timed_wards",
        "mean_lifetime",
        "median_lifetime",
        "max_lifetime",
        F.try_divide(F.col("_outlive").cast("double"), F.col("timed_wards").cast("double")).alias("outlive_share"),
    )


def timing_profile(m: DataFrame) -> DataFrame:
    """Wards per tenth of match length at placement (10 for after the end), with shares, per cohort."""
    wards = cohort_wards(m).filter((F.col("length_s") > 0) & F.col("startTime").isNotNull())
    decile = F.least(F.floor(F.col("startTime") / F.col("length_s") * 10), F.lit(10)).try_cast("int")
    counts = wards.groupBy("cohort", decile.alias("decile")).agg(F.count(F.lit(1)).alias("wards"))
    return with_share(counts, ["cohort"], n="wards").select("cohort", "decile", "wards", "share")


def map_frames(m: DataFrame, cell: int = GRID_CELL, frames: int = 100) -> DataFrame:
    """Wards standing on each ``cell``-unit map square at each of frames ``0 .. frames`` of the match, per cohort.

    A ward counts +1 at the first frame it stands in and -1 at the first one after it; the frames between are
    filled in from the running sum of these changes. The rows that are shuffled are thus two per ward before they
    are combined, and at most one per cohort, square and frame after, however long the wards stand. Squares
    beyond the integer range are left out.
    """
    per_frame = 1000 // frames
    kept = in_cohorts(m).select("cohort", finite_number("length").alias("_len"), "data").filter(F.col("_len") > 0)
    # NaN is greater than any number and equals itself in Spark, so these comparisons leave out NULL and NaN alike.
    nan = F.lit(float("nan"))
    wards = explode_wards(kept, keep=["cohort", "_len"]).filter((F.col("startTime") < nan) & (F.col("endTime") < nan))

    def first_frame_at_or_after(t: str) -> F.Column:
        thousandth = F.floor(F.col(t) / F.col("_len") * 1000.0 + 0.5)
        return F.ceil(F.least(F.greatest(thousandth, F.lit(0)), F.lit(1001)) / F.lit(float(per_frame))).cast("int")

    stands = wards.select(
        "cohort",
        F.floor(finite_number("x") / cell).try_cast("int").alias("cell_x"),
        F.floor(finite_number("y") / cell).try_cast("int").alias("cell_y"),
        first_frame_at_or_after("startTime").alias("_from"),
        first_frame_at_or_after("endTime").alias("_to"),
    ).filter(F.col("cell_x").isNotNull() & F.col("cell_y").isNotNull() & (F.col("_from") < F.col("_to")))
    key = ["cohort", "cell_x", "cell_y"]
    ends = F.array(
        F.struct(F.col("_from").alias("frame"), F.lit(1).alias("_change")),
        F.struct(F.col("_to").alias("frame"), F.lit(-1).alias("_change")),
    )
    changes = stands.select(*key, F.inline(ends)).groupBy(*key, "frame").agg(F.sum("_change").alias("_change"))
    along = Window.partitionBy(*key).orderBy("frame")
    level = changes.select(
        *key, "frame",
        F.sum("_change").over(along).alias("wards"),
        (F.lead("frame", 1, frames + 1).over(along) - 1).alias("_last"),
    ).filter((F.col("wards") > 0) & (F.col("frame") <= frames))
    return level.select(
        "cohort", F.explode(F.sequence("frame", "_last")).alias("frame"), "cell_x", "cell_y", "wards"
    )


# ---- queries over a tables folder -----------------------------------------


def ward_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One row per ward placed, every match row counting."""
    return ward_rows_from(read_match_log(spark, tables))


def ward_density_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Ward counts on a 500-unit map grid per cohort."""
    return density_grid(read_match_log(spark, tables))


def ward_lifetime_summary(spark: SparkSession, tables: str) -> DataFrame:
    """How long wards last and how often they outlive the match, per cohort."""
    return lifetime_summary(read_match_log(spark, tables))


def ward_timing_profile(spark: SparkSession, tables: str) -> DataFrame:
    """When in the match wards are placed, by tenth of match length, per cohort."""
    return timing_profile(read_match_log(spark, tables))


def ward_map_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Wards standing on each part of the map at each hundredth of the match, per cohort: an animated ward map."""
    return map_frames(read_match_log(spark, tables))


# ---- what each analysis returns, as DuckDB statements over the same tables ----

WARD_ROWS_SQL = with_matches("""
WITH w AS (SELECT match_id, cohort, len, unnest(data.wardFrames) AS wf,
                  generate_subscripts(data.wardFrames, 1) AS ward_index FROM m)
SELECT match_id, CAST(ward_index AS INTEGER) AS ward_index, cohort,
  wf.startTime AS start_time, wf.endTime AS end_time,
  TRY_CAST(wf.x AS DOUBLE) AS x, TRY_CAST(wf.y AS DOUBLE) AS y,
  floor(CASE WHEN len = 0 THEN NULL ELSE wf.startTime / len END * 1000 + 0.5) / 1000 AS start_frac,
  floor(CASE WHEN len = 0 THEN NULL ELSE wf.endTime / len END * 1000 + 0.5) / 1000 AS end_frac
FROM w
""")

_COHORT_WARDS = """
cw AS (SELECT match_id, cohort, len, unnest(data.wardFrames) AS wf FROM latest WHERE cohort IS NOT NULL)"""

WARD_DENSITY_GRID_SQL = with_matches("WITH " + _COHORT_WARDS.lstrip() + """,
g AS (SELECT cohort, match_id, CAST(floor(TRY_CAST(wf.x AS DOUBLE) / 500) AS INTEGER) AS cell_x,
             CAST(floor(TRY_CAST(wf.y AS DOUBLE) / 500) AS INTEGER) AS cell_y
      FROM cw WHERE isfinite(TRY_CAST(wf.x AS DOUBLE)) AND isfinite(TRY_CAST(wf.y AS DOUBLE)))
SELECT cohort, cell_x, cell_y, count(*) AS wards, count(DISTINCT match_id) AS matches FROM g GROUP BY ALL
""", latest=True)

WARD_LIFETIME_SUMMARY_SQL = with_matches("WITH " + _COHORT_WARDS.lstrip() + """,
t AS (SELECT cohort, len, wf.endTime AS e,
        CASE WHEN wf.startTime IS NOT NULL AND wf.endTime IS NOT NULL THEN wf.endTime - wf.startTime END AS life
      FROM cw WHERE len IS NOT NULL)
SELECT cohort, count(*) AS wards, count(life) AS timed_wards, avg(life) AS mean_lifetime,
  median(life) AS median_lifetime, max(life) AS max_lifetime,
  CASE WHEN count(life) > 0 THEN sum(CASE WHEN life IS NOT NULL AND e > len THEN 1 ELSE 0 END) / count(life) END
    AS outlive_share
FROM t GROUP BY cohort
""", latest=True)

WARD_TIMING_PROFILE_SQL = with_matches("WITH " + _COHORT_WARDS.lstrip() + """,
d AS (SELECT cohort, CAST(least(floor(wf.startTime / len * 10), 10) AS INTEGER) AS decile
      FROM cw WHERE len > 0 AND wf.startTime IS NOT NULL),
c AS (SELECT cohort, decile, count(*) AS wards FROM d GROUP BY ALL)
SELECT cohort, decile, wards, wards / sum(wards) OVER (PARTITION BY cohort) AS share FROM c
""", latest=True)

WARD_MAP_FRAMES_SQL = with_matches("""
WITH w AS (SELECT cohort, len, unnest(data.wardFrames) AS wf FROM m WHERE cohort IS NOT NULL AND len > 0 AND isfinite(len)),
t AS (SELECT cohort, floor(wf.startTime / len * 1000 + 0.5) AS s, floor(wf.endTime / len * 1000 + 0.5) AS e,
             CAST(floor(TRY_CAST(wf.x AS DOUBLE) / 500) AS INTEGER) AS cell_x,
             CAST(floor(TRY_CAST(wf.y AS DOUBLE) / 500) AS INTEGER) AS cell_y
      FROM w WHERE isfinite(TRY_CAST(wf.x AS DOUBLE)) AND isfinite(TRY_CAST(wf.y AS DOUBLE)))
SELECT cohort, CAST(f AS INTEGER) AS frame, cell_x, cell_y, count(*) AS wards
FROM t JOIN range(0, 101) r(f) ON s <= 10 * f AND 10 * f < e
GROUP BY ALL
""")
