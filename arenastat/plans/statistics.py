"""Distributions behind the charts: shares, summaries, curves and KS comparisons.

Every analysis starts from an activity histogram, so after the first aggregate
the work follows the number of bins (minutes, hours), not of matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat import config
from arenastat import functions as AF
from arenastat.operators.dedupe import latest_stored
from arenastat.operators.distributions import empirical_cdf, ks_two_sample, pairs_frame, weighted_summary
from arenastat.operators.histograms import (
    fill_missing_bins,
    frequency,
    repeat_by_frequency,
    to_percent,
    with_share,
)
from arenastat.operators.patches import assign_patch, patch_periods
from arenastat.plans.activity import duration_histogram, hour_of_day_histogram, hour_of_week_histogram
from arenastat.plans.common import in_cohorts, in_continents, in_game_types, with_length, with_local_start, with_start
from arenastat.plans.duckdb_sql import ks_sql, with_matches
from arenastat.sources.tables import read_match_log, read_table

def with_start_labels(m: DataFrame) -> DataFrame:
    """Match rows with their cohort, continent, length and local start (NULLs where they have none)."""
    return with_local_start(m.withColumn("cohort", AF.cohort()).withColumn("continent", AF.continent()))


KS_COLUMNS = ["group_a", "group_b", "n_a", "n_b", "statistic", "p_value"]


def profile(h: DataFrame, group: str, x: str) -> DataFrame:
    """Each bin's count and its percentage of the group's observations."""
    shared = with_share(h, [group])
    return shared.select(group, x, "n", to_percent("share").alias("percent"))


def weekly_profile_from(m: DataFrame, bins: int = config.CHARTED_WEEK_BINS) -> DataFrame:
    """Share per local start hour of the week, all of hours ``0 .. bins-1`` present, per continent.

    ``bins=167`` leaves out Sunday 23:00 as the first charts did; ``bins=168`` keeps every hour.
    """
    dense = fill_missing_bins(hour_of_week_histogram(m), ["continent"], "hour_of_week", 0, bins)
    return profile(dense, "continent", "hour_of_week")


def continent_ks(h: DataFrame, x: str) -> DataFrame:
    spark = h.sparkSession
    return ks_two_sample(h, "continent", x, pairs_frame(spark, [("NA", "SA")])).select(*KS_COLUMNS)


def patch_duration_histogram(m: DataFrame, calendar: DataFrame) -> DataFrame:
    """Deduplicated cohort matches per patch and rounded minute: ``(cohort, patch_version, patch_order, minutes, n)``."""
    latest = latest_stored(m, ["region", "queue_type", "length", "end_time"])
    dated = assign_patch(with_start(in_cohorts(latest)), "start_date", calendar)
    with_minutes = dated.withColumn("minutes", AF.duration_minutes("length_s"))
    return frequency(with_minutes, ["cohort", "patch_version", "patch_order"], "minutes")


def patch_pairs(calendar: DataFrame) -> DataFrame:
    """For each cohort, every patch with the next one of the calendar: ``(cohort, group_a, group_b)``."""
    periods = patch_periods(calendar)
    nxt = periods.select(
        (F.col("patch_order") - 1).alias("patch_order"), F.col("patch_version").alias("group_b")
    )
    consecutive = periods.join(nxt, "patch_order", "inner")
    cohorts = F.explode(F.array(*[F.lit(c) for c in config.COHORTS]))
    return consecutive.select(cohorts.alias("cohort"), F.col("patch_version").alias("group_a"), "group_b")


def region_pairs(spark: SparkSession) -> DataFrame:
    """Every two grouped regions (``region_a < region_b``) within each game type."""
    regions = sorted(config.GROUPED_REGIONS)
    rows = [(g, a, b) for g in config.GAME_TYPES for i, a in enumerate(regions) for b in regions[i + 1:]]
    return pairs_frame(spark, rows, extra=["game_type"])


def region_duration_histogram(m: DataFrame) -> DataFrame:
    """Deduplicated ranked and unranked matches of grouped regions per rounded minute."""
    latest = latest_stored(m, ["region", "queue_type", "length"])
    kept = with_length(in_game_types(latest.filter(F.col("region").isin(*config.GROUPED_REGIONS))))
    kept = kept.filter(F.col("length_s").isNotNull()).withColumn("minutes", AF.duration_minutes("length_s"))
    return frequency(kept, ["game_type", "region"], "minutes")


def patch_durations(h: DataFrame) -> DataFrame:
    """Duration statistics in minutes per cohort and patch, from :func:`patch_duration_histogram`."""
    stats = weighted_summary(h, ["cohort", "patch_version"], "minutes")
    return stats.select("cohort", "patch_version", "n", "mean", "median", "stddev", "min", "max")


def patch_duration_tests(h: DataFrame, calendar: DataFrame) -> DataFrame:
    """KS tests of duration between each patch and the next, per cohort, from :func:`patch_duration_histogram`."""
    ks = ks_two_sample(h, "patch_version", "minutes", patch_pairs(calendar), pair_keys=["cohort"])
    return ks.select(
        "cohort", F.col("group_a").alias("patch_a"), F.col("group_b").alias("patch_b"),
        "n_a", "n_b", "statistic", "p_value",
    )


def region_duration_tests(m: DataFrame) -> DataFrame:
    """KS tests of duration between every two grouped regions, within each game type."""
    ks = ks_two_sample(region_duration_histogram(m), "region", "minutes", region_pairs(m.sparkSession), pair_keys=["game_type"])
    return ks.select(
        "game_type", F.col("group_a").alias("region_a"), F.col("group_b").alias("region_b"),
        "n_a", "n_b", "statistic", "p_value",
    )


# ---- queries over a tables folder -----------------------------------------


def duration_by_patch(spark: SparkSession, tables: str) -> DataFrame:
    """Duration statistics in minutes per cohort and game patch."""
    return patch_durations(patch_duration_histogram(read_match_log(spark, tables), read_table(spark, tables, "patch_calendar")))


def duration_patch_ks(spark: SparkSession, tables: str) -> DataFrame:
    """KS tests of duration between consecutive patches, per cohort."""
    calendar = read_table(spark, tables, "patch_calendar")
    return patch_duration_tests(patch_duration_histogram(read_match_log(spark, tables), calendar), calendar)


def region_duration_ks_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """KS tests of duration between every two grouped regions, within ranked and within unranked play."""
    return region_duration_tests(read_match_log(spark, tables))


def duration_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Percentage of matches at each rounded duration in minutes, per cohort."""
    return profile(duration_histogram(read_match_log(spark, tables)), "cohort", "minutes")


def duration_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Size, median, mean, min, max and sample standard deviation of duration in minutes, per cohort."""
    h = duration_histogram(read_match_log(spark, tables))
    return weighted_summary(h, ["cohort"], "minutes").select(
        "cohort", "n", "median", "mean", "min", "max", "stddev"
    )


def duration_ks_comparisons(spark: SparkSession, tables: str) -> DataFrame:
    """KS tests of duration between the region groups within each game type and vice versa."""
    h = duration_histogram(read_match_log(spark, tables))
    return ks_two_sample(h, "cohort", "minutes", pairs_frame(spark, config.DURATION_PAIRS)).select(*KS_COLUMNS)


def duration_cdf(spark: SparkSession, tables: str) -> DataFrame:
    """The plotted distribution curve of duration in minutes per cohort."""
    return empirical_cdf(duration_histogram(read_match_log(spark, tables)), ["cohort"], "minutes")


def hourly_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Percentage of matches starting in each local hour, North and South America."""
    return profile(hour_of_day_histogram(read_match_log(spark, tables)), "continent", "hour")


def hourly_ks_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """KS test of local start hour, North against South America."""
    return continent_ks(hour_of_day_histogram(read_match_log(spark, tables)), "hour")


def weekly_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Percentage of matches per local start hour of the week, hours 0-166, North and South America."""
    return weekly_profile_from(read_match_log(spark, tables), config.CHARTED_WEEK_BINS)


def weekly_profile_all_hours(spark: SparkSession, tables: str) -> DataFrame:
    """Percentage of matches per local start hour of the week, all 168 hours."""
    return weekly_profile_from(read_match_log(spark, tables), config.HOURS_PER_WEEK)


def weekly_ks_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """KS test of local start hour of the week (hours 0-166), North against South America."""
    h = hour_of_week_histogram(read_match_log(spark, tables))
    return continent_ks(h.filter(F.col("hour_of_week") < config.CHARTED_WEEK_BINS), "hour_of_week")


def start_time_cdfs(spark: SparkSession, tables: str) -> DataFrame:
    """Plotted distribution curves of local start hour and hour of week, North and South America.

    Every started match gives one observation per measure, so both curves come
    from one aggregate over one scan.
    """
    started = with_start(in_continents(read_match_log(spark, tables)))
    obs = started.select(
        "continent",
        F.inline(
            F.array(
                F.struct(F.lit("hour").alias("measure"), F.col("start_hour").alias("x")),
                F.struct(F.lit("hour_of_week").alias("measure"), F.col("hour_of_week").alias("x")),
            )
        ),
    )
    return empirical_cdf(frequency(obs, ["continent", "measure"], "x"), ["continent", "measure"], "x")


def histogram_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Sample size of each group of the duration, hour-of-day and hour-of-week histograms.

    Each match row names the groups it counts in (its cohort when it has a
    length, its continent twice when it has a local start), so one aggregate
    over one scan gives all three histograms' totals.
    """
    m = with_start_labels(read_match_log(spark, tables))
    memberships = F.array(
        F.when(F.col("cohort").isNotNull() & F.col("length_s").isNotNull(),
               F.struct(F.lit("durations").alias("histogram"), F.col("cohort").alias("grp"))),
        F.when(F.col("continent").isNotNull() & F.col("start_local").isNotNull(),
               F.struct(F.lit("hour_of_day").alias("histogram"), F.col("continent").alias("grp"))),
        F.when(F.col("continent").isNotNull() & F.col("start_local").isNotNull(),
               F.struct(F.lit("hour_of_week").alias("histogram"), F.col("continent").alias("grp"))),
    )
    rows = m.select(F.explode(F.filter(memberships, lambda e: e.isNotNull())).alias("_h"))
    return rows.groupBy("_h.histogram", "_h.grp").agg(F.count(F.lit(1)).alias("total"))


def expand_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """The duration histogram turned back into one ``(cohort, minutes)`` row per observed match."""
    return repeat_by_frequency(duration_histogram(read_match_log(spark, tables)), ["cohort", "minutes"])


# ---- what each analysis returns, as DuckDB statements over the same tables ----

DURATION_PROFILE_SQL = with_matches("""
WITH h AS (SELECT cohort, minutes, count(*) AS n FROM m WHERE cohort IS NOT NULL AND len IS NOT NULL GROUP BY ALL)
SELECT cohort, minutes, n, 100.0 * n / sum(n) OVER (PARTITION BY cohort) AS percent FROM h
""")

DURATION_SUMMARY_SQL = with_matches("""
SELECT cohort, count(*) AS n, median(minutes) AS median, avg(minutes) AS mean,
       min(minutes) AS min, max(minutes) AS max, stddev_samp(minutes) AS stddev
FROM m WHERE cohort IS NOT NULL AND len IS NOT NULL GROUP BY cohort
""")

_DURATION_PAIRS_VALUES = " UNION ALL ".join(f"SELECT '{a}' AS group_a, '{b}' AS group_b" for a, b in config.DURATION_PAIRS)

DURATION_KS_COMPARISONS_SQL = with_matches(
    "WITH "
    + ks_sql(
        "SELECT cohort AS g, minutes AS x FROM m WHERE cohort IS NOT NULL AND len IS NOT NULL",
        _DURATION_PAIRS_VALUES,
    ).lstrip()
    + "\nSELECT * FROM ks"
)

DURATION_CDF_SQL = with_matches("""
WITH h AS (SELECT cohort, minutes, count(*) AS n FROM m WHERE cohort IS NOT NULL AND len IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(n) OVER (PARTITION BY cohort ORDER BY minutes) AS c,
                sum(n) OVER (PARTITION BY cohort) AS big_n FROM h)
SELECT cohort, minutes,
  CASE WHEN big_n > 1 THEN (c - n) / (big_n - 1) END AS cdf_low,
  CASE WHEN big_n > 1 THEN (c - 1) / (big_n - 1) END AS cdf_high
FROM c
""")

HOURLY_PROFILE_SQL = with_matches("""
WITH h AS (SELECT continent, start_hour AS hour, count(*) AS n FROM s WHERE continent IS NOT NULL GROUP BY ALL)
SELECT continent, hour, n, 100.0 * n / sum(n) OVER (PARTITION BY continent) AS percent FROM h
""")

HOURLY_KS_COMPARISON_SQL = with_matches(
    "WITH "
    + ks_sql(
        "SELECT continent AS g, start_hour AS x FROM s WHERE continent IS NOT NULL",
        "SELECT 'NA' AS group_a, 'SA' AS group_b",
    ).lstrip()
    + "\nSELECT * FROM ks"
)

_WEEKLY_BODY = """
WITH h AS (SELECT continent, hour_of_week, count(*) AS n FROM s WHERE continent IS NOT NULL GROUP BY ALL),
grid AS (SELECT c.continent, CAST(r AS INTEGER) AS hour_of_week
         FROM (SELECT DISTINCT continent FROM h) c, range(0, {bins}) t(r)),
d AS (SELECT g.continent, g.hour_of_week, CAST(coalesce(h.n, 0) AS BIGINT) AS n
      FROM grid g LEFT JOIN h USING (continent, hour_of_week))
SELECT continent, hour_of_week, n, 100.0 * n / sum(n) OVER (PARTITION BY continent) AS percent FROM d
"""

WEEKLY_PROFILE_SQL = with_matches(_WEEKLY_BODY.format(bins=config.CHARTED_WEEK_BINS))

WEEKLY_PROFILE_ALL_HOURS_SQL = with_matches(_WEEKLY_BODY.format(bins=config.HOURS_PER_WEEK))

WEEKLY_KS_COMPARISON_SQL = with_matches(
    "WITH "
    + ks_sql(
        f"SELECT continent AS g, hour_of_week AS x FROM s WHERE continent IS NOT NULL "
        f"AND hour_of_week < {config.CHARTED_WEEK_BINS}",
        "SELECT 'NA' AS group_a, 'SA' AS group_b",
    ).lstrip()
    + "\nSELECT * FROM ks"
)

START_TIME_CDFS_SQL = with_matches("""
WITH o AS (
  SELECT continent, 'hour' AS measure, start_hour AS x FROM s WHERE continent IS NOT NULL
  UNION ALL
  SELECT continent, 'hour_of_week' AS measure, hour_of_week AS x FROM s WHERE continent IS NOT NULL
),
h AS (SELECT continent, measure, x, count(*) AS n FROM o GROUP BY ALL),
c AS (SELECT *, sum(n) OVER (PARTITION BY continent, measure ORDER BY x) AS c,
                sum(n) OVER (PARTITION BY continent, measure) AS big_n FROM h)
SELECT continent, measure, x,
  CASE WHEN big_n > 1 THEN (c - n) / (big_n - 1) END AS cdf_low,
  CASE WHEN big_n > 1 THEN (c - 1) / (big_n - 1) END AS cdf_high
FROM c
""")

HISTOGRAM_TOTALS_SQL = with_matches("""
SELECT 'durations' AS histogram, cohort AS grp, count(*) AS total FROM m
WHERE cohort IS NOT NULL AND len IS NOT NULL GROUP BY cohort
UNION ALL
SELECT 'hour_of_day', continent, count(*) FROM s WHERE continent IS NOT NULL GROUP BY continent
UNION ALL
SELECT 'hour_of_week', continent, count(*) FROM s WHERE continent IS NOT NULL GROUP BY continent
""")

EXPAND_HISTOGRAM_SQL = with_matches("""
SELECT cohort, minutes FROM m WHERE cohort IS NOT NULL AND len IS NOT NULL
""")

_PATCH_OBS = """
cal AS (SELECT patch_version, released_on, lead(released_on) OVER (ORDER BY released_on) AS next_on,
               lead(patch_version) OVER (ORDER BY released_on) AS next_patch FROM patch_calendar),
pm AS (SELECT ls.cohort, ls.minutes, cal.patch_version, cal.next_patch FROM ls JOIN cal
       ON ls.start_date >= cal.released_on AND (cal.next_on IS NULL OR ls.start_date < cal.next_on)
       WHERE ls.cohort IS NOT NULL)"""

DURATION_BY_PATCH_SQL = with_matches("WITH " + _PATCH_OBS.lstrip() + """
SELECT cohort, patch_version, count(*) AS n, avg(minutes) AS mean, median(minutes) AS median,
       stddev_samp(minutes) AS stddev, min(minutes) AS min, max(minutes) AS max
FROM pm GROUP BY ALL
""", latest=True)

DURATION_PATCH_KS_SQL = with_matches(
    "WITH " + _PATCH_OBS.lstrip() + ","
    + ks_sql(
        "SELECT cohort, patch_version AS g, minutes AS x FROM pm",
        "SELECT DISTINCT cohort, patch_version AS group_a, next_patch AS group_b FROM pm WHERE next_patch IS NOT NULL",
        keys=("cohort",),
    )
    + """
SELECT cohort, group_a AS patch_a, group_b AS patch_b, n_a, n_b, statistic, p_value FROM ks
""",
    latest=True,
)

_REGIONS_SORTED = sorted(config.GROUPED_REGIONS)
_REGION_PAIRS_VALUES = " UNION ALL ".join(
    f"SELECT '{g}' AS game_type, '{a}' AS group_a, '{b}' AS group_b"
    for g in config.GAME_TYPES
    for i, a in enumerate(_REGIONS_SORTED)
    for b in _REGIONS_SORTED[i + 1:]
)

REGION_DURATION_KS_MATRIX_SQL = with_matches(
    "WITH "
    + ks_sql(
        "SELECT game_type, region AS g, minutes AS x FROM latest WHERE game_type IS NOT NULL AND len IS NOT NULL",
        _REGION_PAIRS_VALUES,
        keys=("game_type",),
    ).lstrip()
    + """
SELECT game_type, group_a AS region_a, group_b AS region_b, n_a, n_b, statistic, p_value FROM ks
""",
    latest=True,
)
