"""Running the nine match analyses together over one read of the match log, and
exporting histograms for charting tools."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.plans import activity as A
from arenastat.plans.duckdb_sql import with_matches
from arenastat.sources.scratch import scratch_dir
from arenastat.sources.tables import read_match_log
from arenastat.sources.tsv import read_tsv

# Columns the nine analyses read; the shared copy keeps only these.
SUITE_COLUMNS = ["region", "queue_type", "length", "end_time", "champion_ids", "banned_champions", "data"]

Analysis = tuple[str, Callable[[DataFrame], DataFrame], Callable[[DataFrame, str], None]]

ANALYSES: tuple[Analysis, ...] = (
    ("game_durations_by_cohort", A.duration_histogram, A.export_durations),
    ("start_hour_by_continent", A.hour_of_day_histogram, A.export_hour_of_day),
    ("start_hour_of_week_by_continent", A.hour_of_week_histogram, A.export_hour_of_week),
    ("longest_match_by_region", A.longest_by_region, A.export_longest),
    ("queue_pick_counts", A.queue_pick_counts_from, A.export_queue_picks),
    ("running_pick_totals", lambda m: A.running_totals(A.daily_pick_counts_from(m)), A.export_running_totals),
    ("running_ban_totals", lambda m: A.running_totals(A.daily_ban_counts_from(m)), A.export_running_totals),
    ("ward_positions_by_cohort", A.ward_positions, A.export_ward_positions),
    ("distinct_end_times", A.distinct_end_times_from, A.export_end_times),
)


def run_suite(spark: SparkSession, m: DataFrame, out: str, parallel: int = 4) -> DataFrame:
    """Write every analysis to ``out/<analysis>`` and report the rows each holds.

    The needed columns of ``m`` are read once and written as a Parquet copy in
    the session's shared checkpoint folder; the nine analyses then run as
    concurrent Spark jobs (``parallel`` at a time) over that copy, each reading
    only its own columns. A lost executor therefore never sends work back to the
    source. Each output is marked complete by its committer only when fully
    written; a failing analysis fails the run.
    """
    copy = scratch_dir(spark, "suite-input")
    m.select(*SUITE_COLUMNS).write.parquet(copy)
    shared = spark.read.parquet(copy)

    def run(item: Analysis) -> tuple[str, int]:
        name, analysis, export = item
        path = f"{out.rstrip('/')}/{name}"
        export(analysis(shared), path)
        return name, spark.read.text(path).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        counts = list(pool.map(run, ANALYSES))
    return spark.createDataFrame(counts, "analysis string, rows bigint")


def report_suite(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """All nine match analyses over one read of the match log, with the rows each output holds."""
    return run_suite(spark, read_match_log(spark, tables), out or scratch_dir(spark, "report-suite"))


HISTOGRAM_EXPORTS = (
    ("durations", "cohort", A.duration_histogram, A.export_durations),
    ("hour_of_day", "continent", A.hour_of_day_histogram, A.export_hour_of_day),
    ("hour_of_week", "continent", A.hour_of_week_histogram, A.export_hour_of_week),
)


def export_histograms(m: DataFrame, out: str) -> None:
    """Write the three activity histograms as tab-separated folders below ``out``.

    The needed columns are read once and kept while the three exports run.
    """
    shared = m.select("region", "queue_type", "length", "end_time").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for name, _, histogram, export in HISTOGRAM_EXPORTS:
            export(histogram(shared), f"{out.rstrip('/')}/{name}")
    finally:
        shared.unpersist()


def read_histograms(spark: SparkSession, out: str) -> DataFrame:
    """Read the exported histograms back as ``(histogram, grp, x, n)`` with an explicit schema."""
    frames = None
    for name, group, _, _ in HISTOGRAM_EXPORTS:
        h = read_tsv(spark, f"{out.rstrip('/')}/{name}", f"x int, n bigint, {group} string")
        h = h.select(F.lit(name).alias("histogram"), F.col(group).alias("grp"), "x", "n")
        frames = h if frames is None else frames.unionByName(h)
    return frames


def reload_histogram_exports(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Export the three activity histograms and read them back with caller-given names and types."""
    path = out or scratch_dir(spark, "histograms")
    export_histograms(read_match_log(spark, tables), path)
    return read_histograms(spark, path)


RELOAD_HISTOGRAM_EXPORTS_SQL = with_matches("""
SELECT 'durations' AS histogram, cohort AS grp, minutes AS x, count(*) AS n FROM m
WHERE cohort IS NOT NULL AND len IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'hour_of_day', continent, start_hour, count(*) FROM s WHERE continent IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'hour_of_week', continent, hour_of_week, count(*) FROM s WHERE continent IS NOT NULL GROUP BY ALL
""")

REPORT_SUITE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS analysis, count(*) AS rows FROM ({getattr(A, name.upper() + '_SQL').strip()})"
    for name, _, _ in ANALYSES
)
