"""A store that holds every match once, and the reports that count each match once, run from it.

The store is bucketed by match_id. Reports keep one row per match themselves, so that they also run on the log as it
was crawled; on the store that step needs no shuffle, since all rows of a match are in one bucket already.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from arenastat.operators.dedupe import COPY_FIELDS, newest_copy
from arenastat.plans import champions, quality, statistics, wards
from arenastat.sources.scratch import scratch_dir
from arenastat.sources.tables import read_match_log, read_table

# A bucket is to hold so many rows of the log: a task sorts them with all their wards, in a few hundred MB at most.
# Spark allows so many buckets at most.
BUCKET_MATCHES = 50_000
FEWEST_BUCKETS, MOST_BUCKETS = 8, 100_000

Report = Callable[[DataFrame, DataFrame, DataFrame, DataFrame], DataFrame]

# Each takes the stored matches, the patch calendar, the region groups and the matches counted by patch and minute.
REPORTS: dict[str, Report] = {
    "champion_pick_ban_rates": lambda m, patches, regions, durations: champions.pick_ban_rates(m),
    "champion_share_by_patch": lambda m, patches, regions, durations: champions.share_by_patch(m, patches),
    "champion_rank_changes": lambda m, patches, regions, durations: champions.rank_changes(m, patches),
    "champion_pair_cooccurrence": lambda m, patches, regions, durations: champions.pair_cooccurrence(m),
    "top_champions_per_cohort": lambda m, patches, regions, durations: champions.top_champions(m),
    "daily_match_volume": lambda m, patches, regions, durations: quality.daily_volume(m),
    "duration_by_patch": lambda m, patches, regions, durations: statistics.patch_durations(durations),
    "duration_patch_ks": lambda m, patches, regions, durations: statistics.patch_duration_tests(durations, patches),
    "region_duration_ks_matrix": lambda m, patches, regions, durations: statistics.region_duration_tests(m),
    "hour_of_week_by_region": lambda m, patches, regions, durations: quality.week_heatmap(m, regions),
    "longest_matches_top": lambda m, patches, regions, durations: quality.longest_top(m, regions),
    "match_length_outliers": lambda m, patches, regions, durations: quality.length_outliers(m),
    "utc_offsets_by_region": lambda m, patches, regions, durations: quality.offsets_by_region(m),
    "ward_density_grid": lambda m, patches, regions, durations: wards.density_grid(m),
    "ward_lifetime_summary": lambda m, patches, regions, durations: wards.lifetime_summary(m),
    "ward_timing_profile": lambda m, patches, regions, durations: wards.timing_profile(m),
}


def write_store(m: DataFrame, path: str, table: str) -> DataFrame:
    """Write the newest copy of every match to ``path``, bucketed by match_id, as the catalog's table ``table``.

    The log is shuffled once: the rows of a bucket meet in one task, which keeps the newest copies and writes its file.
    """
    buckets = min(MOST_BUCKETS, max(FEWEST_BUCKETS, m.count() // BUCKET_MATCHES + 1))
    newest = newest_copy(m.repartition(buckets, "match_id"), COPY_FIELDS + ("map_id",))
    newest.write.bucketBy(buckets, "match_id").sortBy("match_id").option("path", path).saveAsTable(table)
    return m.sparkSession.table(table)


def run_reports(store: DataFrame, patches: DataFrame, regions: DataFrame, out: str, parallel: int = 4) -> DataFrame:
    """Write each report to ``out/<report>``, ``parallel`` at a time, and return how many rows each has.

    Two reports need the matches of each patch counted by minute; that small table is worked out once for both.
    """
    spark = store.sparkSession
    durations = statistics.patch_duration_histogram(store, patches).checkpoint()

    def run(item: tuple[str, Report]) -> tuple[str, int]:
        name, report = item
        path = f"{out.rstrip('/')}/{name}"
        report(store, patches, regions, durations).write.parquet(path)
        return name, spark.read.parquet(path).count()

    with ThreadPoolExecutor(parallel) as pool:
        counts = list(pool.map(run, REPORTS.items()))
    return spark.createDataFrame([*counts, ("match_store", store.count())], "analysis string, rows bigint")


def match_store_suite(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Store every match once, run all reports that count each match once from that store, and count their rows.

    ``out`` (a new shared folder by default) gets the store as ``matches`` and each report in a folder of its own.
    """
    out = out or scratch_dir(spark, "match-store")
    table = f"matches_{uuid.uuid4().hex}"
    store = write_store(read_match_log(spark, tables), f"{out}/matches", table)
    patches, regions = (read_table(spark, tables, name) for name in ("patch_calendar", "region_groups"))
    try:
        return run_reports(store, patches, regions, f"{out}/reports")
    finally:
        spark.sql(f"DROP TABLE {table}")  # forgets the name; the files stay


# ---- what the suite returns, as a DuckDB statement over the same tables ----

_STATEMENTS = {
    name: getattr(module, f"{name.upper()}_SQL")
    for module in (champions, quality, statistics, wards) for name in REPORTS if hasattr(module, f"{name.upper()}_SQL")
}

MATCH_STORE_SUITE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS analysis, count(*) AS rows FROM ({sql.strip()})" for name, sql in _STATEMENTS.items()]
    + ["SELECT 'match_store', count(DISTINCT match_id) FROM match_log"]
)
