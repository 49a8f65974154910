"""Physical plans: filters reach the scan, only needed columns are read, one scan
serves each analysis, and batch analyses stay in the JVM."""

from __future__ import annotations

import pytest

from arenastat.operators.dedupe import latest_stored
from arenastat.plans import activity, champions, statistics, wards
from arenastat.sources.tables import read_match_log


def on_log(analysis):
    """The analysis over a tables folder, planned but not yet written."""
    return lambda spark, tables: analysis(read_match_log(spark, tables))


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cohort_filter_is_pushed_and_columns_pruned(spark, sf001):
    text = plan(activity.duration_histogram(read_match_log(spark, sf001)))
    assert "PushedFilters: [In(region" in text or "PushedFilters: [IsNotNull(region), In(region" in text
    assert "In(queue_type" in text
    assert "ReadSchema: struct<region:string,queue_type:string,length:string>" in text


def test_partial_aggregation_before_shuffle(spark, sf001):
    text = plan(activity.queue_pick_counts_from(read_match_log(spark, sf001)))
    assert text.count("HashAggregate") >= 2 and "partial_count" in text


@pytest.mark.parametrize(
    "query",
    [
        on_log(activity.duration_histogram),
        on_log(activity.hour_of_week_histogram),
        on_log(activity.longest_by_region),
        on_log(activity.queue_pick_counts_from),
        activity.daily_pick_counts,
        on_log(activity.ward_positions),
        on_log(activity.distinct_end_times_from),
        statistics.duration_ks_comparisons,
        statistics.weekly_profile,
        statistics.histogram_totals,
        statistics.start_time_cdfs,
        statistics.duration_patch_ks,
        champions.champion_pick_ban_rates,
        champions.champion_rank_changes,
        champions.observed_champions,
        champions.champion_pair_cooccurrence,
        champions.champion_pair_lift,
        wards.ward_lifetime_summary,
        wards.ward_density_grid,
    ],
)
def test_match_log_is_scanned_once(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert text.count("match_log.parquet") <= 1


@pytest.mark.parametrize(
    "query",
    [
        activity.daily_pick_counts,
        statistics.duration_ks_comparisons,
        statistics.duration_by_patch,
        champions.champion_trends,
        champions.champion_pair_cooccurrence,
        champions.champion_pair_lift,
        on_log(latest_stored),
        wards.ward_lifetime_summary,
    ],
)
def test_no_python_evaluation(spark, sf001, query):
    text = plan(query(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_dedupe_limits_candidates_before_the_shuffle(spark, sf001):
    df = latest_stored(read_match_log(spark, sf001))
    df._jdf.queryExecution().executedPlan()
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text


def test_dimension_tables_are_broadcast(spark, sf001):
    text = plan(champions.champion_trends(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


@pytest.mark.parametrize(
    "query",
    [
        
        statistics.duration_by_patch, statistics.duration_patch_ks,
        statistics.region_duration_ks_matrix, champions.champion_pick_ban_rates, champions.champion_share_by_patch,
        champions.ban_share_by_patch, champions.champion_rank_changes, champions.champion_release_uptake,
        champions.top_champions_per_cohort, champions.champion_pair_cooccurrence,
    ],
)
def test_deduplication_does_not_read_ward_data(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert "match_log.parquet" in text
    assert "wardFrames" not in text
