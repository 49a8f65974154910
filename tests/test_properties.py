"""Properties over the test tables: results do not depend on the number of
shuffle partitions, shares add up, counts add up, and the KS test is symmetric."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arenastat import config
from arenastat.operators.distributions import ks_two_sample, pairs_frame
from arenastat.plans import activity, champions, statistics
from arenastat.plans.common import in_cohorts, with_length
from arenastat.sources.tables import read_match_log
from tests.compare import rows_of_spark


@pytest.mark.parametrize(
    "query",
    [activity.game_durations_by_cohort, activity.running_pick_totals, statistics.duration_ks_comparisons,
     champions.champion_pair_cooccurrence, statistics.weekly_profile],
)
def test_partition_count_does_not_matter(spark, sf001, query):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(query(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert one == many


@pytest.mark.parametrize(
    ("query", "group"),
    [
        (statistics.duration_profile, "cohort"),
        (statistics.hourly_profile, "continent"),
        (statistics.weekly_profile, "continent"),
        (statistics.weekly_profile_all_hours, "continent"),
    ],
)
def test_percent_sums_to_100(spark, odd, query, group):
    for r in query(spark, odd).groupBy(group).agg(F.sum("percent").alias("p")).collect():
        assert r.p == pytest.approx(100.0)


def test_histogram_counts_equal_kept_rows(spark, odd):
    m = read_match_log(spark, odd)
    kept = with_length(in_cohorts(m)).filter(F.col("length_s").isNotNull())
    want = {r.cohort: r["count"] for r in kept.groupBy("cohort").count().collect()}
    got = {r.cohort: r.n for r in activity.duration_histogram(m).groupBy("cohort").agg(F.sum("n").alias("n")).collect()}
    assert got == want


def test_weekly_profile_has_every_hour(spark, odd):
    counts = {r.continent: r["count"] for r in statistics.weekly_profile(spark, odd).groupBy("continent").count().collect()}
    assert set(counts.values()) == {config.CHARTED_WEEK_BINS}


def test_ks_is_symmetric(spark, sf001):
    h = activity.duration_histogram(read_match_log(spark, sf001))
    forward = pairs_frame(spark, config.DURATION_PAIRS)
    backward = pairs_frame(spark, [(b, a) for a, b in config.DURATION_PAIRS])
    f = {(r.group_a, r.group_b): (r.statistic, r.p_value) for r in ks_two_sample(h, "cohort", "minutes", forward).collect()}
    b = {(r.group_b, r.group_a): (r.statistic, r.p_value) for r in ks_two_sample(h, "cohort", "minutes", backward).collect()}
    assert f.keys() == b.keys()
    for k in f:
        assert f[k] == pytest.approx(b[k])


def test_daily_shares_sum_to_one(spark, odd):
    shares = champions.daily_pick_share(spark, odd).groupBy("cohort", "date").agg(F.sum("share").alias("s"))
    assert all(r.s == pytest.approx(1.0) for r in shares.collect())
