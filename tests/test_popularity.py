"""Change points and choice tests: tail probabilities against numerical integration, figures against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from arenastat import config
from arenastat.functions.probability import chi_squared_tail, complementary_error, normal_two_sided
from arenastat.plans.popularity import change_points, champion_choice_tests, choice_counts
from arenastat.sources.tables import read_match_log


def integrated_tail(x, freedom):
    """The chi-squared density summed over a fine grid above x."""
    step = 1e-3
    t = np.arange(x, x + 60 * math.sqrt(2 * freedom) + 60, step) + step / 2
    log = (freedom / 2 - 1) * np.log(t) - t / 2 - freedom / 2 * math.log(2) - math.lgamma(freedom / 2)
    return float(np.exp(log).sum() * step)


def test_tail_probabilities(spark):
    cases = [(x, k) for k in (2, 3, 4, 9, 50, 131, 600) for x in (0.4 * k, k * 1.0, 1.7 * k, 4.0 * k)]
    df = spark.createDataFrame(cases, "x double, k int").select("x", "k", chi_squared_tail(F.col("x"), F.col("k")).alias("p"))
    for x, k, p in df.collect():
        assert p == pytest.approx(integrated_tail(x, k), rel=1e-4, abs=1e-12)
    xs = [(x / 10,) for x in range(0, 120)]
    df = spark.createDataFrame(xs, "x double")
    for x, e, z, one in df.select(
        "x", complementary_error(F.col("x")), normal_two_sided(-F.col("x")), chi_squared_tail(F.col("x") ** 2, F.lit(1))
    ).collect():
        assert e == pytest.approx(math.erfc(x), rel=1e-10)
        assert z == pytest.approx(math.erfc(x / math.sqrt(2)), rel=1e-10)
        assert one == pytest.approx(z, rel=1e-9)


def test_choice_tests_equal_plain_python(spark, odd):
    counts = collections.defaultdict(collections.Counter)
    for r in choice_counts(read_match_log(spark, odd)).collect():
        counts[r.kind, r.cohort][r.champion_id] = r.n
    rows = {(r.kind, r.group_a, r.group_b): r for r in champion_choice_tests(spark, odd).collect()}
    expected = {(kind, a, b) for kind in ("picks", "bans") for a, b in config.DURATION_PAIRS
                if counts[kind, a] and counts[kind, b]}
    assert set(rows) == expected and expected
    for (kind, a, b), r in rows.items():
        x, y = counts[kind, a], counts[kind, b]
        n = x.total() + y.total()
        statistic = sum((c[k] - c.total() * (x[k] + y[k]) / n) ** 2 / (c.total() * (x[k] + y[k]) / n)
                        for c in (x, y) for k in x | y)
        assert (r.n_a, r.n_b, r.champions) == (x.total(), y.total(), len(x | y))
        assert r.statistic == pytest.approx(statistic)
        assert r.p_value == pytest.approx(integrated_tail(statistic, len(x | y) - 1), rel=1e-4)
        assert r.cramers_v == pytest.approx(math.sqrt(statistic / n))


DAY = dt.date(2014, 8, 1)


def test_change_point_ties_and_patches(spark):
    """Champion 1 leads 1 pick in 2 before and after the middle date, so two dates tie and the earliest counts."""
    daily = [("c", DAY, "1", 3), ("c", DAY, "2", 1), ("c", DAY + dt.timedelta(1), "1", 2), ("c", DAY + dt.timedelta(1), "2", 2),
             ("c", DAY + dt.timedelta(2), "1", 1), ("c", DAY + dt.timedelta(2), "2", 3), ("d", DAY, "1", 5)]
    daily = spark.createDataFrame(daily, "cohort string, date date, champion_id string, n long")
    patches = [("b", DAY), ("a", DAY + dt.timedelta(2)), ("x", None)]
    calendar = spark.createDataFrame(patches, "patch_version string, released_on date")
    rows = {r.champion_id: r for r in change_points(daily, calendar).collect()}
    assert set(rows) == {"1", "2"}
    one = rows["1"]
    assert (one.cohort, one.change_date, one.excess, one.share_before) == ("c", DAY + dt.timedelta(1), 1.0, 0.75)
    assert (one.share_after, one.nearest_patch, one.days_from_patch) == (0.375, "b", 1)
    assert rows["2"].excess == -1.0
    without = change_points(daily, calendar.limit(0)).collect()
    assert all(r.nearest_patch is None and r.days_from_patch is None for r in without) and len(without) == 2
    assert change_points(daily.limit(0), calendar).count() == 0
