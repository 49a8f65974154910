"""Weighted statistics equal the same statistics over the expanded sample."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arenastat.operators.distributions import (
    bucketed_median,
    empirical_cdf,
    ks_p_value,
    ks_two_sample,
    pairs_frame,
    weighted_median,
    weighted_summary,
)
from arenastat.operators.histograms import fill_missing_bins, repeat_by_frequency, with_share

A = [("a", 10, 1), ("a", 20, 2), ("a", 30, 2), ("a", 40, 1), ("a", 99, 0)]
B = [("b", 30, 1), ("b", 40, 2), ("b", 50, 1)]
SCHEMA = "g string, x int, n bigint"


@pytest.fixture(scope="module")
def hist(spark):
    return spark.createDataFrame(A + B, SCHEMA)


def test_expand(hist):
    rows = repeat_by_frequency(hist.filter("g = 'a'"), ["g", "x"]).collect()
    assert sorted(r.x for r in rows) == [10, 20, 20, 30, 30, 40]


def test_expand_large_bin_is_chunked(spark):
    h = spark.createDataFrame([("a", 1, 10_001), ("a", 2, 0), ("a", 3, -2)], SCHEMA)
    out = repeat_by_frequency(h, ["g", "x"], chunk=1000)
    assert out.count() == 10_001
    assert out.groupBy("x").count().collect()[0]["count"] == 10_001


def test_summary(hist):
    r = weighted_summary(hist.filter("g = 'a'"), ["g"], "x").collect()[0]
    assert (r.n, r.median, r.mean, r.min, r.max) == (6, 25.0, 25.0, 10, 40)
    assert r.stddev == pytest.approx(10.488088, abs=1e-6)


def test_summary_single_observation_has_no_stddev(spark):
    r = weighted_summary(spark.createDataFrame([("a", 5, 1)], SCHEMA), ["g"], "x").collect()[0]
    assert r.stddev is None and r.median == 5.0


def test_share(hist):
    got = [r.share for r in with_share(hist.filter("g = 'b'"), ["g"]).orderBy("x").collect()]
    assert got == [0.25, 0.5, 0.25]


def test_cdf(hist):
    got = {r.x: (r.cdf_low, r.cdf_high) for r in empirical_cdf(hist.filter("g = 'a'"), ["g"], "x").collect()}
    assert got == {10: (0.0, 0.0), 20: (0.2, 0.4), 30: (0.6, 0.8), 40: (1.0, 1.0)}


def test_ks(spark, hist):
    pairs = pairs_frame(spark, [("a", "b"), ("a", "a")])
    got = {(r.group_a, r.group_b): r for r in ks_two_sample(hist, "g", "x", pairs).collect()}
    ab, aa = got[("a", "b")], got[("a", "a")]
    assert (ab.n_a, ab.n_b) == (6, 4)
    assert ab.statistic == pytest.approx(0.583333, abs=1e-6)
    assert ab.p_value == pytest.approx(0.254148, abs=1e-6)
    assert (aa.statistic, aa.p_value) == (0.0, 1.0)


def test_ks_pair_without_observations_gives_no_row(spark, hist):
    assert ks_two_sample(hist, "g", "x", pairs_frame(spark, [("a", "zz")])).count() == 0


def test_fill_missing_bins(spark):
    h = spark.createDataFrame([("a", 0, 3), ("a", 2, 1), ("a", 9, 4)], SCHEMA)
    got = {r.x: r.n for r in fill_missing_bins(h, ["g"], "x", 0, 4).collect()}
    assert got == {0: 3, 1: 0, 2: 1, 3: 0}


def _p_value(n_a, n_b, d):
    e = math.sqrt(n_a * n_b / (n_a + n_b))
    lam = (e + 0.12 + 0.11 / e) * d
    if lam < 0.2:
        return 1.0
    s = sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101))
    return min(max(2 * s, 0.0), 1.0)


samples = st.lists(st.integers(min_value=0, max_value=12), min_size=1, max_size=40)


@settings(max_examples=12, deadline=None)
@given(a=samples, b=samples)
def test_weighted_equals_expanded(spark, a, b):
    rows = [("a", x, a.count(x)) for x in set(a)] + [("b", x, b.count(x)) for x in set(b)]
    h = spark.createDataFrame(rows, SCHEMA)
    summ = {r.g: r for r in weighted_summary(h, ["g"], "x").collect()}
    med = {r.g: r.median for r in weighted_median(h, ["g"], "x").collect()}
    coarse = {r.g: r.median for r in bucketed_median(h, ["g"], "x", width=3.0).collect()}
    for g, sample in (("a", a), ("b", b)):
        r = summ[g]
        assert r.n == len(sample)
        assert r.median == pytest.approx(float(np.median(sample)))
        assert med[g] == pytest.approx(float(np.median(sample)))
        assert coarse[g] == pytest.approx(float(np.median(sample)))
        assert r.mean == pytest.approx(float(np.mean(sample)))
        assert (r.min, r.max) == (min(sample), max(sample))
        if len(sample) > 1:
            assert r.stddev == pytest.approx(float(np.std(sample, ddof=1)), abs=1e-9)
    ks = ks_two_sample(h, "g", "x", pairs_frame(spark, [("a", "b"), ("b", "a")])).collect()
    xs = sorted(set(a) | set(b))
    d = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in xs)
    for r in ks:
        assert r.statistic == pytest.approx(d, abs=1e-12)
        assert r.p_value == pytest.approx(_p_value(len(a), len(b), d), abs=1e-9)


def test_p_value_expression(spark):
    df = spark.createDataFrame([(6, 4, 0.5833333333333334), (100, 80, 0.05), (3, 3, 0.0)], "a long, b long, d double")
    got = [r.p for r in df.select(ks_p_value(F.col("a"), F.col("b"), F.col("d")).alias("p")).collect()]
    want = [_p_value(6, 4, 0.5833333333333334), _p_value(100, 80, 0.05), 1.0]
    assert got == pytest.approx(want, abs=1e-12)
