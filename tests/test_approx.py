"""Approximate answers stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arenastat.plans import activity as A
from arenastat.plans import approx as X
from arenastat.plans.common import in_cohorts, with_length
from arenastat.sources.tables import read_match_log


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_quantile_rank_error(spark, request, dataset):
    tables = request.getfixturevalue(dataset)
    m = read_match_log(spark, tables)
    lengths = with_length(in_cohorts(m)).filter(F.col("length_s").isNotNull())
    by_cohort: dict = {}
    for r in lengths.select("cohort", "length_s").collect():
        by_cohort.setdefault(r.cohort, []).append(r.length_s)
    for r in X.approx_duration_quantiles(spark, tables).collect():
        values = by_cohort[r.cohort]
        n = len(values)
        assert r.value in values
        assert sum(v <= r.value for v in values) >= (r.q - 0.01) * n
        assert sum(v < r.value for v in values) <= (r.q + 0.01) * n


def test_distinct_estimate(spark, sf001):
    exact = A.distinct_end_times(spark, sf001).count()
    est = X.approx_distinct_end_times(spark, sf001).collect()[0].distinct_end_times
    assert abs(est - exact) <= 0.05 * exact


def test_top_champions(spark, sf001):
    picks = read_match_log(spark, sf001).select(F.explode("champion_ids").alias("c")).filter("c is not null")
    exact = {r.c: r["count"] for r in picks.groupBy("c").count().collect()}
    total = sum(exact.values())
    got = {r.champion_id: r.est_picks for r in X.approx_top_champions(spark, sf001).collect()}
    assert len(got) <= 20
    for c, n in exact.items():
        if n > 0.02 * total:
            assert c in got
    for c, est in got.items():
        assert abs(est - exact[c]) <= 0.005 * total
