"""Hotspot clusters, bootstrap intervals and the length model, checked against
brute force and held-out accuracy."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from arenastat.plans import models, statistics
from arenastat.plans.wards import cohort_wards
from arenastat.sources.tables import read_match_log


def test_hotspots_cover_every_ward(spark, sf001):
    m = read_match_log(spark, sf001)
    out = models.hotspot_clusters(m, k=4, max_iter=10)
    rows = out.collect()
    numeric = cohort_wards(m).filter(
        F.col("x").try_cast("double").isNotNull() & F.col("y").try_cast("double").isNotNull()
    )
    assert sum(r.wards for r in rows) == numeric.count()
    for cohort in {r.cohort for r in rows}:
        mine = [r for r in rows if r.cohort == cohort]
        assert len(mine) <= 4
        assert math.isclose(sum(r.share for r in mine), 1.0)


def test_each_ward_is_nearest_its_centre(spark, sf0001):
    m = read_match_log(spark, sf0001)
    centres = models.hotspot_clusters(m, k=3, max_iter=30, tol=0.0).collect()
    by_cohort: dict = {}
    for r in centres:
        by_cohort.setdefault(r.cohort, []).append((r.center_x, r.center_y))
    pts = cohort_wards(m).select("cohort", F.col("x").try_cast("double").alias("x"), F.col("y").try_cast("double").alias("y"))
    pts = pts.dropna().collect()
    # After convergence each centre is the mean of its nearest wards.
    for cohort, cs in by_cohort.items():
        mine = np.array([(p.x, p.y) for p in pts if p.cohort == cohort])
        nearest = np.argmin(((mine[:, None, :] - np.array(cs)[None, :, :]) ** 2).sum(axis=2), axis=1)
        for i, c in enumerate(cs):
            members = mine[nearest == i]
            if len(members):
                assert np.allclose(members.mean(axis=0), c, atol=1.0)


def test_bootstrap_interval_holds_the_median(spark, sf001):
    rows = models.duration_bootstrap_interval(spark, sf001).collect()
    medians = {r.cohort: r.median for r in statistics.duration_summary(spark, sf001).collect()}
    assert len(rows) == len(medians)
    for r in rows:
        assert r.lower <= r.median <= r.upper
        assert r.median == medians[r.cohort]
        assert r.replicates == 500


def test_length_model_beats_the_mean_on_held_out_matches(spark, sf001):
    m = read_match_log(spark, sf001)
    scored = models.score_length_model(m).toPandas()
    held = scored[scored.held_out]
    train = scored[~scored.held_out].length.mean()
    rmse = float(np.sqrt((held.error ** 2).mean()))
    baseline = float(np.sqrt(((held.length - train) ** 2).mean()))
    assert len(held) > 100 and len(scored) > len(held)
    assert scored.match_id.is_unique
    assert rmse < baseline


def test_hotspots_are_repeatable(spark, sf0001):
    m = read_match_log(spark, sf0001)
    first = sorted(map(tuple, models.hotspot_clusters(m, k=4).collect()))
    again = sorted(map(tuple, models.hotspot_clusters(m, k=4).collect()))
    assert first == again


def test_bootstrap_is_repeatable(spark, sf0001):
    a = sorted(map(tuple, models.duration_bootstrap_interval(spark, sf0001).collect()))
    b = sorted(map(tuple, models.duration_bootstrap_interval(spark, sf0001).collect()))
    assert a == b
