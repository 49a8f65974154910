"""Carried running totals against a plain loop over dates."""

from __future__ import annotations

import datetime as dt
import random

from arenastat.operators.running import carried_running_totals


def brute(rows):
    out = {}
    cohorts = {c for c, _, _, _ in rows}
    for c in cohorts:
        mine = [r for r in rows if r[0] == c]
        dates = sorted({d for _, d, _, _ in mine})
        totals: dict = {}
        for d in dates:
            for _, dd, k, n in mine:
                if dd == d:
                    totals[k] = totals.get(k, 0) + n
            for k, v in totals.items():
                out[(c, d, k)] = v
    return out


def test_matches_loop(spark):
    rnd = random.Random(3)
    base = dt.date(2014, 7, 1)
    keys = {(rnd.choice("xy"), base + dt.timedelta(days=rnd.randrange(30)), str(rnd.randrange(12))) for _ in range(150)}
    rows = [(c, d, k, rnd.randrange(1, 5)) for c, d, k in sorted(keys)]
    daily = spark.createDataFrame(rows, "cohort string, date date, champion_id string, n bigint")
    got = {(r.cohort, r.date, r.champion_id): r.n for r in carried_running_totals(daily, ["cohort"], "date", "champion_id").collect()}
    assert got == brute(rows)


def test_repeats_and_missing_values(spark):
    day = [dt.date(2014, 7, d) for d in (1, 2, 3)]
    rows = [
        ("x", day[0], "a", 1), ("x", day[0], "a", 2), ("x", day[1], None, 4), ("x", day[2], "a", None),
        ("x", None, "a", 10), ("x", None, "b", 7), ("x", day[2], "c", None), (None, day[0], "a", 5),
    ]
    daily = spark.createDataFrame(rows, "cohort string, date date, champion_id string, n bigint")
    got = {tuple(r) for r in carried_running_totals(daily, ["cohort"], "date", "champion_id").collect()}
    # A count without a date belongs to every date of its key; one without a cohort to none.
    assert got == {("x", d, "a", 13) for d in day} | {("x", d, None, 4) for d in day[1:]} | {("x", day[2], "c", 0)}


def test_carried_totals_are_not_shuffled(spark):
    daily = spark.range(1000).selectExpr(
        "'x' AS cohort", "date_add(DATE'2014-07-01', int(id % 50)) AS date", "string(id % 20) AS champion_id", "id AS n"
    )
    totals = carried_running_totals(daily, ["cohort"], "date", "champion_id")
    text = totals._jdf.queryExecution().executedPlan().toString()
    # The stored counts are read for the totals and for the active dates; the join that repeats totals comes last.
    assert text.count("ExistingRDD") == 2
    assert "Join" not in text[text.index("Window"):] and "Exchange" not in text[:text.index("Window")]


def test_totals_never_fall_and_end_at_sum(spark, sf001):
    from arenastat.plans import activity as A
    from arenastat.sources.tables import read_match_log

    daily = A.daily_pick_counts_from(read_match_log(spark, sf001))
    running = A.running_totals(daily)
    last = running.groupBy("cohort", "champion_id").agg({"n": "max"}).withColumnRenamed("max(n)", "n")
    sums = daily.groupBy("cohort", "champion_id").agg({"n": "sum"}).withColumnRenamed("sum(n)", "n")
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, sums.collect()))
