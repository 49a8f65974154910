"""Smaller building blocks: ordered exports, parsing a JSON text column, roster
lookups, sorting and filtering."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from arenastat.operators.histograms import sort_histogram
from arenastat.plans import activity as A
from arenastat.plans.champions import champion_series_for, restrict_to_roster, with_champion_names
from arenastat.plans.common import filter_queue, filter_region_group
from arenastat.sources.tables import parse_matches, read_matches_json


def _lines(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        out.extend(line for line in open(f).read().split("\n") if line)
    return out


def test_exports_are_in_key_order(spark, tmp_out):
    h = spark.createDataFrame(
        [("c", m, 1) for m in (31, 5, 100, 11, 0, 7, 64)] + [("d", 3, 2), ("d", 1, 4)],
        "cohort string, minutes int, n bigint",
    ).repartition(5)
    path = os.path.join(tmp_out, "durations")
    A.export_durations(h, path)
    assert [int(x.split("\t")[0]) for x in _lines(os.path.join(path, "cohort=c"))] == [0, 5, 7, 11, 31, 64, 100]
    picks = spark.createDataFrame([(c, 1) for c in ("11", "100", "2", "1")], "champion_id string, n bigint")
    out = os.path.join(tmp_out, "picks")
    A.export_queue_picks(picks.repartition(3), out)
    assert [x.split("\t")[0] for x in _lines(out)] == ["1", "100", "11", "2"]


def test_running_total_export_layout(spark, tmp_out):
    rows = [("c", dt.date(2014, 8, 2), "9", 1), ("c", dt.date(2014, 8, 1), "10", 2), ("c", dt.date(2014, 8, 1), "9", 3)]
    df = spark.createDataFrame(rows, "cohort string, date date, champion_id string, n bigint")
    path = os.path.join(tmp_out, "running")
    A.export_running_totals(df, path)
    assert _lines(os.path.join(path, "cohort=c")) == ["2014-08-01\t10\t2", "2014-08-01\t9\t3", "2014-08-02\t9\t1"]


def test_parse_matches_from_text(spark, tmp_path):
    # A made-up match line.
    line = ('{"region":"na","queue_type":7,"length":"1800","end_time":"2014-08-04 00:10:00 -0700",'
            '"champion_ids":[1,"2"],"banned_champions":[{"championID":17}],'
            '"data":{"wardFrames":[{"startTime":180,"endTime":360,"x":12.50,"y":40}]}}')
    df = spark.createDataFrame([(1, line)], "k long, value string")
    r = parse_matches(df).collect()[0]
    assert (r.k, r.region, r.queue_type, r.length, r.champion_ids) == (1, "na", "7", "1800", ["1", "2"])
    assert r.banned_champions[0].championID == "17"
    assert float(r.data.wardFrames[0].x) == 12.5
    (tmp_path / "m.jsonl").write_text(line + "\n")
    direct = read_matches_json(spark, str(tmp_path)).collect()[0]
    assert direct.data.wardFrames[0].x == "12.50"


def test_roster_helpers(spark):
    df = spark.createDataFrame([("1", 5), ("2", 6), ("999", 7)], "champion_id string, n bigint")
    roster = spark.createDataFrame([("1", "One"), ("2", "Two")], "champion_id string, champion_name string")
    assert sorted(r.champion_id for r in restrict_to_roster(df, roster).collect()) == ["1", "2"]
    named = {r.champion_id: r.champion_name for r in with_champion_names(df, roster).collect()}
    assert named == {"1": "One", "2": "Two", "999": None}
    series = spark.createDataFrame(
        [("c", "1", dt.date(2014, 8, 1), 0.5), ("c", "2", dt.date(2014, 8, 1), 0.5)],
        "cohort string, champion_id string, date date, share double",
    )
    assert champion_series_for(series, "2").columns == ["cohort", "date", "share"]
    assert champion_series_for(series, "2").count() == 1


def test_sort_and_filters(spark):
    h = spark.createDataFrame([("a", 3, 1), ("a", 1, 5), ("b", 2, 2)], "g string, x int, n bigint")
    assert [r.x for r in sort_histogram(h, ["g"], "x").collect()] == [1, 3, 2]
    assert [r.x for r in sort_histogram(h, ["g"], "n", ascending=False).collect()] == [1, 3, 2]
    m = spark.createDataFrame([("na", "7"), ("EUW", "7"), ("br", "9 ")], "region string, queue_type string")
    assert filter_region_group(m, "rich_english").count() == 1
    assert filter_queue(m, "9").count() == 0
    assert filter_queue(m, "7").filter(F.col("region") == "na").count() == 1


def test_daily_trend_shares_sum_to_at_most_100(spark, sf001):
    from arenastat.plans.champions import champion_trends

    daily = champion_trends(spark, sf001, cumulative=False)
    totals = daily.groupBy("cohort", "date").agg(F.sum("percent").alias("p")).collect()
    assert totals and all(r.p <= 100.0 + 1e-9 for r in totals)
    assert daily.count() < champion_trends(spark, sf001).count()
