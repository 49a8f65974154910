"""Nine hand-written matches aimed at the rules that are easy to get wrong:
offset-local start times, half-minute rounding, quoted numbers, carried running
totals, zero and negative lengths, and ward fractions."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from arenastat.plans import activity as A
from arenastat.sources.tables import read_matches_json

# Made-up matches for the test.
GOLDEN = """\
{"region":"na","queue_type":7,"length":1800,"end_time":"2014-08-04 00:10:00 -0700","champion_ids":[1,2],"banned_champions":[{"championID":17}],"data":{"wardFrames":[{"startTime":180,"endTime":360,"x":10,"y":20},{"startTime":180,"endTime":360,"x":12.50,"y":40}]}}
{"region":"na","queue_type":"7","length":"1830","end_time":"2014-08-04 00:30:30 -0700","champion_ids":["1",3],"banned_champions":[{"championID":17},{"championID":53}],"data":{"wardFrames":[]}}
{"region":"euw","queue_type":7,"length":2000,"end_time":"2014-08-06 12:00:00 +0100","champion_ids":[3,3],"banned_champions":[],"data":{"wardFrames":[{"startTime":1001,"endTime":2100,"x":5,"y":6}]}}
{"region":"br","queue_type":7,"length":1829.9,"end_time":"2014-08-04 21:00:00 -0300","champion_ids":[2],"banned_champions":[{"championID":53}],"data":{"wardFrames":[]}}
{"region":"las","queue_type":14,"length":1800,"end_time":"2014-03-09 03:00:00 -0300","champion_ids":[4],"banned_champions":[],"data":{"wardFrames":[]}}
{"region":"oce","queue_type":14,"length":1800.0009,"end_time":"2014-08-04 00:30:00 +1000","champion_ids":[5]}
{"region":"tr","queue_type":14,"length":0,"end_time":"2014-08-05 10:00:00 +0300","champion_ids":[],"data":{"wardFrames":[{"startTime":0,"endTime":5,"x":1,"y":1}]}}
{"region":"kr","queue_type":7,"length":-5,"end_time":"2014-08-05 10:00:00 +0900","champion_ids":[6]}
{"region":"na","queue_type":9,"length":600,"end_time":"2014-08-04 00:10:00 -0700","champion_ids":[1,1,999],"banned_champions":[{"championID":17}]}
"""

RR, RP, UR, UP = "ranked_rich_english", "ranked_poor_nonenglish", "unranked_rich_english", "unranked_poor_nonenglish"


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden") / "crawl" / "day1"
    os.makedirs(folder)
    (folder / "matches.jsonl").write_text(GOLDEN)
    return read_matches_json(spark, str(folder.parent.parent))


def as_map(df, group, key, value="n"):
    out: dict = {}
    for r in df.collect():
        out.setdefault(r[group], {})[r[key]] = r[value]
    return out


def test_nested_folders_are_read(golden):
    assert golden.count() == 9


def test_duration_histogram(golden):
    got = as_map(A.duration_histogram(golden), "cohort", "minutes")
    assert got == {RR: {30: 1, 31: 1, 33: 1}, RP: {30: 1}, UR: {30: 1}, UP: {0: 1, 30: 1}}


def test_hour_of_day(golden):
    got = as_map(A.hour_of_day_histogram(golden), "continent", "hour")
    assert got == {"NA": {0: 2, 23: 1}, "SA": {2: 1, 20: 1}}


def test_hour_of_week(golden):
    got = as_map(A.hour_of_week_histogram(golden), "continent", "hour_of_week")
    assert got == {"NA": {0: 2, 167: 1}, "SA": {20: 1, 146: 1}}


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_local_times_ignore_session_zone(spark, golden, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = as_map(A.hour_of_week_histogram(golden), "continent", "hour_of_week")
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == {"NA": {0: 2, 167: 1}, "SA": {20: 1, 146: 1}}


def test_longest_match(golden):
    got = as_map(A.longest_by_region(golden), "game_type", "region", "max_length")
    assert got == {
        "ranked": {"br": 1829.9, "euw": 2000.0, "kr": 0.0, "na": 1830.0},
        "unranked": {"las": 1800.0, "oce": 1800.0009, "tr": 0.0},
    }


def test_queue_picks(golden):
    assert {r.champion_id: r.n for r in A.queue_pick_counts_from(golden).collect()} == {"1": 2, "999": 1}


def _by_date(df):
    out: dict = {}
    for r in df.collect():
        out.setdefault(r.cohort, {}).setdefault(r.date.strftime("%m-%d"), {})[r.champion_id] = r.n
    return out


def test_daily_and_running_picks(golden):
    daily = A.daily_pick_counts_from(golden)
    assert _by_date(daily) == {
        RR: {"08-03": {"1": 1, "2": 1}, "08-04": {"1": 1, "3": 1}, "08-06": {"3": 2}},
        RP: {"08-04": {"2": 1}},
        UR: {"08-04": {"5": 1}},
        UP: {"03-09": {"4": 1}},
    }
    assert _by_date(A.running_totals(daily)) == {
        RR: {"08-03": {"1": 1, "2": 1}, "08-04": {"1": 2, "2": 1, "3": 1}, "08-06": {"1": 2, "2": 1, "3": 3}},
        RP: {"08-04": {"2": 1}},
        UR: {"08-04": {"5": 1}},
        UP: {"03-09": {"4": 1}},
    }


def test_daily_and_running_bans(golden):
    daily = A.daily_ban_counts_from(golden)
    assert _by_date(daily) == {RR: {"08-03": {"17": 1}, "08-04": {"17": 1, "53": 1}}, RP: {"08-04": {"53": 1}}}
    assert _by_date(A.running_totals(daily)) == {
        RR: {"08-03": {"17": 1}, "08-04": {"17": 2, "53": 1}},
        RP: {"08-04": {"53": 1}},
    }


def test_ward_positions(golden):
    lines = {r.cohort + " " + r.line for r in A.ward_position_line(A.ward_positions(golden)).collect()}
    assert lines == {f"{RR} 0.1 0.2\t10 20 12.50 40", f"{RR} 0.5 1.05\t5 6", f"{UP}  \t1 1"}


def test_distinct_end_times(golden):
    out = A.distinct_end_times_from(golden)
    assert out.count() == 8
    assert {r.marker for r in out.collect()} == {1}


def test_strict_read_fails_on_a_broken_line(spark, tmp_path):
    # A made-up cut-off line.
    (tmp_path / "bad.jsonl").write_text('{"region":"na","queue_type":"7","length":"60","end_time":"junk"}\n{"region":\n')
    with pytest.raises(Exception):
        read_matches_json(spark, str(tmp_path), strict=True).collect()
    loose = read_matches_json(spark, str(tmp_path), strict=False)
    assert loose.count() == 2
    assert A.hour_of_day_histogram(loose).count() == 0


def test_no_length_drops_the_row(spark, tmp_path):
    # A made-up match without a length.
    (tmp_path / "m.jsonl").write_text('{"region":"na","queue_type":"7","end_time":"2014-08-04 00:10:00 -0700"}\n')
    m = read_matches_json(spark, str(tmp_path))
    assert A.duration_histogram(m).count() == 0
    assert A.hour_of_day_histogram(m.withColumn("length", F.lit(None).cast("string"))).count() == 0
