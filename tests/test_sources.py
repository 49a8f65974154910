"""Sinks and sources: tab-separated round trips, refusal to overwrite, versioned
tables, champion series folders and validation of landing lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from arenastat.plans import activity as A
from arenastat.plans.champions import export_champion_series, read_champion_series
from arenastat.sources.tsv import read_tsv
from arenastat.sources.versioned import committed_versions, read_latest_version, write_new_version


def test_tsv_round_trip_and_layout(spark, tmp_out):
    h = spark.createDataFrame([("NA", 0, 5), ("NA", 23, 1), ("SA", 7, 2)], "continent string, hour int, n bigint")
    path = os.path.join(tmp_out, "hours")
    A.export_hour_of_day(h, path)
    lines = sorted(
        open(os.path.join(path, "continent=NA", f)).read()
        for f in os.listdir(os.path.join(path, "continent=NA"))
        if f.startswith("part-")
    )
    assert "".join(lines).split("\n")[:2] == ["00\t5", "23\t1"]
    back = read_tsv(spark, path, "hour int, n bigint, continent string")
    assert sorted(map(tuple, back.select("continent", "hour", "n").collect())) == [("NA", 0, 5), ("NA", 23, 1), ("SA", 7, 2)]
    assert os.path.exists(os.path.join(path, "_SUCCESS"))


def test_export_refuses_to_overwrite(spark, tmp_out):
    df = spark.createDataFrame([("a", 1)], "champion_id string, n bigint")
    path = os.path.join(tmp_out, "picks")
    A.export_queue_picks(df, path)
    with pytest.raises(Exception):
        A.export_queue_picks(df, path)


def test_ward_line_has_no_trailing_space(spark, tmp_out):
    df = spark.createDataFrame(
        [("c", 0.1, 0.2, [("10", "20"), ("12.50", "40")], 2)],
        "cohort string, start_frac double, end_frac double, positions array<struct<x:string,y:string>>, n bigint",
    )
    path = os.path.join(tmp_out, "wards")
    A.export_ward_positions(df, path)
    text = "".join(
        open(os.path.join(path, "cohort=c", f)).read() for f in os.listdir(os.path.join(path, "cohort=c")) if f.startswith("part-")
    )
    assert text == "0.1 0.2\t10 20 12.50 40\n"


def test_champion_series_skip_missing(spark, tmp_out):
    series = spark.createDataFrame(
        [("c1", "1", dt.date(2014, 8, 1), 0.25), ("c1", "2", dt.date(2014, 8, 1), 0.75), ("c2", "1", dt.date(2014, 8, 2), 1.0)],
        "cohort string, champion_id string, date date, share double",
    )
    path = os.path.join(tmp_out, "series")
    export_champion_series(series, path)
    roster = spark.createDataFrame([("1", "One"), ("3", "Three")], "champion_id string, champion_name string")
    got = sorted(map(tuple, read_champion_series(spark, path, roster).collect()))
    assert got == [("c1", "1", "One", dt.date(2014, 8, 1), 0.25), ("c2", "1", "One", dt.date(2014, 8, 2), 1.0)]


def test_versioned_table(spark, tmp_out):
    table = os.path.join(tmp_out, "t")
    assert read_latest_version(spark, table) is None
    write_new_version(spark.range(3), table)
    write_new_version(spark.range(5), table)
    assert committed_versions(spark, table) == [1, 2]
    assert read_latest_version(spark, table).count() == 5


# Made-up landing lines, one per validation rule.
LINES = [
    '{"match_id": 1, "region": "NA", "queue_type": 7, "length": "1834", "end_time": "2014-11-02 04:13:18 -0800", '
    '"champion_ids": [1, "2", null], "banned_champions": [{"championID": 5}, {"championID": null}], '
    '"data": {"wardFrames": [{"x": 1}, {"x": 2}]}}',
    "\ufeff" + '{"match_id": "2", "queue_type": "14", "length": 12.5, "end_time": "2014-11-02 04:13:18 +0100"}\r  ',
    '{"match_id": 3, "region":',
    "null",
    "{}",
    "[1, 2]",
    "not json",
    '{"match_id": 3.5, "length": 1, "end_time": "2014-11-02 04:13:18 +0100"}',
    '{"match_id": 4, "length": 1, "end_time": "junk"}',
    '{"match_id": 5, "length": "abc", "end_time": "2014-11-02 04:13:18 +0100"}',
    '{"match_id": 6, "end_time": "2014-11-02 04:13:18 +0100"}',
    '{"match_id": 7, "length": "NaN", "end_time": "2014-11-02 04:13:18 +0100"}',
    '{"match_id": 8, "length": 60, "end_time": "2014-11-02 04:13:18 +0100", "champion_ids": "1,2,3"}',
    "",
]
WANT = [None, None, "not_json", "not_json", "missing_match_id", "not_json", "not_json", "missing_match_id",
        "bad_end_time", "bad_length", "bad_length", "bad_length", "bad_champion_ids", "not_json"]
