"""Parsing of lengths and end times, rounding, and local time keys."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from arenastat import functions as AF


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).collect()[0].r


@pytest.mark.parametrize(
    ("text", "want"),
    [("1834", 1834.0), ("1800.50", 1800.5), ("", None), (None, None), ("NaN", None), ("abc", None), ("-5", -5.0)],
)
def test_length_seconds(spark, text, want):
    assert one(spark, text, AF.length_seconds("v")) == want


@pytest.mark.parametrize(
    ("text", "valid"),
    [
        ("2014-08-04 00:10:00 -0700", True),
        ("2014-08-04 00:10:00 +0000", True),
        ("2014-02-30 00:10:00 -0700", False),
        ("2014-07-11T20:15:15Z", False),
        ("junk", False),
        (None, False),
        ("2014-08-04 00:10:00 -0700 ", False),
        ("2014-08-04 24:10:00 -0700", False),
    ],
)
def test_end_time_validity(spark, text, valid):
    assert one(spark, text, AF.end_time_is_valid("v")) is valid


def test_end_time_parts(spark):
    row = spark.createDataFrame([("2014-08-04 00:10:00 -0730",)], "v string").select(
        AF.end_local("v").alias("local"), AF.utc_offset_minutes("v").alias("off"), AF.end_utc("v").alias("utc")
    ).collect()[0]
    assert row.local == dt.datetime(2014, 8, 4, 0, 10)
    assert row.off == -450


@pytest.mark.parametrize(("secs", "minutes"), [(1829.9, 30), (1830.0, 31), (29.999, 0), (30.0, 1), (-5.0, 0), (-30.0, 0), (-31.0, -1)])
def test_minutes_round_half_up(spark, secs, minutes):
    assert one(spark, secs, AF.duration_minutes("v"), "v double") == minutes


def test_fraction_divides_first(spark):
    df = spark.createDataFrame([(1001.0, 2000.0), (180.0, 1800.0), (5.0, 0.0), (None, 10.0), (2100.0, 2000.0)], "t double, l double")
    got = [r.f for r in df.select(AF.match_fraction("t", "l").alias("f")).collect()]
    assert got == [0.5, 0.1, None, None, 1.05]


@pytest.mark.parametrize(
    ("end", "length", "start", "how"),
    [
        ("2014-08-04 00:10:00 -0700", 1800.0, dt.datetime(2014, 8, 3, 23, 40), 167),
        ("2014-08-04 21:00:00 -0300", 1829.9, dt.datetime(2014, 8, 4, 20, 29, 30, 100000), 20),
        ("2014-03-09 03:00:00 -0300", 1800.0, dt.datetime(2014, 3, 9, 2, 30), 146),
        ("2014-08-04 00:30:00 +1000", 1800.0009, dt.datetime(2014, 8, 4, 0, 0), 0),
        ("2014-08-05 10:00:00 +0900", -5.0, dt.datetime(2014, 8, 5, 10, 0, 5), 34),
    ],
)
def test_local_start(spark, end, length, start, how):
    df = spark.createDataFrame([(end, length)], "e string, l double")
    s = AF.start_local("e", F.col("l"))
    row = df.select(s.alias("s"), AF.hour_of_week(s).alias("h")).collect()[0]
    assert (row.s, row.h) == (start, how)


def test_labels(spark):
    rows = [("na", "7"), ("EUW", "7"), (" na ", "14"), ("br", "14"), ("kr", "7"), ("las", "7 "), (None, None)]
    df = spark.createDataFrame(rows, "region string, queue_type string")
    got = [tuple(r) for r in df.select(AF.cohort(), AF.continent(), AF.game_type_or_other()).collect()]
    assert got == [
        ("ranked_rich_english", "NA", "ranked"),
        (None, None, "ranked"),
        (None, None, "unranked"),
        ("unranked_poor_nonenglish", "SA", "unranked"),
        (None, None, "ranked"),
        (None, "SA", "other"),
        (None, None, "other"),
    ]


def test_out_of_range_minutes_give_null(spark):
    df = spark.createDataFrame([(1.0e300,), (float("inf"),), (-1.0e300,)], "v double")
    assert [r.m for r in df.select(AF.duration_minutes("v").alias("m")).collect()] == [None, None, None]
