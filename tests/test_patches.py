"""The patch that was live on a match's date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from arenastat.operators.patches import assign_patch
from arenastat.plans.common import with_start
from arenastat.sources.tables import read_match_log, read_table

DAY = dt.date(2014, 7, 1)


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


def test_latest_release_on_or_before_the_date(spark):
    calendar = spark.createDataFrame(
        [("4.12", day(10)), ("4.11", day(0)), ("none", None), ("4.13", day(11))], "patch_version string, released_on date"
    )
    dates = [-1, 0, 9, 10, 11, 400]
    rows = spark.createDataFrame([(n, day(n)) for n in dates] + [(0, day(0)), (7, None)], "id int, date date")
    found = sorted(tuple(r) for r in assign_patch(rows, "date", calendar).select("id", "patch_version", "patch_order").collect())
    # A patch without a date takes the first place of the order and is never live.
    assert found == [(0, "4.11", 2), (0, "4.11", 2), (9, "4.11", 2), (10, "4.12", 3), (11, "4.13", 4), (400, "4.13", 4)]
    assert assign_patch(rows, "date", calendar.limit(0)).count() == 0


def test_patches_released_on_one_day_give_one_row(spark):
    calendar = spark.createDataFrame([("a", day(0)), ("b", day(0)), ("c", day(5))], "patch_version string, released_on date")
    rows = spark.createDataFrame([(n, day(n)) for n in (0, 4, 5)], "id int, date date")
    found = sorted(tuple(r) for r in assign_patch(rows, "date", calendar).select("id", "patch_order").collect())
    assert found == [(0, 2), (4, 2), (5, 3)]


def test_dates_are_not_parsed_again_for_every_patch(spark, odd):
    calendar = read_table(spark, odd, "patch_calendar")
    dated = assign_patch(with_start(read_match_log(spark, odd)), "start_date", calendar).groupBy("patch_version").agg(F.count("*"))
    text = dated._jdf.queryExecution().optimizedPlan().toString()
    assert "gettimestamp" in text and "lambda" not in text
