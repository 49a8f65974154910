"""Queries that export their result: the written lines hold the returned rows."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from arenastat.plans import activity, champions
from arenastat.sources.tables import MATCH_SCHEMA
from arenastat.streaming.jobs import _hourly_rows

CASES = [
    (activity.game_durations_by_cohort, "cohort"), (activity.start_hour_by_continent, "continent"),
    (activity.start_hour_of_week_by_continent, "continent"), (activity.longest_match_by_region, "game_type"),
    (activity.queue_pick_counts, None), (activity.running_pick_totals, "cohort"), (activity.running_ban_totals, "cohort"),
    (activity.ward_positions_by_cohort, "cohort"), (activity.ward_positions_long_export, "cohort"),
    (activity.distinct_end_times, None), (champions.champion_series_export, "cohort"),
]


@pytest.mark.parametrize(("query", "group"), CASES, ids=lambda v: getattr(v, "__name__", v))
def test_written_lines(spark, sf0001, tmp_out, query, group):
    path = os.path.join(tmp_out, "lines")
    rows, lines = query(spark, sf0001, path), spark.read.text(path)
    keys = [group] if group else []
    assert sorted(map(tuple, rows.groupBy(*keys).count().collect())) == sorted(map(tuple, lines.groupBy(*keys).count().collect()))
    if "n" in rows.columns and query is not activity.ward_positions_by_cohort:
        total = lines.select(F.element_at(F.split("value", "\t"), -1).cast("long").alias("n")).agg(F.sum("n")).first()[0]
        assert total == rows.agg(F.sum("n")).first()[0]
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        query(spark, sf0001, path)


def test_window_start_does_not_depend_on_the_time_zone(spark):
    """A start in the hour that summer time skips in the session's zone."""
    row = {"match_id": 1, "region": "na", "queue_type": "7", "length": "1800", "end_time": "2014-03-09 03:00:00 -0700"}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        m = spark.createDataFrame([tuple(row.get(f.name) for f in MATCH_SCHEMA.fields)], MATCH_SCHEMA)
        assert _hourly_rows(m).first().window_start == dt.datetime(2014, 3, 9, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
