"""Streaming jobs stopped and restarted part way end equal to the batch analyses."""

from __future__ import annotations

import glob
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from arenastat.operators.dedupe import earliest_stored
from arenastat.plans import activity
from arenastat.sources.tables import read_match_log
from arenastat.streaming import jobs
from tests.compare import rows_of_spark


def arrive_in_two_waves(df, order, folder, run, n_files=4):
    """Write ``df`` in order as files, deliver half, run, deliver the rest, run again."""
    staged = os.path.join(folder, "staged")
    df.repartitionByRange(n_files, *order).sortWithinPartitions(*order).write.parquet(staged)
    files = sorted(glob.glob(os.path.join(staged, "part-*.parquet")))
    landing = os.path.join(folder, "landing")
    os.makedirs(landing)
    base = time.time() - 1000
    half = len(files) // 2
    for wave in (range(0, half), range(half, len(files))):
        for i in wave:
            target = os.path.join(landing, f"{i:04d}.parquet")
            shutil.copyfile(files[i], target)
            os.utime(target, (base + i, base + i))
        for q in run(landing):
            q.awaitTermination()


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path)


def test_duration_histogram(spark, sf0001, work):
    m = read_match_log(spark, sf0001)
    out = os.path.join(work, "out")
    arrive_in_two_waves(m, ["ingested_at"], work,
                        lambda src: [jobs.start_duration_histogram(spark, src, os.path.join(work, "ck"), out)])
    assert rows_of_spark(jobs.read_duration_histogram(spark, out)) == rows_of_spark(activity.duration_histogram(m))


def test_running_pick_totals_take_late_rows(spark, sf0001, work):
    m = read_match_log(spark, sf0001)
    out = os.path.join(work, "out")
    arrive_in_two_waves(m, ["ingested_at"], work,
                        lambda src: [jobs.start_running_pick_totals(spark, src, os.path.join(work, "ck"), out)])
    want = activity.running_totals(activity.daily_pick_counts_from(m))
    assert rows_of_spark(jobs.read_running_pick_totals(spark, out)) == rows_of_spark(want)


def test_first_seen_matches(spark, sf0001, work):
    m = read_match_log(spark, sf0001)
    out = os.path.join(work, "out")
    arrive_in_two_waves(m, ["ingested_at", "source_file"], work,
                        lambda src: [jobs.start_first_seen_matches(spark, src, os.path.join(work, "ck"), out)])
    got = jobs.read_first_seen_matches(spark, out)
    assert got.count() == m.select("match_id").distinct().count()
    assert rows_of_spark(got) == rows_of_spark(earliest_stored(m))


def test_hourly_starts_set_late_rows_aside(spark, sf0001, work):
    m = read_match_log(spark, sf0001)
    out, late = os.path.join(work, "out"), os.path.join(work, "late")
    arrive_in_two_waves(m, ["ingested_at"], work,
                        lambda src: jobs.start_hourly_starts(spark, src, os.path.join(work, "ck"), out, late))
    counted = jobs.read_hourly_starts(spark, out).agg(F.sum("n")).collect()[0][0]
    set_aside = jobs.read_late_starts(spark, late).count()
    started = activity.hour_of_day_histogram(m).agg(F.sum("n")).collect()[0][0]
    assert counted + set_aside == started
    assert spark.read.parquet(late).filter("lateness_hours <= 48").count() == 0
