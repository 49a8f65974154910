"""The match store: one row per match, and reports that need no shuffle to count each match once."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from arenastat.operators.dedupe import latest_stored
from arenastat.plans import champions, statistics
from arenastat.plans.store import REPORTS, match_store_suite, write_store
from arenastat.sources.tables import MATCH_SCHEMA, read_match_log, read_table
from tests.compare import rows_of_spark


@pytest.fixture()
def store(spark, odd, tmp_out):
    table = f"store_{uuid.uuid4().hex}"
    yield write_store(read_match_log(spark, odd), f"{tmp_out}/store", table)
    spark.sql(f"DROP TABLE {table}")


def test_no_shuffle_before_deduplication(spark, store):
    text = latest_stored(store, ["region", "length"])._jdf.queryExecution().executedPlan().toString()
    assert "Window" in text and "Exchange" not in text
    assert store.count() == store.select("match_id").distinct().count()


def test_bucketed_reports_equal_unbucketed_ones(spark, odd, store):
    patches = read_table(spark, odd, "patch_calendar")
    for report in (champions.top_champions, lambda m: champions.rank_changes(m, patches), champions.pick_ban_rates):
        assert rows_of_spark(report(store)) == rows_of_spark(report(store.repartition(3)))


def test_suite_writes_every_report_and_repeats(spark, odd, tmp_out):
    first = rows_of_spark(match_store_suite(spark, odd, f"{tmp_out}/one"))
    assert first == rows_of_spark(match_store_suite(spark, odd, f"{tmp_out}/two"))
    assert {name for name, _ in first} == {*REPORTS, "match_store"}
    for name, rows in first:
        if name in REPORTS:
            assert spark.read.parquet(f"{tmp_out}/one/reports/{name}").count() == rows


def test_durations_by_patch_are_counted_once(spark, odd, tmp_out, monkeypatch):
    counted, count = [], statistics.patch_duration_histogram
    monkeypatch.setattr(statistics, "patch_duration_histogram", lambda *given: counted.append(given) or count(*given))
    match_store_suite(spark, odd, tmp_out)
    assert len(counted) == 1
    for name, query in (("duration_by_patch", statistics.duration_by_patch), ("duration_patch_ks", statistics.duration_patch_ks)):
        assert rows_of_spark(spark.read.parquet(f"{tmp_out}/reports/{name}")) == rows_of_spark(query(spark, odd))


def test_buckets_stay_small_as_matches_grow(spark, tmp_out):
    given = {"match_id": F.col("id"), "source_file": F.lit("f"), "ingested_at": F.timestamp_seconds("id")}
    log = spark.range(600_000).select(*[given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in MATCH_SCHEMA])
    table = f"store_{uuid.uuid4().hex}"
    store = write_store(log, f"{tmp_out}/store", table)
    largest = store.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    spark.sql(f"DROP TABLE {table}")
    assert largest < 55_000
