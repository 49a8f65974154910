"""Deliveries and published counts: corrections add up, and applying a delivery again changes nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from arenastat.plans.activity import daily_pick_counts_from
from arenastat.plans.corrections import COUNT_KEYS, apply_delivery, publish
from arenastat.sources.tables import read_match_log, read_table
from arenastat.sources.versioned import read_latest_version
from tests.compare import rows_of_spark


def test_corrected_counts_equal_a_recount(spark, odd, tmp_out):
    matches, counts = f"{tmp_out}/matches", f"{tmp_out}/counts"
    publish(read_match_log(spark, odd), matches, counts)
    first = rows_of_spark(read_latest_version(spark, counts))
    feed = read_table(spark, odd, "match_feed")
    corrections = apply_delivery(spark, feed, matches, counts, f"{tmp_out}/delivery")
    assert corrections.filter("n_after > n_before").count() and corrections.filter("n_after < n_before").count()

    now = rows_of_spark(read_latest_version(spark, counts))
    assert now != first
    assert now == rows_of_spark(daily_pick_counts_from(read_latest_version(spark, matches)).select(*COUNT_KEYS, "n"))
    stored = read_latest_version(spark, matches)
    assert stored.count() == stored.select("match_id").distinct().count()
    rejected = spark.read.parquet(f"{tmp_out}/delivery/quarantine")
    assert rejected.count() + spark.read.parquet(f"{tmp_out}/delivery/accepted").count() == feed.count()
    assert rejected.filter(F.col("reason").isNull()).count() == 0

    again = apply_delivery(spark, feed, matches, counts, f"{tmp_out}/again")
    assert again.count() == 0
    assert spark.read.parquet(f"{tmp_out}/again/changes").count() == 0
    assert rows_of_spark(read_latest_version(spark, counts)) == now
