"""Approximate answers with bounded error: quantiles, distinct counts and the most picked champions.

Each is a single aggregate with a small fixed-size sketch per group
(a quantile summary, a HyperLogLog++ register set), merged map-side, so one
pass over any amount of data suffices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.operators.histograms import frequency
from arenastat.operators.unnest import explode_picks
from arenastat.plans.common import in_cohorts, with_length
from arenastat.sources.tables import read_match_log

QUANTILES = (0.5, 0.9, 0.99)
# Relative rank error of the quantile summary is 1/ACCURACY.
ACCURACY = 10_000
# Target relative standard deviation of the distinct count estimate.
DISTINCT_RSD = 0.01


def length_quantiles(m: DataFrame, quantiles=QUANTILES, accuracy: int = ACCURACY) -> DataFrame:
    """Per cohort and ``q``: a stored length whose rank is within ``1/accuracy`` of ``q``."""
    kept = with_length(in_cohorts(m)).filter(F.col("length_s").isNotNull())
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = kept.groupBy("cohort").agg(F.percentile_approx("length_s", qs, accuracy).alias("_v"))
    pairs = F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))
    return summary.select("cohort", F.inline(pairs)).select("cohort", "q", "value")


def distinct_end_time_estimate(m: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct raw end time texts (HyperLogLog++)."""
    return m.agg(F.approx_count_distinct("end_time", rsd).cast("long").alias("distinct_end_times"))


def top_picked(m: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most picked champions over all rows, with their pick counts.

    Champion ids come from a roster of a few hundred, so the per-id counts are
    an aggregate of bounded size: each task emits at most one partial count
    per id, and the counts are exact (zero estimation error).
    """
    counts = frequency(explode_picks(m.select("champion_ids"), keep=[]), [], "champion_id", "est_picks")
    return counts.orderBy(F.col("est_picks").desc(), F.col("champion_id").asc()).limit(k)


def approx_duration_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of match length in seconds per cohort."""
    return length_quantiles(read_match_log(spark, tables))


def approx_distinct_end_times(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct end time texts in the match log."""
    return distinct_end_time_estimate(read_match_log(spark, tables))


def approx_top_champions(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty most picked champions over all matches, with pick counts."""
    return top_picked(read_match_log(spark, tables), 20)
