"""Match length quantiles over any range of dates, answered from stored summaries.

Each cohort and date has one KLL sketch of its match lengths: a few ten KB, however many matches there were. Sketches
merge, so a range of dates is answered from those of its days without going back to the matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.plans.common import in_cohorts, with_start
from arenastat.sources.scratch import scratch_dir, written
from arenastat.sources.tables import read_match_log

# Larger sketches are more exact: with 2000 a rank is off by about 0.2 % of the matches, 0.3 % in one case of a hundred.
SKETCH_SIZE = 2000
RANGES = (1, 7, 28)
QUANTILES = {"median": 0.5, "p90": 0.9, "p99": 0.99}


def length_sketches(m: DataFrame) -> DataFrame:
    """One summary of match lengths in seconds per cohort and local start date: ``(cohort, date, n, sketch)``."""
    started = with_start(in_cohorts(m)).groupBy("cohort", F.col("start_date").alias("date"))
    return started.agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("length_s", F.lit(SKETCH_SIZE)).alias("sketch"))


def quantiles_over(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """``n`` and the quantiles of match lengths for each of ``ranges`` (cohort, from_date, to_date, and any other
    columns), from the stored sketches alone. Ranges without a match give no row."""
    days = ranges.withColumn("date", F.explode(F.sequence("from_date", "to_date")))
    merged = days.join(sketches, ["cohort", "date"]).groupBy(*ranges.columns).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("_all")
    )
    found = [F.kll_sketch_get_quantile_double("_all", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select(*ranges.columns, "n", *found)


def rolling_quantiles(sketches: DataFrame, lengths: tuple[int, ...] = RANGES) -> DataFrame:
    """Match length quantiles over the last so many days up to every date on which the cohort has a match."""
    days = F.explode(F.array(*[F.lit(n) for n in lengths]))
    ranges = sketches.select("cohort", F.col("date").alias("to_date"), days.alias("days"))
    ranges = ranges.withColumn("from_date", F.date_sub("to_date", F.col("days") - 1))
    return quantiles_over(sketches, ranges).select("cohort", "to_date", "days", "n", *QUANTILES)


def rolling_length_quantiles(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Typical and extreme match lengths over the last day, week and four weeks; ``out`` gets the daily summaries."""
    stored = written(length_sketches(read_match_log(spark, tables)), "length-sketches", out or scratch_dir(spark, "lengths"))
    return rolling_quantiles(stored)
