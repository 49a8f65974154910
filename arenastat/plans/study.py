"""The whole study from raw match logs to its printed figures.

Raw JSON lines are parsed once; a copy of the few fields that the figures need serves every analysis after that. The
histograms and running totals behind the figures are exported next to each other, for charts and for checking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat import config
from arenastat.operators.distributions import ks_two_sample, pairs_frame, weighted_summary
from arenastat.plans import activity as A
from arenastat.sources.scratch import scratch_dir, written
from arenastat.sources.tables import read_matches_json

STUDY_FIELDS = ["region", "queue_type", "length", "end_time", "champion_ids"]
SUMMARY = ["n", "median", "mean", "min", "max", "stddev"]
TEST = ["n_a", "n_b", "statistic", "p_value"]


def figures(df: DataFrame, section: str, grp: F.Column, measures: list[str]) -> DataFrame:
    """One ``(section, grp, measure, value)`` row per measure of each row."""
    values = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in measures])
    return df.select(F.lit(section).alias("section"), grp.alias("grp"), F.inline(values))


def ks_figures(h: DataFrame, section: str, group: str, x: str, pairs: list[tuple[str, str]]) -> DataFrame:
    tests = ks_two_sample(h, group, x, pairs_frame(h.sparkSession, pairs))
    return figures(tests, section, F.concat_ws(" vs ", "group_a", "group_b"), TEST)


def study(m: DataFrame, out: str) -> DataFrame:
    """Sample sizes, duration statistics, distribution tests and pick totals of match rows.

    ``out`` gets the exports ``durations``, ``hour_of_day``, ``hour_of_week`` and ``running_pick_totals``.
    """
    shared = written(m.select(*STUDY_FIELDS), "study-matches")

    def exported(name: str, result: DataFrame, export) -> DataFrame:
        rows = written(result, name)
        export(rows, f"{out.rstrip('/')}/{name}")
        return rows

    durations = exported("durations", A.duration_histogram(shared), A.export_durations)
    hours = exported("hour_of_day", A.hour_of_day_histogram(shared), A.export_hour_of_day)
    week = exported("hour_of_week", A.hour_of_week_histogram(shared), A.export_hour_of_week)
    picks = exported("running_pick_totals", A.running_totals(A.daily_pick_counts_from(shared)), A.export_running_totals)

    charted = week.filter(F.col("hour_of_week") < config.CHARTED_WEEK_BINS)
    parts = [
        figures(weighted_summary(durations, ["cohort"], "minutes"), "durations", F.col("cohort"), SUMMARY),
        ks_figures(durations, "durations_ks", "cohort", "minutes", config.DURATION_PAIRS),
        ks_figures(hours, "hour_of_day_ks", "continent", "hour", [("NA", "SA")]),
        ks_figures(charted, "hour_of_week_ks", "continent", "hour_of_week", [("NA", "SA")]),
        figures(picks.groupBy("cohort").agg(F.sum("n").alias("total")), "picks", F.col("cohort"), ["total"]),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def study_of_logs(spark: SparkSession, logs: str, out: str | None = None) -> DataFrame:
    """The study over raw logs: JSON match objects, one per line, in folders below ``logs`` at any depth."""
    return study(read_matches_json(spark, logs), out or scratch_dir(spark, "study"))
