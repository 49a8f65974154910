"""Length quantiles from stored summaries against all lengths, and line-ups against counting every group."""

from __future__ import annotations

import collections
import datetime as dt
import itertools

from pyspark.sql import functions as F

from arenastat.plans.common import in_cohorts, with_start
from arenastat.plans.length_sketches import QUANTILES, length_sketches, quantiles_over, rolling_quantiles
from arenastat.plans.lineups import lineups
from arenastat.operators.dedupe import newest_copy
from arenastat.sources.tables import MATCH_SCHEMA, read_match_log


def check(lengths, row):
    assert row.n == len(lengths)
    for name, q in QUANTILES.items():
        value = row[name]
        assert value in lengths
        assert sum(x <= value for x in lengths) >= (q - 0.01) * row.n and sum(x < value for x in lengths) <= (q + 0.01) * row.n


def test_rolling_quantiles(spark, odd):
    m = read_match_log(spark, odd)
    by_date = collections.defaultdict(list)
    for r in with_start(in_cohorts(m)).select("cohort", "start_date", "length_s").collect():
        by_date[r.cohort, r.start_date].append(r.length_s)
    rows = rolling_quantiles(length_sketches(m)).collect()
    assert len(rows) == 3 * len(by_date)
    for row in rows:
        check([x for back in range(row.days) for x in by_date.get((row.cohort, row.to_date - dt.timedelta(back)), [])], row)


def test_large_days_and_any_range(spark):
    """200,000 lengths on each of four days, drawn from a skewed range; the range of all four is asked for."""
    made = spark.range(800_000).select(
        F.lit("c").alias("cohort"), F.date_add(F.lit(dt.date(2014, 8, 1)), (F.col("id") % 4).cast("int")).alias("date"),
        F.floor(3600 * F.pow(F.rand(5), 3)).cast("double").alias("length"),
    ).checkpoint()
    sketches = made.groupBy("cohort", "date").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("length", F.lit(2000)).alias("sketch"))
    ranges = spark.createDataFrame(
        [("c", dt.date(2014, 8, 1), dt.date(2014, 9, 1)), ("d", dt.date(2014, 8, 1), dt.date(2014, 9, 1))], "cohort string, from_date date, to_date date"
    )
    [row] = quantiles_over(sketches, ranges).collect()
    assert row.n == 800_000
    for name, q in QUANTILES.items():
        below, upto = made.agg(F.avg((F.col("length") < row[name]).cast("int")), F.avg((F.col("length") <= row[name]).cast("int"))).first()
        assert upto >= q - 0.01 and below <= q + 0.01


def test_lineups_equal_counting_every_group(spark, sf001):
    log = read_match_log(spark, sf001).where("queue_type in ('7', '14')")
    # So few picks of each match that groups of every size can be counted, and some are frequent.
    few = log.withColumn("champion_ids", F.transform("champion_ids", lambda c: (F.ascii(F.reverse(c)) % 7).cast("string")))
    totals, counts = collections.Counter(), collections.Counter()
    for r in in_cohorts(newest_copy(few, ["region", "queue_type", "champion_ids"])).collect():
        totals[r.cohort] += 1
        ids = sorted({c for c in r.champion_ids or [] if c is not None})
        counts.update((r.cohort, group) for n in range(3, len(ids) + 1) for group in itertools.combinations(ids, n))
    want = {k: n for k, n in counts.items() if n >= 10 and 100 * n >= totals[k[0]]}
    got = {(r.cohort, tuple(r.champions)): r for r in lineups(few).collect()}
    assert {k: r.matches for k, r in got.items()} == want and len(want) > 50
    assert all(r.size == len(r.champions) and r.support == r.matches / totals[r.cohort] for r in got.values())


def test_no_lineups(spark):
    assert lineups(spark.createDataFrame([], MATCH_SCHEMA)).count() == 0
