"""Models over the match log: ward hotspots, a bootstrap interval of median duration,
and a match-length regression scored on held-out matches."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat import functions as AF
from arenastat.operators.dedupe import latest_stored
from arenastat.plans.activity import duration_histogram
from arenastat.plans.wards import cohort_wards, finite_number
from arenastat.sources.scratch import written
from arenastat.sources.tables import read_match_log

# ---- ward hotspots: k-means on map positions, all cohorts at once ---------------


def _centre_table(spark: SparkSession, centres: dict) -> DataFrame:
    """The centres as an inline table, one row per cohort with its centres in cluster order.

    An inline table is planned as a local relation: broadcasting it runs no
    job, and the generated code of the assignment pass stays the same from one
    iteration to the next, so it is compiled once.
    """
    per_cohort: dict = {}
    for (cohort, _), xy in sorted(centres.items()):
        per_cohort.setdefault(cohort, []).append(xy)
    args: dict = {}
    rows = []
    for i, (cohort, xys) in enumerate(per_cohort.items()):
        args[f"c{i}"] = cohort
        points = ", ".join(f"named_struct('cx', {float(x)!r}D, 'cy', {float(y)!r}D)" for x, y in xys)
        rows.append(f"(:c{i}, array({points}))")
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t(cohort, _centres)", args=args)


def _nearest(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Each point with the index of its nearest centre of the same cohort (ties to the lowest index)."""
    joined = points.join(F.broadcast(centres), "cohort", "inner")
    dists = F.transform("_centres", lambda c: F.pow(c["cx"] - F.col("x"), 2) + F.pow(c["cy"] - F.col("y"), 2))
    return joined.select(
        *points.columns,
        (F.array_position(dists, F.array_min(dists)) - 1).cast("int").alias("cluster"),
    )


CENTRE_SCHEMA = "cohort string, cluster int, cx double, cy double"


def hotspot_clusters(
    m: DataFrame, k: int = 8, max_iter: int | None = None, tol: float = 5.0, seed_cell: int = 1000
) -> DataFrame:
    """Group each cohort's ward positions into ``k`` hotspots by Lloyd's iterations.

    The initial centres are the mean positions of each cohort's ``k`` densest
    ``seed_cell``-unit map squares (ties by square), so the result is repeatable
    and the centres start on real hotspots, which needs few iterations. Each iteration is one distributed pass over the
    distinct positions, weighted by their wards: every position is assigned to its
    nearest centre and each centre moves to the mean of its wards; a centre that
    loses all wards stays where it was. Only the centres (at most ``k`` per
    cohort) return to the driver between passes, so the plan does not grow
    with the iterations. Iterations stop once no centre moves more than ``tol``
    map units, or after ``max_iter`` passes if that is given.
    """
    spark = m.sparkSession
    points = written(
        cohort_wards(m).select("cohort", "match_id", finite_number("x").alias("x"), finite_number("y").alias("y")).dropna(
            subset=["x", "y"]
        ),
        "ward-positions",
    )
    spots = written(points.groupBy("cohort", "x", "y").agg(F.count(F.lit(1)).alias("n")), "ward-spots")
    means = [(F.sum(F.col(c) * F.col("n")) / F.sum("n")).alias(f"c{c}") for c in ("x", "y")]
    squares = spots.groupBy(
        "cohort",
        F.floor(F.col("x") / seed_cell).alias("_sx"),
        F.floor(F.col("y") / seed_cell).alias("_sy"),
    ).agg(F.sum("n").alias("_n"), *means)
    densest = Window.partitionBy("cohort").orderBy(F.col("_n").desc(), "_sx", "_sy")
    initial = (
        squares.withColumn("cluster", (F.row_number().over(densest) - 1).cast("int"))
        .filter(F.col("cluster") < k)
        .select("cohort", "cluster", "cx", "cy")
    )
    centres = {(r.cohort, r.cluster): (r.cx, r.cy) for r in initial.collect()}
    for _ in itertools.count() if max_iter is None else range(max_iter):
        if not centres:
            break
        moved = dict(centres)
        for r in _nearest(spots, _centre_table(spark, centres)).groupBy("cohort", "cluster").agg(*means).collect():
            moved[(r.cohort, r.cluster)] = (r.cx, r.cy)
        shift = max((math.dist(centres[key], moved[key]) for key in centres), default=0.0)
        centres = moved
        if shift <= tol:
            break
    table = spark.createDataFrame([(c, i, x, y) for (c, i), (x, y) in centres.items()], CENTRE_SCHEMA)
    stats = _nearest(points, _centre_table(spark, centres)).groupBy("cohort", "cluster").agg(
        F.count(F.lit(1)).alias("wards"), F.countDistinct("match_id").alias("matches")
    )
    out = stats.join(F.broadcast(table), ["cohort", "cluster"], "inner")
    share = F.col("wards") / F.sum("wards").over(Window.partitionBy("cohort"))
    result = out.select(
        "cohort", "cluster", F.col("cx").alias("center_x"), F.col("cy").alias("center_y"),
        "wards", "matches", share.alias("share"),
    ).checkpoint()
    return result


# ---- bootstrap interval of the median duration ------------------------------------


def bootstrap_median_interval(
    h: DataFrame, replicates: int = 500, confidence: float = 0.95, seed: int = 7
) -> DataFrame:
    """Percentile bootstrap interval of each cohort's median duration, resampling matches.

    A resample of the cohort's matches is drawn per bin as a Poisson count with
    the bin's size as mean (the Poisson bootstrap, which needs no pass over
    individual matches); the median of every resampled histogram is exact, and
    the interval holds the middle ``confidence`` share of the replicate medians.
    """
    reps = h.select("cohort", "minutes", "n", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("replicate"))
    reps = reps.withColumn("_seed", F.xxhash64(F.lit(seed), "cohort", "minutes", "replicate"))

    @F.pandas_udf(T.LongType())
    def poisson(mean: pd.Series, key: pd.Series) -> pd.Series:
        draws = [np.random.default_rng(int(s) & 0x7FFFFFFFFFFFFFFF).poisson(lam) for lam, s in zip(mean, key)]
        return pd.Series(draws, dtype="int64")

    drawn = reps.withColumn("_count", poisson(F.col("n").cast("double"), F.col("_seed")))
    # The point estimate rides along in every replicate group, so the histogram is read once.
    medians = drawn.groupBy("cohort", "replicate").agg(
        F.percentile(F.col("minutes"), F.lit(0.5), F.col("_count")).alias("_median"),
        F.percentile(F.col("minutes"), F.lit(0.5), F.col("n")).alias("_point"),
        F.sum("n").alias("_n"),
    )
    alpha = (1.0 - confidence) / 2.0
    spread = medians.groupBy("cohort").agg(
        F.first("_n").alias("n"),
        F.first("_point").alias("median"),
        F.percentile("_median", F.lit(alpha)).alias("lower"),
        F.percentile("_median", F.lit(1.0 - alpha)).alias("upper"),
        F.count(F.lit(1)).alias("replicates"),
    )
    return spread.select(
        "cohort", F.col("n").cast("long"), F.col("median").cast("double"), F.col("lower").cast("double"),
        F.col("upper").cast("double"), "replicates", F.lit(confidence).alias("confidence"),
    )


# ---- match length regression ------------------------------------------------------

# Share of matches held out for scoring.
HOLDOUT_SHARE = 0.2


def _category(c: str) -> F.Column:
    """Raw text as a category label; null and empty text become ``(missing)``."""
    return F.when(F.coalesce(F.length(c), F.lit(0)) > 0, F.col(c)).otherwise(F.lit("(missing)"))


def length_training_rows(m: DataFrame, seed: int = 17) -> DataFrame:
    """Deduplicated matches with a positive, finite length, their features and their split.

    About ``HOLDOUT_SHARE`` of the matches are held out, chosen by a hash of their id.
    """
    latest = latest_stored(m, ["region", "queue_type", "length", "champion_ids", "banned_champions"])
    length = AF.length_seconds("length")
    rows = latest.select(
        "match_id",
        _category("region").alias("region"),
        _category("queue_type").alias("queue_type"),
        F.coalesce(F.filter("champion_ids", lambda c: c.isNotNull()), F.array().cast("array<string>")).alias("picks"),
        F.coalesce(
            F.filter(F.transform("banned_champions", lambda b: b["championID"]), lambda c: c.isNotNull()),
            F.array().cast("array<string>"),
        ).alias("bans"),
        length.alias("length"),
    ).filter((F.col("length") > 0) & (F.col("length") < F.lit(float("inf"))))
    return rows.withColumn("held_out", F.pmod(F.xxhash64(F.lit(seed), "match_id"), F.lit(10_000)) < 10_000 * HOLDOUT_SHARE)


# The vocabularies hold every champion id that occurs.
_ALL_IDS = 2**31 - 1


def length_features() -> Pipeline:
    """Region and queue one-hot, picks and bans as bags of champions, assembled into ``features``."""
    return Pipeline(
        stages=[
            StringIndexer(inputCols=["region", "queue_type"], outputCols=["_ri", "_qi"], handleInvalid="keep"),
            OneHotEncoder(inputCols=["_ri", "_qi"], outputCols=["_rv", "_qv"], handleInvalid="keep"),
            CountVectorizer(inputCol="picks", outputCol="_pv", minDF=1.0, vocabSize=_ALL_IDS),
            CountVectorizer(inputCol="bans", outputCol="_bv", minDF=1.0, vocabSize=_ALL_IDS),
            VectorAssembler(inputCols=["_rv", "_qv", "_pv", "_bv"], outputCol="features"),
        ]
    )


def _regression() -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol="length", regParam=0.1, elasticNetParam=0.0, solver="normal")


# Ridge penalties tried; the one with the lowest validation error is kept.
REG_PARAMS = (1.0, 30.0, 300.0, 3000.0)


def score_length_model(m: DataFrame, seed: int = 11) -> DataFrame:
    """Fit on the training matches and return every match with its predicted length.

    The feature vocabulary is learnt from the training matches once; the ridge
    penalty is then chosen on a validation split of the training matches only
    (candidate fits run in parallel). ``held_out`` marks the matches the model
    never saw, on which its accuracy is judged.
    """
    rows = length_training_rows(m).checkpoint()
    train = rows.filter(~F.col("held_out"))
    features = length_features().fit(train)
    train_x = features.transform(train).select("features", "length").persist()
    try:
        regression = _regression()
        grid = ParamGridBuilder().addGrid(regression.regParam, list(REG_PARAMS)).build()
        tuner = TrainValidationSplit(
            estimator=regression,
            estimatorParamMaps=grid,
            evaluator=RegressionEvaluator(labelCol="length", metricName="rmse"),
            trainRatio=0.8,
            seed=seed,
            parallelism=len(REG_PARAMS),
        )
        model = tuner.fit(train_x).bestModel
        scored = model.transform(features.transform(rows)).checkpoint()
    finally:
        train_x.unpersist()
    return scored.select(
        "match_id", "region", "queue_type", "length", F.col("prediction").alias("predicted_length"),
        (F.col("prediction") - F.col("length")).alias("error"), "held_out",
    )


# ---- queries over a tables folder -------------------------------------------------


def ward_hotspot_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Eight ward hotspots per cohort, with centre, ward and match counts and share of wards."""
    return hotspot_clusters(read_match_log(spark, tables))


def duration_bootstrap_interval(spark: SparkSession, tables: str) -> DataFrame:
    """95% bootstrap interval of each cohort's median duration in minutes."""
    return bootstrap_median_interval(duration_histogram(read_match_log(spark, tables)))


def match_length_model(spark: SparkSession, tables: str) -> DataFrame:
    """Every deduplicated match with the length predicted from region, queue, picks and bans, held-out ones flagged."""
    return score_length_model(read_match_log(spark, tables))
