"""Mixing the sources of a corpus to target weights, by repeating and leaving out documents at random.

Each document is repeated a Poisson number of times. The mean is its source's target repetition rate,
and the draw inverts the distribution at a point hashed from the document's id, so it is the same on
every run and needs no count of what other tasks drew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.sources.tables import read_table

# A mean above this is drawn in parts, each by itself: a sum of Poisson counts is a Poisson count of the summed mean.
MOST_AT_ONCE = 1000

# Up to this many sources, their rates are sent to every task (some tens of MB); beyond, they are joined by a shuffle.
MOST_SOURCES_SENT = 200_000


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) that is hashed from the keys."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0**-53)


def poisson(mean: Column, at: Column) -> Column:
    """The Poisson count at which the distribution function of this mean first exceeds `at`."""
    most = F.ceil(mean + 12 * F.sqrt(mean) + 30).cast("int")
    start = F.struct(F.lit(0.0).alias("below"), (-mean).alias("log_p"), F.lit(0).alias("n"))

    def step(state: Column, k: Column) -> Column:
        below = state["below"] + F.exp(state["log_p"])
        return F.struct(
            below.alias("below"),
            (state["log_p"] + F.log(mean) - F.log(k + 1)).alias("log_p"),
            (state["n"] + F.when(below <= at, 1).otherwise(0)).alias("n"),
        )

    drawn = F.aggregate(F.sequence(F.lit(0), most), start, step, lambda state: state["n"])
    return F.when(mean > 0, drawn).otherwise(0)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None, temperature: float) -> DataFrame:
    """Each source's documents and its mean number of copies, for an expected total as large as the input.

    `weights` are the wanted shares of documents, in any unit; sources that it lacks get none. Without
    it, a source's share is its own size to the power `temperature`. A null source is a source of its own.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("n_docs"))
    if weights is None:
        weight = F.pow(F.col("n_docs").cast("double"), F.lit(temperature))
    else:
        table = F.create_map(*(F.lit(x) for item in weights.items() for x in item))
        weight = F.coalesce(F.try_element_at(table, F.coalesce("source", F.lit(""))).cast("double"), F.lit(0.0))
    sizes = sizes.withColumn("weight", weight)
    totals = sizes.agg(F.sum("n_docs").alias("docs"), F.sum("weight").alias("weights")).first()
    return sizes.select(
        "source", "n_docs", (F.col("weight") * ((totals.docs or 0) / (totals.weights or 1.0)) / F.col("n_docs")).alias("rate")
    )


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5, seed: int = 0
) -> DataFrame:
    """Repeat documents so that the sources meet their weights, and bring all copies into random order.

    Returns the columns of `docs` and `copy`, a number from 1 that tells the copies of a row apart (an own column of that
    name is replaced). Repeated rows with one doc_id are drawn alike. Rows without a doc_id are drawn one by one, those
    that are equal in every column as a group: the sum of their counts is a Poisson count of the summed mean. No array
    holds more than about `MOST_AT_ONCE` copies.
    """
    rates = repetition_rates(docs, weights, temperature).select(F.col("source").alias("_source"), "rate")
    if rates.count() <= MOST_SOURCES_SENT:
        rates = F.broadcast(rates)
    row = F.struct(*(c for c in docs.columns if c != "copy")).alias("row")
    known = docs.where("doc_id is not null").select(row, F.col("doc_id").alias("key"), F.lit(1).cast("long").alias("rows"))
    unknown = docs.where("doc_id is null").select(row).groupBy("row").agg(F.count("*").alias("rows"))
    unknown = unknown.select("row", F.xxhash64("row").cast(docs.schema["doc_id"].dataType).alias("key"), "rows")
    mean = F.col("rate") * F.col("rows")
    parts = F.greatest(F.ceil(mean / MOST_AT_ONCE), F.lit(1).cast("long"))
    dealt = known.unionByName(unknown).join(rates, F.col("row.source").eqNullSafe(F.col("_source"))).select(
        "row", "key", (mean / parts).alias("mean"), F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")
    )
    at = F.when(F.col("part") == 0, uniform(F.lit(seed), F.col("key"))).otherwise(uniform(F.lit(seed), F.col("key"), F.col("part")))
    drawn = dealt.withColumn("n", poisson(F.col("mean"), at)).where("n > 0").select(
        "row", "key", "part", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("nth")
    )
    # A part draws far fewer copies than twice its greatest mean, so the numbers of two parts never meet.
    copies = drawn.select("row", "key", (F.col("part") * (2 * MOST_AT_ONCE) + F.col("nth")).alias("copy"))
    place = F.xxhash64(F.lit(seed + 1), "key", "copy")
    return copies.repartition(place).sortWithinPartitions(place).select("row.*", "copy")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents, mixed so that a source's share follows the square root of its size."""
    return mix_sources(read_table(spark, tables, "documents"))
