"""Drawing documents that resemble a target corpus, by importance resampling on hashed word n-grams.

Both corpora are counted in buckets of n-grams. A bucket's gain is the logarithm of how much more often the target
uses it; a document's weight is the mean gain of its n-grams. Documents are drawn without replacement by adding
random noise to the weights and taking the highest scores (the Gumbel trick), so the draw needs one pass and no state.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.llm.columns import add_columns, send, slices
from arenastat.llm.components import written
from arenastat.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 1
FEWEST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

# What separates words once A-Z are lower-cased: ASCII other than digits and letters.
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def features(texts: pa.Array, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the texts' runs of 1 to `longest` words, the text each belongs to, and the texts' numbers of words.

    Words are looked up in a dictionary. A run is its first words' number and the next word's, so each distinct run
    is hashed once, continuing the checksum of its first words.
    """
    words = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _BETWEEN_WORDS)
    text = pc.list_parent_indices(words).to_numpy()
    flat = pc.list_flatten(words)
    some = pc.not_equal(flat, "")
    text, coded = text[some.to_numpy(zero_copy_only=False)], pc.dictionary_encode(flat.filter(some))
    word = coded.indices.to_numpy().astype(np.int64)
    names = [w.encode() for w in coded.dictionary.to_pylist()]
    run, sums = word, np.fromiter(map(zlib.crc32, names), np.int64, len(names))
    found, of = [sums[run] % BUCKETS], [text]
    for length in range(2, longest + 1):
        n = max(0, len(text) - length + 1)
        inside = text[:n] == text[length - 1 :][:n]
        pairs = run[:n] * len(names) + word[length - 1 :][:n]
        distinct, places = np.unique(pairs[inside], return_inverse=True)
        first, last = np.divmod(distinct, max(1, len(names)))
        longer = [zlib.crc32(b" " + names[w], s) for s, w in zip(sums[first].tolist(), last.tolist(), strict=True)]
        # A run that would leave its text gets any number: no longer run that starts there is inside either.
        sums, run = np.array(longer, np.int64), np.zeros(n, np.int64)
        run[inside] = places
        found.append(sums[places] % BUCKETS)
        of.append(text[:n][inside])
    return np.concatenate(found), np.concatenate(of), np.bincount(text, minlength=len(texts))


def bucket_counts(docs: DataFrame, longest: int = LONGEST) -> np.ndarray:
    """How many n-grams of all texts fall into each bucket. One row per task and bucket is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in slices(batches):
            total += np.bincount(features(part.column("text"), longest)[0], minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int32()), "n": pa.array(total[used], pa.int64())})

    counts = np.zeros(BUCKETS, np.int64)
    for row in docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its share in the target over that in the source, rounded down."""
    t, s = target.astype(float), source.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS)))).astype(np.int64)


def add_weights(docs: DataFrame, gain: np.ndarray, longest: int = LONGEST) -> DataFrame:
    """Add each text's `n_words`, `n_features` and `weight`, the mean gain of its n-grams rounded down (0 without any)."""
    table = send(docs.sparkSession, gain)

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        buckets, of, n_words = features(part.column("text"), longest)
        order = np.argsort(of, kind="stable") if longest > 1 else slice(None)
        n = np.bincount(of, minlength=part.num_rows)
        ends = np.concatenate(([0], np.cumsum(table()[buckets[order]])))
        bounds = np.concatenate(([0], np.cumsum(n)))
        sums = ends[bounds[1:]] - ends[bounds[:-1]]
        return {k: pa.array(v, pa.int64()) for k, v in
                {"n_words": n_words, "n_features": n, "weight": sums // np.maximum(n, 1)}.items()}

    return add_columns(docs, compute, dict.fromkeys(("n_words", "n_features", "weight"), T.LongType()))


def noise(seed: int, doc_id: Column) -> Column:
    """Gumbel noise in thousandths, rounded down, hashed from seed and id (a null id counts as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(share)))


def ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Add `rank` (from 1) to the highest scores among `eligible` rows, `percent` of them; other rows get null.

    Scores are whole numbers in a range that does not grow with the corpus. Their counts tell, for each score, how
    many rows come before it, so that only rows of one score are put in order by one task. Ties go to the smaller id.
    """
    counts = scored.where("eligible").groupBy(F.col("score").alias("_score")).agg(F.count("*").alias("_n"))
    above = F.coalesce(F.sum("_n").over(Window.orderBy(F.desc("_score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    all_ = F.sum("_n").over(Window.partitionBy())
    places = counts.select("_score", above.alias("_above"), F.floor(all_ * percent / 100).alias("_drawn")).where("_above < _drawn")
    near = scored.join(F.broadcast(places), F.col("eligible") & (F.col("score") == F.col("_score")), "left").drop("_score")
    place = F.col("_above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    candidates = near.where("_above is not null").withColumn("rank", place)
    candidates = candidates.withColumn("rank", F.when(F.col("rank") <= F.col("_drawn"), F.col("rank")).cast("long"))
    others = near.where("_above is null").withColumn("rank", F.lit(None).cast("long"))
    return candidates.unionByName(others).drop("_above", "_drawn")


def resample(
    docs: DataFrame, target: DataFrame, longest: int = LONGEST, percent: int = DRAWN_PERCENT,
    fewest_words: int = FEWEST_WORDS, seed: int = SEED,
) -> DataFrame:
    """Draw `percent` of the documents (doc_id, text) so that they resemble the texts of `target`.

    Returns doc_id, n_features, weight, score and rank for each row; rank is null for those not drawn. Documents with
    fewer than `fewest_words` words are never drawn. A null text has no words. Rows that share a doc_id get the same
    noise, and ranks of their own.
    """
    gain = gains(bucket_counts(target, longest), bucket_counts(docs, longest))
    weighed = add_weights(docs.select("doc_id", "text"), gain, longest).select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise(seed, F.col("doc_id"))).alias("score"),
        (F.col("n_words") >= fewest_words).alias("eligible"),
    )
    return ranked(written(weighed, "weights"), percent).select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document by how much it resembles the benchmark texts, and draw a tenth."""
    return resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
