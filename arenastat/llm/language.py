"""Language identification in two steps: the language family first, then the language within it.

A linear classifier picks the family. Within a family, every two languages have a linear support
vector machine of their own, and the language that wins most of these duels is predicted. So close
relatives are told apart by what separates just them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.llm.columns import add_columns, send
from arenastat.llm.linear import sigmoid, svm
from arenastat.sources.tables import read_table

# Language codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}

# The classifiers are fitted on up to so many documents of each language and so many in all, but not on fewer than
# the least number of a language that has them.
SAMPLE_PER_LANGUAGE = 500
SAMPLE_IN_ALL = 4000
LEAST_PER_LANGUAGE = 50
# They are trained in no more than so many tasks.
MOST_TASKS = 200

UNKNOWN = "und"

_BUCKETS = 2048
_LETTER = regex.compile(r"\p{L}")


def features(text: str) -> np.ndarray:
    """Square roots of the shares of the text's byte pairs and triples, each hashed to a bucket."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    pairs = data[:-1] * np.uint32(257) + data[1:]
    triples = pairs[:-1] * np.uint32(263) + data[2:]
    found = np.concatenate([
        np.bincount((grams * np.uint32(2654435761)) >> np.uint32(21), minlength=_BUCKETS) / max(1, len(grams))
        for grams in (pairs, triples)
    ])
    return np.append(np.sqrt(found / 2), 1.0).astype(np.float32)


class LanguageModel:
    """Predicts one of the languages it was fitted on, with a score from 0 to 1."""

    def __init__(
        self, members: dict[str, list[str]], families: dict[str, np.ndarray], duels: dict[tuple[str, str], np.ndarray]
    ) -> None:
        """`members` has the languages of each family; the others hold the weights of the classifiers."""
        self.members, self.families, self.duels = members, families, duels

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text; `und` with score 0 for a null text or one without letters."""
        readable = [i for i, text in enumerate(texts) if text and _LETTER.search(text)]
        found, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        if not readable or not self.members:
            return found, scores
        x = np.stack([features(texts[i]) for i in readable])
        names = list(self.members)
        margins = np.stack([x @ self.families[name] for name in names], axis=1)
        best, sure = margins.argmax(axis=1), sigmoid(2 * margins.max(axis=1))
        for number, name in enumerate(names):
            rows, codes = np.flatnonzero(best == number), self.members[name]
            votes = np.zeros((len(rows), len(codes)))
            for (a, b), w in self.duels.items():
                if a in codes:
                    p = sigmoid(2 * (x[rows] @ w))
                    votes[:, codes.index(a)] += (p >= 0.5) + p / len(codes)
                    votes[:, codes.index(b)] += (p < 0.5) + (1 - p) / len(codes)
            for row, vote in zip(rows, votes, strict=True):
                found[readable[row]] = codes[vote.argmax()]
                share = vote.max() / ((len(codes) - 1) * (1 + 1 / len(codes))) if len(codes) > 1 else 1.0
                scores[readable[row]] = float(sure[row] * share)
        return found, scores


def fit(labelled: DataFrame) -> LanguageModel:
    """Fit on rows of (doc_id, text, lang), over a sample drawn by a hash of doc_id.

    Rows without a text or a language are left out. Every other language is learned, from up to
    `SAMPLE_PER_LANGUAGE` documents; where there are many languages, from fewer of each.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").count().orderBy("lang").collect()  # one row for each language
    if not sizes:
        return LanguageModel({}, {}, {})
    each = max(LEAST_PER_LANGUAGE, min(SAMPLE_PER_LANGUAGE, SAMPLE_IN_ALL // len(sizes)))
    # Somewhat more are drawn than needed, so that the draw leaves no language short.
    share = F.create_map(*(F.lit(x) for row in sizes for x in (row.lang, min(1.0, (1.2 * each + 20) / row["count"]))))
    place = F.pmod(F.xxhash64(F.lit("language sample"), "doc_id"), F.lit(2**31)) / 2**31
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    drawn = labelled.withColumn("place", place).where(F.col("place") < F.try_element_at(share, F.col("lang")))
    drawn = drawn.withColumn("rank", rank).where(F.col("rank") <= each).select("doc_id", "text", "lang")

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"x": pa.array([features(t).tobytes() for t in part.column("text").to_pylist()], pa.binary())}

    rows = add_columns(drawn, compute, {"x": T.BinaryType()}).select("doc_id", "lang", "x").orderBy("doc_id", "lang").collect()
    return _trained(labelled.sparkSession, np.stack([np.frombuffer(r.x, np.float32) for r in rows]), [r.lang for r in rows])


def _trained(spark: SparkSession, x: np.ndarray, languages: list[str]) -> LanguageModel:
    """Train one classifier for each family and each pair of languages within one, dealt out to Spark tasks."""
    family = {code: name for name, codes in FAMILIES.items() for code in codes}
    known, of = np.array(languages, dtype=object), np.array([family.get(code, code) for code in languages], dtype=object)
    members = {name: sorted(set(known[of == name])) for name in sorted(set(of))}
    wanted = [(name, None, None) for name in members] + [(n, a, b) for n, codes in members.items() for a, b in combinations(codes, 2)]
    shared = send(spark, (x, known, of))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, known, of = shared()
        for batch in batches:
            for row in batch.to_pylist():
                if row["a"] is None:
                    weights = svm(x, np.where(of == row["family"], 1, -1))
                else:
                    two = (known == row["a"]) | (known == row["b"])
                    weights = svm(x[two], np.where(known[two] == row["a"], 1, -1))
                names = {name: pa.array([row[name]], pa.string()) for name in ("family", "a", "b")}
                yield pa.RecordBatch.from_pydict({**names, "weights": pa.array([weights.tobytes()], pa.binary())})

    kinds = "family string, a string, b string"
    tasks = spark.createDataFrame(wanted, kinds).repartition(min(len(wanted), MOST_TASKS))
    found = [(r, np.frombuffer(r.weights, x.dtype)) for r in tasks.mapInArrow(train, f"{kinds}, weights binary").collect()]
    families = {r.family: w for r, w in found if r.a is None}
    return LanguageModel(members, families, {(r.a, r.b): w for r, w in found if r.a is not None})


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` for each whole text; columns of those names are replaced."""
    shared = send(docs.sparkSession, model)

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        found, scores = shared().predict(part.column("text").to_pylist())
        return {"lang_pred": pa.array(found, pa.string()), "score": pa.array(scores, pa.float64())}

    return add_columns(docs, compute, {"lang_pred": T.StringType(), "score": T.DoubleType()})


def predicted_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of every document, with models that never saw a third of them.

    Documents are held out by a checksum of their id. Returns doc_id, held_out, lang_pred and score.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit(docs.where("not held_out"))
    return predict(docs.select("doc_id", "held_out", "text"), model).drop("text")
