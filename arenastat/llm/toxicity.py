"""Toxicity by a classifier chain: each category's model also sees the probabilities of those before it.

The models are logistic regressions on the words of a text and on the beginnings of its words. While the
chain is trained, earlier probabilities come from models that did not see the document (out of fold),
so later models learn how far to trust them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.llm.columns import add_columns, send
from arenastat.llm.components import written
from arenastat.llm.hashing import PieceHasher
from arenastat.llm.linear import SparseRows, logistic, sigmoid
from arenastat.llm.shingles import joined
from arenastat.sources.tables import read_table

# The chain is fitted on about so many labelled documents.
SAMPLE_DOCUMENTS = 12_000
FOLDS = 4

# Word beginnings of these lengths are features too: they catch inflected forms.
BEGINNINGS = (4, 5, 6)

_BUCKETS = 2**20
_WORD = re.compile(r"\w+")


def features(hasher: PieceHasher, text: str | None) -> np.ndarray:
    """Sorted buckets of the distinct words of a whole text and of their beginnings."""
    words = list({w.encode("utf-8", "surrogatepass") for w in _WORD.findall(text.lower())}) if text else []
    if not words:
        return np.empty(0, np.int32)
    line, starts, ends = joined(words)
    cuts = [(starts, ends)] + [(s := starts[ends - starts > n], s + n) for n in BEGINNINGS]
    hashes = hasher(line, np.concatenate([c[0] for c in cuts]), np.concatenate([c[1] for c in cuts]))
    return np.unique(hashes % np.uint64(_BUCKETS)).astype(np.int32)


def _counts(rows: list[np.ndarray]) -> np.ndarray:
    """How many rows hold each bucket; a row holds a bucket once."""
    found = np.zeros(_BUCKETS, np.int32)
    for row in rows:
        found[row] += 1
    return found


def _telling(rows: list[np.ndarray], y: np.ndarray, least: float = 10.8) -> np.ndarray:
    """Buckets whose presence depends on the label (chi-squared with one degree of freedom, at least three rows)."""
    all_, ones, n = _counts(rows), _counts([r for r, v in zip(rows, y, strict=True) if v]), len(rows)
    p = y.mean() if n else 0.0
    spread = all_ * p * (1 - p) * np.maximum(1e-9, 1 - all_ / max(1, n))
    return np.flatnonzero((all_ >= 3) & ((ones - all_ * p) ** 2 > least * spread))


class LinkModel:
    """One model of the chain: a logistic regression on telling buckets and earlier probabilities.

    Without weights it gives probability 0: nothing is held against a text without evidence.
    """

    def __init__(self, telling: np.ndarray, weights: np.ndarray) -> None:
        self.telling, self.width, self.weights = telling, len(telling), weights
        self.columns = np.full(_BUCKETS, -1, np.int32)  # the column of each telling bucket
        self.columns[telling] = np.arange(self.width)

    @classmethod
    def fit(cls, rows: list[np.ndarray], earlier: np.ndarray, y: np.ndarray) -> LinkModel:
        link = cls(_telling(rows, y), np.empty(0))
        if len(y):
            link.weights = logistic(link._sparse(rows), link._dense(earlier), y)
        return link

    def _sparse(self, rows: list[np.ndarray]) -> SparseRows:
        return SparseRows([(found := self.columns[r])[found >= 0] for r in rows], self.width)

    @staticmethod
    def _dense(earlier: np.ndarray) -> np.ndarray:
        return np.column_stack((earlier, np.ones(len(earlier))))

    def __call__(self, rows: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        if not len(self.weights):
            return np.zeros(len(rows))
        sparse, dense = self.weights[: self.width], self.weights[self.width :]
        return sigmoid(self._sparse(rows).times(sparse) + self._dense(earlier) @ dense)


class ClassifierChain:
    """Predicts the categories in their order, each from the text and the probabilities of those before it."""

    def __init__(self, links: list[LinkModel]) -> None:
        self.links, self.hasher = links, PieceHasher()

    def __call__(self, texts: list[str | None]) -> np.ndarray:
        rows = [features(self.hasher, text) for text in texts]
        found = np.zeros((len(rows), 0))
        for link in self.links:
            found = np.column_stack((found, link(rows, found)))
        return found


def labelled_sample(docs: DataFrame, labels: DataFrame, categories: list[str]) -> DataFrame:
    """Labelled documents drawn by a hash of doc_id: doc_id, x (buckets of the text), the categories and fold.

    Rows that share a doc_id count as one document.
    """
    known = labels.where("doc_id is not null").groupBy("doc_id").agg(*(F.max(c).cast("double").alias(c) for c in categories))
    share = min(1.0, SAMPLE_DOCUMENTS / max(1, known.count()))
    place = F.pmod(F.xxhash64(F.lit("toxicity sample"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    drawn = known.where(place < share).limit(2 * SAMPLE_DOCUMENTS)
    hasher = PieceHasher()

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        return {"x": pa.array([features(hasher, t).tobytes() for t in part.column("text").to_pylist()], pa.binary())}

    labelled = docs.select("doc_id", "text").join(F.broadcast(drawn.select("doc_id")), "doc_id", "left_semi")
    texts = add_columns(labelled, compute, {"x": T.BinaryType()}).groupBy("doc_id").agg(F.min("x").alias("x"))
    fold = F.pmod(F.xxhash64(F.lit("toxicity fold"), "doc_id"), F.lit(FOLDS)).cast("int")
    return texts.join(F.broadcast(drawn), "doc_id").withColumn("fold", fold)


def _views(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The values of a binary column as arrays of buckets, without copies."""
    found = []
    for chunk in column.chunks:
        _, offsets, data = chunk.buffers()
        ends = np.frombuffer(offsets, np.int32)[chunk.offset : chunk.offset + len(chunk) + 1] // 4
        flat = np.frombuffer(data or b"", np.int32)
        found += [flat[start:end] for start, end in zip(ends[:-1], ends[1:], strict=True)]
    return found


def trained_link(sample: DataFrame, category: str, earlier: list[np.ndarray]) -> tuple[LinkModel, np.ndarray]:
    """Train the model of one category, and one for each fold that does not see that fold, each in a task of its own.

    Returns the model and the probabilities out of fold for all documents of the sample, in the order of doc_id;
    `earlier` holds those of the categories before. Documents without a label for the category are not learned from.
    """
    shared = send(sample.sparkSession, earlier)

    def train(table: pa.Table) -> pa.Table:
        order, part = np.argsort(table.column("doc_id").to_numpy()), table.column("part")[0].as_py()
        fold, y = table.column("fold").to_numpy()[order], table.column(category).to_numpy()[order]
        texts = _views(table.column("x"))
        rows = [texts[i] for i in order]
        known = np.column_stack((np.empty((len(rows), 0)), *shared()))
        used, left = np.flatnonzero((fold != part) & ~np.isnan(y)), np.flatnonzero(fold == part)
        link = LinkModel.fit([rows[i] for i in used], known[used], y[used])
        found = {"telling": link.telling, "weights": link.weights, "left": left, "found": link([rows[i] for i in left], known[left])}
        return pa.table({"part": pa.array([part], pa.int32())} | {k: pa.array([v.tobytes()], pa.binary()) for k, v in found.items()})

    copies = sample.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(FOLDS))))  # the last copy leaves out no fold
    kinds = "part int, telling binary, weights binary, left binary, found binary"
    link, places, found = LinkModel(np.empty(0, np.int64), np.empty(0)), [np.empty(0, np.int64)], [np.empty(0)]
    for row in copies.groupBy("part").applyInArrow(train, kinds).collect():
        if row.part == FOLDS:
            link = LinkModel(np.frombuffer(row.telling, np.int64), np.frombuffer(row.weights))
        places.append(np.frombuffer(row.left, np.int64))
        found.append(np.frombuffer(row.found))
    return link, np.concatenate(found)[np.argsort(np.concatenate(places))]


def fit(docs: DataFrame, labels: DataFrame, categories: list[str]) -> ClassifierChain:
    """Fit the chain on the labelled documents, over a sample drawn by a hash of doc_id.

    `labels` has doc_id and a 0/1 column for each category; of repeated ids, the largest label counts.
    A category without labelled documents has probability 0 for every text. Only weights and the sample's
    probabilities reach this process.
    """
    sample = written(labelled_sample(docs, labels, categories), "labelled")
    links, earlier = [], []
    for category in categories:
        link, found = trained_link(sample, category, earlier)
        links.append(link)
        earlier.append(found)
    return ClassifierChain(links)


def score(docs: DataFrame, chain: ClassifierChain, categories: list[str]) -> DataFrame:
    """Add the probability of each category for each whole text, as `p_<category>`; null texts score 0."""
    shared = send(docs.sparkSession, chain)
    names = [f"p_{c}" for c in categories]

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = part.column("text").to_pylist()
        found = shared()(texts) * np.array([[t is not None] for t in texts], float)
        return {name: pa.array(column, pa.float64()) for name, column in zip(names, found.T, strict=True)}

    return add_columns(docs, compute, {name: T.DoubleType() for name in names})


CATEGORIES = ["low_quality", "toxic"]
REJECTED_FROM = 0.5


def score_by_labels(docs: DataFrame, spark: SparkSession, tables: str, labelled: DataFrame | None = None) -> DataFrame:
    """Score `docs` with a chain (low quality, then toxic) fitted on the folder's `labels`.

    The labels are those of `labelled` documents, by default of `docs` themselves.
    """
    labels = read_table(spark, tables, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return score(docs, fit(docs if labelled is None else labelled, labels, CATEGORIES), CATEGORIES)


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document; returns doc_id, the probability of each category and `rejected`."""
    scored = score_by_labels(read_table(spark, tables, "documents").select("doc_id", "text"), spark, tables)
    return scored.drop("text").withColumn("rejected", F.col("p_toxic") >= REJECTED_FROM)
