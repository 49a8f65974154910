"""Near-duplicate documents by b-bit MinHash.

A document's signature holds the smallest value of its word shingles under many hash functions. Documents
that agree on a whole band of minima are candidates. Of each minimum only the low bits are kept for
comparing candidates: counting equal ones, corrected for chance, estimates the similarity. Candidates that
may be similar enough form clusters, within which links are confirmed on the full sets of shingles.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.llm.columns import add_columns
from arenastat.llm.components import components, stars, whole_groups, written
from arenastat.llm.hashing import PieceHasher, mix
from arenastat.llm.shingles import shingle_hashes
from arenastat.sources.tables import read_table

# Documents are linked if 100 * |intersection| >= similar * |union| of their sets of five-word shingles.
SIMILAR = 85

# A pair that is just similar enough may miss all bands so often.
MISSED = 1 / 25_000
# Larger bands let fewer unlike pairs meet, but take more minima.
MOST_BAND_SIZE, MOST_MINIMA = 8, 512
BITS = 4
# Candidates are dropped if their estimate is so many standard errors below the limit.
MARGIN_ERRORS = 4

# So many documents of a cluster are compared in one task; a larger cluster is dealt out to more tasks.
CLUSTER_PART = 4096
# Up to this many clustered documents, their ids are sent to every task; beyond, they are joined by a shuffle.
MOST_MEMBERS_SENT = 1_000_000

_PACKED = 64 // BITS
_FACTORS = np.random.default_rng(11).integers(0, 2**63, size=(MOST_MINIMA, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWEST = np.uint64(0x1111111111111111)


class Banding:
    """Bands, minima and least estimate that find pairs of a similarity of at least `similar` percent."""

    def __init__(self, similar: int) -> None:
        share = similar / 100
        for self.size in range(MOST_BAND_SIZE, 0, -1):
            self.bands = 1 if share >= 1 else math.ceil(math.log(MISSED) / math.log1p(-(share**self.size)))
            if self.bands * self.size <= MOST_MINIMA:
                break
        else:
            raise ValueError(f"no bands find pairs that are only {similar} % similar")
        self.minima = math.ceil(self.bands * self.size / _PACKED) * _PACKED
        equal = share + (1 - share) * 2.0**-BITS
        self.least = share - MARGIN_ERRORS * math.sqrt(equal * (1 - equal) / self.minima) / (1 - 2.0**-BITS)

    def keys(self, found: np.ndarray) -> np.ndarray:
        """One hash for each band of minima; keys of different bands differ."""
        bands = found[: self.bands * self.size].reshape(self.bands, self.size) * _FACTORS[: self.size, 0]
        return mix(mix(bands).sum(axis=1) + np.arange(self.bands, dtype=np.uint64)).astype(np.int64)


def minima(shingles: np.ndarray, n: int = MOST_MINIMA) -> np.ndarray:
    """The smallest value of the shingle hashes under each of n hash functions."""
    found = np.full(n, 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(found, (shingles[start : start + 1024] * _FACTORS[:n]).min(axis=1), out=found)
    return found


def packed(found: np.ndarray) -> np.ndarray:
    """The low bits of all minima, 16 minima to a 64-bit number."""
    low = (found & np.uint64(2**BITS - 1)).reshape(-1, _PACKED)
    return np.bitwise_or.reduce(low << (np.arange(_PACKED, dtype=np.uint64) * np.uint64(BITS)), axis=1)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated similarities of packed minima: the share of equal low bits, less what chance gives."""
    off = one ^ others
    off |= off >> np.uint64(2)
    off |= off >> np.uint64(1)
    equal = 1 - np.bitwise_count(off & _LOWEST).sum(axis=-1) / (_PACKED * off.shape[-1])
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def signatures(docs: DataFrame, banding: Banding) -> DataFrame:
    """For each row: doc_id, n_shingles, set_id (a digest of its set; null if empty), bands and packed minima."""
    hasher = PieceHasher()

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        sets = [shingle_hashes(hasher, text) for text in part.column("text").to_pylist()]
        found = [minima(s, banding.minima) for s in sets]
        ids = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        return {
            "n_shingles": pa.array(list(map(len, sets)), pa.int64()),
            "set_id": pa.array(ids, pa.binary()),
            "bands": pa.array([banding.keys(m) for m in found], pa.list_(pa.int64())),
            "packed": pa.array([packed(m).tobytes() for m in found], pa.binary()),
        }

    kinds = {"n_shingles": T.LongType(), "set_id": T.BinaryType(), "bands": T.ArrayType(T.LongType()), "packed": T.BinaryType()}
    return add_columns(docs.select("doc_id", "text"), compute, kinds).drop("text")


def candidate_links(sets: DataFrame, least: float) -> DataFrame:
    """Links between rows (node, bands, packed) that share a band and have an estimate of at least `least`.

    Not all such pairs: within a band's bucket, enough of them to connect what they would connect.
    """
    bucket = Window.partitionBy("band")
    shared = (
        sets.select("node", F.explode("bands").alias("band")).withColumn("n", F.count("*").over(bucket)).where("n > 1").drop("n")
    )
    rows = shared.join(sets.select("node", "packed"), "node").repartition("band").sortWithinPartitions("band", "node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "band"):
            node = table.column("node").to_numpy()
            bits = np.frombuffer(b"".join(table.column("packed").to_pylist()), np.uint64).reshape(len(node), -1)
            start = bounds[:-1][np.diff(bounds) == 2]
            start = start[estimate(bits[start], bits[start + 1]) >= least]
            a, b = [node[start]], [node[start + 1]]
            for at, end in zip(bounds[:-1], bounds[1:], strict=True):
                if end - at > 2:
                    own = bits[at:end]
                    for first, others in stars(end - at, lambda i, left, own=own: estimate(own[i], own[left]) >= least):
                        a.append(np.full(len(others), node[at + first]))
                        b.append(node[at + others])
            yield pa.RecordBatch.from_pydict({"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))})

    return rows.mapInArrow(compare, "a long, b long")


class ShingleSets:
    """Sets of shingles of one group, compared one against many."""

    def __init__(self, sets: list[np.ndarray], similar: int) -> None:
        self.similar = similar
        self.sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        names, places = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(places.astype(np.int32), np.cumsum(self.sizes)[:-1])
        self.marked = np.zeros(len(names), np.int32)
        self._pack(np.arange(len(sets)))

    def _pack(self, items: np.ndarray) -> None:
        self.items, self.flat = items, np.concatenate([self.sets[i] for i in items])
        self.starts = np.cumsum(self.sizes[items]) - self.sizes[items]

    def linked(self, item: int, left: np.ndarray) -> np.ndarray:
        """Which of the sets `left`, in ascending order, are similar enough to the item's."""
        if 2 * len(left) < len(self.items):
            self._pack(left)
        self.marked[self.sets[item]] = 1
        both = np.add.reduceat(self.marked[self.flat], self.starts)[np.searchsorted(self.items, left)]
        self.marked[self.sets[item]] = 0
        return 100 * both >= self.similar * (self.sizes[item] + self.sizes[left] - both)


def confirmed_links(docs: DataFrame, clusters: DataFrame, similar: int) -> DataFrame:
    """Links that hold on the full sets, among documents (doc_id, text) of one cluster (node, component).

    Every two documents of a cluster meet in a task. A cluster beyond `CLUSTER_PART` documents is split into
    parts, and every two parts meet in a task of their own.
    """
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / CLUSTER_PART).alias("parts"))
    members = clusters.join(sizes, "component").withColumnRenamed("node", "doc_id")
    if members.count() <= MOST_MEMBERS_SENT:
        members = F.broadcast(members)
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    others = F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)
    place = F.transform(others, lambda o: F.xxhash64("component", F.least(o, part), F.greatest(o, part)))
    rows = (
        docs.join(members, "doc_id").select("doc_id", "text", F.explode(place).alias("place"))
        .repartition("place").sortWithinPartitions("place", "doc_id")
    )
    hasher = PieceHasher()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, bounds in whole_groups(hashed(batches), "place"):
            ids = group.column("doc_id").to_numpy()
            data = group.column("set").to_pylist()
            for at, end in zip(bounds[:-1], bounds[1:], strict=True):
                sets = ShingleSets([np.frombuffer(d, np.uint64) for d in data[at:end]], similar)
                found = list(stars(end - at, sets.linked))
                if found:
                    yield pa.RecordBatch.from_pydict({
                        "a": np.concatenate([np.full(len(o), ids[at + f]) for f, o in found]),
                        "b": np.concatenate([ids[at + o] for _, o in found]),
                    })

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_hashes(hasher, t).tobytes() for t in batch.column("text").to_pylist()]
            kept = {c: batch.column(c) for c in ("doc_id", "place")}
            yield pa.RecordBatch.from_pydict({**kept, "set": pa.array(sets, pa.large_binary())})

    return rows.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """Group documents (doc_id, text) that are at least `similar` percent alike, directly or through others.

    Returns a row for each row: doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept,
    which is true for the document of that id. Texts with equal sets are compared once for all of them.
    A null text, or one without words, is linked with nothing. Rows that share a doc_id count as one document.
    """
    docs = docs.select("doc_id", "text")
    banding = Banding(similar)
    signed = written(signatures(docs, banding), "signatures")
    full = signed.where("set_id is not null and doc_id is not null")
    nodes = full.groupBy("set_id").agg(F.min("doc_id").alias("node"))
    sets = full.join(nodes, (full.set_id == nodes.set_id) & (full.doc_id == nodes.node), "left_semi").select(
        F.col("doc_id").alias("node"), "bands", "packed"
    )
    clusters = components(candidate_links(sets.dropDuplicates(["node"]), banding.least))
    links = confirmed_links(docs, clusters, similar)
    groups = nodes.join(components(links), "node", "left").select("set_id", F.coalesce("component", "node").alias("group"))
    component = F.coalesce("group", "doc_id")
    return signed.join(groups, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """Drop every document that has a near duplicate with a smaller doc_id in its group, and repeated rows of one id.

    Rows without doc_id stay.
    """
    groups = near_duplicates(docs, similar).where("doc_id is not null").groupBy("doc_id")
    marked = written(groups.agg(F.max("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"), "dropped")
    marks = marked.select(F.col("doc_id").alias("_id"), F.col("kept").alias("_kept"))
    if marked.count() <= MOST_MEMBERS_SENT:
        marks = F.broadcast(marks)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_id")).join(marks, "_id", "left")
    repeated = rows.where("_kept").dropDuplicates(["_id"])
    return rows.where("_kept is null").unionByName(repeated).select("row.*")


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, tables, "documents"))
