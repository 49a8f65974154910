"""Near-duplicate vectors by an inverted multi-index.

The halves of the vectors are clustered apart, and each pair of a left and a right centre is a cell. A vector
looks for its neighbours in the cells nearest to it, taken in the order of the summed distances of both
halves. How many cells it visits follows from a target recall, measured on the neighbours that a sample has
among all vectors and on made neighbours that are just similar enough, as real ones may be too rare to tell.
What is found there is confirmed by the cosine in double precision.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.llm.columns import add_columns, send, slices
from arenastat.llm.components import components, whole_groups, written
from arenastat.sources.tables import read_table

SIMILAR = 0.9

# Vectors for fitting the centres and for made neighbours, and vectors whose neighbours among all rows are looked up.
SAMPLE_VECTORS = 8192
SAMPLE_QUERIES = 256
TARGET_RECALL = 0.999

# A cell should hold so many vectors, until there are as many centres for a half as allowed.
CELL_VECTORS = 32
MOST_CENTRES = 256
# So many of a cell's vectors, or of those that visit it, meet in one task; more are dealt out to more tasks.
TASK_VECTORS = 4096


def nearest_centres(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of each row to each centre."""
    return (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1)


def cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centres of k clusters by k-means; it starts from evenly spaced rows and keeps a centre that loses all rows."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)].copy()
    for _ in range(rounds):
        own = nearest_centres(x, centres).argmin(axis=1)
        counts = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, x)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


class MultiIndex:
    """The grid of cells over two codebooks, and the order in which a vector visits them."""

    def __init__(self, sample: np.ndarray, centres: int) -> None:
        self.cut = sample.shape[1] // 2
        self.left, self.right = cluster(sample[:, : self.cut], centres), cluster(sample[:, self.cut :], centres)

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return nearest_centres(x[:, : self.cut], self.left), nearest_centres(x[:, self.cut :], self.right)

    def cells(self, x: np.ndarray) -> np.ndarray:
        left, right = self.distances(x)
        return left.argmin(axis=1) * len(self.right) + right.argmin(axis=1)

    def visits(self, x: np.ndarray, n: int) -> np.ndarray:
        """The n cells with the smallest summed distances.

        With both halves' centres in order of distance, the cell at places (i, j) has (i + 1) * (j + 1) - 1
        cells before it, so only cells where that product is at most n can be visited.
        """
        left, right = self.distances(x)
        by_left, by_right = left.argsort(axis=1), right.argsort(axis=1)
        i, j = np.indices((len(self.left), len(self.right))).reshape(2, -1)
        i, j = i[(i + 1) * (j + 1) <= n], j[(i + 1) * (j + 1) <= n]
        rows = np.arange(len(x))[:, None]
        sums = left[rows, by_left[:, i]] + right[rows, by_right[:, j]]
        best = np.argpartition(sums, min(n, len(i)) - 1, axis=1)[:, :n]
        return by_left[rows, i[best]] * len(self.right) + by_right[rows, j[best]]

    def place(self, left: np.ndarray, right: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """For one vector with these distances, how many cells it visits before each of the given cells."""
        sums = np.sort((left[:, None] + right).ravel())
        return np.searchsorted(sums, left[cells // len(self.right)] + right[cells % len(self.right)], side="left")

    def places(self, x: np.ndarray, others: np.ndarray) -> np.ndarray:
        """For each row of x, how many cells it visits before that of the same row of `others`."""
        found = []
        for left, right, cell in zip(*self.distances(x), self.cells(others), strict=True):
            found.append(np.count_nonzero(left[:, None] + right < left[cell // len(right)] + right[cell % len(right)]))
        return np.array(found, np.int64)


def just_similar(x: np.ndarray) -> np.ndarray:
    """For each row of unit length, one whose cosine with it is `SIMILAR`, in a random direction from it."""
    off = np.random.default_rng(17).normal(size=x.shape)
    off -= (off * x).sum(axis=1, keepdims=True) * x
    off /= np.maximum(1e-12, np.sqrt((off**2).sum(axis=1, keepdims=True)))
    return SIMILAR * x + (1 - SIMILAR**2) ** 0.5 * off


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of unit length in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x**2).sum(axis=1, keepdims=True))


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """For each row: vec_id, embedding, and same, a digest of the vector; null if it can have no neighbours."""

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        found = []
        for value in part.column("embedding"):
            x = value.values.to_numpy(zero_copy_only=False).astype(np.float64) if value.is_valid else np.zeros(0)
            usable = np.isfinite(x).all() and x.any()
            found.append(hashlib.blake2b((x + 0.0).tobytes(), digest_size=16).digest() if usable else None)
        return {"same": pa.array(found, pa.binary())}

    return add_columns(vectors.select("vec_id", "embedding"), compute, {"same": T.BinaryType()})


def fit(nodes: DataFrame, width: int, count: int) -> tuple[MultiIndex, int]:
    """The index, and how many cells to visit for the target recall, on samples drawn by a hash of the id."""
    place = F.pmod(F.xxhash64(F.lit("vector sample"), "node"), F.lit(2**31)) / 2**31
    drawn = nodes.where(place < 1.2 * SAMPLE_VECTORS / max(1, count)).select("embedding").limit(SAMPLE_VECTORS)
    sample = _matrix(drawn.toArrow().column("embedding"), width)
    index = MultiIndex(sample, int(min(MOST_CENTRES, max(1, np.ceil((count / CELL_VECTORS) ** 0.5)))))
    queries = sample[:: max(1, len(sample) // SAMPLE_QUERIES)]
    shared = send(nodes.sparkSession, (index, queries))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, queries = shared()
        left, right = index.distances(queries)
        counts = np.zeros(len(index.left) * len(index.right), np.int64)
        for part in slices(batches):
            x = _matrix(part.column("embedding"), width)
            cosines, cells = queries @ x.T, index.cells(x)
            for query in np.flatnonzero((cosines >= SIMILAR).any(axis=1)):
                near = cells[(cosines[query] >= SIMILAR) & (cosines[query] < 1 - 1e-12)]
                np.add.at(counts, index.place(left[query], right[query], near), 1)
        hit = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"place": pa.array(hit, pa.int64()), "n": pa.array(counts[hit], pa.int64())})

    found = nodes.select("embedding").mapInArrow(places, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    rows = sorted((r.place, r.n) for r in found.collect())  # at most one row for each cell
    cells = len(index.left) * len(index.right)
    needed = int(np.quantile(index.places(sample, just_similar(sample)), TARGET_RECALL, method="higher")) + 1
    if rows:
        reached = np.cumsum([n for _, n in rows])
        needed = max(needed, rows[int(np.searchsorted(reached, TARGET_RECALL * reached[-1]))][0] + 1)
    return index, int(min(cells, max(16, 1.25 * needed)))


def _meetings(nodes: DataFrame, index: MultiIndex, visits: int, width: int) -> DataFrame:
    """Vectors dealt to the tasks in which they meet: rows (place, node, copies, embedding, visitor)."""
    shared = send(nodes.sparkSession, index)

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        x = _matrix(part.column("embedding"), width)
        visited = [shared().visits(x[i : i + 500], visits) for i in range(0, len(x), 500)]
        return {"own": pa.array(shared().cells(x), pa.int64()), "visited": pa.array(list(np.concatenate(visited)), pa.list_(pa.int64()))}

    placed = written(add_columns(nodes, compute, {"own": T.LongType(), "visited": T.ArrayType(T.LongType())}), "cells")
    visitors = placed.select("node", "copies", "embedding", F.explode("visited").alias("cell"))
    parts = F.ceil(F.count("*") / TASK_VECTORS)
    # At most one row for each cell: small enough for every task.
    held = F.broadcast(placed.groupBy(F.col("own").alias("cell")).agg(parts.alias("held")))
    come = F.broadcast(visitors.select("cell").groupBy("cell").agg(parts.alias("come")))

    def dealt(rows: DataFrame, visitor: bool) -> DataFrame:
        one, all_ = ("come", "held") if visitor else ("held", "come")
        rows = rows.join(held, "cell").join(come, "cell")
        part = F.pmod(F.xxhash64("node"), F.col(one))
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.col(all_) - 1))
        rows = rows.select("node", "copies", "embedding", "cell", part.alias(one), others.alias(all_))
        return rows.select(
            F.xxhash64("cell", "held", "come").alias("place"), "node", "copies", "embedding", F.lit(visitor).alias("visitor")
        )

    own = placed.select("node", "copies", "embedding", F.col("own").alias("cell"))
    return dealt(own, False).unionByName(dealt(visitors, True)).repartition("place").sortWithinPartitions("place")


def _links_of(found: np.ndarray) -> Iterator[tuple[int, int]]:
    """Enough of the links (row, column) of a matrix to connect what they all connect."""
    group = np.arange(found.shape[1])
    for row in np.flatnonzero(found.any(axis=1)):
        columns = np.flatnonzero(found[row])
        groups, first = np.unique(group[columns], return_index=True)
        for column in columns[first]:
            yield row, column
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]


def find_links(nodes: DataFrame, width: int, count: int) -> DataFrame:
    """Rows (a, b, n): a link between a and b, or, where b is null, n vectors that a is linked to."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "place"):
            node, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
            visitor, x = table.column("visitor").to_numpy(), _matrix(table.column("embedding"), width)
            a, b, n = [], [], []
            for at, end in zip(bounds[:-1], bounds[1:], strict=True):
                own, came = (at + np.flatnonzero(visitor[at:end] == v) for v in (False, True))
                for some in np.split(came, range(1024, len(came), 1024)):
                    near = (x[some] @ x[own].T >= SIMILAR) & (node[some][:, None] != node[own])
                    rows = np.flatnonzero(near.any(axis=1))
                    a += node[some[rows]].tolist()
                    b += [None] * len(rows)
                    n += (near[rows] @ copies[own]).tolist()
                    links = list(_links_of(near))
                    a += [int(node[some[i]]) for i, _ in links]
                    b += [int(node[own[j]]) for _, j in links]
                    n += [0] * len(links)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (a, b, n)], names=["a", "b", "n"])

    index, visits = fit(nodes, width, count)
    return _meetings(nodes, index, visits, width).mapInArrow(compare, "a long, b long, n long")


def near_vectors(vectors: DataFrame) -> DataFrame:
    """Link vectors (vec_id, embedding) with a cosine of at least `SIMILAR`, whatever else their rows hold.

    Returns a row for each row: vec_id, n_links (other rows linked directly), component_id (the smallest vec_id
    reachable by links) and kept, which is true for the row of that id. Equal vectors are compared once for all
    of them. Vectors of different lengths are not linked; each length has an index of its own. A vector that is null,
    zero, or has null or non-finite components is linked with nothing.
    """
    rows = written(distinct_vectors(vectors), "vectors")
    usable = rows.where("same is not null and vec_id is not null")
    same = usable.groupBy("same").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = written(
        usable.select("same", "vec_id", "embedding").join(same, "same").where("vec_id = node").dropDuplicates(["node"])
        .select("node", "copies", F.size("embedding").alias("width"), "embedding"), "nodes",
    )
    found = vectors.sparkSession.createDataFrame([], "a long, b long, n long")
    for width, count in nodes.groupBy("width").count().where("count > 1").orderBy("width").collect():
        alike = nodes.where(F.col("width") == width).drop("width")
        found = found.unionByName(written(find_links(alike, width, count), "links"))
    linked = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("near"))
    groups = components(found.where("b is not null").select("a", "b"))
    known = same.join(linked, "node", "left").join(groups, "node", "left").select(
        "same", (F.col("copies") - 1 + F.coalesce("near", F.lit(0))).alias("links"), F.coalesce("component", "node").alias("group")
    )
    component = F.coalesce("group", "vec_id")
    return rows.select("vec_id", "same").join(known, "same", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vectors(read_table(spark, tables, "embeddings"))
