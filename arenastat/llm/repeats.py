"""Removing passages that occur more than once anywhere in a corpus.

A passage is a window of so many consecutive words. Hashing all windows would cost several times the corpus, so hashes
are first taken at anchors only: shorter windows at the places of a difference cover. Two equal windows, wherever they
start, hold an equal anchor at the same distance from their starts. Only windows that hold a repeated anchor are then
hashed whole, and those found twice are removed.

Documents are dealt out in blocks. A block sends its hashes packed by hash range and is told which of them occur again,
here or elsewhere. It sends each hash at most twice, so a passage that fills a third of the corpus costs no task more
than one row for each block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.llm.columns import slices
from arenastat.llm.components import written
from arenastat.llm.hashing import PieceHasher
from arenastat.llm.shingles import joined
from arenastat.sources.tables import read_table

WINDOW_WORDS = 35

# Places modulo a period such that any two numbers can be shifted, by less than the period, onto two of the places.
DIFFERENCE_COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

# Text of one block, and hashes that are compared in one group.
BLOCK_BYTES = 8_000_000
RANGE_HASHES = 1_000_000

_PACKS = "block long, range long, hashes binary"


class Anchors(NamedTuple):
    """Which shorter windows stand for all windows of a length."""

    window: int
    period: int
    places: tuple[int, ...]
    words: int

    @classmethod
    def of(cls, window: int) -> Anchors:
        """The widest cover that leaves anchors of at least a third of the window, so that few unlike passages share one."""
        period = max(p for p in DIFFERENCE_COVERS if p == 1 or 3 * (p - 1) <= 2 * window)
        return cls(window, period, DIFFERENCE_COVERS[period], window - period + 1)


class Words:
    """The words of several texts in one line, and the hashes of their windows."""

    def __init__(self, texts: list[str | None], hasher: PieceHasher) -> None:
        split = [t.encode("utf-8", "surrogatepass").split() if t else [] for t in texts]
        self.counts = np.fromiter(map(len, split), np.int64, len(split))
        self.words = [w for words in split for w in words]
        self.line, self.starts, self.ends = joined(self.words)
        self.bounds = np.concatenate(([0], np.cumsum(self.counts)))
        first = np.repeat(self.bounds[:-1], self.counts)
        self.place = np.arange(len(self.words)) - first
        self.left = np.repeat(self.counts, self.counts) - self.place
        self.hasher = hasher

    def hashes(self, at: np.ndarray, n: int) -> np.ndarray:
        """Hashes of the windows of n words that start at these words."""
        return self.hasher(self.line, self.starts[at], self.ends[at + n - 1])

    def anchors(self, cover: Anchors) -> np.ndarray:
        on = np.zeros(cover.period, bool)
        on[list(cover.places)] = True
        return np.flatnonzero(on[self.place % cover.period] & (self.left >= cover.words))

    def windows_with(self, anchors: np.ndarray, cover: Anchors) -> np.ndarray:
        """The windows that hold one of these anchors."""
        count = np.zeros(len(self.words) + 1, np.int64)
        count[anchors + 1] = 1
        count = np.cumsum(count)
        start = np.flatnonzero(self.left >= cover.window)
        return start[count[start + cover.period] > count[start]]


def among(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which hashes are in the sorted array `known`."""
    if not len(known):
        return np.zeros(len(hashes), bool)
    return known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes


def packed(block: int, hashes: np.ndarray, ranges: int) -> Iterator[pa.RecordBatch]:
    """A block's hashes by range, in ascending order; a hash that occurs more than once is sent twice."""
    found, n = np.unique(hashes, return_counts=True)
    found = np.repeat(found, np.minimum(n, 2))
    of = (found >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    cuts = np.concatenate(([0], np.flatnonzero(of[1:] != of[:-1]) + 1, [len(of)])) if len(of) else np.zeros(1, np.int64)
    for some in np.split(cuts[:-1], range(1000, len(cuts) - 1, 1000)):
        ends = cuts[np.searchsorted(cuts, some) + 1]
        yield pa.RecordBatch.from_pydict({
            "block": pa.array(np.full(len(some), block), pa.int64()),
            "range": pa.array(of[some].astype(np.int64)),
            "hashes": pa.array([found[a:b].tobytes() for a, b in zip(some, ends, strict=True)], pa.binary()),
        })


def repeated(packs: DataFrame) -> DataFrame:
    """For each block, which of its hashes occur more than once among all: rows (block, hashes)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def told(blocks: list[int], packs: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            found, n = np.unique(np.concatenate(packs), return_counts=True)
            again = found[n > 1]
            own = [np.unique(p[among(p, again)]) for p in packs]
            rows = [(b, p.tobytes()) for b, p in zip(blocks, own, strict=True) if len(p)]
            if rows:
                blocks, hashes = zip(*rows, strict=True)
                yield pa.RecordBatch.from_pydict({"block": pa.array(blocks, pa.int64()), "hashes": pa.array(hashes, pa.binary())})

        now, blocks, packs = None, [], []
        for batch in batches:
            for block, range_, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if range_ != now and packs:
                    yield from told(blocks, packs)
                    blocks, packs = [], []
                now = range_
                blocks.append(block)
                packs.append(np.frombuffer(data, np.uint64))
        if packs:
            yield from told(blocks, packs)

    return packs.repartition("range").sortWithinPartitions("range").mapInArrow(compare, "block long, hashes binary")


def each_block(
    docs: DataFrame, known: DataFrame | None, work: Callable[..., Iterator[pa.RecordBatch]], schema: T.StructType | str
) -> DataFrame:
    """Run `work(block, known hashes, slices of the block's rows)` for each block of rows (block, text, row)."""
    empty = F.lit(None).cast("binary")
    rows = docs.select("block", F.lit(True).alias("is_doc"), empty.alias("hashes"), "text", "row")
    if known is not None:
        none = F.lit(None)
        told = known.select("block", F.lit(False).alias("is_doc"), "hashes", none.cast("string").alias("text"), none.cast(docs.schema["row"].dataType).alias("row"))
        rows = told.unionByName(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead: list[pa.RecordBatch] = []

        def parts() -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                key = batch.column("block").to_numpy() * 2 + batch.column("is_doc").to_numpy(zero_copy_only=False)
                cuts = [0, *(np.flatnonzero(key[1:] != key[:-1]) + 1), len(key)]
                yield from (batch.slice(a, b - a) for a, b in zip(cuts[:-1], cuts[1:], strict=True))

        source = parts()

        def following(block: int, is_doc: bool) -> Iterator[pa.RecordBatch]:
            while (part := ahead.pop() if ahead else next(source, None)) is not None:
                if part.column("block")[0].as_py() != block or part.column("is_doc")[0].as_py() != is_doc:
                    ahead.append(part)
                    return
                yield part

        while (part := ahead.pop() if ahead else next(source, None)) is not None:
            ahead.append(part)
            block = part.column("block")[0].as_py()
            told = [np.frombuffer(h, np.uint64) for p in following(block, False) for h in p.column("hashes").to_pylist()]
            yield from work(block, np.sort(np.concatenate(told)) if told else np.zeros(0, np.uint64), following(block, True))

    return rows.repartition("block").sortWithinPartitions("block", "is_doc").mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from each text the words of every window of `window` words that also starts anywhere else.

    The text becomes the words that are left, joined by single spaces. `n_words`, of the text as it was, and `n_removed`
    are added; own columns of these names are replaced. ASCII white space separates words, which are compared unchanged. All windows are judged on the texts as
    they come in, so every copy of a passage goes. A null text has no words and becomes an empty one. Windows are compared by 64-bit hashes.
    """
    cover = Anchors.of(window)
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    ranges = size // (6 * RANGE_HASHES) + 1
    block = F.pmod(F.xxhash64(*(c for c in ("doc_id", "text") if c in docs.columns)), F.lit(blocks))
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    dealt = docs.select(block.alias("block"), "text", F.struct(F.lit(0), *others).alias("row"))
    hasher = PieceHasher()

    def all_anchors(block: int, known: np.ndarray, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.uint64)]
        for part in parts:
            words = Words(part.column("text").to_pylist(), hasher)
            found.append(words.hashes(words.anchors(cover), cover.words))
        yield from packed(block, np.concatenate(found), ranges)

    def possible_windows(block: int, known: np.ndarray, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.uint64)]
        for part in parts:
            words = Words(part.column("text").to_pylist(), hasher)
            anchors = words.anchors(cover)
            again = anchors[among(words.hashes(anchors, cover.words), known)]
            found.append(words.hashes(words.windows_with(again, cover), window))
        yield from packed(block, np.concatenate(found), ranges)

    counts = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    schema = T.StructType([T.StructField("text", T.StringType()), dealt.schema["row"], *counts])

    def without_repeats(block: int, known: np.ndarray, parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            words = Words(part.column("text").to_pylist(), hasher)
            start = np.flatnonzero(words.left >= window)
            start = start[among(words.hashes(start, window), known)]
            change = np.zeros(len(words.words) + 1, np.int64)
            change[start] += 1
            change[start + window] -= 1
            gone = np.cumsum(change)[:-1] > 0
            removed = np.concatenate(([0], np.cumsum(gone)))[words.bounds]
            kept = []
            for a, b in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
                own = words.words[a:b]
                if gone[a:b].any():
                    own = [own[i] for i in np.flatnonzero(~gone[a:b])]
                kept.append(b" ".join(own).decode())
            yield pa.RecordBatch.from_arrays(
                [pa.array(kept, pa.string()), part.column("row"), pa.array(words.counts), pa.array(np.diff(removed))],
                names=["text", "row", "n_words", "n_removed"],
            )

    anchors = written(repeated(each_block(dealt, None, all_anchors, _PACKS)), "anchors")
    windows = written(repeated(each_block(dealt, anchors, possible_windows, _PACKS)), "windows")
    result = each_block(dealt, windows, without_repeats, schema)
    columns = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c in ("text", *others)]
    return result.select(*columns, "n_words", "n_removed")


def kept_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove repeated passages from every document, and digest what is kept."""
    docs = remove_repeats(read_table(spark, tables, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
