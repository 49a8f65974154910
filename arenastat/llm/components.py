"""Connected components of links between rows, and the grouping that finds links."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.sources.scratch import scratch_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the session's checkpoint folder and read it back, which ends its lineage."""
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _smallest(links: DataFrame) -> DataFrame:
    return links.join(links.groupBy("a").agg(F.min("b").alias("m")), "a")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as (node, component); `links` are pairs (a, b) of ids.

    Links are replaced by links to ever smaller neighbours until every id is linked to its component only
    (alternating large-star and small-star steps). Each round keeps at most as many rows as there were links.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before, links = None, written(links, "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("m", "a").alias("b")).distinct()
        near = _smallest(large)
        small = near.select("a", F.col("m").alias("b")).unionByName(near.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
        links = written(small.distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
        before = now


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup rows that come ordered by an integer key: tables of whole groups, with the bounds of each group."""
    held: list[pa.RecordBatch] = []

    def out() -> tuple[pa.Table, np.ndarray]:
        table = pa.Table.from_batches(held).combine_chunks()
        keys = table.column(key).to_numpy()
        return table, np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))

    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        if held and keys[0] != last:
            yield out()
            held = []
        cuts = np.flatnonzero(keys[1:] != keys[:-1])
        if len(cuts):
            held.append(batch.slice(0, cuts[-1] + 1))
            yield out()
            held, batch = [], batch.slice(cuts[-1] + 1)
        held.append(batch)
        last = keys[-1]
    if held:
        yield out()


def stars(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """Components among items 0 to n - 1, as a first item and others of its component.

    `linked(i, left)` tells which of the items `left` are linked to i. It is asked only about items that are
    in no component yet, so a group of near copies takes few comparisons for each item, not one for each pair.
    """
    left = np.arange(n)
    while len(left) > 1:
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            hit = linked(reached.pop(), left)
            if hit.any():
                yield first, left[hit]
                reached.extend(left[hit])
                left = left[~hit]
