"""Frequency tables ``(group..., x, n)``: counting, shares, dense bins and expansion.

A frequency table is the compact form of a sample: after the first aggregate,
the cost of everything here follows the number of bins, not of matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequency(df: DataFrame, groups: Sequence[str], x: str, n: str = "n") -> DataFrame:
    """Rows per group and value of ``x``: a partial aggregate before the shuffle, then a final one."""
    return df.groupBy(*groups, x).agg(F.count(F.lit(1)).alias(n))


def frequency_totals(h: DataFrame, groups: Sequence[str], n: str = "n", total: str = "total") -> DataFrame:
    """Sum of counts per group: the sample size behind each histogram."""
    return h.groupBy(*groups).agg(F.sum(n).cast("long").alias(total))


def with_share(h: DataFrame, groups: Sequence[str], n: str = "n", share: str = "share") -> DataFrame:
    """Add each count over its group's total (NULL when the total is 0)."""
    w = Window.partitionBy(*groups)
    return h.withColumn(share, F.try_divide(F.col(n).cast("double"), F.sum(n).over(w).cast("double")))


def to_percent(share: str = "share") -> "F.Column":
    """A share as a percentage."""
    return F.col(share) * F.lit(100.0)


def sort_histogram(h: DataFrame, groups: Sequence[str], by: str, ascending: bool = True) -> DataFrame:
    """Order a frequency table by group, then by ``by`` (a bin or a count), then by the other columns."""
    key = F.col(by).asc() if ascending else F.col(by).desc()
    rest = [c for c in h.columns if c not in (*groups, by)]
    return h.orderBy(*groups, key, *rest)


def fill_missing_bins(
    h: DataFrame, groups: Sequence[str], x: str, start: int, stop: int, n: str = "n"
) -> DataFrame:
    """Dense bins ``start <= x < stop`` for every group present: gaps get 0, bins outside are dropped.

    Each group's bins are gathered into one map of at most ``stop - start``
    entries and read back along the full range, so the table is read once.
    """
    per_group = h.groupBy(*groups).agg(
        F.map_from_entries(
            F.collect_list(F.when((F.col(x) >= start) & (F.col(x) < stop), F.struct(F.col(x), F.col(n))))
        ).alias("_bins")
    )
    dense = per_group.select(*groups, "_bins", F.explode(F.sequence(F.lit(start), F.lit(stop - 1))).alias(x))
    return dense.select(*groups, x, F.coalesce(F.try_element_at("_bins", F.col(x)), F.lit(0)).cast("long").alias(n))


def repeat_by_frequency(h: DataFrame, keep: Sequence[str], n: str = "n", chunk: int = 4096) -> DataFrame:
    """Expand a frequency table to one row per observation; ``n <= 0`` gives no row.

    A bin is first split into chunks of at most ``chunk`` copies, so no single
    row ever holds an unbounded array and a large bin spreads over many tasks.
    """
    pos = h.filter(F.col(n) > 0)
    chunks = pos.select(
        *keep,
        F.col(n),
        F.explode(F.sequence(F.lit(0), ((F.col(n) - 1) / chunk).cast("long"))).alias("_chunk"),
    )
    sized = chunks.repartition(*keep, "_chunk").withColumn(
        "_copies", F.least(F.lit(chunk).cast("long"), F.col(n) - F.col("_chunk") * chunk).cast("int")
    )
    return sized.select(*keep, F.explode(F.array_repeat(F.lit(1), F.col("_copies"))).alias("_one")).drop("_one")
