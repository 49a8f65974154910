"""Running totals carried over dates on which a key did not occur."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def carried_running_totals(
    daily: DataFrame,
    groups: Sequence[str],
    date: str,
    key: str,
    n: str = "n",
) -> DataFrame:
    """Totals to date per group, date and key, repeated on every active date after a key's first.

    ``daily`` holds one row per group, date and key with its increment ``n``. The
    result has one row per group, *active* date ``d`` (a date with any row in that
    group) and key first seen on or before ``d``; ``n`` is the sum of the key's
    increments up to ``d``, so it never falls along dates.

    Each total holds from its date until the key's next date, so it is joined with the active dates in between. Active
    dates per group are few (one per calendar day) and are broadcast; the repeated totals, which are many more than the
    increments, are neither shuffled nor sorted.

    ``daily`` is read twice, so it is first written once to the session's
    checkpoint folder (it holds one row per group, date and key, a size set by
    the calendar and the roster, not by the number of matches). Otherwise each
    use would rescan the source.
    """
    g = list(groups)
    counts = daily.checkpoint()
    active = counts.select(*g, date).distinct()
    dates = Window.partitionBy(*g, key).orderBy(date)
    upto = dates.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = counts.select(
        *g,
        key,
        F.col(date).alias("_from"),
        F.lead(date).over(dates).alias("_next"),
        F.coalesce(F.sum(F.col(n).cast("long")).over(upto), F.lit(0)).alias(n),
    )
    carried = totals.join(F.broadcast(active), g).filter(
        (F.col(date) >= F.col("_from")) & (F.col("_next").isNull() | (F.col(date) < F.col("_next")))
    )
    return carried.select(*g, date, key, n)
