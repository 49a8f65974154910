"""Statistics of samples held as frequency tables ``(group..., x, n)``.

Every statistic describes the expanded sample (``x`` repeated ``n`` times) but is
computed from the weights, so it costs as much as the number of bins.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenastat.functions.probability import chi_squared_tail


def weighted_summary(h: DataFrame, groups: Sequence[str], x: str, n: str = "n") -> DataFrame:
    """Per group: ``n``, ``median``, ``mean``, ``min``, ``max`` and the sample ``stddev``.

    The median is the middle value, or the mean of the two middle values when
    the sample size is even. The standard deviation divides by ``n - 1`` and is
    NULL for a single observation. Bins with no observations or without a value are ignored.
    """
    pos = h.filter((F.col(n) > 0) & F.col(x).isNotNull())
    w = Window.partitionBy(*groups)
    total = F.sum(n).over(w)
    mean = F.sum(F.col(n) * F.col(x)).over(w) / total
    centred = pos.select(*groups, x, n, mean.alias("_mean"))
    return centred.groupBy(*groups).agg(
        F.sum(n).cast("long").alias("n"),
        F.percentile(F.col(x), F.lit(0.5), F.col(n)).cast("double").alias("median"),
        F.first("_mean").cast("double").alias("mean"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.sqrt(
            F.try_divide(
                F.sum(F.col(n) * F.pow(F.col(x) - F.col("_mean"), 2)),
                (F.sum(n) - 1).cast("double"),
            )
        ).alias("stddev"),
    )


def empirical_cdf(h: DataFrame, groups: Sequence[str], x: str, n: str = "n") -> DataFrame:
    """The plotted distribution curve: two heights per distinct value.

    With ``N`` a group's size, ``c`` the observations at or below ``x`` and ``n``
    those equal to it, ``cdf_low = (c - n)/(N - 1)`` and ``cdf_high = (c - 1)/(N - 1)``,
    both NULL when ``N = 1``.
    """
    pos = h.filter(F.col(n) > 0)
    running = Window.partitionBy(*groups).orderBy(x).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = F.sum(n).over(running)
    big_n = F.sum(n).over(Window.partitionBy(*groups))
    denom = (big_n - 1).cast("double")
    return pos.select(
        *groups,
        x,
        F.try_divide((c - F.col(n)).cast("double"), denom).alias("cdf_low"),
        F.try_divide((c - 1).cast("double"), denom).alias("cdf_high"),
    )


def ks_p_value(n_a: Column, n_b: Column, statistic: Column) -> Column:
    """Asymptotic two-sided p-value of the two-sample KS statistic, Stephens' small-sample correction.

    ``e = sqrt(n_a n_b / (n_a + n_b))``, ``L = (e + 0.12 + 0.11/e) D``,
    ``p = 2 sum_{k=1..100} (-1)^(k-1) exp(-2 k^2 L^2)``, clamped to [0, 1], and 1 when ``L < 0.2``.
    """
    a = n_a.cast("double")
    b = n_b.cast("double")
    e = F.sqrt(a * b / (a + b))
    lam = (e + F.lit(0.12) + F.lit(0.11) / e) * statistic
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(100)),
        F.lit(0.0),
        lambda acc, k: acc
        + F.pow(F.lit(-1.0), k - 1) * F.exp(F.lit(-2.0) * k * k * lam * lam),
    )
    p = F.least(F.greatest(F.lit(2.0) * series, F.lit(0.0)), F.lit(1.0))
    return F.when(lam < 0.2, F.lit(1.0)).otherwise(p)


def side_by_side(
    h: DataFrame, group: str, x: str, pairs: DataFrame, n: str = "n", pair_keys: Sequence[str] = ()
) -> DataFrame:
    """The counts of each pair's two groups next to each other: ``_na`` and ``_nb`` per pair and value of ``x``.

    ``pairs`` holds ``group_a`` and ``group_b`` plus any ``pair_keys`` shared with ``h``. A value that only one
    side has gets 0 on the other.
    """
    keys = list(pair_keys)
    pos = h.filter(F.col(n) > 0).select(*keys, F.col(group).alias("_g"), x, n)
    # Each pair becomes two rows, one per side, so the table is joined (and read) once.
    sides = pairs.select(
        *keys,
        "group_a",
        "group_b",
        F.explode(
            F.array(
                F.struct(F.col("group_a").alias("_g"), F.lit(True).alias("_is_a")),
                F.struct(F.col("group_b").alias("_g"), F.lit(False).alias("_is_a")),
            )
        ).alias("_side"),
    ).select(*keys, "group_a", "group_b", "_side._g", "_side._is_a")
    joined = pos.join(F.broadcast(sides), [*keys, "_g"], "inner")
    zero = F.lit(0).cast("long")
    both_sides = joined.select(
        *keys,
        "group_a",
        "group_b",
        x,
        F.when(F.col("_is_a"), F.col(n)).otherwise(zero).alias("_na"),
        F.when(~F.col("_is_a"), F.col(n)).otherwise(zero).alias("_nb"),
    )
    pk = [*keys, "group_a", "group_b"]
    return both_sides.groupBy(*pk, x).agg(F.sum("_na").alias("_na"), F.sum("_nb").alias("_nb"))


def ks_two_sample(
    h: DataFrame,
    group: str,
    x: str,
    pairs: DataFrame,
    n: str = "n",
    pair_keys: Sequence[str] = (),
) -> DataFrame:
    """Two-sample Kolmogorov-Smirnov test for each pair of groups of a frequency table.

    ``pairs`` holds ``group_a`` and ``group_b`` (plus any ``pair_keys`` shared with
    ``h``, such as a game type within which groups are compared). The statistic is
    the largest absolute difference between the two empirical distribution
    functions (share of observations at or below ``x``). Pairs where a side has no
    observations give no row.
    """
    pk = [*pair_keys, "group_a", "group_b"]
    both = side_by_side(h, group, x, pairs, n, pair_keys)
    running = Window.partitionBy(*pk).orderBy(x).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*pk)
    cdfs = both.select(
        *pk,
        F.sum("_na").over(running).alias("_ca"),
        F.sum("_nb").over(running).alias("_cb"),
        F.sum("_na").over(whole).alias("n_a"),
        F.sum("_nb").over(whole).alias("n_b"),
    )
    stats = (
        cdfs.filter((F.col("n_a") > 0) & (F.col("n_b") > 0))
        .groupBy(*pk)
        .agg(
            F.first("n_a").cast("long").alias("n_a"),
            F.first("n_b").cast("long").alias("n_b"),
            F.max(F.abs(F.col("_ca") / F.col("n_a") - F.col("_cb") / F.col("n_b"))).alias("statistic"),
        )
    )
    return stats.withColumn("p_value", ks_p_value(F.col("n_a"), F.col("n_b"), F.col("statistic")))


def pairs_frame(spark: SparkSession, pairs: Iterable[tuple[str, ...]], extra: Sequence[str] = ()) -> DataFrame:
    """A small table of compared pairs from a list of ``(..., group_a, group_b)`` tuples."""
    cols = [*extra, "group_a", "group_b"]
    schema = ", ".join(f"{c} string" for c in cols)
    return spark.createDataFrame([tuple(p) for p in pairs], schema)


def weighted_median(freq: DataFrame, groups: Sequence[str], x: str, n: str = "n") -> DataFrame:
    """Exact median per group of a frequency table: the middle value, or the mean of the two middle.

    The running count is a sorted window, so a group with many distinct values
    spills to disk instead of being held in memory.
    """
    pos = freq.filter(F.col(n) > 0)
    running = Window.partitionBy(*groups).orderBy(x).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = pos.select(*groups, x, n, F.sum(n).over(running).alias("_c"), F.sum(n).over(Window.partitionBy(*groups)).alias("_N"))
    lo = F.floor((F.col("_N") + 1) / 2)
    hi = F.floor(F.col("_N") / 2) + 1

    def covers(p: Column) -> Column:
        return (F.col("_c") - F.col(n) < p) & (p <= F.col("_c"))

    picked = c.groupBy(*groups).agg(
        F.max(F.when(covers(lo), F.col(x))).alias("_lo"), F.max(F.when(covers(hi), F.col(x))).alias("_hi")
    )
    return picked.select(*groups, ((F.col("_lo") + F.col("_hi")) / 2.0).cast("double").alias("median"))


def bucketed_median(freq: DataFrame, groups: Sequence[str], x: str, width: float, n: str = "n") -> DataFrame:
    """Exact median per group of a frequency table, with every sorted window bounded.

    A coarse pass over ``width``-wide bins finds, per group, the bins holding
    the middle ranks; the exact values are then ranked only inside those bins.
    Neither step puts all of a group's values into one task: the first sorts
    bins (a range divided by ``width``), the second the values of one bin.
    ``freq`` is read three times, so pass a materialized (checkpointed) table.
    """
    g = list(groups)
    pos = freq.filter((F.col(n) > 0) & F.col(x).isNotNull())
    binned = pos.withColumn("_bin", F.floor(F.col(x) / F.lit(float(width))))
    coarse = binned.groupBy(*g, "_bin").agg(F.sum(n).alias("_bn"))
    upto = Window.partitionBy(*g).orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = coarse.select(
        *g, "_bin", "_bn", F.sum("_bn").over(upto).alias("_c"), F.sum("_bn").over(Window.partitionBy(*g)).alias("_N")
    )
    targets = ranked.select(
        *g,
        "_bin",
        (F.col("_c") - F.col("_bn")).alias("_before"),
        F.explode(
            F.array(
                F.struct(F.lit("lo").alias("_side"), F.floor((F.col("_N") + 1) / 2).alias("_p")),
                F.struct(F.lit("hi").alias("_side"), (F.floor(F.col("_N") / 2) + 1).alias("_p")),
            )
        ).alias("_t"),
    ).filter((F.col("_c") - F.col("_bn") < F.col("_t._p")) & (F.col("_t._p") <= F.col("_c")))
    targets = targets.select(*g, "_bin", F.col("_t._side").alias("_side"), (F.col("_t._p") - F.col("_before")).alias("_k"))
    inside = binned.join(F.broadcast(targets), [*g, "_bin"], "inner")
    within = Window.partitionBy(*g, "_side").orderBy(x).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = inside.select(*g, "_side", "_k", x, n, F.sum(n).over(within).alias("_c"))
    picked = located.filter((F.col("_c") - F.col(n) < F.col("_k")) & (F.col("_k") <= F.col("_c")))
    return picked.groupBy(*g).agg(F.avg(x).cast("double").alias("median"))


def chi_squared_test(
    h: DataFrame, group: str, x: str, pairs: DataFrame, n: str = "n", pair_keys: Sequence[str] = ()
) -> DataFrame:
    """Chi-squared test of homogeneity for each pair of groups of a frequency table of categories ``x``.

    Returns per pair ``n_a`` and ``n_b`` (each side's observations), ``categories`` (distinct values on either
    side), the ``statistic`` without continuity correction, ``p_value`` with ``categories - 1`` degrees of
    freedom and Cramer's V. Pairs where a side has no observations, or with fewer than two categories, give no row.
    """
    pk = [*pair_keys, "group_a", "group_b"]
    counts = side_by_side(h.filter(F.col(n) > 0), group, x, pairs, n, pair_keys)
    whole = Window.partitionBy(*pk)
    totals = counts.select(*pk, "_na", "_nb", F.sum("_na").over(whole).alias("n_a"), F.sum("_nb").over(whole).alias("n_b"))
    share = (F.col("_na") + F.col("_nb")) / (F.col("n_a") + F.col("n_b"))

    def distance(count: str, total: str) -> Column:
        expected = F.col(total) * share
        return F.pow(F.col(count) - expected, 2) / expected

    tests = (
        totals.filter((F.col("n_a") > 0) & (F.col("n_b") > 0))
        .groupBy(*pk, "n_a", "n_b")
        .agg(F.count(F.lit(1)).alias("categories"), F.sum(distance("_na", "n_a") + distance("_nb", "n_b")).alias("statistic"))
        .filter(F.col("categories") >= 2)
    )
    return tests.select(
        *pk, "n_a", "n_b", "categories", "statistic",
        chi_squared_tail(F.col("statistic"), F.col("categories") - 1).alias("p_value"),
        F.sqrt(F.col("statistic") / (F.col("n_a") + F.col("n_b"))).alias("cramers_v"),
    )
