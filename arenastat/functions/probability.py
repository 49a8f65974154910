"""Tail probabilities as column expressions, accurate far into the tail."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Below this value the complementary error function comes from the series of its complement, from here on from the
# continued fraction. Both then reach double precision within TERMS steps.
_SPLIT = 2.0
_TERMS = 80


def complementary_error(x: Column) -> Column:
    """``erfc(x)`` for ``x >= 0``: twice the chance that a normal variable with variance 1/2 exceeds ``x``."""
    series = F.aggregate(
        F.sequence(F.lit(1), F.lit(_TERMS)),
        F.struct(x.alias("term"), x.alias("sum")),
        lambda acc, k: F.struct(
            (acc["term"] * 2.0 * x * x / (2.0 * k + 1.0)).alias("term"),
            (acc["sum"] + acc["term"] * 2.0 * x * x / (2.0 * k + 1.0)).alias("sum"),
        ),
        lambda acc: acc["sum"],
    )
    fraction = F.aggregate(F.sequence(F.lit(_TERMS), F.lit(1)), x, lambda acc, k: x + k / 2.0 / acc)
    density = F.exp(-x * x) / math.sqrt(math.pi)
    return F.when(x < _SPLIT, 1.0 - 2.0 * density * series).otherwise(density / fraction)


def normal_two_sided(z: Column) -> Column:
    """The chance that a standard normal variable is at least as far from 0 as ``z``, in either direction."""
    return complementary_error(F.abs(z) / math.sqrt(2.0))


def chi_squared_tail(x: Column, freedom: Column) -> Column:
    """The chance of at least ``x`` in the chi-squared distribution with ``freedom`` (a whole number above 0) degrees.

    For whole degrees of freedom the tail is a finite sum of positive terms, plus an error function term where
    they are odd. Terms are kept as logarithms, so that none under- or overflows before it is added.
    """
    y = x.cast("double") / 2.0
    odd = freedom % 2 == 1
    half = F.when(odd, 0.5).otherwise(0.0)
    terms = F.floor(freedom / 2)
    first = F.when(odd, F.log(y) / 2.0 + math.log(2.0 / math.sqrt(math.pi))).otherwise(0.0) - y
    total = F.aggregate(
        F.sequence(F.lit(1).cast("long"), F.greatest(terms, F.lit(1).cast("long"))),
        F.struct(first.alias("log"), F.lit(0.0).alias("sum")),
        lambda acc, k: F.struct(
            (acc["log"] + F.log(y / (k + half))).alias("log"), (acc["sum"] + F.exp(acc["log"])).alias("sum")
        ),
        lambda acc: acc["sum"],
    )
    tail = F.when(odd, complementary_error(F.sqrt(y))).otherwise(0.0) + F.when(terms > 0, total).otherwise(0.0)
    return F.when(y <= 0, 1.0).otherwise(F.least(tail, F.lit(1.0)))
