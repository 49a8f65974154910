"""Source mixing: exact Poisson draws, shares near the targets, the same draws for any partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arenastat.llm import mixing

SCHEMA = "doc_id long, source string, copy string"


def docs(spark, sizes):
    rows = [(i, s, "own") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(rows, SCHEMA)


def test_poisson_inverts_the_distribution(spark):
    cases = [(m, u) for m in (0.0, 0.01, 0.7, 3.0, 40.0, 900.0) for u in (0.0, 0.2, 0.5, 0.9, 0.999999)]
    rows = spark.createDataFrame(cases, "m double, u double").select("m", "u", mixing.poisson(F.col("m"), F.col("u")).alias("n"))
    for m, u, n in rows.collect():
        below = [math.exp(k * math.log(m) - m - math.lgamma(k + 1)) if m else float(k == 0) for k in range(n + 1)]
        assert sum(below[:n]) <= u + 1e-9 and sum(below) > u - 1e-9


def test_shares_follow_the_weights(spark):
    sizes = {"large": 12_000, "small": 2_000, None: 1_000}
    mixed = mixing.mix_sources(docs(spark, sizes), {"large": 1, "small": 3})
    counts = Counter(r.source for r in mixed.collect())
    assert set(counts) == {"large", "small"}
    assert counts["small"] / sum(counts.values()) == pytest.approx(0.75, abs=0.02)
    assert sum(counts.values()) == pytest.approx(15_000, rel=0.05)


def test_default_weights_are_square_roots(spark):
    counts = Counter(r.source for r in mixing.mix_sources(docs(spark, {"a": 10_000, None: 2_500})).collect())
    assert counts["a"] / counts[None] == pytest.approx(2, rel=0.08)


def test_draws_do_not_depend_on_partitions(spark):
    table = docs(spark, {"a": 500, "b": 50})
    one, other = (sorted(map(tuple, mixing.mix_sources(table.repartition(n)).collect())) for n in (1, 7))
    assert one == other
    assert one != sorted(map(tuple, mixing.mix_sources(table, seed=1).collect()))


def test_rows_without_id_are_drawn_one_by_one(spark):
    texts = spark.createDataFrame([(None, "a", f"text {i}") for i in range(2000)], "doc_id long, source string, text string")
    equal = spark.createDataFrame([(None, "a", "same")] * 2000, texts.schema)
    for seed in range(3):
        counts = Counter(r.text for r in mixing.mix_sources(texts, seed=seed).collect())
        assert sum(counts.values()) == pytest.approx(2000, rel=0.1)
        assert len(counts) == pytest.approx(2000 * (1 - math.exp(-1)), rel=0.1)
        assert mixing.mix_sources(equal, seed=seed).count() == pytest.approx(2000, rel=0.1)


def test_many_copies_of_one_document(spark):
    table = docs(spark, {"large": 9_999, "small": 1})
    copies = [r["copy"] for r in mixing.mix_sources(table, {"large": 1, "small": 1}).where("source = 'small'").collect()]
    assert len(copies) == len(set(copies)) == pytest.approx(5000, rel=0.08) and min(copies) == 1


def test_odd_rows_and_empty_table(spark):
    rows = spark.createDataFrame([(None, None, None)] * 500 + [(i, "", "x") for i in range(500)], SCHEMA)
    counts = Counter(r.source for r in mixing.mix_sources(rows).collect())
    assert set(counts) == {None, ""} and all(n == pytest.approx(500, rel=0.2) for n in counts.values())
    assert mixing.mix_sources(rows.limit(0)).collect() == []
