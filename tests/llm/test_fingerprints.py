"""Document fingerprints against exact sets of shingles."""

import random

import pytest
from pyspark.sql import functions as F

from arenastat.llm import fingerprints as fp

RNG = random.Random(2)
LONG = [f"w{RNG.randrange(10**6)}" for _ in range(20_000)]


def compared(spark, pairs):
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string")
    df = fp.add_sketch(fp.add_sketch(df, "a", "x"), "b", "y")
    x, y = F.col("x"), F.col("y")
    return df.select(
        fp.likeness(x, y).alias("like"), fp.containment(x, y).alias("in"), fp.as_text(x).alias("a"), fp.as_text(y).alias("b"),
        "x", "y", fp.merged(x, y).alias("both"),
    ).orderBy("i").collect()


def shingles(text):
    w = text.lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_estimates_are_close(spark):
    half, part, other = " ".join(LONG[5000:15_000]), " ".join(LONG[3000:3800]), " ".join(f"o{i}" for i in range(3000))
    whole = " ".join(LONG)
    rows = compared(spark, [(half, whole), (part, whole), (other, whole), (whole, whole.upper())])
    assert rows[0]["like"] == pytest.approx(0.5, abs=0.05)
    assert [r["in"] for r in rows] == pytest.approx([1, 1, 0, 1], abs=0.01)
    assert rows[3]["like"] == 1 and rows[3]["a"] == rows[3]["b"]


def test_one_limit_holds_for_texts_of_any_length(spark):
    """A short text keeps exactly those hashes that it adds to any longer text, so no rule depends on length."""
    cuts = [5, 12, 20, 40, 100, 400, 3000, 20_000]
    rows = compared(spark, [(" ".join(LONG[:n]), " ".join(LONG)) for n in cuts])
    for n, row in zip(cuts, rows, strict=True):
        assert all(h < fp.LIMIT for h in row.x.hashes) and set(row.x.hashes) <= set(row.y.hashes)
        assert len(row.x.hashes) == pytest.approx((n - 4) * fp.FRACTION, abs=4 * (n * fp.FRACTION) ** 0.5)
    assert min(len(r.x.hashes) for r in rows) < 5


def test_error_against_exact_sets(spark):
    pairs = []
    for n in (60, 240, 1000, 4000):
        for share in (0.2, 0.5, 0.8):
            at = RNG.randrange(10_000)
            one = LONG[at : at + n]
            pairs += [(" ".join(one), " ".join(one[: int(n * share)] + [f"n{i}" for i in range(n - int(n * share))]))] * 1
    for (a, b), row in zip(pairs, compared(spark, pairs), strict=True):
        x, y = shingles(a), shingles(b)
        true = len(x & y) / len(x | y)
        assert row["like"] == pytest.approx(true, abs=4 * (true * (1 - true) / (len(x | y) * fp.FRACTION)) ** 0.5 + 0.02)


def test_parts_merge(spark):
    row = compared(spark, [(" ".join(LONG[:9000]), " ".join(LONG[8996:]))])[0]
    whole = compared(spark, [(" ".join(LONG), "")])[0]
    assert row.both.hashes == whole.x.hashes


def test_odd_texts_columns_and_empty_table(spark):
    rows = compared(spark, [(None, ""), ("", "a"), ("a b", "A  B"), ("x " * 9, "x " * 9), ("a", "b"), ("", "x " * 99)])
    assert [r["like"] for r in rows] == [1, 0, 1, 1, 0, 0]
    assert rows[0]["a"] == rows[0]["b"]
    df = spark.createDataFrame([("a b c", 1, 2, 3)], "text string, words int, shingles int, sketch int")
    made = fp.add_sketch(df, "text", "sketch")
    assert made.columns == df.columns and made.select("words", "shingles").first() == (1, 2)
    assert fp.add_sketch(df.limit(0), "text", "sketch").count() == 0
