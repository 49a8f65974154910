"""Removal of repeated passages against counting every window."""

import random
from collections import Counter

import pytest

from arenastat.llm import repeats


def expected(texts, window):
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return out


def made_up(seed, window):
    """Texts that share passages of about the window's length at random places, some of them cut, some repeated within."""
    rng = random.Random(seed)
    passages = [[f"p{rng.randrange(10**6)}" for _ in range(n)] for n in (window - 1, window, window + 1, 3 * window)]
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randrange(5)):
            words += [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(30))]
            words += rng.choice(passages)[rng.choice([0, 0, 1, 2]) :]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(words))
    return texts + [None, "", " ", "x", "a " * (2 * window), "a b " * window, "É é " * (window + 1)] + texts[:3]


@pytest.mark.parametrize("window", [1, 2, 5, 12, 35, 50])
def test_equals_counting_windows(spark, window, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(repeats, "RANGE_HASHES", 1_000)
    texts = made_up(window, window)
    docs = spark.createDataFrame([(i, t, "own", 3) for i, t in enumerate(texts)], "doc_id long, text string, block string, n_words int")
    rows = repeats.remove_repeats(docs, window).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.text) for r in rows] == expected(texts, window)
    assert {r.block for r in rows} == {"own"} and sum(r.n_removed for r in rows) > window


def test_all_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").orderBy("doc_id")
    rows = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_removed, r.text) for r in rows] == expected([r.text for r in docs.collect()], 35)


def test_repeated_rows_and_empty_table(spark):
    rows = [(None, "a b c d e f")] * 30 + [(1, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.n_removed, r.text) for r in repeats.remove_repeats(docs, 5).collect()} == {(None, 6, ""), (1, 0, "")}
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_covers_align_every_two_starts():
    for period, places in repeats.DIFFERENCE_COVERS.items():
        for shift in range(period):
            assert any((p + shift) % period in places for p in places)
