"""Near-duplicate documents against a comparison of every two sets of shingles."""

import random
import re

import pytest

from arenastat.llm import minhash

SCHEMA = "doc_id long, text string, source string, n_chars long, row string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """doc_id -> (n_shingles, smallest reachable doc_id), by comparing all pairs."""
    sets = {i: shingles(text) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def texts():
    rng = random.Random(3)
    words = [f"w{i}é" if i % 9 == 0 else f"Word{i}" for i in range(400)]
    bases = [[rng.choice(words) for _ in range(rng.choice([3, 5, 6, 40, 200, 900]))] for _ in range(40)]
    out = [" ".join(b) for b in bases]
    for b in bases[:25]:
        for edits in (0, 1, 2, 4, 8):
            near = list(b)
            for _ in range(edits):
                near[rng.randrange(len(near))] = rng.choice(words)
            out.append("\n ".join(near).upper() if edits == 1 else "\t".join(near))
    chain = [f"c{i}" for i in range(400)]  # each link differs by a few more words at its end
    out += [" ".join(chain[5 * i : 300 + 5 * i]) for i in range(12)]
    out += [None, "", "  \n\x0b", "one", "ONE", "one two", "a b c d", "a b c d e", "x " * 30_000]
    rng.shuffle(out)
    return list(enumerate(out, start=5))


def frame(spark, rows, parts=5):
    return spark.createDataFrame([(i, t, "s", 1, "clash") for i, t in rows], SCHEMA).repartition(parts)


def test_groups_equal_those_of_all_pairs(spark):
    rows = texts()
    found = {r.doc_id: r for r in minhash.near_duplicates(frame(spark, rows)).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == expected(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found.values())


def test_large_clusters_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(minhash, "CLUSTER_PART", 4)
    monkeypatch.setattr(minhash, "MOST_MEMBERS_SENT", 0)
    rows = texts()
    found = minhash.near_duplicates(frame(spark, rows)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected(rows)


def test_keeps_one_of_each_group_with_all_columns(spark):
    text = " ".join(f"t{i}" for i in range(60))
    rows = [(3, text), (9, text + " more"), (1, "alone"), (1, "alone"), (None, text), (None, None), (12, None)]
    kept = minhash.keep_one_of_each(frame(spark, rows))
    assert kept.columns == ["doc_id", "text", "source", "n_chars", "row"]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=repr) == sorted(
        [(3, text), (1, "alone"), (None, text), (None, None), (12, None)], key=repr
    )


def test_empty_table(spark):
    assert minhash.near_duplicates(frame(spark, [])).collect() == []


def test_estimate_is_close_to_the_similarity():
    a, b = shingles(" ".join(map(str, range(1000)))), shingles(" ".join(map(str, range(100, 1100))))
    hasher = minhash.PieceHasher()
    packed = [minhash.packed(minhash.minima(minhash.shingle_hashes(hasher, " ".join(map(str, r))))) for r in (range(1000), range(100, 1100))]
    assert minhash.estimate(packed[0], packed[1][None])[0] == pytest.approx(len(a & b) / len(a | b), abs=0.1)
