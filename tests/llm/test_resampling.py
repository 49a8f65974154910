"""Importance resampling against counting with plain strings."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from arenastat.llm import resampling


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def buckets(text, longest):
    w = words(text)
    return [zlib.crc32(" ".join(w[i : i + n]).encode()) % 10_000 for n in range(1, longest + 1) for i in range(len(w) - n + 1)]


def expected(docs, target, longest, percent=10, fewest=20):
    s, t = Counter(), Counter()
    for counts, texts in ((s, [d[1] for d in docs]), (t, target)):
        for text in texts:
            counts.update(buckets(text, longest))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    rows = []
    for doc_id, text in docs:
        own = buckets(text, longest)
        weight = math.floor(sum(gain[b] for b in own) / len(own)) if own else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = [r for r, (_, text) in zip(rows, docs) if len(words(text)) >= fewest]
    for rank, row in enumerate(sorted(able, key=lambda r: (-r[3], r[0]))[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_equals_counting_strings(spark, sf0001, longest):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", F.lit(7).alias("weight"))
    target = spark.read.parquet(f"{sf0001}/benchmark.parquet")
    got = sorted(map(tuple, resampling.resample(docs, target, longest).collect()), key=repr)
    assert got == expected([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()], longest)
    assert sum(r[4] is not None for r in got) > 10


def test_odd_texts_ties_and_empty_tables(spark):
    texts = [None, "", "...", "Ärger É a b", "A1-b_C\x00d", "k" * 300_000, "a b " * 40_000]
    same = [(i, "one two " * 10) for i in range(100, 160)]
    rows = list(enumerate(texts)) + same
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([("one a",), (None,)], "text string")
    assert sorted(map(tuple, resampling.resample(docs, target, 2).collect()), key=repr) == expected(rows, ["one a", None], 2)
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0)).count() == len(rows)
    repeated = spark.createDataFrame([(None, "one two " * 10)] * 50, docs.schema)
    assert sorted(r["rank"] for r in resampling.resample(repeated, target).where("rank is not null").collect()) == [1, 2, 3, 4, 5]
