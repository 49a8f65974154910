"""Fill-in-the-middle texts against slicing plain strings, and back."""

import hashlib

from pyspark.sql import functions as F

from arenastat.llm import infill

ODD = ["", None, "a", "<P>", "x <M> y", "<S", "<", "é<", "漢字仮名" * 9, "👩‍👩‍👧 <P", "ab" * 200_000, "é漢a👩" * 60_000, "\x00\n"]


def expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_slicing_and_comes_back(spark):
    rows = [(i, t, "own") for i, t in enumerate(ODD * 8)] + [(None, "without id", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = infill.fill_in_middle(docs)
    got = sorted(map(tuple, infill.texts(made).select("doc_id", "form", "prefix_chars", "middle_chars", "text", "n").collect()), key=repr)
    assert got == sorted(((i, *expected(i, t), len(t or "")) for i, t, _ in rows), key=repr)
    assert {form for _, form, *_ in got} == {"plain", "psm", "spm"}
    digests = {r.doc_id: r for r in infill.digests(made).where("doc_id is not null").collect()}
    for i, text, _ in rows[:-2]:
        assert digests[i].restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
        assert digests[i].output_sha256 == hashlib.sha256(expected(i, text)[3].encode()).hexdigest()
    assert infill.digests(infill.fill_in_middle(docs.limit(0))).count() == 0


def test_all_documents(spark, sf0001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()}
    rows = infill.infill_digests(spark, sf0001).select("doc_id", "n", "form", F.struct("output_sha256", "restored_sha256")).collect()
    assert len(rows) == len(texts)
    for doc_id, n, form, digests in rows:
        want = expected(doc_id, texts[doc_id])
        assert (n, form) == (len(texts[doc_id] or ""), want[0])
        assert tuple(digests) == tuple(hashlib.sha256((t or "").encode()).hexdigest() for t in (want[3], texts[doc_id]))


def test_only_frames_with_a_cut_are_opened():
    text = "é漢a" * 100_000
    frames = infill.Frames.of_text(memoryview(text.encode()))
    assert len(frames.data) > 5 and len(frames) == len(text)
    left, right = frames.cut(150_001)
    assert b"".join(left.read()).decode() == text[:150_001] and b"".join(right.read()).decode() == text[150_001:]
    assert len(set(left.data + right.data) - set(frames.data)) == 2
