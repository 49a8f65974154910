"""Language identification on invented languages, judged on held-out texts."""

import random

from arenastat.llm import language

# Syllables of made-up languages; the first two share most of theirs.
SYLLABLES = {
    "es": "ca do la mi ta ro ña que ción es".split(), "pt": "ca do la mi ta ro nha que ção os".split(),
    "de": "sch ung ein der ich keit über mit".split(), "xx": "か な み と の は に を".split(),
}


def text(lang, rng, words=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(4)
    rows = [(i, text(lang, rng), lang) for i, lang in enumerate(list(SYLLABLES) * 150)]
    known = spark.createDataFrame(rows[:300], "doc_id long, text string, lang string")
    new = spark.createDataFrame([(i, t, "own") for i, t, _ in rows[300:]], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language.predict(new, language.fit(known)).collect()}
    right = sum(found[i].lang_pred == lang for i, _, lang in rows[300:])
    assert right >= 0.97 * 300
    assert all(0 <= r.score <= 1 for r in found.values())


def test_every_language_is_learned(spark):
    rng = random.Random(5)
    codes = [f"q{i:02}" for i in range(40)]  # made-up languages, each with syllables of its own
    own = {code: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(6)] for code in codes}
    rows = [(i, " ".join(rng.choices(own[code], k=60)), code) for i, code in enumerate(codes * 12)]
    known = spark.createDataFrame(rows[:400], "doc_id long, text string, lang string")
    new = spark.createDataFrame([(i, t) for i, t, _ in rows[400:]], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.predict(new, language.fit(known)).collect()}
    assert set(found.values()) == set(codes)
    assert sum(found[i] == code for i, _, code in rows[400:]) >= 0.95 * 80


def test_odd_texts(spark):
    known = spark.createDataFrame([(1, "der ein ich", "de"), (1, None, "de"), (2, "x", None)], "doc_id long, text string, lang string")
    texts = [None, "", "123 !", "a", "der " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.predict(docs, language.fit(known)).collect()}
    assert found == {0: "und", 1: "und", 2: "und", 3: "de", 4: "de"}
    assert language.predict(docs.limit(0), language.fit(known.limit(0))).collect() == []
    assert {r.lang_pred for r in language.predict(docs, language.fit(known.limit(0))).collect()} == {"und"}
