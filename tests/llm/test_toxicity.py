"""The classifier chain on made-up documents, judged on documents that it was not fitted on."""

import random

from arenastat.llm import toxicity

PLAIN = [f"plain{i}" for i in range(300)]
# Invented stand-ins for insults and for spam.
RUDE, SPAM = [f"grumble{i}" for i in range(12)], [f"offer{i}" for i in range(12)]


def documents(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        spam, rude = rng.random() < 0.4, rng.random() < 0.3
        words = rng.choices(PLAIN, k=60) + rng.choices(SPAM, k=6 * spam) + rng.choices(RUDE, k=4 * rude)
        rng.shuffle(words)
        yield seed * 10_000 + i, " ".join(words), int(spam), int(rude)


def test_held_out_documents_are_told_apart(spark):
    known, new = list(documents(500, 1)), list(documents(300, 2))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _, _ in known + new], "doc_id long, text string, p_rude string")
    labels = spark.createDataFrame([(i, s, r) for i, _, s, r in known], "doc_id long, spam int, rude int")
    chain = toxicity.fit(docs, labels, ["spam", "rude"])
    found = {r.doc_id: (r.p_spam, r.p_rude) for r in toxicity.score(docs, chain, ["spam", "rude"]).collect()}
    right = [((found[i][0] >= 0.5) == s, (found[i][1] >= 0.5) == r) for i, _, s, r in new]
    assert sum(a for a, _ in right) >= 0.97 * len(new)
    assert sum(b for _, b in right) >= 0.97 * len(new)


def test_later_models_use_earlier_probabilities(spark):
    known = list(documents(400, 3))
    docs = spark.createDataFrame([(i, t) for i, t, _, _ in known], "doc_id long, text string")
    labels = spark.createDataFrame([(i, s, s) for i, _, s, _ in known], "doc_id long, spam int, again int")
    sample = toxicity.labelled_sample(docs, labels, ["spam", "again"])
    _, held_out = toxicity.trained_link(sample, "spam", [])
    assert sum((p >= 0.5) == s for p, (_, _, s, _) in zip(held_out, known, strict=True)) > 0.95 * len(known)
    later, _ = toxicity.trained_link(sample, "again", [held_out])
    assert later.weights[later.width] > 0.5  # the weight of the first category's probability


def test_probabilities_out_of_fold_do_not_depend_on_own_labels(spark):
    known = list(documents(300, 4))
    docs = spark.createDataFrame([(i, t) for i, t, _, _ in known], "doc_id long, text string")
    labels = spark.createDataFrame([(i, s) for i, _, s, _ in known], "doc_id long, spam int")
    sample = toxicity.labelled_sample(docs, labels, ["spam"]).persist()
    fold = [r.fold for r in sample.orderBy("doc_id").collect()]
    other = sample.withColumn("spam", toxicity.F.when(toxicity.F.col("fold") == 1, 1 - toxicity.F.col("spam")).otherwise(toxicity.F.col("spam")))
    before, after = (toxicity.trained_link(s, "spam", [])[1] for s in (sample, other))
    sample.unpersist()
    same = [b == a for b, a, f in zip(before, after, fold, strict=True) if f == 1]
    assert len(same) > 30 and all(same)
    assert not all(before == after)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "word"), (2, "word " * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (7, 1)], "doc_id long, rude int")
    found = toxicity.score(docs, toxicity.fit(docs, labels, ["rude"]), ["rude"]).collect()
    assert len(found) == 4
    assert all(0 <= r.p_rude <= 1 for r in found)
    assert [r.p_rude for r in found if r.text is None] == [0.0]


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "word")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, rude int")
    chain = toxicity.fit(docs, labels, ["rude"])
    assert [r.p_rude for r in toxicity.score(docs, chain, ["rude"]).collect()] == [0.0]
    assert toxicity.score(docs.limit(0), chain, ["rude"]).collect() == []
