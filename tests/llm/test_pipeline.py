"""The corpus pipeline on a small folder: every stage takes effect on what the stage before kept."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from arenastat.llm import tokens
from arenastat.sources.tables import read_table


def test_stages(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns, name
        now = docs.count()
        assert 0 < now and (now < before or name in ("secrets", "source mixing")), name
        before = now
    ranks = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE))
    encoded = corpus_pipeline.encode(spark, docs, sf0001)
    back = tokens.decode(encoded, ranks).select("doc_id", F.decode("decoded", "utf-8").alias("text"))
    want = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    assert back.exceptAll(want).count() == 0 and back.count() == want.count()


def test_odd_documents(spark, sf0001):
    """Nulls, repeated rows, no rows at all and columns that documents do not usually have."""
    rows = [(None, None, None, None, None, 1), (1, "", "en", "a", 0, 2), (1, "", "en", "a", 0, 2), (2, "x " * 50_000, None, None, None, None)]
    odd = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, rate int")
    for table in (odd, odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, sf0001).count() <= 40


def test_clean_documents_stay_when_nothing_is_labelled(spark, tmp_out):
    docs = spark.createDataFrame([(1, "a clean text"), (2, ""), (3, None)], "doc_id long, text string")
    for labelled in ([], [(7, 1, 1)]):
        tables = f"{tmp_out}/{len(labelled)}"
        spark.createDataFrame(labelled, "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
        assert corpus_pipeline.drop_toxic(spark, docs, tables).count() == 3


def test_documents_four_fifths_alike_are_near_duplicates(spark, sf0001):
    words = [f"w{i}" for i in range(204)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:184] + [f"v{i}" for i in range(20)])), (3, " ".join(words[:170] + [f"u{i}" for i in range(34)]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")  # the second is 180 / 220 like the first, the third 166 / 234
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, sf0001).collect()) == [1, 3]
