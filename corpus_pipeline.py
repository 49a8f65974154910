"""Prepares a corpus for training: from raw documents to token ids, in stages that are each written out.

A stage takes (spark, docs, tables) and works on all documents that the stage before kept. Every stage but
the last returns the columns of `documents`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arenastat.llm import minhash, mixing, secrets, tokens, toxicity
from arenastat.llm.components import written
from arenastat.sources.tables import read_table


# Documents whose sets of word shingles are so many percent alike are near duplicates.
SIMILAR = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Leave out documents that the classifier chain, fitted on the folder's labels, finds toxic."""
    scored = toxicity.score_by_labels(docs, spark, tables)
    return scored.where(F.col("p_toxic") < toxicity.REJECTED_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return minhash.keep_one_of_each(docs, SIMILAR)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    return secrets.redact(docs, secrets.train(secrets.labelled_samples(docs)))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat and leave out documents so that large sources weigh less, in random order."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Turn the texts into token ids; returns doc_id, lang, source, n_tokens and ids."""
    ranks = tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE))
    encoded = tokens.encode(docs.select("doc_id", "lang", "source", "text"), ranks).drop("text")
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each stage's result to shared storage."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
