"""Operators run where workers cannot import this package: only the process that plans the work has it on its path."""

import os
import subprocess
import sys
import tempfile

import arenastat

PROGRAM = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[4]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate()
spark.sparkContext.setCheckpointDir(sys.argv[3])
missing = lambda rows: [__import__("importlib").util.find_spec("arenastat") is None for _ in rows]
assert all(spark.sparkContext.parallelize([1]).mapPartitions(missing).collect())
from arenastat.llm import infill, language, minhash, repeats, resampling, secrets, tokens, toxicity, urls, vectors
for query in (
    infill.infill_digests, language.predicted_languages, minhash.document_groups, repeats.kept_passages, resampling.resampled_documents,
    secrets.secret_spans, tokens.token_digests, toxicity.toxic_documents, urls.judged_pages, vectors.vector_groups,
):
    assert query(spark, sys.argv[2]).count() > 0, query
from arenastat.llm import chat
turns = spark.createDataFrame([(1, 1, "user", "a"), (1, 2, "assistant", "b")], "conv_id long, turn int, role string, text string")
ranks = tokens.read_vocabulary(__import__("os").environ["TOKENIZER_DIR"] + "/" + tokens.VOCABULARY_FILE)
assert chat.digests(chat.format_conversations(turns, ranks), ranks).count() == 1
"""


def test_no_installed_copy_is_needed(sf0001):
    root = os.path.dirname(os.path.dirname(os.path.abspath(arenastat.__file__)))
    with tempfile.TemporaryDirectory() as folder:
        program = os.path.join(folder, "program.py")
        with open(program, "w") as file:
            file.write(PROGRAM)
        own = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
        done = subprocess.run(
            [sys.executable, program, root, sf0001, f"{folder}/shared"], cwd=folder, env=own, capture_output=True, text=True, timeout=600
        )
    assert done.returncode == 0, done.stderr[-3000:]
