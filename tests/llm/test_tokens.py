"""Token ids against the tiktoken library, and exact round trips."""

import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from arenastat.llm import tokens

TEXTS = [
    None, "", " ", "\n\n  x", "Hello world's  end\r\n\t ok", "naïve café — 東京 🎉🎉", "a" * 5000, "ab" * 3000 + " é",
    "<|endoftext|> is text", "x1y22 333", "   z", "\x00\x01", "long " * 20_000,
]


@pytest.fixture(scope="module")
def ranks():
    return tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("t", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_librarys_and_decode_to_the_text(spark, ranks, library):
    rows = [(i, t, "an own column") for i, t in enumerate([*TEXTS, *TEXTS])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    found = tokens.decode(tokens.encode(docs, ranks), ranks).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokens.decode(tokens.encode(docs, ranks), ranks).collect() == []


@pytest.fixture(scope="module")
def encoder(ranks):
    return tokens.Encoder(ranks)


@settings(max_examples=200, deadline=None)
@given(text=st.text(alphabet=st.characters(exclude_categories=["Cs"]), max_size=60))
def test_any_text(encoder, library, text):
    ids, bounds = encoder.encode([text, None, text])
    want = library.encode_ordinary(text)
    assert ids.tolist() == want + want
    assert bounds.tolist() == [0, len(want), len(want), 2 * len(want)]


def test_perfect_hash_is_minimal(encoder, ranks):
    places = encoder._places(tokens._pieces_hashed(tokens.PieceHasher(), list(ranks)))
    assert sorted(places.tolist()) == list(range(len(ranks)))


def test_ids_stay_right_when_rare_pieces_are_forgotten(monkeypatch, ranks, library):
    monkeypatch.setattr(tokens, "_PIECES_KEPT", 20)
    encoder = tokens.Encoder(ranks)
    for part in range(12):
        texts = [f"the qz{part}x{i}vw of word{i} wörter" for i in range(part, part + 9)] + [None, ""]
        ids, bounds = encoder.encode(texts)
        found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert found == [library.encode_ordinary(t or "") for t in texts]
