"""Byte-level BPE encoding and decoding of whole documents.

Encoding looks a piece of text up in two tiers. A minimal perfect hash over the vocabulary resolves
every piece that is itself a token. Any other piece is merged from its bytes, with a heap of the
possible merges over linked parts. Both directions are exact: decoding gives back the text's bytes.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arenastat.llm.columns import add_columns, send
from arenastat.llm.hashing import PieceHasher, mix
from arenastat.sources.tables import read_table

# How the vocabulary's training split text into pieces; merges never cross a piece.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

# Pieces that a Python worker remembers with their ids, before it forgets the rarer half: bounds its memory.
_PIECES_KEPT = 100_000


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file of lines `base64-token rank`."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PerfectHash:
    """A minimal perfect hash: gives n distinct 64-bit keys the places 0 to n - 1.

    Each level holds a bit per slot; a key settles at the first level where it has a slot to itself,
    and its place is the number of settled slots before it. Other keys get any place, or -1.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.sizes: list[int] = []
        taken = []
        while len(keys):
            size = max(64, 2 * len(keys))
            slots = self._slots(keys, len(self.sizes), size)
            alone = np.bincount(slots, minlength=size) == 1
            self.sizes.append(size)
            taken.append(alone)
            keys = keys[~alone[slots]]
        self.taken = np.concatenate(taken) if taken else np.zeros(0, bool)
        self.places = np.cumsum(self.taken, dtype=np.int64) - 1

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found, base = np.full(len(keys), -1, np.int64), 0
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            slots = base + self._slots(keys[open_], level, size)
            hit = self.taken[slots]
            found[open_[hit]] = self.places[slots[hit]]
            open_ = open_[~hit]
            base += size
        return found


def _pieces_hashed(hasher: PieceHasher, pieces: list[bytes]) -> np.ndarray:
    ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    return hasher(np.frombuffer(b"".join(pieces), np.uint8), np.concatenate(([0], ends[:-1])), ends)


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge the piece's bytes, always the pair of lowest rank and leftmost first, and give the ranks left."""
    n = len(piece)
    after = list(range(1, n + 1))  # where the part that starts here ends; 0 once it has been merged away
    before = list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, left, end = heapq.heappop(heap)
        right = after[left]
        if not right or right >= n or after[right] != end:
            continue  # one of the two parts has changed since
        after[left], after[right] = end, 0
        if end < n:
            before[end] = left
            if (r := ranks.get(piece[left : after[end]])) is not None:
                heapq.heappush(heap, (r, left, after[end]))
        if left and (r := ranks.get(piece[before[left] : end])) is not None:
            heapq.heappush(heap, (r, before[left], end))
    out, at = [], 0
    while at < n:
        out.append(ranks[piece[at : after[at]]])
        at = after[at]
    return out


class Encoder:
    """Encodes texts by a vocabulary of token ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self._hasher = PieceHasher()
        tokens = list(ranks)
        keys = _pieces_hashed(self._hasher, tokens)
        self._places = PerfectHash(keys)
        order = np.argsort(self._places(keys))
        self._tokens = [tokens[i] for i in order]
        self._hasher = PieceHasher()  # without the power tables, which each task makes anew

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "_known"}

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces and append their ids to the task's table."""
        new = [p for p in pieces if p not in self._known]
        raw = [p.encode("utf-8", "surrogatepass") for p in new]
        if not new:
            return
        ids, at = [], self._starts[-1]
        for piece, data, place in zip(new, raw, self._places(_pieces_hashed(self._hasher, raw)).tolist(), strict=True):
            whole = place >= 0 and self._tokens[place] == data
            found = [self.ranks[data]] if whole else merge_bytes(data, self.ranks)
            self._known[piece] = len(self._starts) - 1
            ids += found
            at += len(found)
            self._starts.append(at)
        self._ids.extend(ids)

    def _ids_of(self, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces at these places of the table, one after the other, and where each piece's ids begin and end."""
        starts = np.frombuffer(self._starts, np.int64)
        table = np.frombuffer(self._ids, np.int32) if self._ids else np.zeros(0, np.int32)
        lengths = starts[where + 1] - starts[where]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        return table[np.repeat(starts[where] - ends[:-1], lengths) + np.arange(ends[-1])], ends

    def _forget_rare(self) -> None:
        """Keep only the pieces that came up most."""
        kept = np.sort(np.argsort(-self._uses, kind="stable")[: _PIECES_KEPT // 2])
        ids, ends = self._ids_of(kept)
        pieces = list(self._known)
        self._known = {pieces[old]: new for new, old in enumerate(kept.tolist())}
        self._starts, self._ids = array("q", ends.tobytes()), array("i", ids.tobytes())
        self._uses = self._uses[kept]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all the texts, one after the other, and where each text's ids begin and end."""
        if not hasattr(self, "_known"):
            self._known, self._starts, self._ids = {}, array("q", [0]), array("i")
            self._uses = np.zeros(0, np.int64)
        if len(self._known) > _PIECES_KEPT:
            self._forget_rare()
        split = regex.compile(SPLIT_PATTERN).findall
        found = [split(t) if t else [] for t in texts]
        self._learn(set().union(*found))
        counts = [0, *map(len, found)]
        known = self._known
        where = np.fromiter(map(known.__getitem__, chain.from_iterable(found)), np.int64, sum(counts))
        uses = np.bincount(where, minlength=len(known))
        uses[: len(self._uses)] += self._uses
        self._uses = uses
        ids, ends = self._ids_of(where)
        return ids, ends[np.cumsum(counts)]


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each whole text as an array; a null text counts as empty and has no ids.

    A column that already has the name `ids` is replaced.
    """
    encoder = send(docs.sparkSession, Encoder(ranks))

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        found, bounds = encoder().encode(part.column(text).to_pylist())
        return {ids: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found, pa.int32()))}

    return add_columns(docs, compute, {ids: T.ArrayType(T.IntegerType())})


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that each array of token ids stands for; null ids give no bytes.

    Bytes, not text: ids that were cut or mixed need not form valid UTF-8. Ids outside the
    vocabulary fail the job.
    """
    tokens = [token for token, _ in sorted(ranks.items(), key=lambda item: item[1])]
    if sorted(ranks.values()) != list(range(len(ranks))):
        raise ValueError("ranks must run from 0 without gaps")
    table = send(
        docs.sparkSession,
        (np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)]))
    )

    def compute(part: pa.RecordBatch) -> dict[str, pa.Array]:
        data, ends = table()
        column = part.column(ids)
        found = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        lengths = ends[found + 1] - ends[found]
        bounds = np.concatenate(([0], np.cumsum(lengths)))
        out = data[np.repeat(ends[found] - bounds[:-1], lengths) + np.arange(bounds[-1])]
        offsets = bounds[np.concatenate(([0], np.cumsum(counts)))].astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(out)]
        return {decoded: pa.BinaryArray.from_buffers(pa.binary(), part.num_rows, buffers)}

    return add_columns(docs, compute, {decoded: T.BinaryType()})


def token_digests(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and give the token count and a digest of both results.

    One row per row of `documents`: doc_id, n_tokens, ids_sha256 (of the ids as decimal text joined
    by spaces), decoded_sha256 (of the decoded bytes).
    """
    ranks = read_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    docs = encode(read_table(spark, tables, "documents").select("doc_id", "text"), ranks)
    return decode(docs.drop("text"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
