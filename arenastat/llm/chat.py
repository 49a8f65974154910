"""Formatting conversations as token ids with a loss mask over what the assistant said.

Turns are rendered into one text between control strings, the text is encoded once, and a token carries
loss if its bytes lie within an assistant's text. Both spans are sorted, so each token's turn is found
by binary search. Control strings inside texts are escaped, so that no text can pose as a turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arenastat.llm.columns import send, slices
from arenastat.llm.tokens import SPLIT_PATTERN

START, TEXT, END = "<|im_start|>", "<|im_text|>", "<|im_end|>"

# A conversation is encoded in parts of whole turns that reach about so many characters.
PART_CHARS = 1_000_000

LOSS_ROLE = "assistant"

_PARTS = "conv_id long, part int, n_turns int, ids array<int>, loss array<boolean>"


def escape(text: str) -> str:
    r"""Put a backslash into every `<|`, and one more where there are some: `<|` to `<\|`, `<\|` to `<\\|`."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class ChatEncoder:
    """Renders and encodes turns; the control strings are tokens of their own, above the vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.control = {c: max(ranks.values()) + 1 + i for i, c in enumerate((START, TEXT, END))}

    def _ready(self) -> None:
        if not hasattr(self, "_encoding"):
            self._encoding = tiktoken.Encoding(
                "chat", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens=self.control
            )
            self.tokens = {i: t for t, i in self.ranks.items()} | {i: c.encode() for c, i in self.control.items()}
            self._lengths = np.array([len(self.tokens.get(i, b"")) for i in range(max(self.tokens) + 1)])

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "control": self.control}

    def encode(self, turns: list[tuple[str, str]]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the rendered turns, and which of them carry loss."""
        self._ready()
        pieces, spans, at = [], [], 0
        for role, text in turns:
            head, body = f"{START}{escape(role)}{TEXT}", escape(text)
            start = at + len(head.encode())
            at = start + len(body.encode())
            if role == LOSS_ROLE:
                spans.append((start, at))
            at += len(END)
            pieces += (head, body, END)
        ids = np.array(self._encoding.encode("".join(pieces), allowed_special="all"), np.int32)
        ends = np.cumsum(self._lengths[ids])
        starts = ends - self._lengths[ids]
        first, last = np.array(spans, np.int64).reshape(-1, 2).T
        turn = np.searchsorted(first, starts, side="right") - 1
        return ids, (turn >= 0) & (ends <= np.append(last, 0)[turn])

    def decode(self, ids: np.ndarray) -> str:
        self._ready()
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode()


def _ordered(turns: DataFrame) -> DataFrame:
    """All turns of a conversation in one task and in order, so that they can be read as a stream."""
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


def format_conversations(turns: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Format conversations, given as rows (conv_id, turn, role, text), for training.

    Returns conv_id, part (from 0), n_turns, ids and loss (a flag for each id). A conversation has one row,
    or, if it is very long, several that hold consecutive turns; no token spans two turns, so joining the
    parts gives what encoding the whole would. Turns are ordered by turn, and equal ones by role and
    text. A null role or text counts as empty; rows without conv_id form a conversation.
    """
    encoder = send(turns.sparkSession, ChatEncoder(ranks))

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, part, held, chars = None, 0, [], 0
        for batch in slices(batches):
            made = []
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))
            for conv, role, text in zip(*columns, strict=True):
                if held and (conv != now or chars >= PART_CHARS):
                    made.append((now, part, len(held), *encoder().encode(held)))
                    part, held, chars = part + 1, [], 0
                if conv != now:
                    now, part = conv, 0
                held.append((role, text))
                chars += len(text)
            if made:
                yield _batch(made)
        if held:
            yield _batch([(now, part, len(held), *encoder().encode(held))])

    return _ordered(turns).mapInArrow(render, _PARTS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    conv, part, n, ids, loss = zip(*rows, strict=True)
    ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
    return pa.RecordBatch.from_pydict({
        "conv_id": pa.array(conv, pa.int64()),
        "part": pa.array(part, pa.int32()),
        "n_turns": pa.array(n, pa.int32()),
        "ids": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids), pa.int32())),
        "loss": pa.ListArray.from_arrays(ends, pa.array(np.concatenate(loss), pa.bool_())),
    })


_DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def digests(formatted: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Read formatted conversations back and digest them, one row each.

    `formatted` comes straight from `format_conversations`, with a conversation's parts in order.
    turns_sha256 covers role and text of each turn, each followed by a line feed; loss_sha256 and
    loss_chars the text under the loss mask; formatted_chars counts the text that the ids stand for.
    """
    encoder = send(formatted.sparkSession, ChatEncoder(ranks))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in slices(batches):
            done = []
            for row in range(batch.num_rows):
                conv, part, _, ids, loss = (batch.column(i)[row] for i in range(5))
                if part.as_py() == 0:
                    done += [state] if state else []
                    state = [conv.as_py(), 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                ids, mask = ids.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False)
                text = encoder().decode(ids)
                for role, said in _TURN.findall(text):
                    state[1] += 1
                    state[2].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False]))))
                for a, b in edges.reshape(-1, 2):
                    said = unescape(encoder().decode(ids[a:b]))
                    state[3] += len(said)
                    state[4].update(said.encode())
                state[5] += len(text)
            if done:
                yield _digest_batch(done)
        if state:
            yield _digest_batch([state])

    return formatted.mapInArrow(read, _DIGESTS)


def _digest_batch(rows: list[list]) -> pa.RecordBatch:
    conv, n, turns, chars, loss, formatted = zip(*rows, strict=True)
    return pa.RecordBatch.from_pydict({
        "conv_id": pa.array(conv, pa.int64()),
        "n_turns": pa.array(n, pa.int64()),
        "turns_sha256": [d.hexdigest() for d in turns],
        "loss_chars": pa.array(chars, pa.int64()),
        "loss_sha256": [d.hexdigest() for d in loss],
        "formatted_chars": pa.array(formatted, pa.int64()),
    })
