"""Words and hashed word shingles of a text."""

from __future__ import annotations

import numpy as np

from arenastat.llm.hashing import PieceHasher


def joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words joined by single spaces, as an array of bytes, with the start and end of each word."""
    line = np.frombuffer(b" ".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    return line, ends - lengths, ends


def shingle_hashes(hasher: PieceHasher, text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the runs of `width` words. ASCII white space separates words; A-Z count as a-z.

    A text with fewer words gives one hash of them all; a null text, or one without words, none.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    line, starts, ends = joined(words)
    if not words:
        return np.empty(0, np.uint64)
    width = min(width, len(starts))
    return np.unique(hasher(line, starts[: len(starts) - width + 1], ends[width - 1 :]))
