"""64-bit hashes of many pieces of one byte buffer at once, with NumPy."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, size=256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order looks random."""
    x = values.astype(np.uint64, copy=True)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x ^= x >> np.uint64(33)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(33))


class PieceHasher:
    """Hashes the pieces [start, end) of byte buffers; equal bytes give equal hashes in any buffer.

    A piece's hash is a polynomial in its bytes, taken from prefix sums over the buffer, so its cost
    does not depend on how long the pieces are or how much they overlap.
    """

    def __init__(self) -> None:
        self._up = self._down = np.ones(0, np.uint64)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self._up) <= len(data):
            size = max(4096, 2 * len(data) + 1)
            self._up, self._down = _powers(_BASE, size), _powers(pow(_BASE, -1, 2**64), size)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self._up[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self._down[starts])
