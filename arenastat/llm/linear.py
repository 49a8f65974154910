"""Small linear classifiers trained with NumPy on a bounded sample."""

from __future__ import annotations

from functools import cached_property

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(np.asarray(x) / 2))


def svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 200) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, classes weighted alike.

    `x` holds rows of length about 1 with a constant as last column; `y` is +1 or -1. Accelerated
    gradient descent over all rows: the same input always gives the same weights. It works in the
    precision of `x`, so that no copy of the rows is made.
    """
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    w = ahead = np.zeros(x.shape[1], x.dtype)
    rate = 1 / (2 * max(1e-9, (share * np.einsum("ij,ij->i", x, x)).sum()) + penalty)
    for step in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = (ahead - rate * (penalty * ahead - 2 * (x.T @ (share * slack * y).astype(x.dtype)))).astype(x.dtype)
        ahead = (new + step / (step + 3) * (new - w)).astype(x.dtype)
        w = new
    return w


def _group_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of groups of neighbouring values, given the groups' sizes; an empty group sums to 0."""
    sums, filled = np.zeros(len(sizes)), sizes > 0
    if len(values):
        sums[filled] = np.add.reduceat(values, (np.cumsum(sizes) - sizes)[filled])
    return sums


class SparseRows:
    """Rows of a 0/1 matrix, each given by the numbers of its columns that hold 1."""

    def __init__(self, rows: list[np.ndarray], width: int) -> None:
        self.shape = len(rows), width
        self.sizes = np.array([len(r) for r in rows], np.int64)
        self.columns = np.concatenate(rows).astype(np.int64) if rows else np.zeros(0, np.int64)

    def times(self, w: np.ndarray) -> np.ndarray:
        return _group_sums(w[self.columns], self.sizes)

    @cached_property
    def _by_column(self) -> tuple[np.ndarray, np.ndarray]:
        rows = np.repeat(np.arange(self.shape[0]), self.sizes)
        return rows[np.argsort(self.columns, kind="stable")], np.bincount(self.columns, minlength=self.shape[1])

    def transposed_times(self, v: np.ndarray) -> np.ndarray:
        rows, sizes = self._by_column
        return _group_sums(v[rows], sizes)


def logistic(x: SparseRows, dense: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights of a logistic regression on sparse 0/1 columns followed by dense ones (Adam over all rows)."""
    width, n = x.shape[1], max(1, len(y))
    w = np.zeros(width + dense.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        off = sigmoid(x.times(w[:width]) + dense @ w[width:]) - y
        slope = np.concatenate((x.transposed_times(off), dense.T @ off)) / n + penalty * w / n**0.5
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        w -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return w
