"""Summaries of numbers that can be merged and still tell any quantile, each a sorted list of values with weights.

A summary keeps every value while there are few. Beyond ``POINTS`` it keeps one value for each equal share of the weight, so
a merge moves a quantile by at most 1 / ``POINTS`` of the numbers.
"""

from __future__ import annotations

import numpy as np

POINTS = 1000


def _pack(values: np.ndarray, weights: np.ndarray) -> bytes:
    order = np.argsort(values, kind="stable")
    values, weights = values[order].astype("<f8"), weights[order].astype("<i8")
    if len(values) > 2 * POINTS:
        upto = np.cumsum(weights)
        # the last number of each share stands for it
        ends = np.unique(np.searchsorted(upto, np.linspace(0, upto[-1], POINTS + 1)[1:] - 1e-6))
        ends[-1] = len(values) - 1
        values, weights = values[ends], np.diff(upto[ends], prepend=0)
    return values.tobytes() + weights.astype("<i8").tobytes()


def _unpack(summary: bytes) -> tuple[np.ndarray, np.ndarray]:
    half = len(summary) // 2
    return np.frombuffer(summary[:half], "<f8"), np.frombuffer(summary[half:], "<i8")


def summarize(values: np.ndarray) -> bytes:
    return _pack(np.asarray(values, float), np.ones(len(values), np.int64))


def merge(summaries: list[bytes]) -> bytes:
    if len(summaries) == 1:
        return summaries[0]
    parts = [_unpack(s) for s in summaries]
    return _pack(np.concatenate([v for v, _ in parts]), np.concatenate([w for _, w in parts]))


def size(summary: bytes) -> int:
    """How many numbers were summarised."""
    return int(_unpack(summary)[1].sum())


def quantile(summary: bytes, share: float) -> float:
    """The number at place ``share`` of all in ascending order, rounded up; exact while there were few."""
    values, weights = _unpack(summary)
    upto = np.cumsum(weights)
    return float(values[min(np.searchsorted(upto, np.ceil(share * upto[-1] - 1e-9)), len(values) - 1)])
