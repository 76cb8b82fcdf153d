"""Whole numbers packed into few bytes, for shuffles of very many small entries."""

from __future__ import annotations

import numpy as np


def packed(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of whole numbers, lowest bytes of all first: equal high bytes compress to nothing."""
    return np.ascontiguousarray(values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :size].T).tobytes()


def unpacked(data: bytes, size: int) -> np.ndarray:
    out = np.zeros((len(data) // size, 8), dtype=np.uint8)
    out[:, :size] = np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T
    return out.reshape(-1).view("<i8")


def bucket_of(anchors: np.ndarray, buckets: int) -> np.ndarray:
    return ((anchors.view(np.uint64) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def runs_of(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts."""
    if not len(columns[0]):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(np.r_[True, np.logical_or.reduce([x[1:] != x[:-1] for x in columns])])
