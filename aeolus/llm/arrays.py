"""Text as arrays of code points, for the operators that work on characters in bulk."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)  # 2**64 / golden ratio: spreads a product over its high bits


@cache
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")


def letter_points(text: str | None, pad: int) -> np.ndarray:
    """Lower-case letters of ``text`` as code points, all else as spaces, with ``pad`` spaces at both ends."""
    points = code_points((" " * pad) + (text or "").lower() + (" " * pad))
    return np.where(letters()[points], points, np.uint32(32))


def summed_counts(arrays: Iterable[np.ndarray], most: int = 2_000_000) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values over all ``arrays`` and how often each occurs, holding about ``most`` values at a time."""
    values, counts, waiting, size = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

    def merge() -> tuple[np.ndarray, np.ndarray]:
        new, n = np.unique(np.concatenate(waiting), return_counts=True)
        both, place = np.unique(np.concatenate([values.astype(new.dtype), new]), return_inverse=True)
        return both, np.bincount(place, np.concatenate([counts, n]), len(both)).astype(np.int64)

    for array in arrays:
        waiting.append(array)
        size += len(array)
        if size >= most:
            (values, counts), waiting, size = merge(), [], 0
    return merge() if waiting else (values, counts)
