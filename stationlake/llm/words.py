"""Word hashes: the numeric form in which texts are compared inside tasks."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def word_hashes(data: bytes | None) -> np.ndarray:
    """64-bit hashes of the words of a UTF-8 text, in order; A-Z count as a-z.

    Words are runs of bytes other than ASCII white space.  None is read as
    an empty text.
    """
    words = (data or b"").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive values (none if there are fewer)."""
    count = len(hashes) - length + 1
    if count <= 0:
        return hashes[:0]
    mixed = hashes[:count].copy()
    for step in range(1, length):
        mixed ^= mixed >> _SHIFT
        mixed *= _SPREAD
        mixed += hashes[step:step + count]
    mixed ^= mixed >> _SHIFT
    mixed *= _SPREAD
    mixed ^= mixed >> np.uint64(32)
    return mixed


def shingles(hashes: np.ndarray, length: int) -> np.ndarray:
    """Sorted distinct hashes of the ``length``-word shingles of a text.

    A text with fewer words has its whole word sequence as one shingle; a
    text without words has none.
    """
    return np.unique(run_hashes(hashes, min(length, max(1, len(hashes)))))
