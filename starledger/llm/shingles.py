"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

from starledger.llm.frames import mix

WIDTH = 5


def shingle_set(text: bytes, width: int = WIDTH) -> np.ndarray:
    """The distinct ``width``-word shingles of a UTF-8 text, as sorted 64-bit hashes.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text
    with fewer words than ``width`` is one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(width, len(words))
    out = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        out = mix(out ^ hashes[i : i + len(out)])
    return np.unique(out)


def common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted arrays of distinct values share."""
    if len(a) > len(b):
        a, b = b, a
    if not len(a):
        return 0
    at = np.searchsorted(b, a)
    at[at == len(b)] = 0
    return int(np.count_nonzero(b[at] == a))
