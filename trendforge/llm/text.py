"""Small helpers over one text, shared by the operators that run inside tasks."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD = np.uint64(0x9E3779B97F4A7C15)


class Memo(dict):
    """Results of a pure function of short strings, kept between calls.

    Reading a missing key computes it; keys over 64 long, which hardly repeat,
    are not kept. ``trim`` empties the memo once it has
    outgrown ``limit`` entries, which bounds a long-lived worker's memory.
    """

    def __init__(self, compute: Callable, limit: int = 1_000_000):
        super().__init__()
        self._compute = compute
        self._limit = limit

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= 64:
            self[key] = value
        return value

    def trim(self) -> None:
        if len(self) > self._limit:
            self.clear()


def word_hashes(text: str | None) -> np.ndarray:
    """64-bit hashes of the words: runs without ASCII white space, A-Z lower-cased."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(32))) * _ODD
    return (values ^ (values >> np.uint64(29))) * _ODD


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of every run of ``size`` words.

    A shorter text gives one hash of its whole word sequence, a text without
    words (or null) an empty array.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(size, len(words))
    hashed = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        hashed = mix(hashed + words[offset : offset + len(hashed)])
    return np.unique(hashed)
