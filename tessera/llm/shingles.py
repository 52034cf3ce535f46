"""Hashed word shingles of whole texts, as sorted sets of 63-bit numbers."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

CACHED_WORDS = 50_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _WordHashes(dict):
    """Word to 64-bit hash, remembered up to a bounded number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits, so that the order of the results is random in the words."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) >> np.uint64(1)


def shingle_sets(texts: Iterable[str | None], width: int) -> Iterator[np.ndarray]:
    """The distinct ``width``-word shingles of each text, hashed and ascending.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A
    text with fewer words is one shingle of them all; one without words is empty.
    """
    hashes = _WordHashes()
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
        if not words:
            yield np.zeros(0, np.int64)
            continue
        h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
        span = min(width, len(h))
        mixed = np.full(len(h) - span + 1, span, np.uint64)
        for i in range(span):
            mixed = mixed * FACTOR + h[i:len(h) - span + 1 + i]
        mixed = np.sort(_mixed(mixed))
        first = np.ones(len(mixed), bool)
        np.not_equal(mixed[1:], mixed[:-1], out=first[1:])
        yield mixed[first].astype(np.int64)
