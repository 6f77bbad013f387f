"""Word shingles of texts as sorted arrays of 64-bit hashes.

Words are runs of bytes between ASCII white space, with A-Z lower-cased.  A
text's set holds the hash of every five consecutive words; a text with fewer
words has one hash for the whole sequence, and a text without words none.
"""

from __future__ import annotations

import numpy as np
import xxhash

WIDTH = 5
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                         0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype=np.uint64)
_SHORT = np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    """Hashes of words, kept between texts.  Starts anew when it holds
    ``limit`` words, which bounds a worker's memory."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_WORDS = WordHashes()


_SPREAD = 0xD6E8FEB86659FD93


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(_SPREAD)
    return x ^ (x >> np.uint64(32))


def unmixed(x: np.ndarray) -> np.ndarray:
    """The values that ``mixed`` was given."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(pow(_SPREAD, -1, 1 << 64))
    return x ^ (x >> np.uint64(32))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words; a null text has none."""
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


def hashed_words(text: str | None) -> np.ndarray:
    """The hash of each word of a text."""
    words = words_of(text)
    return np.fromiter(map(_WORDS.__getitem__, words), dtype=np.uint64, count=len(words))


def short_shingles(hashes: np.ndarray, n: int) -> np.ndarray:
    """For each run of ``n`` words, fewer than five, the hash of a text that
    consists of them."""
    total = np.full(max(0, len(hashes) - n + 1), n, dtype=np.uint64) * _SHORT
    for i in range(n):
        total = mixed(total + hashes[i:len(hashes) - n + 1 + i] * _MULTIPLIERS[i])
    return total


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text."""
    hashes = hashed_words(text)
    n = len(hashes)
    if not n:
        return hashes
    if n < WIDTH:
        return short_shingles(hashes, n)
    total = np.zeros(n - WIDTH + 1, dtype=np.uint64)
    for i in range(WIDTH):
        total += hashes[i:n - WIDTH + 1 + i] * _MULTIPLIERS[i]
    return np.unique(mixed(total))
