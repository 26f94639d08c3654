"""Words of a text, their 64-bit hashes, and hashes of word windows.

Texts are split on the ASCII blanks only (space, tab, line feed, vertical tab,
form feed, carriage return), which is how ``bytes.split`` splits.
"""

from __future__ import annotations

import numpy as np
from xxhash import xxh64_intdigest

#: Odd base of the window hashes and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse; kept for the next text."""
    global _powers, _inverse_powers
    if len(_powers) <= n:
        size = max(n + 1, 2 * len(_powers))
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _BASE, np.uint64)])
        _inverse_powers = np.cumprod(np.r_[np.uint64(1), np.full(size, _INVERSE, np.uint64)])
    return _powers, _inverse_powers


def split_words(text: str | None) -> list[bytes]:
    """The text's words as UTF-8; a null text has none."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


class WordHashes(dict):
    """Remembers the hash of each word; forgets all of them at ``limit`` words."""

    def __init__(self, limit: int = 100_000):
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


class Spans:
    """Hashes of any run of consecutive words, from one running sum."""

    def __init__(self, hashes: np.ndarray):
        self.powers, self.inverse = _grown(len(hashes))
        self.sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * self.powers[: len(hashes)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One hash for each run from ``start`` up to, not including, ``end``."""
        return scrambled((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))

    def windows(self, n: int) -> np.ndarray:
        """Hashes of all windows of n words, in order."""
        start = np.arange(max(0, len(self.sums) - n))
        return self.of(start, start + n)


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread the values evenly over 64 bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
