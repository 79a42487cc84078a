"""Rolling 64-bit hashes over bytes, for words, shingles and phrases.

The hash of ``data[i:j]`` is a polynomial over random per-byte values, modulo 2**64, taken from prefix sums, so
any substring's hash costs a few array operations whatever its length.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences between values over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Powers:
    """Powers of the base and of its inverse, grown on demand and kept per Python worker."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << max(21, int(n - 1).bit_length())
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(cls, name, np.multiply.accumulate(powers))
        return cls.up, cls.down


class Rolling:
    """Hashes of any substrings of ``data``."""

    def __init__(self, data: np.ndarray):
        up, self.down = Powers.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[:len(data)], out=self.sums[1:])

    def hashes(self, start, end) -> np.ndarray:
        """Hashes of ``data[start:end]`` for arrays of starts and ends; equal bytes have equal hashes."""
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def grams(self, k: int) -> np.ndarray:
        """Hashes of all ``k``-byte substrings, in order."""
        n = len(self.sums) - k
        return mixed((self.sums[k:] - self.sums[:n]) * self.down[:n]) if n > 0 else np.zeros(0, np.uint64)


def words(data: np.ndarray, bounds: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of word bytes that don't cross ``bounds``: their starts, ends and documents.

    ``is_word`` says for each of the 256 byte values whether it belongs to a word.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = is_word[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(bounds, start, side="right") - 1


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
