"""Hashes of any stretch of a text from prefix sums, as array operations."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from hushwire.llm.tables import clear_between_passes

# Odd numbers, so that each has an inverse modulo 2 ** 64.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(2)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


clear_between_passes(_powers.cache_clear)


class Stretches:
    """``hash(a, b)`` of bytes a to b of ``data``: equal bytes have equal hashes wherever they lie."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        up, self.down = _powers(base, 1 << max(20, len(data).bit_length()))
        self.total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.total[1:])

    def hash(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return mix((self.total[b] - self.total[a]) * self.down[a])

    def all_of(self, size: int) -> np.ndarray:
        """Hashes of every stretch of ``size`` bytes."""
        return mix((self.total[size:] - self.total[:-size]) * self.down[:len(self.total) - size])
