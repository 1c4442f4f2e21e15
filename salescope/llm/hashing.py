"""Polynomial hashes of substrings, for whole arrays of places at once."""

from __future__ import annotations

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)  # odd multipliers


def _powers(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64."""
    up, down = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 1 << 64), np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


KEPT = 1 << 19  # powers that a Python worker keeps per base
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


class PrefixHashes:
    """Hashes of any substrings of ``data`` in constant time."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]):
        if len(data) >= KEPT:  # rare, and too large to keep
            up, self.down = _powers(len(data) + 1, base)
        else:
            if base not in _POWERS:
                _POWERS[base] = _powers(KEPT, base)
            up, self.down = _POWERS[base]
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def of(self, starts, ends) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.down[starts]


def mixed(h: np.ndarray) -> np.ndarray:
    """Hashes with their bits stirred, so that any part of them can be used."""
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))
