"""Hashes of all words of a text at once, with array operations."""

from __future__ import annotations

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 1 << 64)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class WordHashes:
    """64-bit hashes of words, the same on every machine.

    They come from running sums over the bytes of all words, so the cost of a
    text is a few passes over arrays however many words it has.
    """

    def __init__(self):
        self.up, self.down = powers(MULTIPLIER, 1 << 16), powers(INVERSE, 1 << 16)

    def __call__(self, words: list[bytes]) -> np.ndarray:
        line = np.frombuffer(b" ".join(words), np.uint8)
        if not line.size:
            return np.empty(0, np.uint64)
        if line.size > self.up.size:
            self.up, self.down = powers(MULTIPLIER, 2 * line.size), powers(INVERSE, 2 * line.size)
        gaps = np.flatnonzero(line == 32)
        starts, ends = np.concatenate(([0], gaps + 1)), np.concatenate((gaps, [line.size]))
        sums = np.zeros(line.size + 1, np.uint64)
        np.cumsum((line + np.uint64(1)) * self.up[: line.size], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts])
