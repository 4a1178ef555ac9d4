"""Hashes of words and word shingles for whole batches of texts, in numpy.

Words are told apart by a polynomial hash over their bytes, with A-Z read as
a-z. All words of a batch are hashed in a few passes over its bytes.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SPACES = [0x20, *range(0x09, 0x0E)]
_BASE = 0x9E3779B97F4A7C15 | 1
_U64 = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[SPACES] = 0
    return codes


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses, modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    up, down = np.full(size, _BASE, np.uint64), np.full(size, inverse, np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts in order, and where each text's words begin and end."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    up, down = _powers(1 << max(20, (len(data) - 1).bit_length()))
    codes = _byte_codes()[data]
    solid = codes != 0
    starts = np.flatnonzero(solid[1:] & ~solid[:-1]) + 1
    begin = np.cumsum([1, *(len(t) + 1 for t in texts)])
    bounds = np.searchsorted(starts, begin)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    codes *= up[:len(codes)]
    return mix(np.add.reduceat(codes, starts) * down[starts]), bounds


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total = mix(total + words[i:len(words) - size + 1 + i])
    return total


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, at the same cost for any size; fewer words have none."""
    if len(words) < size:
        return words[:0]
    up, down = _powers(1 << max(20, len(words).bit_length()))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)])])
    runs = sums[size:] - sums[:-size]
    return mix(runs * down[:len(runs)])


def chunks(texts: list[bytes], limit: int = 1 << 20):
    """Ranges of texts with about ``limit`` bytes each, or one text that has more."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
