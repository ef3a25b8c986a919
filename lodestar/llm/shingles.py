"""Hashes of words and shingles of whole texts, computed on arrays."""

from __future__ import annotations

import numpy as np

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: A random odd 64-bit number for every byte; white space counts nothing.
BYTE_VALUES = np.random.default_rng(5).integers(1, 2 ** 63, 256, dtype=np.uint64) | np.uint64(1)
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_VALUES[IS_SPACE] = 0


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * MULTIPLIER
    return x ^ (x >> np.uint64(29))


def powers(n: int, base: np.uint64 = MULTIPLIER) -> np.ndarray:
    return np.cumprod(np.full(n, base, np.uint64))


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word of the text, A-Z lower-cased, split at ASCII white space."""
    raw = np.frombuffer(text.encode().lower(), np.uint8)
    space = IS_SPACE[raw]
    starts = np.flatnonzero(~space & np.r_[True, space[:-1]])
    if not len(starts):
        return np.empty(0, np.uint64)
    # Within a word, byte i counts value * MULTIPLIER ** i.
    lengths = np.diff(np.r_[starts, len(raw)])
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, lengths)
    weighted = BYTE_VALUES[raw[starts[0]:]] * powers(int(lengths.max()))[place]
    return mixed(np.add.reduceat(weighted, starts - starts[0]))


def word_shingles(text: str, width: int) -> np.ndarray:
    """The sorted set of the text's shingles of ``width`` words; shorter texts are one shingle."""
    words = word_hashes(text)
    n = len(words)
    if n == 0:
        return words
    width = min(width, n)
    weights = powers(width)
    total = words[:n - width + 1] * weights[0]
    for i in range(1, width):
        total += words[i:n - width + 1 + i] * weights[i]
    return np.unique(mixed(total + np.uint64(width)))
