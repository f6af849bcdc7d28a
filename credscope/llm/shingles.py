"""Sets of word shingles of many texts at once, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)
_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word of a byte string, A-Z in lower case.

    A word's hash is that of its bytes as digits, taken from running sums, so
    all words cost a few passes over the bytes, whatever their number.
    """
    inside = np.concatenate(([False], ~_WHITE[data], [False]))
    starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    digits = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER[data]]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(digits * _powers(_BASE, len(data)), dtype=np.uint64)))
    hashes = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts]
    return starts, mix(hashes + (ends - starts).astype(np.uint64))


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``size`` words.

    Words stand between ASCII white space.  A text with fewer words has its
    whole sequence as the only member, one without words an empty set.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    starts, words = _word_hashes(data)
    begins = np.cumsum([0, *[len(t) + 1 for t in texts]])
    at = np.searchsorted(starts, begins)
    runs = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        runs = mix(runs + words[i:i + len(runs)])
    sets = []
    for a, b in zip(at, at[1:]):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        else:
            whole = np.full(min(1, b - a), b - a, np.uint64)
            for i in range(a, b):
                whole = mix(whole + words[i:i + 1])
            sets.append(whole)
    return sets
