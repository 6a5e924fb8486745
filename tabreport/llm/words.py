"""Words of many texts as numpy arrays: where they are, and 64-bit hashes of words and word windows.

Hashes are polynomials modulo 2**64 over random values per byte (or per word), so that
the hash of any span follows from running sums without touching the span again.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

HASH_BLOCK = 1 << 20
BASE = 0x9E3779B97F4A7C13
BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return series(BASE), series(pow(BASE, -1, 2**64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least ``n`` places."""
    return _powers(max(HASH_BLOCK, 1 << max(n, 1).bit_length()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text (and at the end)."""
    inside = letters[data]
    border = np.zeros(len(data) + 1, bool)
    border[bounds] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | border[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | border[1:])) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash per word, computed in blocks so that memory follows the words."""
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + HASH_BLOCK, "right")))
        low, high = starts[first], ends[last - 1]
        power, inverse = powers(int(high - low))
        total = np.zeros(high - low + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data[low:high]] * power[: high - low], out=total[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        out[first:last] = (total[b] - total[a]) * inverse[a]
        first = last
    return mixed(out)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words, over text borders too (see ``whole_windows``)."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    power, inverse = powers(len(words))
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * power[: len(words)], out=total[1:])
    return mixed((total[width:] - total[:-width]) * inverse[: len(words) - width + 1])


def whole_windows(counts: np.ndarray, width: int) -> np.ndarray:
    """Whether each run of ``width`` words lies within one text; ``counts``: words before each text."""
    n = max(0, int(counts[-1]) - width + 1)
    return np.repeat(counts[1:], np.diff(counts))[:n] >= np.arange(n) + width


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` places lie in a run of ``width`` that begins at one of ``starts``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + width, size), -1)
    return np.cumsum(change[:-1]) > 0
