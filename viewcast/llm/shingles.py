"""Word shingles of whole texts as sets of 64-bit hashes, computed inside tasks.

Words are runs of characters other than ASCII white space, after lower-casing
A-Z. A text's set holds the hashes of its distinct shingles of ``width``
consecutive words; a text with fewer words has its whole sequence as its one
shingle, and a text without words has an empty set. Hashes are 64 bits of a
seeded polynomial with a final mix, the same in every process.
"""

from __future__ import annotations

import numpy as np

WIDTH = 5

_SEED = np.random.Generator(np.random.PCG64(20240607))
_BYTE = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x5851F42D4C957F2D - 2  # odd, and one less than it is an odd multiple of 2
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 1 << 16), _powers(_INVERSE, 1 << 16)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A bijective 64-bit mix of each value; each salt gives another one."""
    x = values + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash per word of the text, in order."""
    global _UP, _DOWN
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    if not len(data):
        return np.empty(0, dtype=np.uint64)
    if len(data) > len(_UP):
        _UP, _DOWN = _powers(_BASE, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
    inside = np.concatenate(([False], ~_SPACE[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * _UP[: len(data)])))
    return mix((sums[ends] - sums[starts]) * _DOWN[starts])


def shingle_set(text: str | None, width: int = WIDTH) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(width, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total = mix(total * np.uint64(31) + words[i:i + count])
    return np.unique(total)
