"""Words and shingles of whole Arrow text columns as NumPy arrays.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``; A-Z count as
a-z. Every word gets a 64-bit hash computed for all texts of a slice at once,
so no Python loop runs over words. Two different words share a hash with a
chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection), so that linear structure is gone."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; kept between calls up to slice size."""
    held = _powers.get(base)
    if held is None or len(held) < n:
        steps = np.full(max(n, SLICE_BYTES + 2), base, dtype=np.uint64)
        steps[0] = 1
        held = np.multiply.accumulate(steps)
        if n <= SLICE_BYTES + 2:
            _powers[base] = held
    return held[:n]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges holding about ``limit`` bytes each; a longer text stands alone."""
    sizes = np.diff(_binary(texts)[1])
    ends = np.cumsum(sizes)
    lo = 0
    while lo < len(texts):
        base = ends[lo] - sizes[lo]
        hi = max(lo + 1, int(np.searchsorted(ends, base + limit, side="right")))
        yield lo, hi
        lo = hi


def _binary(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each begins; null texts are empty."""
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    full = texts.fill_null("").cast(pa.large_string())
    begin = np.frombuffer(full.buffers()[1], dtype=np.int64)[full.offset : full.offset + len(full) + 1]
    held = full.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.empty(0, np.uint8)
    return data[begin[0] : begin[-1]], begin - begin[0]


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and per text where its words begin.

    Text ``i`` has the words ``hashes[first[i]:first[i + 1]]``.
    """
    data, begin = _binary(texts)
    if len(data) == 0:
        return np.empty(0, np.uint64), np.zeros(len(begin), np.int64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[begin] = True
    starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | np.concatenate((~inside[1:], [True])))) + 1
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[_LOWER[data]] * _power(_BASE, len(data)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * _power(_BASE_INVERSE, len(data))[starts])
    return hashes, np.searchsorted(starts, begin)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; of fewer words, one hash of them all."""
    n = len(hashes)
    if n == 0:
        return hashes
    take = min(width, n)
    out = np.full(n - take + 1, take, dtype=np.uint64)
    for j in range(take):
        out *= np.uint64(_BASE)
        out += hashes[j : n - take + 1 + j]
    return mix(out)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for lo, hi in slices(texts):
        hashes, first = words(texts.slice(lo, hi - lo))
        for i in range(hi - lo):
            yield np.unique(shingles(hashes[first[i] : first[i + 1]], width))
