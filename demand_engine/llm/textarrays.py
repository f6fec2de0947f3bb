"""Word hashing over whole Arrow text columns, without a Python object per word.

A text column arrives as one buffer of UTF-8 bytes with offsets. Words are runs of
bytes other than blank and the control characters 9 to 13; A-Z count as a-z. Each word
gets a 64-bit hash from differences of one running polynomial sum, so the cost per byte
is a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, *range(9, 14)]] = True
_VALUE = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUE[65:91] = _VALUE[97:123]
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        made = []
        for base in (_BASE, _BASE_INVERSE):
            p = np.full(size, base, np.uint64)
            p[0] = 1
            made.append(np.multiply.accumulate(p))
        _powers = made[0], made[1]
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Words:
    """Words of consecutive texts: hash, first and end byte; text i owns words first[i]:first[i+1]."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string column; a null counts as an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)), offsets


def portions(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of rows of about ``size`` bytes: (row, end row, bytes, offsets from 0)."""
    data, offsets = text_buffer(column)
    row, rows = 0, len(column)
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(rows, max(end, row + 1))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray = _SEPARATOR) -> Words:
    """All words of the texts laid out by ``offsets`` in ``data``."""
    inside = ~separator[data]
    before = np.empty_like(inside)
    after = np.empty_like(inside)
    if len(data):
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[0] = after[-1] = False
        full = offsets[:-1][offsets[1:] > offsets[:-1]]
        before[full] = False
        after[full[1:] - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(range_hashes(data, start, end), start, end, np.searchsorted(start, offsets))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of ascending, disjoint byte ranges, a block of about a megabyte at a time."""
    out = np.empty(len(start), np.uint64)
    i = 0
    while i < len(start):
        origin = start[i]
        j = max(i + 1, int(np.searchsorted(end, origin + BLOCK_BYTES, "right")))
        power, inverse = powers(int(end[j - 1] - origin) + 1)
        sums = np.zeros(int(end[j - 1] - origin) + 1, np.uint64)
        np.cumsum(_VALUE[data[origin : end[j - 1]]] * power[:-1], out=sums[1:])
        a = start[i:j] - origin
        out[i:j] = (sums[end[i:j] - origin] - sums[a]) * inverse[a]
        i = j
    return mix(out)


def shingle_sets(w: Words, size: int = 5) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its ``size``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; one without words
    has none.
    """
    n = len(w.hash)
    with np.errstate(over="ignore"):
        weight = powers(size + 1)[0]
        if n >= size:
            run = w.hash[: n - size + 1] * weight[1]
            for k in range(1, size):
                run = run + w.hash[k : n - size + 1 + k] * weight[k + 1]
            run = mix(run)
        else:
            run = np.zeros(0, np.uint64)
        sets = []
        for a, b in zip(w.first[:-1].tolist(), w.first[1:].tolist()):
            if b - a >= size:
                s = np.sort(run[a : b - size + 1])
                keep = np.empty(len(s), bool)
                keep[0] = True
                np.not_equal(s[1:], s[:-1], out=keep[1:])
                sets.append(s[keep])
            elif b > a:
                short = (w.hash[a:b] * weight[1 : b - a + 1]).sum(dtype=np.uint64) + np.uint64(b - a)
                sets.append(mix(np.array([short], np.uint64)))
            else:
                sets.append(run[:0])
    return sets
