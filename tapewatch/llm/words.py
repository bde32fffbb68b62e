"""Vectorised word hashing over Arrow string columns.

A word is a maximal run of bytes outside a separator set, with A-Z lower-cased.
Texts are read straight from the Arrow buffers in pieces of bounded size, so
memory does not depend on how long a text is.  Two equal words have equal
64-bit hashes; two different words collide with a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; a longer single word extends its piece.
PIECE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit of the result depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _separators(keep_ascii) -> np.ndarray:
    """True for every byte that separates words; bytes of non-ASCII characters never do."""
    return np.array([b < 128 and not keep_ascii(chr(b)) for b in range(256)])


#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and carriage return.
BLANK_SEPARATED = _separators(lambda c: c not in " \t\n\v\f\r")
#: Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = _separators(str.isalnum)

_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_BYTE[65:91] = _BYTE[97:123]  # A-Z count as a-z
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, PIECE_BYTES + 1024)
        base = 0xD6E8FEB86659FD93
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            t = np.full(size, b, np.uint64)
            t[0] = 1
            tables.append(np.multiply.accumulate(t))
        _powers = tables[0], tables[1]
    return _powers


def _hash_piece(data: np.ndarray, doc_starts: np.ndarray, separators: np.ndarray):
    """Starts, ends and hashes of the words of one piece; doc_starts also end words."""
    inside = ~separators[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0], edge[-1] = inside[0], inside[-1]
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    starts = np.flatnonzero(edge[:-1] & inside)
    ends = np.flatnonzero(edge[1:] & inside) + 1
    cut = doc_starts[(doc_starts > 0) & (doc_starts < len(data))]
    cut = np.unique(cut[inside[cut] & inside[cut - 1]])  # two texts that touch
    if len(cut):
        starts, ends = np.sort(np.concatenate([starts, cut])), np.sort(np.concatenate([ends, cut]))
    power, inverse = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    return starts, ends, hashes


def string_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets (one more than rows) and bytes of a string array; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if offsets else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return at - at[0], raw[at[0]: at[-1]]


def hashed_words(column: pa.Array, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, hashes): row i has the word hashes ``hashes[first[i]:first[i + 1]]``."""
    return located_words(*string_buffers(column), separators)[:2]


def located_words(at: np.ndarray, data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, ...]:
    """first and hashes as ``hashed_words`` gives them, and the byte offsets where words start and end."""
    found, begins, stops, lo = [], [], [], 0
    while lo < len(data):
        hi = min(lo + PIECE_BYTES, len(data))
        if hi < len(data):
            hi = _cut(data, at, lo, hi, separators)
        first, last = np.searchsorted(at, [lo, hi])
        starts, ends, hashes = _hash_piece(data[lo:hi], at[first:last] - lo, separators)
        found.append(hashes)
        begins.append(starts + lo)
        stops.append(ends + lo)
        lo = hi
    if not found:
        return np.zeros(len(at), np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin = np.concatenate(begins)
    return np.searchsorted(begin, at), np.concatenate(found), begin, np.concatenate(stops)


def _cut(data: np.ndarray, at: np.ndarray, lo: int, hi: int, separators: np.ndarray) -> int:
    """A position near hi that splits no word: a text start or a separator before it, else the word's end."""
    start = int(at[np.searchsorted(at, hi, "right") - 1])
    if start > lo:
        return start
    before = np.flatnonzero(separators[data[lo:hi]])
    if len(before):
        return lo + int(before[-1]) + 1
    stop = int(at[np.searchsorted(at, hi)])
    after = np.flatnonzero(separators[data[hi:stop]])
    return hi + int(after[0]) if len(after) else stop


def row_slices(column: pa.Array, most: int = 4 * PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of whole rows with about ``most`` bytes of text each, at least one row."""
    at, _ = string_buffers(column)
    lo = 0
    while lo < len(column):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + most, "right")) - 1)
        yield lo, hi
        lo = hi


def windows(first: np.ndarray, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of n words; a row with fewer words has one run of them all.

    Returns (first, hashes) as ``hashed_words`` does.  A row without words has none.
    """
    words = np.diff(first)
    rows = np.where(words >= n, words - n + 1, np.minimum(words, 1))
    out_first = np.concatenate([[0], np.cumsum(rows)]).astype(np.int64)
    full = len(hashes) - n + 1
    combined = np.zeros(max(full, 0), np.uint64)
    for k in range(n if full > 0 else 0):
        combined = combined * _ODD + hashes[k: k + full]
    out = np.empty(out_first[-1], np.uint64)
    long = np.repeat(words >= n, rows)
    position = np.arange(len(out)) + np.repeat(first[:-1] - out_first[:-1], rows)
    out[long] = combined[position[long]]
    for i in np.flatnonzero((words > 0) & (words < n)):
        value = np.uint64(words[i])
        for h in hashes[first[i]: first[i + 1]]:
            value = np.uint64((int(value) * int(_ODD) + int(h)) & 0xFFFFFFFFFFFFFFFF)
        out[out_first[i]] = value
    return out_first, mix(out)
