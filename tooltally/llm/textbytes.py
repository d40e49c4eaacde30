"""Vectorised word and byte hashing over whole columns of text.

Operators that look at every word or byte of a corpus share these helpers. They
work on the UTF-8 bytes of an Arrow string column at once, so no Python object
is made per word, and in blocks of about a megabyte, so that memory stays a
small multiple of the text however long one text is.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK = 1 << 20
#: Words beyond this many bytes are hashed one by one.
LONG_WORD = 1 << 12
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)

#: True for the bytes that end a word: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: A-Z to a-z; other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SAME = np.arange(256, dtype=np.uint8)


class Words(NamedTuple):
    """Every word of a text column: its text's row, its byte range and a 64-bit hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column in one array, and where each text begins and ends in it.

    Null texts have no bytes."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(32))) * MIX
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=4)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the power 0..n-1 modulo 2**64, and the inverses."""
    def series(x: int) -> np.ndarray:
        out = np.full(n, x, np.uint64)
        out[:1] = 1
        return np.multiply.accumulate(out, out=out)

    return series(BASE), series(pow(BASE, -1, 1 << 64))


def words(data: np.ndarray, bounds: np.ndarray, fold: np.ndarray = SAME, gap: np.ndarray = IS_SPACE) -> Words:
    """Words between bytes of ``gap``, hashed after mapping each byte through ``fold``."""
    solid = ~gap[data]
    before = np.zeros(len(data), bool)
    before[1:] = solid[:-1]
    filled = bounds[:-1][bounds[:-1] < bounds[1:]]
    before[filled] = False
    start = np.flatnonzero(solid & ~before)
    after = np.zeros(len(data), bool)
    after[:-1] = solid[1:]
    after[filled[1:] - 1] = False
    end = np.flatnonzero(solid & ~after) + 1
    row = np.searchsorted(bounds, start, "right") - 1
    out = np.empty(len(start), np.uint64)
    up, down = powers(BLOCK + LONG_WORD)
    at = 0
    while at < len(start):
        to = int(np.searchsorted(start, start[at] + BLOCK, "left"))
        lo, hi = start[at], min(end[to - 1], start[at] + len(up))
        part = fold[data[lo:hi]].astype(np.uint64)
        part += np.uint64(1)
        part *= up[:hi - lo]
        part[~solid[lo:hi]] = 0
        first = start[at:to] - lo
        out[at:to] = np.add.reduceat(part, first) * down[first]
        at = to
    size = end - start
    for i in np.flatnonzero(size > LONG_WORD):
        out[i] = xxhash.xxh3_64_intdigest(fold[data[start[i]:end[i]]].tobytes())
    return Words(row, start, end, mixed(out + size.astype(np.uint64)))


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within one text, and the index of each run's first word."""
    count = len(found.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(found.row[:count] == found.row[n - 1:])
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * np.uint64(BASE) + found.hash[i:i + count]
    return mixed(total[first]), first


def spans_of_rows(column: pa.Array, size: int = BLOCK) -> list[tuple[int, int]]:
    """Ranges of rows whose texts hold about ``size`` bytes, or one longer text."""
    bounds = np.concatenate([[0], np.cumsum(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)])
    out, at = [], 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
        out.append((at, min(to, len(column))))
        at = out[-1][1]
    return out


def row_sums(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many bytes of each text ``mask`` marks."""
    out = np.zeros(len(bounds) - 1, np.int64)
    filled = np.flatnonzero(bounds[:-1] < bounds[1:])
    if len(filled):
        out[filled] = np.add.reduceat(mask, bounds[filled], dtype=np.int64)
    return out
