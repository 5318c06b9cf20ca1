"""Vectorised word splitting and hashing over the UTF-8 bytes of Arrow text columns.

Words are runs of bytes that a 256-entry table marks as word bytes.  Every
function works on slices of whole texts, so memory follows the slice size and
the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_U64 = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


def _byte_values() -> np.ndarray:
    """One 64-bit value per byte; A-Z share the values of a-z, which lower-cases ASCII letters."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _U64(_BASE))
    values[65:91] = values[97:123]
    return values


FOLDED = _byte_values()
EXACT = mix(np.arange(1, 257, dtype=np.uint64) * _U64(_BASE))

#: Words are what stands between the six ASCII white-space characters.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Words are ASCII letters and digits and every character beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[48:58] = ALNUM[65:91] = ALNUM[97:123] = ALNUM[128:] = True

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and of its inverse, grown on demand."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tables[0], tables[1]
    return _powers[0][:n], _powers[1][:n]


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` for runs of whole texts of about ``limit`` bytes; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column.cast(pa.string()), "")
    n = len(column)
    if not n:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, kind)[column.offset : column.offset + n + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    at = 0
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
        end = min(max(end, at + 1), n)
        yield at, end, body[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


@dataclass
class Words:
    """Words of several texts: byte bounds, and the index of each text's first word (with the total at the end)."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split(body: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray = NOT_SPACE) -> Words:
    if not len(body):
        none = np.empty(0, np.int64)
        return Words(none, none, np.zeros(len(offsets), np.int64))
    inside = word_byte[body]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    opens[filled] = inside[filled]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    closes[last] = inside[last]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def hash_words(body: np.ndarray, words: Words, values: np.ndarray = FOLDED) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    power, inverse = _power_tables(len(body) + 1)
    total = np.zeros(len(body) + 1, np.uint64)
    np.cumsum(values[body] * power[:-1], out=total[1:])
    return mix((total[words.ends] - total[words.starts]) * inverse[words.starts])


def hash_runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash of each run of ``k`` consecutive word hashes."""
    n = len(hashes) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = out * _U64(0xD6E8FEB86659FD93) + hashes[i : i + n]
    return mix(out)


def shingle_sets(column: pa.Array, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(row, sorted distinct shingle hashes)`` of each text.

    Words are lower-cased (A-Z) and stand between ASCII white space.  A text
    of fewer than ``k`` words has its whole word sequence as one shingle; a
    text without words has none.
    """
    for at, end, body, offsets in text_slices(column):
        words = split(body, offsets)
        hashes = hash_words(body, words)
        runs = hash_runs(hashes, k)
        first = words.first
        for row in range(end - at):
            a, b = first[row], first[row + 1]
            if b - a >= k:
                yield at + row, np.unique(runs[a : b - k + 1])
            elif b > a:
                yield at + row, hash_runs(hashes[a:b], int(b - a)) ^ _U64(b - a)
            else:
                yield at + row, runs[:0]
