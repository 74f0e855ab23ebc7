"""Words of whole text columns as 64-bit hashes, computed with numpy over Arrow buffers.

Texts of any length are read whole. A word's hash depends on its bytes alone (A-Z count as a-z), so
equal words have equal hashes in every task and run. NULL texts read as empty texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed in one go: bounds the numpy buffers, whatever the size of an Arrow batch.
SLICE_BYTES = 4 << 20

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_powers = {}


def byte_set(pattern: str) -> np.ndarray:
    """Lookup table of the kinds of bytes; a word holds bytes of one kind, and none of kind 0.

    ``spaced``: all but ASCII white space; ``alnum``: ASCII letters and digits and every byte of a non-ASCII
    character; ``symbols``: as ``alnum``, and other visible ASCII characters as a second kind.
    """
    table = np.ones(256, np.uint8)
    if pattern == "spaced":
        table[[32, *range(9, 14)]] = 0
    elif pattern in ("alnum", "symbols"):
        table[:128] = 0
        if pattern == "symbols":
            table[33:127] = 2
        table[[*range(48, 58), *range(65, 91), *range(97, 123)]] = 1
    else:
        raise ValueError(pattern)
    return table


class Words(NamedTuple):
    """Words of some rows: byte spans in ``data``, a hash for each, and where each row's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # one entry a row and the total at the end

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text; a longer text gets a batch of its own."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
            group = (np.cumsum(sizes, dtype=np.int64) - 1) // SLICE_BYTES
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1), batch.num_rows]
            for a, b in zip(edges, edges[1:]):
                yield batch.slice(a, b - a)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (in place)."""
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        known[0] = 1
        known = np.cumprod(known, dtype=np.uint64)
        if n <= 2 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hash of each byte span: a polynomial in an odd base, read off one running sum. fold: A-Z count as a-z."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _VALUES)[data] * _power(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * _power(pow(_BASE, -1, 2**64), len(data) + 1)[starts])


def words(column: pa.Array, kinds: np.ndarray) -> Words:
    """The maximal runs of bytes of one kind in each row."""
    data, offsets = text_bytes(column)
    kind = kinds[data]
    inside = kind > 0
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    joined = np.zeros(len(data) + 1, bool)  # a word goes on from the byte before
    joined[1:-1] = inside[1:] & (kind[1:] == kind[:-1])
    joined &= ~edge
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return Words(data, starts, ends, span_hashes(data, starts, ends), np.searchsorted(starts, offsets))


def grams(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of n words within a row."""
    h, count = found.hashes, len(found.hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    value = h[:count].copy()
    for i in range(1, n):
        value *= np.uint64(_BASE)
        value += h[i : i + count]
    rows = found.rows
    whole = np.flatnonzero(rows[:count] == rows[n - 1 :])
    return whole, mix(value[whole])
