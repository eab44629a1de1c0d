"""Vectorised word hashes over Arrow text columns, shared by the text operators.

A word is a run of bytes other than the six ASCII white-space characters; A-Z
count as a-z. Hashes depend on the word alone, not on its place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Marks the six ASCII white-space bytes.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STEP = 0x9E3779B97F4A7C15 | 5
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]


class Chunk(NamedTuple):
    """Words of some consecutive texts. ``first`` has one entry more than there
    are texts: the number of words before each text."""

    rows: slice
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number modulo 2**64, and their inverses."""
    if len(_tables.get("up", ())) < n:
        size = 1 << max(16, (n - 1).bit_length())
        for name, step in (("up", _STEP), ("down", pow(_STEP, -1, 2**64))):
            table = np.full(size, step, np.uint64)
            table[0] = 1
            _tables[name] = np.multiply.accumulate(table)
    return _tables["up"][:n], _tables["down"][:n]


def text_chunks(column: pa.Array, most_bytes: int = 1 << 19) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """UTF-8 bytes and text offsets for groups of whole texts of about
    ``most_bytes``; a longer text is a group of its own. Nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(column):
        end = int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1
        end = min(max(end, start + 1), len(column))
        yield slice(start, end), data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start]
        start = end


def running_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and factors from which ``span_hashes`` gets the hash of any stretch of bytes."""
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return sums, down


def span_hashes(sums: np.ndarray, inverse: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start up to its end, A-Z taken as a-z."""
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def word_chunks(column: pa.Array, breaks: np.ndarray = SPACE) -> Iterator[Chunk]:
    """Word hashes of every text of an Arrow column; ``breaks`` marks the bytes that
    no word holds."""
    for rows, data, offsets in text_chunks(column):
        n = len(data)
        inner = ~breaks[data]
        edge = np.zeros(n + 1, bool)
        edge[offsets] = True
        start = inner & edge[:n]
        start[1:] |= inner[1:] & ~inner[:-1]
        end = inner & edge[1:]
        end[:-1] |= inner[:-1] & ~inner[1:]
        starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
        sums, down = running_hashes(data)
        hashes = span_hashes(sums, down, starts, ends)
        yield Chunk(rows, data, starts, ends, hashes, np.searchsorted(starts, offsets), sums, down)


def shingles(chunk: Chunk, width: int) -> list[np.ndarray]:
    """Each text's distinct hashes of ``width`` consecutive words, sorted. A text
    with fewer words has one shingle of all its words, a text without words none."""
    h = chunk.hashes
    factors = [np.uint64((2 * k + 1) * 0x9E3779B97F4A7C15 % 2**64) for k in range(width)]
    joined = np.zeros(max(0, len(h) - width + 1), np.uint64)
    for k, factor in enumerate(factors):
        joined += (h[k:k + len(joined)] ^ factor) * factor
    joined = mix(joined)
    sets = []
    for a, b in zip(chunk.first[:-1].tolist(), chunk.first[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(joined[a:b - width + 1]))
        elif b > a:
            short = np.uint64(b - a)
            for k in range(a, b):
                short = mix((h[k:k + 1] ^ short) * factors[k - a])[0]
            sets.append(np.array([short], np.uint64))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
