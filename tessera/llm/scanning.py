"""Vectorised scanning of Arrow string columns: word positions and 64-bit word hashes.

The functions work on the column's bytes with numpy, so no Python object is made
per word.  A word's hash is a polynomial over its bytes, read from one running sum
for the whole chunk: with an odd base, powers can be divided out modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 250_000
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; kept, and grown by doubling."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, (n - 1).bit_length())
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if size <= 2 * CHUNK_BYTES:
            _powers[base] = have
    return have[:n]


#: One random-looking value per byte; capital letters share the value of small ones in FOLDED.
PLAIN = mix(np.arange(1, 257, dtype=np.uint64))
FOLDED = PLAIN.copy()
FOLDED[65:91] = PLAIN[97:123]


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Membership table of 256 bytes from inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Runs of anything but a space and the ASCII controls tab to carriage return.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Runs of digits, ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


@dataclass
class Chunk:
    """Some consecutive texts of a column: their bytes, and where each text begins and ends."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words in text order: the text each lies in (by position in the chunk), its bytes and its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def bounds(self, texts: int) -> np.ndarray:
        """Index of the first word of every text, and the number of words at the end."""
        return np.searchsorted(self.text, np.arange(texts + 1))


def chunks(column: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Whole texts, in groups of about ``limit`` bytes; a NULL counts as an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        own = offsets[first : last + 1]
        yield Chunk(first, data[own[0] : own[-1]], own - own[0])
        first = last


def hashes(chunk: Chunk, start: np.ndarray, end: np.ndarray, values: np.ndarray = PLAIN) -> np.ndarray:
    """Hash of each byte range ``start..end`` of the chunk."""
    n = len(chunk.data)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(values[chunk.data] * _power(_BASE, n), out=total[1:])
    return mix((total[end] - total[start]) * _power(_BASE_INVERSE, n + 1)[start])


def words(chunk: Chunk, inside: np.ndarray, values: np.ndarray = FOLDED) -> Words:
    """Maximal runs of bytes of class ``inside``, none of them reaching over the end of a text."""
    if not len(chunk.data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    own = inside[chunk.data]
    before = np.concatenate(([False], own[:-1]))
    after = np.concatenate((own[1:], [False]))
    edges = chunk.offsets[(chunk.offsets > 0) & (chunk.offsets < len(own))]
    before[edges] = False
    after[edges - 1] = False
    start = np.flatnonzero(own & ~before)
    end = np.flatnonzero(own & ~after) + 1
    text = np.searchsorted(chunk.offsets, start, side="right") - 1
    return Words(text, start, end, hashes(chunk, start, end, values))
