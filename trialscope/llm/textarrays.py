"""Words of Arrow text columns as numpy arrays.

A text column lies in memory as one run of UTF-8 bytes with an offset per
row.  These helpers find words, number them and hash them for many rows at
once.  Words are maximal runs of *member* bytes; all bytes of non-ASCII
characters are members in both tables below.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_byte = np.arange(256)
#: Letters, digits and everything beyond ASCII.
ALNUM = (_byte >= 0x80) | ((_byte >= 0x30) & (_byte <= 0x39)) | ((_byte >= 0x61) & (_byte <= 0x7A)) | ((_byte >= 0x41) & (_byte <= 0x5A))
#: Everything but ASCII white space.
SOLID = ~((_byte == 0x20) | ((_byte >= 0x09) & (_byte <= 0x0D)))

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def slices(batch: pa.RecordBatch, column: str, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``size`` bytes of text, or a single longer row."""
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1
        end = min(max(end, at + 1), batch.num_rows, at + 60_000)
        yield batch.slice(at, end - at)
        at = end


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all rows one after another, and each row's start with the end of all; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def hashes(column: pa.Array) -> np.ndarray:
    """64-bit hash of each string of an Arrow array."""
    data, offsets = text_bytes(column)
    lengths = np.diff(offsets)
    out = np.zeros(len(lengths), np.uint64)
    if len(data):
        place = np.arange(len(data)) - np.repeat(offsets[:-1], lengths)
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(int(lengths.max()), _STEP))
            terms = _BYTE_CODE[data] * powers[place]
            filled = lengths > 0
            out[filled] = np.add.reduceat(terms, offsets[:-1][filled])
            out += lengths.astype(np.uint64)
    return mix(out)


@dataclass
class Words:
    """Words of many rows: ``codes[first[i]:first[i + 1]]`` are row i's, as indices into ``vocabulary``."""

    codes: np.ndarray
    first: np.ndarray
    vocabulary: pa.Array

    def hashed(self) -> np.ndarray:
        return hashes(self.vocabulary)[self.codes] if len(self.codes) else np.zeros(0, np.uint64)


def encode_runs(packed: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Number equal byte strings that lie one after another in ``packed``."""
    ends = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=ends[1:])
    strings = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(packed)])
    coded = strings.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def words(column: pa.Array, member: np.ndarray, lower: bool = True) -> Words:
    """Split each row into maximal runs of member bytes, with A-Z lower-cased on request."""
    data, offsets = text_bytes(column)
    inside = member[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.diff(offsets) > 0
    heads, tails = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[heads], ends[tails] = inside[heads], inside[tails]
    starts = np.flatnonzero(begins)
    lengths = np.flatnonzero(ends) + 1 - starts
    packed = data[inside]
    codes, vocabulary = encode_runs(LOWER[packed] if lower else packed, lengths)
    return Words(codes, np.searchsorted(starts, offsets), vocabulary)


def shingles(values: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` consecutive word hashes of a row; a shorter row that has words gives one run of all.

    Returns the hashes and the first one's index for each row.
    """
    counts = np.diff(first)
    total = np.zeros(len(values), np.uint64)
    with np.errstate(over="ignore"):
        for back in range(size):
            total = total * _STEP
            total[: len(values) - back] += values[back:] if back else values
        # Words of the next row lie beyond the end: a short row is hashed on its own.
        many = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
        at = np.zeros(len(counts) + 1, np.int64)
        np.cumsum(many, out=at[1:])
        out = total[np.arange(at[-1]) + np.repeat(first[:-1] - at[:-1], many)]
        for row in np.flatnonzero((counts > 0) & (counts < size)):
            value = np.uint64(counts[row])
            for word in values[first[row] : first[row + 1]]:
                value = value * _STEP + word
            out[at[row]] = value
    return mix(out), at
