"""NumPy helpers over the UTF-8 bytes of Arrow text columns.

Texts are handled in slices of a few megabytes, so that the working arrays of
a task stay small however many or however long its documents are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_rng = np.random.default_rng(20_240_601)
_BYTE_CODE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A lookup table that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


#: Everything but ASCII white space (space, tab, line feed, vertical tab, form feed, return).
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII digits and lower-case letters, and every byte of a non-ASCII character.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64, kept for later calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(10, int(n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, bytes, row offsets)`` of successive runs of rows; null counts as empty.

    A run holds at most ``limit`` bytes unless a single text is longer.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def prefix_hash(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; :func:`span_hash` takes the hash of any span from them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODE[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``[start, end)``: equal bytes have equal hashes wherever they lie."""
    return mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(sums))[starts])


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray):
    """Maximal runs of ``inside`` bytes within each text.

    Returns the starts and ends of the words and, for each text, the index of
    its first word (with one more entry at the end).
    """
    flags = np.zeros(len(data) + 1, bool)
    flags[:-1] = inside[data]
    begins = flags.copy()
    begins[1:] &= ~flags[:-1]
    begins[offsets[:-1]] = flags[offsets[:-1]]
    starts = np.flatnonzero(begins)
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = flags[:-1] & ~flags[1:]
    closes[offsets[1:]] |= (offsets[1:] > 0) & flags[offsets[1:] - 1]
    return starts, np.flatnonzero(closes), np.searchsorted(starts, offsets)


def word_shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of each text, and each text's first one.

    A text with fewer words, but not none, has its whole word sequence as its
    only shingle.
    """
    counts = np.diff(first)
    windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(windows)])
    at = np.repeat(first[:-1] - begin[:-1], windows) + np.arange(begin[-1])
    last = np.repeat(first[1:], windows)
    out = np.zeros(len(at), np.uint64)
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    for i in range(size):
        out = out * np.uint64(0x100000001B3) + np.where(at + i < last, padded[at + i], np.uint64(i + 1))
    return mix(out), begin
