"""Vectorised work on the words of many texts at once.

A text column arrives in tasks as Arrow batches. Their UTF-8 bytes lie side by side in one
buffer, so words are found and hashed for thousands of texts with a few array operations
and no loop over words. A word is a run of bytes other than space and ``\\t\\n\\v\\f\\r``.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18  # texts worked on at once; a longer text makes a slice of its own
SLICE_ROWS = 256

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses."""
    def row(b: int) -> np.ndarray:
        out = np.full(size, b, np.uint64)
        out[0] = 1
        return np.cumprod(out)
    return row(base), row(pow(base, -1, 1 << 64))


_usual_powers = lru_cache(None)(_powers)  # those of a usual slice are kept, those of long texts aren't


def _range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                  base: int) -> np.ndarray:
    """Hash ``codes[start:end]`` for all ranges in constant time each, by prefix sums."""
    size = len(codes) + 1
    up, down = _usual_powers(base, SLICE_BYTES + 1) if size <= SLICE_BYTES + 1 else _powers(base, size)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * up[:len(codes)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def release_memory() -> None:
    """Give freed memory back to the system, as Python workers live on after their task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``SLICE_BYTES``.

    Yields first row, end row, the bytes and the offsets of each text in them. Null texts
    are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        end = min(max(end, first + 1), first + SLICE_ROWS, len(column))
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end
    release_memory()


class Words:
    """The words of a slice of texts.

    ``first[i]`` to ``first[i + 1]`` are the words of text ``i``; ``starts`` and ``ends``
    are byte positions, ``hashes`` 64-bit word hashes.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        self.data, self.offsets = data, offsets
        word = ~_SPACE[data]
        before, after = np.ones(len(data), bool), np.ones(len(data), bool)
        before[1:], after[:-1] = ~word[:-1], ~word[1:]
        inner = offsets[(offsets > 0) & (offsets < len(data))]
        before[inner], after[inner - 1] = True, True
        self.starts = np.flatnonzero(word & before)
        self.ends = np.flatnonzero(word & after) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)
        codes = _BYTE_CODE[_LOWER[data] if lower else data]
        self.hashes = _range_hashes(codes, self.starts, self.ends, _BYTE_BASE)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``length`` words inside one text."""
        left = np.repeat(self.first[1:], self.counts) - np.arange(len(self.hashes))
        at = np.flatnonzero(left >= length)
        return at, self.sequences(at, at + length)

    def sequences(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the word sequences from ``starts`` to ``ends``."""
        return _range_hashes(self.hashes, starts, ends, _WORD_BASE)

    def texts_of(self, at: np.ndarray) -> np.ndarray:
        """The text that each word index belongs to."""
        return np.searchsorted(self.first, at, "right") - 1
