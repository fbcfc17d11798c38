"""Vectorised 64-bit fingerprints of the strings in Arrow batches.

A text column is handled as one block of UTF-8 bytes. The fingerprint of a byte range is a polynomial in a
fixed odd base, read off running sums, so any range costs the same whatever its length. Fingerprints depend on
the bytes alone: every executor, and every run, gives the same ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers (the finaliser of the SplitMix generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    def table(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return table(BASE), table(pow(BASE, -1, 1 << 64))


class Ranges:
    """Fingerprints of ranges of one sequence of 64-bit codes, such as those of bytes or words."""

    def __init__(self, codes: np.ndarray):
        size = 1 << max(16, int(len(codes)).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * powers[:len(codes)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the ranges from each start to each end (exclusive)."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))

    def sliding(self, width: int) -> np.ndarray:
        """Fingerprints of every range of the given width."""
        count = max(0, len(self._sums) - width)
        return mix((self._sums[width:] - self._sums[:count]) * self._inverse[:count] + np.uint64(width))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset at which each row starts, plus the end. NULL counts as empty."""
    column = column.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def lower_bytes(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the capitals of ASCII and Latin-1 in lower case."""
    capital = (data >= 65) & (data <= 90)
    capital[1:] |= (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    return data + capital.astype(np.uint8) * np.uint8(32)


def chunks(batches: Iterator[pa.RecordBatch], column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one hold about ``size`` bytes at most, or a single row; bounds memory."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


class Words:
    """The words of a block of texts, never reaching over a text's end.

    A word is a run of bytes other than white space, or of the bytes that ``inside`` marks.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, inside: np.ndarray | None = None):
        inside = np.concatenate([data > 32 if inside is None else inside, [False]])
        before = np.concatenate([[False], inside[:-1]])
        edges = offsets[offsets < len(data)]
        before[edges] = False
        after = inside[1:].copy()
        after[edges[edges > 0] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside[:-1] & ~after) + 1
        self.rows = np.searchsorted(offsets, self.starts, side="right") - 1
        self.codes = Ranges(BYTE_CODES[data]).of(self.starts, self.ends)

    def shingles(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all runs of so many words, and their rows. A shorter text is one shingle as a whole."""
        if not len(self.rows):
            return self.codes, self.rows
        first = np.flatnonzero(np.concatenate([[True], self.rows[1:] != self.rows[:-1]]))
        last = np.append(first[1:], len(self.rows))
        end = np.repeat(last, last - first)
        start = np.arange(len(self.rows))
        kept = (start + words <= end) | np.isin(start, first)
        start = start[kept]
        return Ranges(self.codes).of(start, np.minimum(start + words, end[kept])), self.rows[start]
