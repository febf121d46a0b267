"""Words of many texts at once, as numbers: positions and hashes in NumPy arrays.

A word is a run of bytes other than ASCII white space. Hashes are 64 bits
wide, polynomial, and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text in work at once; a longer text is taken alone.
SLICE_BYTES = 2_000_000

BYTE_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BYTE_BASE))


@lru_cache(maxsize=8)
def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd base modulo 2**64, and their inverses."""
    def first(factor: int) -> np.ndarray:
        factors = np.full(size, factor, dtype=np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)

    return first(base), first(pow(base, -1, 2**64))


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of ``values[start:end]`` for each pair, equal for equal contents wherever they stand."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    size = 1 << max(16, int(len(values)).bit_length())
    ups, downs = powers(base, size)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * ups[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * downs[starts] + (ends - starts).astype(np.uint64))


def places(first: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``first``, ``first + 1``, ... of each range, ``size`` of them, in one row."""
    return np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())


#: Which byte each byte counts as: A-Z as a-z.
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32


class Words:
    """The words of a run of texts, with bytes read through ``table`` if given.

    Word i lies at ``data[starts[i]:ends[i]]``; the words of text t are those
    from ``first[t]`` up to ``first[t + 1]``, and its bytes begin at
    ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray | None = None):
        texts = texts.cast(pa.string()).fill_null("")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        self.offsets = offsets - offsets[0]
        self.data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
        if table is not None:
            self.data = table[self.data]
        inside = np.zeros(len(self.data) + 1, dtype=bool)
        inside[:-1] = ~((self.data == 32) | ((self.data >= 9) & (self.data <= 13)))
        before = np.concatenate([[False], inside[:-1]])
        before[self.offsets] = False
        after = np.concatenate([inside[1:], [False]])
        after[self.offsets[1:] - 1] = False  # -1 is the spare last place
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.starts, self.offsets)

    def hashes(self, chosen: np.ndarray | None = None) -> np.ndarray:
        """A hash of every word, or of the ``chosen`` ones."""
        if chosen is None:
            return hash_ranges(BYTE_VALUES[self.data], self.starts, self.ends, BYTE_BASE)
        size = self.ends[chosen] - self.starts[chosen]
        ends = np.cumsum(size)
        return hash_ranges(BYTE_VALUES[self.data[places(self.starts[chosen], size)]], ends - size, ends, BYTE_BASE)


def slices(batch: pa.RecordBatch, text: int) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts, in column ``text``, have about SLICE_BYTES bytes."""
    sizes = np.cumsum([0 if x is None else x for x in pc.binary_length(batch.column(text)).to_pylist()])
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end
