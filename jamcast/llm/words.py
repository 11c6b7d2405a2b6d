"""Words and rolling hashes of whole batches of documents, in NumPy.

A batch of texts stays one byte buffer with offsets, as Arrow delivers it.  Words, their
hashes and the hashes of word windows are computed over the buffer at once, so the cost
per document does not depend on Python loops.  Hashes are Rabin-Karp polynomials modulo
2**64 with an odd base, which has an inverse: any range is the difference of two prefix
sums, shifted back to position zero.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Words are separated by space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LINE_BREAK = np.arange(256) == 0x0A
# For terms: everything in ASCII but letters and digits; other scripts count as letters.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# Bytes of text handled at once; a longer document is handled alone.
SLICE_BYTES = 2 << 20
_BLOCK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = {"base": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2**64."""
    if len(_powers["base"]) < n:
        size = 1 << (n - 1).bit_length()
        for name, factor in (("base", int(_BASE)), ("inverse", pow(int(_BASE), -1, 1 << 64))):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["base"][:n], _powers["inverse"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Tokens:
    """Byte ranges of tokens; those of document d are bounds[d] to bounds[d + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token's bytes."""
        out, low = np.empty(len(self.starts), np.uint64), 0
        while low < len(out):
            first = self.starts[low]
            high = max(low + 1, int(np.searchsorted(self.starts, first + _BLOCK)))
            size = int(self.ends[high - 1] - first)
            power, inverse = powers(size + 1)
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum((self.data[first:first + size].astype(np.uint64) + np.uint64(1)) * power[:size], out=sums[1:])
            start, end = self.starts[low:high] - first, self.ends[low:high] - first
            out[low:high] = (sums[end] - sums[start]) * inverse[start]
            low = high
        return mix(out)

    def windows(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Start index and hash of every run of `length` tokens inside one document."""
        return windows(hashes, self.bounds, length)


def windows(hashes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start index and Rabin-Karp hash of every window of `length` values inside one document."""
    n = len(hashes)
    if n < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    power, inverse = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * power[:n], out=sums[1:])
    limit = np.repeat(bounds[1:], np.diff(bounds))
    start = np.flatnonzero(np.arange(length, n + length) <= limit)
    return start, mix((sums[start + length] - sums[start]) * inverse[start])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and each row's offsets in them; null counts as empty."""
    column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if len(column) == 0 or offsets is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> Tokens:
    """The maximal runs of other bytes than separators, none across two documents."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before, after = inside[:-2].copy(), inside[2:].copy()
    before[edges], after[edges - 1] = False, False
    starts = np.flatnonzero(inside[1:-1] & ~before)
    ends = np.flatnonzero(inside[1:-1] & ~after) + 1
    return Tokens(data, starts, ends, np.searchsorted(starts, offsets))


def lower(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z and the accented capitals of Latin-1 in UTF-8 bytes."""
    out = data + np.where((data >= 0x41) & (data <= 0x5A), np.uint8(0x20), np.uint8(0))
    accented = np.flatnonzero(data[:-1] == 0xC3) + 1
    capital = accented[(data[accented] >= 0x80) & (data[accented] <= 0x9E) & (data[accented] != 0x97)]
    out[capital] += 0x20
    return out


def per_document(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of flags, one per byte or token, inside each document's range."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of at most `limit` bytes of text, one row at least."""
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def map_texts(frame: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              column: str = "text", limit: int = SLICE_BYTES) -> DataFrame:
    """Apply a batch function to slices of bounded size; Spark keeps the partitions."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, column, limit):
                yield function(piece)

    return frame.mapInArrow(run, schema)
