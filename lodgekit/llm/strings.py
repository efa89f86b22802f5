"""Whole batches of texts as flat numpy arrays: bytes, words and hashes without a loop per character."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes, row offsets) of a string column; a null row has no bytes."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]] if len(column) else data[:0], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, size: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges holding about `size` elements each, and at least one row."""
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield low, high
        low = high


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (two rounds of xor-shift and multiply)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, count: int) -> np.ndarray:
    """base**0, base**1, ..., doubling the part that is known in every step."""
    out = np.ones(count, np.uint64)
    known, step = 1, np.array([base])  # an array wraps around without a warning
    while known < count:
        more = min(known, count - known)
        np.multiply(out[:more], step, out=out[known : known + more])
        known, step = known + more, step * step
    return out


class SpanHasher:
    """64-bit hashes of any spans of one array, from running sums (equal spans have equal hashes)."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        terms = values.astype(np.uint64)
        terms += np.uint64(1)
        terms *= _powers(BASE, n)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(terms, out=self._sums[1:])
        del terms
        self._inverse = _powers(INVERSE, n + 1)

    def sums(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Values that two neighbouring spans combine to: sum(a + b) = sum(a) + BASE**len(a) * sum(b)."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse[starts]

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix(self.sums(starts, ends) + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the runs of bytes that are no ASCII white space; a row's end also ends its last run."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    starts = inside[1:] & (border | ~inside[:-1])
    ends = inside[:-1] & (border | ~inside[1:])
    return np.flatnonzero(starts), np.flatnonzero(ends)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def code_points(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same texts as Unicode code points, with row offsets counted in code points."""
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    before = np.zeros(len(data) + 1, np.int32 if len(data) < 1 << 31 else np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=before[1:])
    return points, before[offsets].astype(np.int64)
