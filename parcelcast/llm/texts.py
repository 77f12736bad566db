"""Vectorised text kernels for tasks that scan whole texts.

Spark hands a task Arrow batches of strings. The functions here treat such a
batch as one array of UTF-8 bytes and find words, lines and their hashes with
numpy, a few megabytes at a time, so memory stays bounded and no Python code
runs per word. A single text longer than a slice is a slice of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; the temporary arrays take about 40 times as much.
SLICE_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Slice(NamedTuple):
    """Rows ``first`` to ``first + len(bounds) - 2`` of a batch: their bytes and where each text starts."""

    first: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words of a slice in reading order: byte range, row within the slice, 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def byte_classes(keep: str, fold_case: bool = False) -> np.ndarray:
    """A table from byte to normalised byte; 0 for bytes that separate words.

    ``keep`` is ``"alnum"`` (ASCII letters and digits) or ``"visible"`` (all but
    ASCII white space and nulls). Bytes of non-ASCII characters always belong to words.
    """
    table = np.arange(256, dtype=np.uint8)
    if keep == "alnum":
        inside = np.zeros(256, dtype=bool)
        inside[48:58] = inside[65:91] = inside[97:123] = inside[128:] = True
        table[~inside] = 0
    else:
        table[[32, 9, 10, 11, 12, 13]] = 0
    if fold_case:
        table[65:91] = np.arange(97, 123) if table[65] else 0
    return table


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into runs of rows of about ``size`` bytes; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Slice(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all of them."""
    x = x ^ (x >> np.uint64(32))
    x = x * _STEP
    x ^= x >> np.uint64(29)
    x *= _ODD
    x ^= x >> np.uint64(32)
    return x


_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
        tables = []
        for base in (_ODD, inverse):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = tables
    return _powers[0], _powers[1]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of ``values``, the same for equal ranges wherever they stand."""
    up, down = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(up[: len(values)] * (values.astype(np.uint64) + np.uint64(1)), out=sums[1:])
    return mixed((sums[end] - sums[start]) * down[start])


def words(part: Slice, table: np.ndarray) -> Words:
    """Find the words of a slice; none crosses from one text into the next."""
    data = table[part.data]
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = data != 0
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    firsts = part.bounds[:-1][part.bounds[:-1] < part.bounds[1:]]
    opens[firsts] = inside[firsts]
    start = np.flatnonzero(opens)
    closes = inside[:-1] & ~inside[1:]
    lasts = firsts[1:] - 1
    closes[lasts] = inside[lasts]
    end = np.flatnonzero(closes) + 1
    row = np.searchsorted(part.bounds, start, side="right") - 1
    return Words(start, end, row, span_hashes(data, start, end))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive values (``len(values) - size + 1`` of them)."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        out *= _STEP
        out += values[k : k + n]
    return mixed(out)


def shingles(found: Words, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hashes of the ``size``-word shingles of each text.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    whole = window_hashes(found.hash, size)
    same = found.row[: len(whole)] == found.row[size - 1 :] if len(whole) else np.zeros(0, bool)
    rows, hashes = found.row[: len(whole)][same], whole[same]
    counts = np.bincount(found.row, minlength=n_rows)
    firsts = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        extra = np.zeros(len(short), dtype=np.uint64)
        for k in range(size - 1):
            has = counts[short] > k
            extra[has] = extra[has] * _STEP + found.hash[firsts[short[has]] + k]
        rows = np.concatenate([rows, short])
        hashes = np.concatenate([hashes, mixed(extra + np.uint64(size))])
    return rows, hashes


def distinct(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each value once per row, ordered by row and value."""
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    return rows[new], values[new]
