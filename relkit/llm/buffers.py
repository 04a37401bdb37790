"""Whole texts as NumPy arrays: Arrow string columns viewed as bytes, cut into
runs (words) that are hashed without a Python loop.

A batch is worked on in chunks of about a megabyte, so a task's memory doesn't
depend on the batch; a longer text is one chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits of a uint64 array."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U))


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), base, dtype=_U)
        table[0] = 1
        table = np.cumprod(table, dtype=_U)
        _powers[base] = table
    return table[:n]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each text's offsets into them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data or b"", dtype=np.uint8), ends


def chunks(
    column: pa.Array, limit: int = CHUNK_BYTES, most_texts: int = 1 << 20
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets from 0) for runs of whole texts."""
    data, ends = utf8(column)
    first = 0
    while first < len(ends) - 1:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + limit, side="right")) - 1)
        last = min(last, first + most_texts)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def in_parts(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``limit`` bytes of ``text``, at least a row each.

    What is made of a part can be passed on at once, so neither a task nor its reader ever
    holds what a whole batch gives."""
    for batch in batches:
        for first, _, ends in chunks(batch.column("text"), limit):
            yield batch.slice(first, len(ends) - 1)


def run_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte run data[start:end], equal for equal runs."""
    sums = np.zeros(len(data) + 1, dtype=_U)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    runs = (sums[end] - sums[start]) * _power_table(_INVERSE, len(data) + 1)[start]
    return mix(runs + (end - start).astype(_U))


def words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run without white space; runs never span two texts."""
    gap = SPACE[data]
    cut = np.ones(len(data) + 1, dtype=bool)
    cut[1:-1] = gap[1:] | gap[:-1]
    cut[ends] = True
    edges = np.flatnonzero(cut)
    start, end = edges[:-1], edges[1:]
    solid = ~gap[start] if len(start) else np.zeros(0, dtype=bool)
    return start[solid], end[solid]
