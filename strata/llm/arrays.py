"""Text columns of Arrow batches as numpy arrays of bytes, words and n-grams.

A batch is worked on in slices of about ``limit`` bytes, so that the arrays
derived from it stay small whatever the number of rows in a batch is.  Hashes
are 64 bits wide and equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Space and the control characters tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes so that every bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_table(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        _powers[base] = have = np.cumprod(table, dtype=np.uint64)
    return have[:n]


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, end row, bytes, offsets)`` of consecutive rows.

    ``offsets`` has one entry more than the slice has rows.  A text longer
    than ``limit`` gets a slice of its own; NULL counts as empty.
    """
    values = batch.column(column)
    if values.null_count:
        values = values.fill_null("")
    wide = pa.types.is_large_string(values.type) or pa.types.is_large_binary(values.type)
    _, offsets, data = values.buffers()
    n = len(values)
    if n == 0:
        return
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[
        values.offset:values.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    lo = 0
    while lo < n:
        hi = int(np.searchsorted(ends, ends[lo] + limit, "right")) - 1
        hi = min(max(hi, lo + 1), n)
        yield lo, hi, raw[ends[lo]:ends[hi]], ends[lo:hi + 1] - ends[lo]
        lo = hi


def words(buf: np.ndarray, offsets: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of the white-space separated words, and for each
    row the index of its first word (with the total at the end)."""
    solid = ~WHITE_SPACE[buf]
    inner = offsets[(offsets > 0) & (offsets < len(buf))]
    first = solid.copy()
    first[1:] &= ~solid[:-1]
    first[inner] = solid[inner]
    last = solid.copy()
    last[:-1] &= ~solid[1:]
    last[inner - 1] = solid[inner - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def span_hashes(buf: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, from one pass over the text."""
    sums = np.zeros(len(buf) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[buf] * _power_table(_BASE, len(buf)), dtype=np.uint64, out=sums[1:])
    shift = _power_table(_INVERSE, len(buf) + 1)
    return mix((sums[ends] - sums[starts]) * shift[starts] + (ends - starts).astype(np.uint64))


def window_hashes(codes: np.ndarray, first: np.ndarray, n: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive ``codes`` within a row, and the index
    where each window starts.  ``first`` holds each row's first index."""
    total = len(codes) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    h = codes[:total].copy()
    for t in range(1, n):
        h *= np.uint64(_BASE)
        h += codes[t:t + total]
    room = np.repeat(first[1:], np.diff(first))[:total]
    at = np.flatnonzero(np.arange(n, total + n) <= room)
    return mix(h[at]), at
