"""Moving millions of small numbers through shuffles as packed arrays.

Rows that stand for single words, bytes or pairs would cost far more than their
content.  These helpers put the numbers that go to one shard into one binary
value for each column, and back into arrays on the other side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def planes(values: np.ndarray) -> bytes:
    """The bytes of ``values`` with equal places together, which compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def from_planes(raw: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(size, -1).T).view(kind).ravel()


def packed(target: np.ndarray, columns: dict[str, np.ndarray], name: str) -> pa.Table:
    """One row for each distinct ``target``, with its part of every column."""
    order = np.argsort(target, kind="stable")
    target = target[order]
    cut = np.flatnonzero(np.append(True, target[1:] != target[:-1])) if len(target) else []
    ends = [*cut[1:], len(target)] if len(target) else []
    out = {name: pa.array(target[cut].astype(np.int32) if len(target) else [], pa.int32())}
    for key, values in columns.items():
        values = values[order]
        out[key] = pa.array([planes(values[a:b]) for a, b in zip(cut, ends, strict=True)],
                            pa.binary())
    return pa.table(out)


def unpacked(table: pa.Table, kinds: dict[str, str]) -> dict[str, np.ndarray]:
    """The columns of all rows of :func:`packed`, joined."""
    return {c: np.concatenate([np.zeros(0, kind), *[from_planes(x.as_py(), kind)
                                                    for x in table.column(c)]])
            for c, kind in kinds.items()}
