"""Arrays of numbers as binary columns.

Rows that hold thousands of numbers each pass through Spark's shuffle at a
small part of the cost of a row for every number.  Bytes of equal weight lie
together, so the shuffle's compression removes the leading ones.
"""

from __future__ import annotations

import numpy as np


def pack(values: np.ndarray) -> bytes:
    values = np.ascontiguousarray(values)
    return values.view(np.uint8).reshape(len(values), values.dtype.itemsize).T.tobytes() if len(values) else b""


def unpack(data: bytes, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(data, np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(dtype)


def pack_counts(values: np.ndarray) -> bytes:
    """Numbers from 0, in as few bytes as the largest one needs."""
    width = next(w for w in (1, 2, 4, 8) if not len(values) or int(values.max()) < 1 << (8 * w))
    return bytes([width]) + pack(values.astype(f"<u{width}"))


def unpack_counts(data: bytes) -> np.ndarray:
    return unpack(data[1:], f"<u{data[0]}").astype(np.int64)


def pack_sorted(values: np.ndarray) -> bytes:
    """Sorted unsigned numbers as steps."""
    return pack_counts(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data[1:], f"<u{data[0]}"), dtype=np.uint64)


def bounds(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours begins, and the end."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
