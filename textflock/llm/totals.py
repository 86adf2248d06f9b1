"""Sum large vectors of counts over all rows of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textflock.llm.packed import pack, pack_sorted, unpack, unpack_sorted
from textflock.llm.words import slices

_SEGMENT = 1 << 16


def total_counts(rows: DataFrame, text: str, count: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray | None]], size: int) -> np.ndarray:
    """The sum over all rows of a vector of ``size`` counts.

    ``count`` takes a batch and returns the positions to raise, with repeats, and
    by how much (None: by one).  A task adds up its own rows and sends the
    positions that are not zero; their sums are made by segments of the vector.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                at, by = count(part)
                if by is None:
                    np.add.at(total, at, 1)
                else:
                    np.add.at(total, at, by)
        at = np.flatnonzero(total)
        cuts = np.searchsorted(at, np.arange(0, size + _SEGMENT, _SEGMENT))
        out = [(k, pack_sorted((at[a:b] - k * _SEGMENT).astype(np.uint64)), pack(total[at[a:b]])) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in out], pa.int32()), pa.array([x[1] for x in out], pa.binary()), pa.array([x[2] for x in out], pa.binary())],
                                         ["segment", "at", "n"])

    def merge(table: pa.Table) -> pa.Table:
        total = np.zeros(_SEGMENT, np.int64)
        for at, n in zip(table.column("at"), table.column("n")):
            total[unpack_sorted(at.as_py()).astype(np.int64)] += unpack(n.as_py(), np.int64)
        return pa.table({"segment": table.column("segment").slice(0, 1), "n": pa.array([pack(total)], pa.binary())})

    found = rows.mapInArrow(add, "segment int, at binary, n binary").groupBy("segment").applyInArrow(merge, "segment int, n binary")
    out = np.zeros(-(-size // _SEGMENT) * _SEGMENT, np.int64)
    for row in found.collect():  # `size` numbers in all
        out[row.segment * _SEGMENT:(row.segment + 1) * _SEGMENT] = unpack(row.n, np.int64)
    return out[:size]
