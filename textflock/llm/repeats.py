"""A count-min prefilter: which hashes may occur more than once in a table.

Every task marks its hashes in a sketch of two rows of cells and sends the
cells it touched.  Merged, a cell knows whether it was hit twice.  A repeated
hash always hits its cells twice, so the sketch passes all repeated hashes and
some others; an exact step then handles only those it passes.

The merged sketch has a fixed size (two bitmaps of ``2**bits`` cells, 64 MB by
default) whatever the input.  More input only makes it pass more hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from textflock.llm.packed import pack_sorted, unpack_sorted
from textflock.llm.words import slices

SKETCH_BITS = 28
_SEGMENTS = 64
_FLUSH = 500_000
_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)


def _cells(hashes: np.ndarray, bits: int) -> list[np.ndarray]:
    shift = np.uint64(64 - bits)
    return [(hashes >> shift).astype(np.uint32), ((hashes * _SECOND) >> shift).astype(np.uint32)]


class RepeatSketch:
    """The merged sketch, on the driver; tasks use it through a broadcast."""

    def __init__(self, bits: int, maps: list[np.ndarray]):
        self.bits, self.maps = bits, maps

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for cells, bitmap in zip(_cells(hashes, self.bits), self.maps):
            found &= (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)
        return found


def repeat_sketch(rows: DataFrame, column: str, hashes: Callable[[pa.Array], np.ndarray],
                  bits: int = SKETCH_BITS) -> RepeatSketch:
    """Sketch the hashes that ``hashes`` makes of a text column."""
    segment_cells = (1 << bits) // _SEGMENTS

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(parts: list[np.ndarray]) -> pa.RecordBatch:
            names, data = [], []
            for row, cells in enumerate(_cells(np.concatenate(parts), bits)):
                cells.sort()
                cells = cells[np.append(np.ones(min(2, len(cells)), bool), cells[2:] != cells[:-2])]  # two copies say it all
                cuts = np.searchsorted(cells, np.arange(_SEGMENTS + 1, dtype=np.uint64) * np.uint64(segment_cells))
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                    if b > a:
                        names.append(row * _SEGMENTS + k)
                        data.append(pack_sorted(cells[a:b] - np.uint32(k * segment_cells)))
            return pa.RecordBatch.from_arrays([pa.array(names, pa.int32()), pa.array(data, pa.binary())], ["segment", "cells"])

        held, size = [], 0
        for batch in batches:
            for part in slices(batch, column):
                held.append(hashes(part.column(column)))
                size += len(held[-1])
                if size >= _FLUSH:
                    yield flush(held)
                    held, size = [], 0
        if size:
            yield flush(held)

    def merged(table: pa.Table) -> pa.Table:
        once, twice = np.zeros(segment_cells, bool), np.zeros(segment_cells, bool)
        for data in table.column("cells"):
            cells = unpack_sorted(data.as_py()).astype(np.int64)
            twice[cells[1:][cells[1:] == cells[:-1]]] = True
            cells = cells[np.append(True, cells[1:] != cells[:-1])]
            twice[cells[once[cells]]] = True
            once[cells] = True
        return pa.table({"segment": pa.array([table.column("segment")[0].as_py()], pa.int32()),
                         "bits": pa.array([np.packbits(twice, bitorder="little").tobytes()], pa.binary())})

    found = (rows.select(column).mapInArrow(touched, "segment int, cells binary")
             .groupBy("segment").applyInArrow(merged, "segment int, bits binary"))
    maps = [np.zeros((1 << bits) // 8, np.uint8) for _ in range(2)]
    size = segment_cells // 8
    for row in found.collect():
        at = row.segment % _SEGMENTS * size
        maps[row.segment // _SEGMENTS][at:at + size] = np.frombuffer(row.bits, np.uint8)
    return RepeatSketch(bits, maps)
