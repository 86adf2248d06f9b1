"""Texts as chunks of some megabytes, and a count-min sketch of them that no task holds whole.

The sketch is one wide row of cells, so that it grows with the text.  Each chunk sends
the cells that it hit to segments of the row.  A segment adds up the hits of all chunks
and tells each of them which of its own cells were hit twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from textflock.llm import words as W
from textflock.llm.packed import bounds, pack, pack_counts, pack_sorted, unpack_sorted
from textflock.session import materialize

CHUNK_BYTES = 2 << 20
SEGMENT_ENTRIES = 2_000_000
_CELLS_PER_WORD = 16


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the texts of many rows to one value."""
    def chunk(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        docs, sizes, raw = map(np.concatenate, zip(*held))
        words = W.word_edges(raw, np.append(0, np.cumsum(sizes)))[0].sum()
        return pa.RecordBatch.from_pydict({"docs": pa.array([pack(docs)]), "sizes": pa.array([pack_counts(sizes)]),
                                           "text": pa.array([raw.tobytes()], pa.binary()), "n_words": pa.array([int(words)], pa.int64())})

    held, size = [], 0
    for batch in batches:
        for part in W.slices(batch, "text"):
            raw, offsets = W.text_bytes(part.column("text"))
            held.append((part.column("doc").to_numpy(), np.diff(offsets), raw))
            size += len(raw) + 8 * part.num_rows
            if size >= CHUNK_BYTES:
                yield chunk(held)
                held, size = [], 0
    if held:
        yield chunk(held)


def text_chunks(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write the columns ``doc`` (long) and ``text`` as chunks, and count their words.

    Returns ``docs, sizes, text, chunk``: packed ids and lengths in bytes, the joined
    texts, and the chunk's number.  A null text is an empty one.
    """
    chunks = materialize(rows.mapInArrow(_chunks, "docs binary, sizes binary, text binary, n_words long")
                         .withColumn("chunk", F.monotonically_increasing_id()), "text-chunks", "zstd", rows_per_file=16)
    return chunks.drop("n_words"), chunks.agg(F.sum("n_words")).first()[0] or 0


def cell_bits(n_words: int) -> int:
    """A sketch of ``2**cell_bits(n)`` cells has at least 16 for each word."""
    return max(16, (_CELLS_PER_WORD * n_words).bit_length())


def repeated_cells(chunks: DataFrame, cells_of: Callable[[dict], tuple[np.ndarray, np.ndarray]], bits: int, segments: int) -> DataFrame:
    """Which of each chunk's cells were hit twice, in one chunk or in two.

    ``cells_of`` takes a chunk and returns its distinct cells in order, and whether it
    hit them more than once itself.  ``hit_twice`` reads a chunk's part of the result.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                cells, twice = cells_of(row)
                segment = ((cells >> np.uint64(max(bits - 32, 0))) * np.uint64(segments) >> np.uint64(min(bits, 32))).astype(np.int64)
                cuts = bounds(segment)
                pieces = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array([int(segment[x.start]) for x in pieces], pa.int64()), "chunk": pa.array([row["chunk"]] * len(pieces), pa.int64()),
                    "lowest": pa.array([int(cells[x.start]) for x in pieces], pa.int64()),
                    "cells": pa.array([pack_sorted(cells[x] - cells[x.start]) for x in pieces], pa.binary()),
                    "twice": pa.array([np.packbits(twice[x]).tobytes() for x in pieces], pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        cells = [unpack_sorted(x.as_py()) + np.uint64(low.as_py()) for x, low in zip(table.column("cells"), table.column("lowest"))]
        twice = [np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=len(c)) for x, c in zip(table.column("twice"), cells)]
        _, at = np.unique(np.concatenate(cells), return_inverse=True)
        repeated = (np.bincount(at, 1 + np.concatenate(twice)) > 1)[at]
        each = np.split(repeated, np.cumsum([len(c) for c in cells])[:-1])
        return pa.table({"chunk": table.column("chunk"), "segment": table.column("segment"), "n": pa.array([len(x) for x in each], pa.int64()),
                         "repeated": pa.array([np.packbits(x).tobytes() for x in each], pa.binary())})

    return (chunks.mapInArrow(count, "segment long, chunk long, lowest long, cells binary, twice binary")
            .groupBy("segment").applyInArrow(merge, "chunk long, segment long, n long, repeated binary"))


def hit_twice(answer: pa.Table) -> np.ndarray:
    """For each of a chunk's cells, in order, whether it was hit twice."""
    answer = answer.sort_by("segment")  # segments follow the order of the cells
    return np.concatenate([np.empty(0, bool), *(np.unpackbits(np.frombuffer(x.as_py(), np.uint8), count=n.as_py()).astype(bool)
                                                for x, n in zip(answer.column("repeated"), answer.column("n")))])
