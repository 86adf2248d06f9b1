"""Pack documents into training sequences of a fixed capacity.

The plan needs only the histogram of lengths, which has at most ``capacity``
rows however large the corpus:

1. Patterns of two and three lengths that fill a sequence exactly are
   enumerated.  Non-negative least squares fits how often each is used, so that
   together they take up the histogram.  The counts are rounded to what is there.
2. What is left is packed best fit first, longest lengths first, also by
   histogram: all pieces of one length go to all sequences with the same room
   at once.

Tasks then look up their pieces' places in the plan by length and rank.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from textflock.llm import words as W
from textflock.llm.tokens import encoder, tokenizer_json, with_end
from textflock.session import materialize, ship_package

CAPACITY = 4096
END_ID = 1
_GRID = 64
_BROADCAST_TASKS = 1000  # 32 KB each


def _patterns(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Length triples (the first may be 0) that fill a sequence and occur in the histogram."""
    there = np.flatnonzero(counts)
    step = max(1, capacity // _GRID)
    small = np.unique(np.concatenate(([0], there[np.searchsorted(there, np.arange(1, capacity // 3 + 1, step)).clip(max=max(0, len(there) - 1))] if len(there) else [])))
    a, b = (x.ravel() for x in np.meshgrid(small.astype(np.int64), there, indexing="ij"))
    c = capacity - a - b
    fits = (a <= b) & (b <= c) & (counts[c.clip(0, capacity)] > 0) & (c > 0)
    return np.stack((a[fits], b[fits], c[fits]), 1)


def _fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 150) -> np.ndarray:
    """Non-negative least squares for ``uses of each length = counts`` by multiplicative updates."""
    target = counts.astype(float)
    target[0] = 0
    weights = (patterns > 0).astype(float)
    pull = (target[patterns] * weights).sum(1)
    x = np.ones(len(patterns))
    for _ in range(rounds):
        used = np.bincount(patterns.ravel(), (x[:, None] * weights).ravel(), len(counts))
        x *= pull / np.maximum((used[patterns] * weights).sum(1), 1e-12)
    return x


def plan(counts: np.ndarray, capacity: int = CAPACITY) -> dict[str, np.ndarray]:
    """Places for all pieces, given how many there are of each length up to ``capacity``.

    A row of the plan says that ``many`` pieces of ``length`` from rank ``rank``
    on go to sequences ``sequence``, ``sequence + 1``, ... at ``offset``.
    """
    left = counts.astype(np.int64).copy()
    taken = np.zeros(len(left), np.int64)
    rows, sequences = [], 0
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens -> (first sequence, how many)
    open_rooms = 0  # bit i: some sequence has i free tokens

    def put(length: int, many: int, sequence: int, offset: int) -> None:
        rows.append((length, int(taken[length]), many, sequence, offset))
        taken[length] += many
        left[length] -= many

    patterns = _patterns(left, capacity)
    repeats = _fit_repeats(patterns, left)
    for k in np.argsort(-repeats, kind="stable"):
        if repeats[k] < 0.5:
            break
        lengths = [x for x in patterns[k].tolist() if x]
        many = min(round(repeats[k]), *(int(left[x]) // lengths.count(x) for x in lengths), int(left[lengths[0]]))
        if many > 0:
            offset = 0
            for x in lengths:
                put(x, many, sequences, offset)
                offset += x
            sequences += many
    for length in range(capacity, 0, -1):
        while left[length] > 0:
            free = open_rooms >> length
            if free:
                free = length + (free & -free).bit_length() - 1
                first, many = room[free].pop()
                if not room[free]:
                    open_rooms &= ~(1 << free)
                if many > left[length]:
                    room[free].append((first + int(left[length]), many - int(left[length])))
                    open_rooms |= 1 << free
                    many = int(left[length])
            else:
                free, first = capacity, sequences
                many = max(1, int(left[length]) // (capacity // length))
                sequences += many
            put(length, many, first, capacity - free)
            if free > length:
                room.setdefault(free - length, []).append((first, many))
                open_rooms |= 1 << (free - length)
    table = np.array(sorted(rows), np.int64).reshape(-1, 5)
    return dict(zip(("length", "rank", "many", "sequence", "offset"), table.T.copy()))


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids and an end id, cut where longer than ``capacity``.

    ``task`` and ``place`` number the pieces of one length within a task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(shared.value).encode, TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in W.slices(batch, "text"):
                ids, first = with_end(*encode(part.column("text")), end_id)
                size = np.diff(first)
                number = -(-size // capacity)
                row = np.repeat(np.arange(part.num_rows), number)
                piece = W.ragged(np.zeros(len(number), np.int64), number)
                start = piece * capacity
                length = np.minimum(size[row] - start, capacity)
                order = np.argsort(length, kind="stable")
                run = length[order]
                rank = np.empty(len(run), np.int64)
                rank[order] = np.arange(len(run)) - np.searchsorted(run, run) + seen[run]
                seen += np.bincount(length, minlength=capacity + 1)
                cuts = np.append(first[row] + start, len(ids)) * 4
                tokens = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([part.column("doc").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                                                  tokens, pa.array(np.full(len(row), task), pa.int32()), pa.array(rank)],
                                                 ["doc", "piece", "start", "length", "tokens", "task", "place"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(pieces, "doc long, piece int, start long, length long, tokens binary, task int, place long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack documents into as few sequences of ``capacity`` tokens as the plan can.

    Returns ``doc_id, piece, start, length, tokens, sequence_id, offset``, one row
    for each piece: a whole document with its end id, or up to ``capacity`` tokens
    of a longer one.  ``tokens`` holds little-endian unsigned 32-bit ids.  The
    pieces of a sequence follow each other without gaps from offset 0.  A null or
    empty text is an end id alone; repeated rows are packed each time.  A null id
    stays null.  ``tokenizer`` is a path (see ``tokens.tokenizer_json``).
    """
    spark = docs.sparkSession
    ship_package(spark)
    pieces = materialize(token_pieces(docs, tokenizer_json(tokenizer), id_col, text_col, capacity, end_id), "token-pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    by_task = materialize(by_task, "piece-lengths")
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `capacity` rows
        counts[row.length] = row.n
    places = spark.sparkContext.broadcast(plan(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        p = places.value
        at = np.searchsorted(p["length"] << 44 | p["rank"], length.to_numpy() << 44 | rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": p["sequence"][at] + rank.to_numpy() - p["rank"][at], "offset": p["offset"][at]})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    base = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    if by_task.agg(F.count_distinct("task")).first()[0] <= _BROADCAST_TASKS:
        base = F.broadcast(base)
    placed = pieces.join(base, ["task", "length"]).withColumn("at", place("length", F.col("base") + F.col("place")))
    return placed.select(F.col("doc").alias(id_col), "piece", "start", "length", "tokens", "at.sequence_id", "at.offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its ids."""
    packed = pack_documents(spark.read.parquet(f"{root}/documents.parquet"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
