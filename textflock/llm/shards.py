"""Write token sequences in training order as binary shards of a fixed stride.

Documents' ids run one after another into sequences of equal length.  A keyed
Feistel network permutes the sequences' numbers: it is a bijection on a range of
a power of four, and a number that falls outside the table is permuted again
until it is inside (cycle-walking).  So every sequence has its own slot in a
shuffled order that no task needs to see whole, and the order can be computed
again from the key alone.

Slot ``s`` is record ``s % per_shard`` of shard ``s // per_shard``.  A record has
``length`` little-endian 16-bit ids and one zero id, so a reader that stopped
after any step goes on with a seek.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from textflock.llm import words as W
from textflock.llm.tokens import encoder, tokenizer_json, with_end
from textflock.session import materialize, scratch_dir, ship_package

LENGTH = 2048
PER_SHARD = 4096
END_ID = 1
_ROUNDS = 6


def permuted(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """The slots of ``numbers`` in a keyed permutation of ``range(size)``."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = (np.uint64(1) << half) - np.uint64(1)
    keys = W.constants(_ROUNDS, key)
    out = numbers.astype(np.uint64)
    walking = np.ones(len(out), bool)
    while walking.any():
        x = out[walking]
        left, right = x >> half, x & low
        for k in keys:
            left, right = right, left ^ (W.mix(right + k) & low)
        out[walking] = left << half | right
        walking[walking] = out[walking] >= size
    return out.astype(np.int64)


def _sequences(docs: DataFrame, tokenizer: str, id_col: str, text_col: str, length: int, end_id: int) -> DataFrame:
    """Full sequences of each task's documents in turn; a task's last one is filled up with end ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, number = encoder(shared.value).encode, TaskContext.get().partitionId(), 0
        rest, owners = np.empty(0, np.uint32), []  # ids not yet in a sequence, and (document, how many of them)

        def cut(ids: np.ndarray, docs_: np.ndarray, sizes: np.ndarray) -> pa.RecordBatch:
            n = len(ids) // length
            ends = np.cumsum(sizes)
            lo = np.searchsorted(ends, np.arange(n) * length, "right")
            hi = np.searchsorted(ends, np.arange(1, n + 1) * length, "left") + 1
            codec = pa.Codec("zstd", compression_level=6)
            data = [codec.compress(x.tobytes(), asbytes=True) for x in ids[:n * length].astype("<u2").reshape(n, length)]
            members = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(hi - lo))), pa.int32()),
                                               pa.array(docs_, from_pandas=True).take(pa.array(W.ragged(lo, hi - lo))))
            return pa.RecordBatch.from_arrays([pa.array(np.full(n, task), pa.int32()), pa.array(np.arange(number, number + n)), pa.array(data, pa.binary()), members],
                                              ["task", "place", "packed", "doc_ids"])

        for batch in batches:
            for part in W.slices(batch, "text"):
                ids, first = with_end(*encode(part.column("text")), end_id)
                names = np.concatenate([np.array([d for d, _ in owners], object), np.array(part.column("doc").to_pylist(), object)])
                sizes = np.concatenate([np.array([n for _, n in owners], np.int64), np.diff(first)])
                ids = np.concatenate((rest, ids))
                full = len(ids) // length * length
                if full:
                    yield cut(ids, names, sizes)
                    number += full // length
                rest = ids[full:].copy()
                ends = np.cumsum(sizes)
                at = int(np.searchsorted(ends, full, "right"))
                owners = [(names[i], int(ends[i] - max(full, ends[i] - sizes[i]))) for i in range(at, len(names))]
        if len(rest):
            sizes = np.array([n for _, n in owners])
            yield cut(np.append(rest, np.full(length - len(rest), end_id, np.uint32)), np.array([d for d, _ in owners], object),
                      np.append(sizes[:-1], sizes[-1] + length - len(rest)))

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(join, "task int, place long, packed binary, doc_ids array<long>")


def write_training_order(docs: DataFrame, path: str, key: int, tokenizer: str | None = None, id_col: str = "doc_id",
                         text_col: str = "text", length: int = LENGTH, per_shard: int = PER_SHARD, end_id: int = END_ID) -> DataFrame:
    """Tokenize documents and write their sequences to ``path`` in a shuffled order.

    ``path`` gets a folder ``shard=N`` with one binary file for every ``per_shard``
    slots.  Returns the index ``slot, shard, record, doc_ids``, one row for each
    sequence; ``doc_ids`` are the documents in it, in order.  Every document is
    followed by ``end_id``, so a null or empty text is an end id alone.  Repeated
    rows are written each time, and a null id stays null.  An empty table gives an
    empty index and no shard.  Ids must be below 65,536.
    """
    spark = docs.sparkSession
    ship_package(spark)
    made = materialize(_sequences(docs, tokenizer_json(tokenizer), id_col, text_col, length, end_id), "sequences")
    tasks = {r.task: r.n for r in made.groupBy("task").agg(F.count("*").alias("n")).collect()}  # one row for each task
    base, total = {}, 0
    for task in sorted(tasks):
        base[task] = total
        total += tasks[task]
    first = spark.sparkContext.broadcast(np.array([base.get(t, 0) for t in range(max(tasks, default=0) + 1)], np.int64))

    @F.pandas_udf("long")
    def slot(task: pd.Series, place: pd.Series) -> pd.Series:
        return pd.Series(permuted(first.value[task.to_numpy()] + place.to_numpy(), total, key))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for batch in batches:
            data = [codec.decompress(x.as_buffer(), 2 * length, asbytes=True) for x in batch.column("packed")]
            yield pa.RecordBatch.from_arrays([batch.column("shard"), pa.array(data, pa.binary())], ["shard", "record"])

    index = made.withColumn("slot", slot("task", "place")).withColumn("shard", F.floor(F.col("slot") / per_shard))
    shards = max(1, -(-total // per_shard))
    (index.select("shard", "slot", "packed").repartition(shards, "shard").sortWithinPartitions("shard", "slot")
     .mapInArrow(records, "shard long, record binary").select("shard", F.col("record").cast("string"))
     .write.partitionBy("shard").option("lineSep", "\0\0").text(path))
    return index.select("slot", "shard", (F.col("slot") % per_shard).alias("record"), "doc_ids")


def training_order(spark: SparkSession, root: str, key: int = 2026) -> DataFrame:
    """Write all documents as training shards to the shared folder; return the index."""
    return write_training_order(spark.read.parquet(f"{root}/documents.parquet"), scratch_dir(spark, "training-shards"), key)
