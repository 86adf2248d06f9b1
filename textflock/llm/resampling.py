"""Draw the documents that look most like a target collection.

Importance resampling on hashed n-grams.  Each n-gram falls into one of a fixed number of
buckets.  A bucket's gain is the logarithm of how much more common it is in the target
than in the corpus, and a document's weight is the mean gain of its n-grams.  Random noise
of Gumbel's distribution is added, so that taking the highest scores draws documents
without replacement, in proportion to their weights.

Words are numbered by Arrow's dictionaries.  Numbers shifted by one place and combined
give the n-grams, and only the distinct ones are built as text and hashed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from textflock.llm.terms import folded_words
from textflock.llm.totals import total_counts
from textflock.llm.words import slices
from textflock.operators.ordering import global_row_number
from textflock.session import materialize, ship_package

BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024
_SLICE_BYTES = 1 << 23  # long slices repeat more of their words


def hashed_ngrams(column: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every run of 1 to ``longest`` words, and the rows' numbers of words.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo ``buckets``.
    """
    distinct, numbers, first = folded_words(column)
    counts = np.diff(first)
    row, left = np.repeat(np.arange(len(counts)), counts), np.repeat(first[1:], counts) - np.arange(len(numbers))
    rows, found = [], []
    texts, codes = distinct, numbers.astype(np.int64)
    for n in range(1, longest + 1):
        if n > 1:  # append the word n - 1 places on to each run that has one
            codes = codes[:-1] * len(distinct) + numbers[n - 1:] if len(codes) else codes
            inside = left[:len(codes)] >= n
            pairs, at = np.unique(codes[inside], return_inverse=True)
            texts = pc.binary_join_element_wise(texts.take(pa.array(pairs // max(1, len(distinct)))), distinct.take(pa.array(pairs % max(1, len(distinct)))), " ")
            codes = np.zeros(len(codes), np.int64)
            codes[inside] = at
        else:
            inside = np.ones(len(codes), bool)
        bucket = np.array([zlib.crc32(x) % buckets for x in texts.cast(pa.binary()).to_pylist()], np.int64)
        rows.append(row[:len(codes)][inside])
        found.append(bucket[codes[inside]])
    return np.concatenate(rows), np.concatenate(found), counts


def bucket_gains(docs: DataFrame, target: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """By bucket, the log ratio of its share in the target and in the documents, in thousandths.

    Both tables have one column ``text``.  One is added to every count.
    """
    count = lambda part: (hashed_ngrams(part.column("text"), longest, buckets)[1], None)
    s, t = (total_counts(rows, "text", count, buckets) for rows in (docs, target))
    all_s, all_t = int(s.sum()) + buckets, int(t.sum()) + buckets
    return np.array([math.floor(1000 * math.log((b + 1) * all_s / ((a + 1) * all_t))) for a, b in zip(s.tolist(), t.tolist())], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = 1, buckets: int = BUCKETS,
             least_words: int = LEAST_WORDS, seed: int = SEED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rank the documents drawn to resemble ``target``, a table with a column ``text``.

    Returns the id, ``n_features`` (n-grams of 1 to ``longest`` words), ``weight``, ``score``
    and ``rank``, one row for each input row.  Of the documents with ``least_words`` words,
    ``percent`` % with the highest scores are drawn, ties to the smaller id; the rank of all
    others is null.  A null or blank text has no features and weight 0.  The noise comes
    from ``seed`` and the id, so a draw can be repeated, and copies of one row share it.
    Null ids count as one empty id and come before others.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    gains = bucket_gains(rows.select("text"), target.select(F.col("text").cast("string")), longest, buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", _SLICE_BYTES):
                row, bucket, words = hashed_ngrams(part.column("text"), longest, buckets)
                features = np.bincount(row, minlength=part.num_rows)
                total = np.bincount(row, gains.take(bucket), part.num_rows).astype(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(words), pa.array(features), pa.array(total // np.maximum(features, 1))],
                                                 ["id", "n_words", "n_features", "weight"])

    weighed = rows.mapInArrow(weigh, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, n_features long, weight long")
    seeded = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(seeded, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.floor(-1000.0 * F.log(-F.log(uniform)))), "weights")

    # Scores are whole numbers of a narrow range: their counts tell the lowest score drawn, so only rows from there on are sorted.
    long_enough = F.col("n_words") >= least_words
    counts = sorted(scored.where(long_enough).groupBy("score").count().collect(), reverse=True)
    draws = percent * sum(c["count"] for c in counts) // 100
    lowest, above = None, 0
    for c in counts:
        if above >= draws:
            break
        lowest, above = c["score"], above + c["count"]
    columns = ["id", "n_features", "weight", "score"]
    if lowest is None:
        return scored.select(F.col("id").alias(id_col), *columns[1:], F.lit(None).cast("long").alias("rank"))
    high = long_enough & (F.col("score") >= lowest)
    ranked = global_row_number(scored.where(high).select(*columns, (-F.col("score")).alias("order")), ["order", "id"], "rank")
    ranked = ranked.select(*columns, F.when(F.col("rank") <= draws, F.col("rank")).alias("rank"))
    return ranked.union(scored.where(~high).select(*columns, F.lit(None).cast("long"))).withColumnRenamed("id", id_col)


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resample(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
