"""Find training documents that contain items of a benchmark.

1. The items form a BM25 inverted index with block maxima.  Weights are divided
   by the item's score for itself, so a score is the share of the item found.
2. Every document is cut into overlapping passages, so that any stretch as long
   as the longest item lies whole inside one.  Each passage is a query; all items
   above a threshold are retrieved.
3. A retrieved item counts only if enough of its question's runs of words, and of
   its answer's words, are in the passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from textflock.llm import words as W
from textflock.llm.blockmax import BlockMaxIndex
from textflock.llm.tokens import hash_terms
from textflock.session import ship_package

LEAST_SCORE = 0.5
LEAST_OVERLAP = 0.5
RUN = 3
INDEX_ITEMS = 50_000
_K1, _B = 1.2, 0.75


class BenchmarkIndex:
    """A bounded number of items, ready to be sent to every task."""

    def __init__(self, items: list[tuple[int, str, str]], documents: int, frequency: dict[int, int], mean: float):
        self.ids = np.array([x[0] for x in items], np.int64)
        words, first = hash_terms(pa.array([f"{q}\n{a}" for _, q, a in items], pa.string()))
        answer_words, answer_first = hash_terms(pa.array([a for _, _, a in items], pa.string()))
        self.answers = [np.unique(answer_words[a:b]) for a, b in zip(answer_first[:-1], answer_first[1:])]
        sizes = np.diff(first)
        self.questions = []
        for a, b, c in zip(first[:-1], first[1:], np.diff(answer_first)):
            question = words[a:b - c] if b - c > a else words[a:b]
            n = min(RUN, len(question))
            self.questions.append((n, np.unique(W.run_hashes(question, n)) if n else question))
        self.longest = int(sizes.max(initial=1))
        self.terms, term = np.unique(words, return_inverse=True)
        pair, count = np.unique(np.repeat(np.arange(len(items)), sizes) * len(self.terms) + term, return_counts=True)
        item, term = pair // max(len(self.terms), 1), pair % max(len(self.terms), 1)
        df = np.array([frequency[h] for h in self.terms.tolist()], float)
        idf = np.log(1 + (documents - df + 0.5) / (df + 0.5))
        weight = idf[term] * count * (_K1 + 1) / (count + _K1 * (1 - _B + _B * sizes[item] / mean))
        weight /= np.bincount(item, weight, len(items))[item]
        self.index = BlockMaxIndex(item, term, weight, len(self.terms))
        self.there = np.zeros(1 << 20, bool)
        self.there[(self.terms >> np.uint64(44)).astype(np.int64)] = True

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word's term, or the number of terms if no item has it."""
        out = np.full(len(hashes), len(self.terms))
        maybe = np.flatnonzero(self.there[(hashes >> np.uint64(44)).astype(np.int64)])
        at = np.searchsorted(self.terms, hashes[maybe]).clip(max=max(0, len(self.terms) - 1))
        same = self.terms[at] == hashes[maybe]
        out[maybe[same]] = at[same]
        return out

    def verified(self, passage: np.ndarray, item: int, least: float) -> tuple[float, float] | None:
        """How much of the item's question and answer the passage holds, if enough."""
        n, runs = self.questions[item]
        question = float(np.isin(runs, W.run_hashes(passage, n)).mean()) if n else 1.0
        answer = float(np.isin(self.answers[item], passage).mean()) if len(self.answers[item]) else 1.0
        return (question, answer) if question >= least and answer >= least else None


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", question_col: str = "question",
                 answer_col: str = "answer", least_score: float = LEAST_SCORE, least_overlap: float = LEAST_OVERLAP, index_items: int = INDEX_ITEMS) -> DataFrame:
    """All pairs of a document and a benchmark item that it contains.

    Returns ``doc_id, item_id, score, question_overlap, answer_overlap``, one row for
    each pair with the best passage's figures, each from 0 to 1.  Case and marks of
    punctuation do not count.  Null and empty texts and items match nothing; a null
    question or answer is taken as empty, and what is empty is not asked for.  Repeated
    rows give one pair.  The items go to the tasks in indexes of at most
    ``index_items``, one after another, so a large benchmark takes more passes, not
    more memory.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    rows = [(r[0], r[1] or "", r[2] or "") for r in items.select(F.col(item_col).cast("long"), F.col(question_col), F.col(answer_col)).dropDuplicates().toLocalIterator() if r[0] is not None]
    words, first = hash_terms(pa.array([f"{q}\n{a}" for _, q, a in rows], pa.string()))
    rows = [x for x, n in zip(rows, np.diff(first)) if n]
    schema = "doc long, item_id long, score double, question_overlap double, answer_overlap double"
    if not rows:
        return spark.createDataFrame([], schema).withColumnRenamed("doc", id_col)
    pairs = np.unique(np.stack([np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first)), words]), axis=1)
    terms, df = np.unique(pairs[1], return_counts=True)
    frequency = dict(zip(terms.tolist(), df.tolist()))
    found = None
    for k in range(0, len(rows), index_items):
        part = _matches(docs, BenchmarkIndex(rows[k:k + index_items], len(rows), frequency, len(words) / len(rows)), least_score, least_overlap, schema)
        found = part if found is None else found.unionAll(part)
    best = F.max(F.struct("score", "question_overlap", "answer_overlap")).alias("best")
    return found.groupBy(F.col("doc").alias(id_col), "item_id").agg(best).select(id_col, "item_id", "best.*")


def _matches(docs: DataFrame, index: BenchmarkIndex, least_score: float, least_overlap: float, schema: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        stride = max(64, index.longest + 16)  # room for words put in between
        for batch in batches:
            for part in W.slices(batch, "text"):
                words, first = hash_terms(part.column("text"))
                term = index.term_numbers(words)
                counts = np.maximum(-(-np.diff(first) // stride) - 1, np.diff(first) > 0)
                start = np.repeat(first[:-1], counts) + W.ragged(np.zeros(len(counts), np.int64), counts) * stride
                row = np.repeat(np.arange(part.num_rows), counts)
                end = np.minimum(start + 2 * stride, first[row + 1])
                at = W.ragged(start, end - start)
                query = np.repeat(np.arange(len(start)), end - start)
                query = np.unique((query * (len(index.terms) + 1) + term[at])[term[at] < len(index.terms)])
                out = []
                for i, item, score in zip(*index.index.matches(query // (len(index.terms) + 1), query % (len(index.terms) + 1), least_score)):
                    if overlap := index.verified(words[start[i]:end[i]], int(item), least_overlap):
                        out.append((part.column("doc")[int(row[i])].as_py(), int(index.ids[item]), min(float(score), 1.0), *overlap))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), (pa.int64(), pa.int64(), *[pa.float64()] * 3))],
                                                     ["doc", "item_id", "score", "question_overlap", "answer_overlap"])

    return docs.mapInArrow(search, schema)


def benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark's items.  They have no answers of their own, so each is a question as a whole."""
    return spark.read.parquet(f"{root}/benchmark.parquet").select("item_id", F.col("text").alias("question"), F.lit("").alias("answer"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold items of the benchmark, with the items."""
    return contaminated(spark.read.parquet(f"{root}/documents.parquet"), benchmark_items(spark, root))
