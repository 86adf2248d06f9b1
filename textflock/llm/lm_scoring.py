"""Score documents by cross-entropy difference.

Two bigram models with the same vocabulary, smoothing and amount of text say how
surprising each word of a document is: one learned from target text, one from the
whole corpus as background.  The mean difference of the two losses is low where a
document reads like the target text (Moore and Lewis, 2010).

The models are exact counts of every word and pair of words, however many there are,
so no task holds a whole model:

1. Texts are written once as chunks of about ``CHUNK_WORDS`` words, each with the list
   of its distinct words.
2. Each chunk sends its distinct words and pairs, with their counts, to segments of the
   hash range.  A segment adds them up and answers every chunk that asked.
3. Chunks and answers meet, and the documents of a chunk are scored.

A frequent word is one entry of a chunk's list, so it makes no segment larger than others.
The background's counts are scaled to the target's number of words: what a random
draw of that size is expected to hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from textflock.llm import words as W
from textflock.llm.packed import bounds, pack_counts, pack_sorted, unpack_counts, unpack_sorted
from textflock.llm.tokens import hash_terms
from textflock.session import materialize, ship_package

CHUNK_WORDS = 1_000_000
SEGMENT_ENTRIES = 2_000_000
BROADCAST_LABELS = 2_000_000  # 9 bytes each
_START, _SPREAD = np.uint64(0x9D5C4A6F0B7E1322), np.uint64(0xC2B2AE3D27D4EB4F)
_PAIR = np.uint64(1)  # the lowest bit of a key: set for pairs, not for words
_PRIOR = 20.0  # words' worth of trust in the unigram model


def _shifted(values: np.ndarray, first: np.ndarray, start) -> np.ndarray:
    """The value of the word before each word; ``start`` for the first word of a row."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[first[:-1][np.diff(first) > 0]] = start
    return out


def _own(row: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each word, how often its row has the same key."""
    both = row << 32 | keys
    order = np.argsort(both)
    at = bounds(both[order])
    out = np.empty(len(both), np.int64)
    out[order] = np.repeat(np.diff(at), np.diff(at))
    return out


def _chunks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Texts as numbers into the sorted list of a chunk's distinct words."""
    def chunk(held: list[tuple]) -> pa.RecordBatch:
        docs, targets, sizes, hashes = zip(*held)
        docs, target, size = pa.concat_arrays(docs), np.concatenate(targets), np.concatenate(sizes)
        distinct, words = np.unique(np.concatenate(hashes), return_inverse=True)
        filled = size > 0
        row = {"docs": pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs),
               "target": pa.array([pack_counts(target)]), "sizes": pa.array([pack_counts(size)]),
               "distinct": pa.array([pack_sorted(distinct)]), "words": pa.array([pack_counts(words)])}
        numbers = {"n_words": size.sum(), "n_target": size[target].sum(), "n_texts": filled.sum(), "n_target_texts": (filled & target).sum()}
        return pa.RecordBatch.from_pydict(row | {k: pa.array([int(v)], pa.int64()) for k, v in numbers.items()})

    held, size = [], 0
    for batch in batches:
        for part in W.slices(batch, "text"):
            hashes, first = hash_terms(part.column("text"))
            target = np.asarray(part.column("target").to_numpy(zero_copy_only=False), bool)
            held.append((part.column("doc"), target, np.diff(first), hashes & ~_PAIR))
            size += len(hashes) + part.num_rows
            if size >= limit:
                yield chunk(held)
                held, size = [], 0
    if held:
        yield chunk(held)


class _Chunk:
    """A chunk's words and pairs; ``keys`` are its distinct ones in order, ``word`` and ``pair`` their numbers."""

    def __init__(self, target: bytes, sizes: bytes, distinct: bytes, words: bytes):
        hashes, words, sizes = unpack_sorted(distinct), unpack_counts(words), unpack_counts(sizes)
        self.first = np.append(0, np.cumsum(sizes))
        self.row = np.repeat(np.arange(len(sizes)), sizes)
        self.target = unpack_counts(target).astype(bool)[self.row]
        each = hashes[words]
        pairs, pair = np.unique(W.mix(_shifted(each, self.first, _START) * _SPREAD + each) | _PAIR, return_inverse=True)
        keys = np.concatenate((hashes, pairs))
        order = np.argsort(keys)
        number = np.empty(len(keys), np.int64)
        number[order] = np.arange(len(keys))
        self.keys, self.word, self.pair = keys[order], number[words], number[len(hashes) + pair]

    def counts(self, among: np.ndarray | slice) -> np.ndarray:
        return np.bincount(self.word[among], minlength=len(self.keys)) + np.bincount(self.pair[among], minlength=len(self.keys))


def _add_up(table: pa.Table) -> pa.Table:
    """Add up the counts of a segment's keys, and answer each chunk with the sums of its own."""
    keys = [unpack_sorted(x.as_py()) for x in table.column("keys")]
    cuts = np.cumsum([len(x) for x in keys])[:-1]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    answer = {"chunk": table.column("chunk"), "segment": table.column("segment")}
    for name in ("everywhere", "in_target"):
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, at, np.concatenate([unpack_counts(x.as_py()) for x in table.column(name)]))
        answer[name] = pa.array([pack_counts(x) for x in np.split(total[at], cuts)], pa.binary())
    vocabulary = np.zeros(len(keys), np.int64)
    vocabulary[0] = (distinct & _PAIR == 0).sum()
    return pa.table(answer | {"vocabulary": vocabulary})


def cross_entropy_difference(docs: DataFrame, target_col: str, id_col: str = "doc_id", text_col: str = "text",
                             chunk_words: int = CHUNK_WORDS, segment_entries: int = SEGMENT_ENTRIES) -> DataFrame:
    """Losses of every document under a model of the target text and one of all text.

    ``target_col`` is true for the rows that are target text.  Returns ``doc_id, n_words,
    target_loss, background_loss, score``, one row for each input row; losses are nats
    a word, and ``score`` is target minus background: lower is more like the target.
    Both models know all words of the corpus.  With c the counts, N the target's number
    of words and V the number of different words, a word w after v has the probability
    (c(v w) + 20 p(w)) / (c(v) + 20), where p(w) = (c(w) + 1) / (N + V).
    A document's own words are taken out of both counts while it is scored, so target
    rows have no advantage.  A text that is null or has no words scores 0 with null
    losses.  Repeated rows count each time.  Without target text all documents score 0.
    ``chunk_words`` and ``segment_entries`` bound a task's memory and change no result.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"), F.coalesce(F.col(target_col).cast("boolean"), F.lit(False)).alias("target"))
    kind = docs.schema["doc"].dataType.simpleString()
    chunks = materialize(
        docs.mapInArrow(lambda batches: _chunks(batches, chunk_words),
                        f"docs array<{kind}>, target binary, sizes binary, distinct binary, words binary, "
                        "n_words long, n_target long, n_texts long, n_target_texts long")
        .withColumn("chunk", F.monotonically_increasing_id()), "text-chunks", "zstd", rows_per_file=16)
    n_words, n_target, n_texts, n_target_texts = (x or 0 for x in chunks.agg(*(F.sum(c) for c in ("n_words", "n_target", "n_texts", "n_target_texts"))).first())
    segments = 1 + 2 * n_words // segment_entries

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                chunk = _Chunk(row["target"], row["sizes"], row["distinct"], row["words"])
                everywhere, in_target = chunk.counts(slice(None)), chunk.counts(chunk.target)
                segment = ((chunk.keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
                cuts = bounds(segment)
                parts = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]
                yield pa.RecordBatch.from_pydict({
                    "segment": pa.array(segment[cuts[:-1]] if parts else [], pa.int64()), "chunk": pa.array([row["chunk"]] * len(parts), pa.int64()),
                    "keys": pa.array([pack_sorted(chunk.keys[x]) for x in parts], pa.binary()),
                    "everywhere": pa.array([pack_counts(everywhere[x]) for x in parts], pa.binary()),
                    "in_target": pa.array([pack_counts(in_target[x]) for x in parts], pa.binary())})

    answers = materialize(
        chunks.select("chunk", "target", "sizes", "distinct", "words")
        .mapInArrow(ask, "segment long, chunk long, keys binary, everywhere binary, in_target binary")
        .groupBy("segment").applyInArrow(_add_up, "chunk long, segment long, everywhere binary, in_target binary, vocabulary long"), "ngram-counts", "zstd")
    size = n_target + (answers.agg(F.sum("vocabulary")).first()[0] or 0)
    scale = n_target / max(n_words, 1)

    def score(table: pa.Table, answer: pa.Table) -> pa.Table:
        answer = answer.sort_by("segment")  # segments follow the order of the keys
        chunk = _Chunk(**table.select(["target", "sizes", "distinct", "words"]).to_pylist()[0])
        n = np.diff(chunk.first)
        starts = chunk.first[:-1][n > 0]
        own_word, own_pair = _own(chunk.row, chunk.word), _own(chunk.row, chunk.pair)
        losses = []
        for name, texts, factor, inside in (("in_target", n_target_texts, 1.0, chunk.target), ("everywhere", n_texts, scale, np.ones(len(chunk.row), bool))):
            counts = np.concatenate([np.empty(0, np.int64), *(unpack_counts(x.as_py()) for x in answer.column(name))])
            word, pair = counts[chunk.word] - own_word * inside, counts[chunk.pair] - own_pair * inside
            before = _shifted(word, chunk.first, 0)
            before[starts] = texts - inside[starts]
            single = (word * factor + 1) / size
            losses.append(np.bincount(chunk.row, -np.log((pair * factor + _PRIOR * single) / (before * factor + _PRIOR)), len(n)) / np.maximum(n, 1))
        shown = [pa.array(x, mask=n == 0) for x in losses]
        return pa.table({"doc": table.column("docs").chunk(0).flatten(), "n_words": n, "target_loss": shown[0], "background_loss": shown[1], "score": losses[0] - losses[1]})

    return (chunks.select("chunk", "docs", "target", "sizes", "distinct", "words").groupBy("chunk").cogroup(answers.groupBy("chunk"))
            .applyInArrow(score, f"doc {kind}, n_words long, target_loss double, background_loss double, score double").withColumnRenamed("doc", id_col))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents against those that are labelled as good."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{root}/labels.parquet").where("quality = 1").select("doc_id").distinct().withColumn("good", F.lit(True))
    if good.count() <= BROADCAST_LABELS:
        good = F.broadcast(good)
    return cross_entropy_difference(docs.join(good, "doc_id", "left"), "good")
