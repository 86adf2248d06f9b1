"""Score texts for toxicity by their nearest labelled examples.

1. Over all labelled rows, words are counted by label.  Those clearly more frequent
   in toxic texts (by the log-likelihood ratio) form the vocabulary.
2. Examples are TF-IDF vectors of unit length over it, in an inverted index with
   block maxima.  Equal vectors are one entry with its counts of both labels.
3. A text's nearest entries by exact cosine vote, weighted by distance.  Votes turn
   into probabilities by isotonic regression on the examples themselves, each
   scored without its own label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from textflock.llm import words as W
from textflock.llm.blockmax import BlockMaxIndex
from textflock.llm.packed import bounds, pack, unpack
from textflock.llm.tokens import hash_terms
from textflock.llm.totals import total_counts
from textflock.session import materialize, ship_package

MOST_EXAMPLES = 10_000
NEAREST = 10
LEAST_EVIDENCE = 30.0  # log-likelihood ratio; by chance about one word in 20 million
TOXIC_FROM = 0.7
BROADCAST_LABELS = 2_000_000  # 12 bytes each
_TERM_BITS = 21
_CALIBRATE = 1000  # entries whose votes fit the calibration


def _evidence(toxic: np.ndarray, clean: np.ndarray, toxic_rows: int, clean_rows: int) -> np.ndarray:
    """Log-likelihood ratio of the words' document counts; 0 for words that toxic texts hold less often."""
    rows = toxic_rows + clean_rows
    both = toxic + clean

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-12) / np.maximum(expected, 1e-12)), 0)

    ratio = 2 * (part(toxic, both * toxic_rows / rows) + part(clean, both * clean_rows / rows)
                 + part(toxic_rows - toxic, (rows - both) * toxic_rows / rows) + part(clean_rows - clean, (rows - both) * clean_rows / rows))
    return np.where(toxic * clean_rows > clean * toxic_rows, ratio, 0)


def _distinct_terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, hash and count of each distinct word of each text."""
    words, first = hash_terms(column)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    order = np.lexsort((words, row))
    row, words = row[order], words[order]
    at = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (words[1:] != words[:-1]))) if len(row) else np.empty(0, np.int64)
    return row[at], words[at], np.diff(np.append(at, len(row)))


class ToxicityModel:
    """Labelled examples, each as its words' hashes and counts, and what follows from them."""

    def __init__(self, examples: list[tuple[int, int, np.ndarray, np.ndarray]], toxic_rows: int, clean_rows: int, nearest: int):
        self.k = nearest
        label = np.array([x[1] for x in examples])
        row = np.repeat(np.arange(len(examples)), [len(x[2]) for x in examples])
        words = np.concatenate([np.empty(0, np.uint64), *(x[2] for x in examples)])
        count = np.concatenate([np.empty(0), *(x[3] for x in examples)])
        terms, at = np.unique(words, return_inverse=True)
        toxic, clean = (np.bincount(at[label[row] == y], minlength=len(terms)).astype(float) for y in (1, 0)) if len(row) else (np.empty(0), np.empty(0))
        # the table of counts is hashed; here each word stands alone
        share = len(examples) / max(toxic_rows + clean_rows, 1)
        good = _evidence(toxic, clean, max(int((label == 1).sum()), 1), max(int((label == 0).sum()), 1)) >= LEAST_EVIDENCE * min(1.0, share) if len(row) else np.empty(0, bool)
        self.terms = terms[good]
        self.idf = np.log((1 + len(examples)) / (1 + (toxic + clean)[good])) + 1
        vectors: dict[tuple, list[int]] = {}
        keep = good[at] if len(row) else np.empty(0, bool)
        number = np.cumsum(good) - 1
        row, at, count = row[keep], number[at[keep]] if keep.any() else np.empty(0, np.int64), count[keep]
        cuts = np.searchsorted(row, np.arange(len(examples) + 1))
        for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
            vectors.setdefault((tuple(at[a:b].tolist()), tuple(count[a:b].tolist())), []).append(i)
        self.empty = vectors.pop(((), ()), [])
        self.keys = sorted(vectors)  # similar entries then share blocks
        vectors = {key: vectors[key] for key in self.keys}
        self.counts = np.array([[len(v), label[v].sum()] for v in vectors.values()], float).reshape(-1, 2)
        self.example = np.array([examples[v[0]][0] for v in vectors.values()], np.int64)
        parts = [self.vector(np.array(t, np.int64), np.array(c)) for t, c in self.keys]
        self.index = BlockMaxIndex(np.repeat(np.arange(len(parts)), [len(p) for p in parts]), np.concatenate([np.empty(0, np.int64), *(np.array(t, np.int64) for t, _ in self.keys)]),
                                   np.concatenate([np.empty(0), *parts]), len(self.terms), size=64)
        self.base = toxic_rows / max(toxic_rows + clean_rows, 1)
        self.nothing = (label[self.empty].sum() + self.base) / (len(self.empty) + 1)  # the rate among texts without any such word
        asked, without, truth, weight = [], [], [], []
        for i in range(0, len(self.keys), max(1, len(self.keys) // _CALIBRATE)):
            for y, many in ((1, self.counts[i, 1]), (0, self.counts[i, 0] - self.counts[i, 1])):
                if many:
                    asked.append(tuple(map(np.array, self.keys[i])))
                    without.append((i, y))
                    truth.append(y)
                    weight.append(many)
        votes = [x[0] for x in self.votes(asked, without)]
        self.steps, self.values = _isotonic(np.array(votes), np.array(truth, float), np.array(weight))

    def vector(self, terms: np.ndarray, count: np.ndarray) -> np.ndarray:
        value = (1 + np.log(count)) * self.idf[terms]
        return value / np.sqrt((value * value).sum())

    def votes(self, texts: list[tuple[np.ndarray, np.ndarray]], without: list[tuple[int, int]] | None = None) -> list[tuple[float, np.ndarray]]:
        """For each text the weighted share of toxic labels among its nearest entries, and these.

        ``without`` names for each text an entry and the label of one example to leave out of it.
        """
        query = np.repeat(np.arange(len(texts)), [len(terms) for terms, _ in texts])
        found, entry, cosine = self.index.nearest(query, np.concatenate([np.empty(0, np.int64), *(t for t, _ in texts)]),
                                                  np.concatenate([np.empty(0), *(self.vector(*x) for x in texts)]), self.k)
        counts = self.counts[entry]
        if without:
            left_out = np.array(without, float)[found]
            counts[entry == left_out[:, 0]] -= np.column_stack((np.ones(len(found)), left_out[:, 1]))[entry == left_out[:, 0]]
        weight = 1 / (1.02 - np.minimum(cosine, 1))
        total, toxic = (np.bincount(found, weight * counts[:, i], len(texts)) for i in (0, 1))
        cuts = np.searchsorted(found, np.arange(len(texts) + 1))
        return [(share, entry[a:b]) for share, a, b in zip(((toxic + self.base) / (total + 1)).tolist(), cuts[:-1], cuts[1:])]

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[float, list[int]]]:
        """Probability and nearest examples of texts, each given by its terms and their counts."""
        return [(float(np.interp(vote, self.steps, self.values)), self.example[found].tolist()) if len(terms) else (float(self.nothing), [])
                for (terms, _), (vote, found) in zip(texts, self.votes(texts))]


def _isotonic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The non-decreasing steps that fit ``y`` best (pool adjacent violators)."""
    pools: list[list[float]] = []
    for i in np.lexsort((y, x)).tolist():
        pools.append([x[i] * weight[i], y[i] * weight[i], weight[i]])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    if not pools:
        return np.array([0.0, 1.0]), np.array([0.0, 1.0])
    a = np.array(pools)
    return a[:, 0] / a[:, 2], a[:, 1] / a[:, 2]


def fit_toxicity(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 most_examples: int = MOST_EXAMPLES, nearest: int = NEAREST) -> ToxicityModel:
    """Learn from labelled texts; rows without text or label are left out.

    Words are counted over all rows; equal texts count once, or the words of a much
    copied text would seem telling.  All words with enough evidence are kept.  Beyond
    ``most_examples`` rows the examples are a sample of about that many, chosen by a hash
    of the id.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    rows = labelled.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label")).dropna(subset=["text", "label"])
    rows = materialize(rows.withColumn("key", F.xxhash64("text")).dropDuplicates(["key", "label"]).drop("key"), "labelled-texts")
    size = {r.label: r.n for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic_rows, clean_rows = size.get(1, 0), size.get(0, 0)
    if not toxic_rows or not clean_rows:
        return ToxicityModel([], toxic_rows, clean_rows, nearest)

    def by_label(part: pa.RecordBatch) -> tuple[np.ndarray, None]:
        row, words, _ = _distinct_terms(part.column("text"))
        return part.column("label").to_numpy()[row].astype(np.int64) << _TERM_BITS | (words >> np.uint64(64 - _TERM_BITS)).astype(np.int64), None

    clean, toxic = total_counts(rows.select("text", "label"), "text", by_label, 2 << _TERM_BITS).reshape(2, -1)
    seen = np.flatnonzero(toxic * float(clean_rows) > clean * float(toxic_rows))
    evidence = _evidence(toxic[seen].astype(float), clean[seen].astype(float), toxic_rows, clean_rows)
    useful = spark.sparkContext.broadcast(seen[evidence >= LEAST_EVIDENCE])
    del clean, toxic, seen, evidence

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                row, words, count = _distinct_terms(part.column("text"))
                keep = np.isin((words >> np.uint64(64 - _TERM_BITS)).astype(np.int64), useful.value)
                row, words, count = row[keep], words[keep], count[keep]
                cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("label"), *(pa.array([pack(x[a:b]) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()) for x in (words, count.astype(np.int64)))],
                                                 ["id", "label", "words", "n"])

    share = min(1.0, most_examples / (toxic_rows + clean_rows))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    found = [(r.id, r.label, unpack(r.words, np.uint64), unpack(r.n, np.int64).astype(float)) for r in sample.mapInArrow(examples, "id long, label int, words binary, n binary").collect()]
    return ToxicityModel(sorted(found, key=lambda x: (x[0] is None, x[0], x[1])), toxic_rows, clean_rows, nearest)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each whole text is toxic, and the examples that say so.

    Returns ``doc_id, score, nearest``, one row for each input row; ``nearest`` are ids of
    labelled examples.  A text that is null, empty or without any word of the
    vocabulary scores the toxic share among such examples, and has none near.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value, {}
        for batch in batches:
            for part in W.slices(batch, "text"):
                words, first = hash_terms(part.column("text"))
                at = np.searchsorted(model.terms, words).clip(max=max(0, len(model.terms) - 1))
                hit = np.flatnonzero(model.terms[at] == words) if len(model.terms) else np.empty(0, np.int64)
                cuts = np.searchsorted(hit, first)
                texts = [np.sort(at[hit[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])]
                keys = [terms.tobytes() for terms in texts]
                if len(known) > 100_000:
                    known.clear()
                new = {key: terms for key, terms in zip(keys, texts) if key not in known}
                runs = [(terms, bounds(terms)) for terms in new.values()]
                known.update(zip(new, model.scores([(terms[cut[:-1]], np.diff(cut).astype(float)) for terms, cut in runs])))
                found = [known[key] for key in keys]
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array([x[0] for x in found], pa.float64()), pa.array([x[1] for x in found], pa.list_(pa.int64()))],
                                                 ["doc", "score", "nearest"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(score, "doc long, score double, nearest array<long>").withColumnRenamed("doc", id_col)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out).select("doc_id", "toxic").dropna()
    if labels.count() <= BROADCAST_LABELS:
        labels = F.broadcast(labels)
    model = fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    found = score_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "nearest")
