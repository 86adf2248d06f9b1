"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weights of hashed character pairs and triples.  Document
frequencies come from all labelled rows.  The weights are trained on a bounded
sample of them with follow-the-regularised-leader and elastic-net penalties, which
leaves most weights at zero.  A temperature, fitted on rows kept out of training,
turns the model's outputs into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from textflock.llm import words as W
from textflock.llm.packed import bounds, pack, unpack
from textflock.llm.totals import total_counts
from textflock.session import ship_package

BITS = 17
PER_LANGUAGE = 1000
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray  # by feature
    weights: np.ndarray  # feature x language
    bias: np.ndarray
    temperature: float = 1.0


def ngram_counts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and count of the hashed character pairs and triples of each text, in that order."""
    lower = pc.utf8_lower(column.fill_null(""))
    size = pc.utf8_length(lower).to_numpy().astype(np.int64)
    raw, _ = W.text_bytes(lower)
    chars = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    end = np.repeat(np.cumsum(size), size)
    row = np.repeat(np.arange(len(size), dtype=np.uint64) << np.uint64(BITS), size)
    keys = []
    for n in (2, 3):
        code = np.full(max(0, len(chars) - n + 1), n, np.uint32)
        for k in range(n):
            code = (code ^ chars[k:k + len(code)]) * np.uint32(0x9E3779B1)
            code ^= code >> np.uint32(15)
        inside = np.arange(n, n + len(code)) <= end[:len(code)]
        keys.append((row[:len(code)] | (code >> np.uint32(32 - BITS)))[inside])
    keys = np.sort(np.concatenate(keys))
    at = bounds(keys)
    keys = keys[at[:-1]]
    return (keys >> np.uint64(BITS)).astype(np.int64), (keys & np.uint64((1 << BITS) - 1)).astype(np.int64), np.diff(at)


def _weighted(row: np.ndarray, feature: np.ndarray, count: np.ndarray, idf: np.ndarray, rows: int) -> np.ndarray:
    """TF-IDF values scaled to unit length by row."""
    value = (1 + np.log(count)) * idf[feature]
    norm = np.sqrt(np.bincount(row, value * value, rows))
    return value / np.maximum(norm, 1e-12)[row]


def _train(examples: list[tuple[int, np.ndarray, np.ndarray]], classes: int, alpha: float = 1.0, beta: float = 1.0,
           l1: float = 0.02, l2: float = 0.02, passes: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """FTRL-proximal: each step solves for the weights that the gradients so far and the penalties give."""
    z, n = np.zeros((2, (1 << BITS) + 1, classes))
    target = np.eye(classes)

    def solve(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            label, feature, value = examples[i]
            feature, value = np.append(feature, 1 << BITS), np.append(value, 1.0)  # the last one is the bias
            zf, nf = z[feature], n[feature]
            w = solve(zf, nf)
            out = value @ w
            p = np.exp(out - out.max())
            g = value[:, None] * (p / p.sum() - target[label])
            more = nf + g * g
            z[feature] = zf + g - (np.sqrt(more) - np.sqrt(nf)) / alpha * w
            n[feature] = more
    w = solve(z, n)
    return w[:-1], w[-1]


def _temperature(outputs: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of the outputs under which the labels are likeliest."""
    def loss(t: float) -> float:
        x = outputs / t
        x = x - x.max(1, keepdims=True)
        return float((np.log(np.exp(x).sum(1)) - x[np.arange(len(x)), labels]).mean())

    return min(np.geomspace(0.05, 5, 60).tolist(), key=loss) if len(outputs) else 1.0


def fit_languages(rows: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Train on labelled rows; those without text or language are left out.

    Weights are fitted on about ``per_language`` rows of each language, chosen by a
    hash of the id; document frequencies on all rows.  Without any row the model
    knows no language and answers ``und``.
    """
    ship_package(rows.sparkSession)
    rows = rows.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna(subset=["text", "lang"])
    many = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}  # one row for each language
    if not many:
        return LanguageModel([], np.zeros(1 << BITS), np.zeros((1 << BITS, 0)), np.zeros(0))
    frequency = total_counts(rows.select("text"), "text", lambda part: (ngram_counts(part.column("text"))[1], None), 1 << BITS)
    idf = np.log((1 + sum(many.values())) / (1 + frequency)) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in W.slices(batch, "text"):
                row, feature, count = ngram_counts(part.column("text"))
                cuts = np.searchsorted(row, np.arange(part.num_rows + 1))
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), *(pa.array([pack(x[a:b].astype(np.uint32)) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()) for x in (feature, count))],
                    ["lang", "feature", "count"])

    share = F.create_map(*(x for lang, n in many.items() for x in (F.lit(lang), F.lit(min(1.0, per_language / n)))))
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).select("text", "lang")
    languages = sorted(many)
    examples = []
    for r in sample.mapInArrow(features, "lang string, feature binary, count binary").collect():
        feature, count = unpack(r.feature, np.uint32).astype(np.int64), unpack(r["count"], np.uint32)
        examples.append((languages.index(r.lang), feature, _weighted(np.zeros(len(feature), np.int64), feature, count, idf, 1)))
    examples.sort(key=lambda x: (x[0], len(x[1]), x[1][:20].tolist()))  # not in the order in which tasks ended
    kept_out, training = examples[::5], [x for i, x in enumerate(examples) if i % 5]
    weights, bias = _train(training or examples, len(languages))
    outputs = np.array([value @ weights[feature] + bias for _, feature, value in kept_out])
    return LanguageModel(languages, idf, weights, bias, _temperature(outputs, np.array([x[0] for x in kept_out])))


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row.

    The whole text counts.  A text that is null or has no letter is ``und`` with
    score 0.  Columns of these two names are replaced; all others stay.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("lang_pred", "score")
    used = np.flatnonzero(model.weights.any(1))
    shared = spark.sparkContext.broadcast((model.languages, model.idf.astype(np.float32), used, model.weights[used], model.bias / model.temperature, model.temperature))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, idf, used, some, bias, temperature = shared.value
        weights = np.zeros((1 << BITS, len(languages)))
        weights[used] = some / temperature
        names = np.array([*languages, UNDETERMINED], object)
        for batch in batches:
            for part in W.slices(batch, text_col):
                text = part.column(text_col)
                known = np.array(pc.match_substring_regex(text.fill_null(""), r"\p{L}").to_pylist(), bool) & bool(languages)
                best, score = np.full(len(text), len(languages)), np.zeros(len(text))
                if known.any():
                    row, feature, count = ngram_counts(text)
                    value = _weighted(row, feature, count, idf, len(text))
                    out = np.stack([np.bincount(row, value * weights[feature, k], len(text)) for k in range(len(languages))], 1) + bias
                    p = np.exp(out - out.max(1, keepdims=True))
                    p /= p.sum(1, keepdims=True)
                    best[known], score[known] = p.argmax(1)[known], p.max(1)[known]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names[best], pa.string()), pa.array(score)], [*part.schema.names, "lang_pred", "score"])

    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return docs.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    found = predict_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
