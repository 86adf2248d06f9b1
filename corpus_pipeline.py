"""Prepare a corpus for language-model training, from raw documents to packed sequences.

``STAGES`` names the steps in order.  Each is a function of ``(spark, docs, root)``
and works on all documents that the step before kept; ``run`` writes every step's
result as Parquet and reads it for the next.  All steps but the last return the
columns of ``documents``, whatever else the table holds.  An empty table passes
through all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from textflock.llm import decontamination, jaccard, language, lines, packing
from textflock.session import materialize

LEAST_LANGUAGE_SCORE = 0.5


def without(docs: DataFrame, found: DataFrame, name: str) -> DataFrame:
    """The documents whose id is not in ``found``.

    The ids are written first.  Spark then knows their size, and shuffles the texts only
    where the ids are too many to broadcast.
    """
    ids = materialize(found.select("doc_id").distinct(), name)
    return docs.join(ids, "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without letters and those whose language the model can't tell.

    Where no document names its language there is nothing to learn from, and all stay.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs
    renamed = docs.toDF(*(f"_{c}" for c in docs.columns))  # the prediction adds columns of its own
    found = language.predict_languages(renamed, model, "_text")
    known = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(*renamed.columns).toDF(*docs.columns)


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the lines that a source repeats on many of its pages."""
    return lines.drop_boilerplate(docs, "source")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Texts without words are in no group, and rows without an id stay.
    """
    return without(docs, jaccard.similar_documents(docs).where("doc_id != component_id"), "near-duplicates")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    return without(docs, decontamination.contaminated(docs, decontamination.benchmark_items(spark, root)), "leaks")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_site_boilerplate),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all steps to the documents under ``root``; return the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, step in STAGES:
        docs = materialize(step(spark, docs, root), name.replace(" ", "-").lower(), "zstd")
    return docs
