"""Every stage of the corpus pipeline on a small made-up corpus with odd rows."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm.test_models import made_up_text

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "score string, lang_pred int, component_id long, site string, doc string, tokens int")  # names that the stages use too


def row(i, text, lang="xa", source="a"):
    return (i, text, lang, source, 1, "kept", 7, -1, "kept", "kept", 3)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Documents of which some are to go, and a benchmark of two items."""
    rng = random.Random(11)
    clean = [row(i, made_up_text(rng, "xa" if i % 2 else "xb", 60), "xa" if i % 2 else "xb", "ab"[i % 3 == 0]) for i in range(90)]
    item = made_up_text(rng, "xa", 40) + ". " + made_up_text(rng, "xa", 4)
    copy = clean[5][1].split(" ")
    copy[30] = "tralo"
    bad = {"letters": row(200, "12 !? 34"), "null": row(201, None), "empty": row(202, ""), "near": row(203, " ".join(copy)),
           "equal": row(204, clean[6][1], "xb"), "leak": row(205, made_up_text(rng, "xa", 50) + " " + item + " " + made_up_text(rng, "xa", 50))}
    odd = [row(300, made_up_text(rng, "xb", 20_000), None, None), row(None, made_up_text(rng, "xa", 60))]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    docs = spark.createDataFrame(clean + list(bad.values()) + odd, SCHEMA).repartition(3)
    docs.write.parquet(f"{root}/documents.parquet")
    return spark.read.parquet(f"{root}/documents.parquet"), root, {r[0] for r in clean + odd}


def test_each_stage_drops_what_it_should_and_no_more(spark, corpus):
    docs, root, clean = corpus
    gone = [{200, 201, 202}, set(), {203, 204}, {205}]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, gone):
        found = stage(spark, docs, root)
        assert found.schema.simpleString() == docs.schema.simpleString(), name
        rows = found.collect()
        assert {r.doc_id for r in docs.select("doc_id").collect()} - {r.doc_id for r in rows} == expected, name
        assert all((r.score, r.lang_pred, r.component_id, r.site) == ("kept", 7, -1, "kept") for r in rows), name


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer files")
def test_whole_run(spark, corpus):
    _, root, clean = corpus
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == clean


def test_empty_and_unlabelled_tables(spark, corpus):
    docs, root, _ = corpus
    for _, stage in corpus_pipeline.STAGES[:4]:
        assert stage(spark, docs.limit(0), root).count() == 0
    unlabelled = docs.drop("lang").selectExpr("*", "cast(null as string) lang")
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, root).count() == docs.count()
