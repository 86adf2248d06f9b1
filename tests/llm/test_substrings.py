"""Repeated passages against a plain statement of the rule."""

import random
import re

import pytest

from textflock.llm.substrings import drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, size):
    seen, gone = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = WORD.findall(text or "")
        cut = set()
        for i in range(len(words) - size + 1):
            run = tuple(words[i:i + size])
            if run in seen:
                cut.update(range(i, i + size))
            seen.add(run)
        gone[doc] = (" ".join(w for i, w in enumerate(words) if i not in cut), len(words), len(cut))
    return gone


def made_up_rows(seed, n=150):
    """Random words with shared passages, odd white space, nulls and empty texts."""
    rng = random.Random(seed)
    shared = [[f"s{k}w{i}é" for i in range(rng.randint(3, 40))] for k in range(6)]
    rows = []
    for doc in rng.sample(range(10_000), n):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(shared) if rng.random() < 0.6 else [rng.choice("abcdefgh") for _ in range(rng.randint(1, 30))]
        rows.append((doc, rng.choice([" ", "  ", "\n", "\t "]).join(words)))
    return rows + [(20_000, None), (20_001, ""), (20_002, " \n "), (20_003, "x " * 5000)]


@pytest.mark.parametrize("size,bits", [(5, 12), (20, 20)])
def test_matches_plain_rule(spark, size, bits):
    rows = made_up_rows(size)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_passages(docs, size=size, sketch_bits=bits).collect()}
    assert got == plain(rows, size)
    assert any(x[2] for x in got.values())


def test_repeated_rows_and_ids(spark):
    a, b = " ".join(f"a{i}" for i in range(30)), " ".join(f"b{i}" for i in range(30))
    rows = [(1, a, 0), (1, a, 0), (1, b, 0), (2, a + " tail", 0), (None, "only", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = sorted((r.doc_id or 0, r.text, r.n_removed) for r in drop_repeated_passages(docs, sketch_bits=12).collect())
    assert got == sorted([(1, a, 0), (1, a, 0), (1, b, 0), (2, "tail", 30), (0, "only", 0)])


def test_repeated_rows_lose_the_same_words(spark):
    text = " ".join(f"a{i}" for i in range(30))
    rows = [(0, text), (1, text + " tail"), (1, "x " + text), (1, text + " tail"), (2, text), (2, text)]
    for partitions in (1, 4):
        docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).repartition(partitions)
        got = sorted((r.doc_id, r.text, r.n_removed) for r in drop_repeated_passages(docs).collect())
        assert got == [(0, text, 0), (1, "tail", 30), (1, "tail", 30), (1, "x", 30), (2, "", 30), (2, "", 30)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_passages(docs, sketch_bits=12).count() == 0
