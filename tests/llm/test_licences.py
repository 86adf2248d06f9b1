"""Licence statements against a plain search, and notices with changed words."""

import random
import re

import pytest

from textflock.llm.licence_texts import NOTICES, STATEMENTS
from textflock.llm.licences import find_licences

MIT = next(text for label, text in NOTICES if label == "mit" and len(text) > 100)


def words_of(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of the statements' own words, so that phrases stand whole, cut and side by side."""
    rng = random.Random(5)
    parts = "cc by general public license all rights reserved under the mit é 日本 x1".split()
    rows = [" ".join(rng.choice(parts) for _ in range(rng.randint(0, 60))) for _ in range(300)]
    return [None, "", " - ", "cc", "CC-BY", "public license", "General\nPublic   LICENSE!", "cc by " * 20_000, *rows, rows[3]]


def test_statements_equal_a_plain_search(spark, texts):
    docs = spark.createDataFrame([(i or None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(3)
    got = {r.doc_id or 0: r for r in find_licences(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        places = sorted((k, len(p.split()), label) for p, label in STATEMENTS.items() for k in range(len(words)) if words[k:k + len(p.split())] == p.split())
        assert [(s.start, s.length, s.label) for s in got[i].spans if s.stated] == places, text
        assert got[i].n_words == len(words)


def test_overlapping_and_nested_statements(spark):
    phrases = {"a b": "ab", "b": "b", "b c d": "bcd", "a b c": "abc", "": "none"}
    docs = spark.createDataFrame([(1, "a b c d b")], "id int, text string")
    found = find_licences(docs, phrases, [], id_col="id").first()
    assert sorted((s.start, s.label) for s in found.spans) == [(0, "ab"), (0, "abc"), (1, "b"), (1, "bcd"), (4, "b")]


def test_changed_notices(spark):
    rng = random.Random(6)
    before, after = (" ".join(f"w{rng.randint(0, 99)}" for _ in range(50)) for _ in range(2))
    words = words_of(MIT)
    changed = words[:20] + ["gladly"] + words[20:30] + ["or"] + words[31:]
    rows = {"whole": MIT, "changed": " ".join(changed), "half": " ".join(words[:len(words) // 2]), "shuffled": " ".join(rng.sample(words, len(words))),
            "twice": f"{MIT}\n{after}\n{MIT}", "short": "Released under the MIT License.", "apart": " ".join(w + " " + after for w in words)}
    docs = spark.createDataFrame([(k, f"{before} {v} {after}") for k, v in rows.items()], "name string, text string")
    got = {r.name: [(s.label, s.start, s.length, round(s.cover, 2)) for s in r.spans] for r in find_licences(docs, id_col="name").collect()}
    n = len(words)
    assert got["whole"] == [("mit", 50, n, 1.0)] and got["twice"] == [("mit", 50, n, 1.0), ("mit", 100 + n, n, 1.0)]
    assert got["changed"] == [("mit", 50, n + 1, round((n - 1) / n, 2))]
    assert got["half"] == got["shuffled"] == got["apart"] == []
    assert got["short"] == [("mit", 51, 4, 1.0)]


def test_no_documents(spark):
    assert find_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
