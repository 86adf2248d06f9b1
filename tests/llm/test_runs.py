"""Runs of repeated phrases against their definition, checked for every period."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings, strategies as st

from textflock.llm.runs import find_runs, fold_runs, summarize_runs


def runs_by_definition(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)  # smaller periods come first
            start = max(start + 1, end - period + 1)
    return sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.sampled_from([2, 5, 12]))
def test_runs_equal_their_definition(words, least):
    assert find_runs(words, least) == runs_by_definition(words, least)


def test_periodic_words():
    for text in ("a" * 50, "ab" * 30, "abaab" * 8 + "ab", "abcabcabcabcxabcabcabcabc", "aabaabaabaabaab" * 4):
        assert find_runs(list(text)) == runs_by_definition(list(text), 12)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: plain, with repeated phrases near and far, and odd ones."""
    rng = random.Random(4)
    rows = [None, "", " \t\n", "one", "é é " * 20, "a b " * 3000, "x\x00y " * 13]
    for i in range(200):
        words = [f"w{rng.randint(0, 3 if i % 3 else 300)}" for _ in range(rng.randint(0, 120))]
        phrase = words[:rng.randint(1, 15)]
        at = rng.randint(0, len(words))
        words[at:at] = phrase * rng.randint(0, 5)
        rows.append(rng.choice([" ", "\n", " \r\n"]).join(words + (phrase if i % 2 else [])))
    return rows + rows[10:12]


def test_folded_documents(spark, texts):
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, runs int").repartition(3)
    found = fold_runs(docs)
    got = {r.doc_id: r for r in found.collect()}
    short = {r.doc_id: r for r in summarize_runs(found).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs, row, line = runs_by_definition(words, 12), got[i or None], short[i or None]
        keep = np.ones(len(words), bool)
        for start, n, period in runs:
            keep[start + period:start + n] = False
        folded = b" ".join(w for w, k in zip(words, keep) if k)
        assert ([tuple(r) for r in row.runs], row.folded, row.n_words) == (runs, folded.decode(), len(words))
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        assert (line.n_runs, line.start, line.length, line.period) == (len(runs), *best)
        assert line.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert line.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert line.collapsed_sha256 == hashlib.sha256(folded).hexdigest()


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert summarize_runs(fold_runs(docs)).count() == 0
