"""Draws that resemble a target, against a plain-Python statement of the rule."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest

from textflock.llm.resampling import resample
from tests.llm.test_licences import words_of

SCHEMA = "doc_id long, text string, rank string"


def expected(docs, target, percent, longest, buckets, least, seed):
    def features(text):
        words = words_of(text)
        return [zlib.crc32(" ".join(words[i:i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    s, t = (Counter(b for text in texts for b in features(text)) for texts in ([d[1] for d in docs], target))
    total = lambda c: sum(c.values()) + buckets
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * total(s) / ((s[b] + 1) * total(t))))
    rows = []
    for i, text, _ in docs:
        found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None, len(words_of(text))])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for k, r in enumerate(able[:percent * len(able) // 100]):
        r[4] = k + 1
    return sorted((tuple(r[:5]) for r in rows), key=repr)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of two kinds; the target is of the second kind."""
    rng = random.Random(7)
    text = lambda kind, n: " ".join(f"{kind}{rng.randint(0, 50)}" for _ in range(n))
    rows = [(i, text("aB"[i % 2], rng.randint(0, 60)), "x") for i in range(400)]
    odd = [(None, text("b", 30), None), (900, None, "x"), (901, "", "x"), (902, "-- B1,b2 é日本\x00b3 --", "x"), (903, text("b", 30_000), "x"), (5, rows[5][1], "x")]
    return rows + odd, [text("b", 40) for _ in range(30)] + [None, "", "..."]


@pytest.mark.parametrize("longest,percent", [(1, 10), (3, 35), (2, 100), (1, 0)])
def test_draws_equal_the_rule(spark, texts, longest, percent):
    rows, target = texts
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = resample(docs, wanted, percent, longest, buckets=500, least_words=10, seed=3)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(rows, target, percent, longest, 500, 10, 3)


def test_draws_prefer_the_target(spark, texts):
    rows, target = texts
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    drawn = resample(spark.createDataFrame(rows[:400], SCHEMA), wanted, 30, buckets=500, least_words=10).where("rank is not null").collect()
    assert len(drawn) > 50 and sum(r.doc_id % 2 for r in drawn) > 0.7 * len(drawn)


def test_empty_tables(spark, texts):
    docs, none = spark.createDataFrame(texts[0], SCHEMA), spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, docs.select("text")).count() == 0
    assert resample(docs, none).where("rank is not null").count() > 0
