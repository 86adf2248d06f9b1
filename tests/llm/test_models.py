"""Trained operators on small made-up texts: held-out accuracy, odd rows and empty tables."""

import math
import random
from collections import Counter

import pytest

from textflock.llm.language import fit_languages, predict_languages
from textflock.llm.lm_scoring import cross_entropy_difference
from textflock.llm.toxicity import fit_toxicity, score_toxicity

SYLLABLES = {"xa": ["tra", "lo", "mi", "ven", "sa"], "xb": ["krz", "ów", "szcz", "ny", "ie"], "xc": ["の", "語", "文", "字", "ん"]}


def made_up_text(rng, lang, n=30):
    """Words of an invented language."""
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, made_up_text(rng, lang), lang, "x") for i, lang in enumerate(["xa"] * 80 + ["xb"] * 50 + ["xc"] * 40)]
    odd = [(900, None, "xa", "x"), (901, "", "xb", None), (902, "12 !? 34", None, "x"), (903, made_up_text(rng, "xb", 20_000), None, "x"), (None, "tralo", None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string").repartition(3)
    found = predict_languages(docs, fit_languages(docs.where("doc_id % 3 > 0")))
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    got = {r.doc_id: r for r in found.collect()}
    tested = [r for r in got.values() if r.doc_id is not None and r.doc_id < 900 and r.doc_id % 3 == 0]
    assert sum(r.lang_pred == r.lang for r in tested) >= 0.98 * len(tested)
    assert all(0 <= r.score <= 1 for r in got.values())
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "xb"]


def test_languages_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert predict_languages(docs, fit_languages(docs)).first().lang_pred == "und"
    assert predict_languages(docs.limit(0), fit_languages(docs.limit(0))).count() == 0


def test_scores_prefer_the_target_text(spark):
    rng = random.Random(2)
    good, bad = [f"g{i}" for i in range(40)], [f"b{i}" for i in range(40)]
    rows = [(i, " ".join(rng.choice(good if i % 2 else bad) for _ in range(60)), i % 2 == 1 and i < 200, 0) for i in range(300)]
    odd = [(900, None, True, 0), (901, " ", None, 0), (902, "g1 " * 20_000, False, 0), (1, rows[1][1], True, 0)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, good boolean, n_words int").repartition(3)
    got = cross_entropy_difference(docs, "good").collect()
    assert len(got) == len(rows) + len(odd)
    held_out = {r.doc_id: r.score for r in got if 200 <= r.doc_id < 300}
    assert max(s for i, s in held_out.items() if i % 2) < min(s for i, s in held_out.items() if not i % 2)
    empty = [r for r in got if r.doc_id in (900, 901)]
    assert all(r.score == 0 and r.n_words == 0 and r.target_loss is None for r in empty)
    assert cross_entropy_difference(docs.limit(0), "good").count() == 0


def plain_losses(texts, target):
    """Bigram losses of each text by plain counts of the other texts."""
    texts = [t.split() for t in texts]
    vocabulary = len({w for t in texts for w in t})
    n_all, n_target = sum(map(len, texts)), sum(len(t) for t, good in zip(texts, target) if good)
    out = []
    for i, text in enumerate(texts):
        losses = []
        for chosen, scale in ((target, 1), ([True] * len(texts), n_target / n_all)):
            single, pairs = Counter(), Counter()
            for j, other in enumerate(texts):
                if j != i and chosen[j] and other:
                    single.update(["<s>", *other])
                    pairs.update(zip(["<s>", *other], other))
            total = 0
            for before, word in zip(["<s>", *text], text):
                p = (single[word] * scale + 1) / (n_target + vocabulary)
                total -= math.log((pairs[before, word] * scale + 20 * p) / (single[before] * scale + 20))
            losses.append(total / len(text) if text else None)
        out.append(losses)
    return out


def test_losses_equal_plain_counts(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 60}" for _ in range(rng.randint(0, 40))) for _ in range(60)]
    texts += [texts[0], texts[1], "once"]
    target = [i % 3 == 0 for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(range(len(texts)), texts, target)), "doc_id long, text string, good boolean").repartition(3)
    expected = plain_losses(texts, target)
    for limits in ({}, {"chunk_words": 50, "segment_entries": 100}):
        got = {r.doc_id: r for r in cross_entropy_difference(docs, "good", **limits).collect()}
        assert len(got) == len(texts)
        for i, (a, b) in enumerate(expected):
            assert got[i].target_loss == pytest.approx(a) and got[i].background_loss == pytest.approx(b)


def test_without_target_text_all_score_zero(spark):
    docs = spark.createDataFrame([("a", "one two", None), ("b", "two", False)], "doc_id string, text string, good boolean")
    assert {(r.doc_id, r.score) for r in cross_entropy_difference(docs, "good").collect()} == {("a", 0.0), ("b", 0.0)}


@pytest.fixture(scope="module")
def insults():
    """Rows of harmless words, in which invented insults mark the toxic ones."""
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = [f"w{rng.randint(0, 300)}" for _ in range(50)]
        if i % 5 == 0:
            words[rng.randrange(50)] = rng.choice(["Zonk,", "blarg", "fnord!"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_toxicity_on_held_out_texts(spark, insults):
    odd = [(900, None, None), (901, "", 0), (902, "w1 " * 20_000 + "zonk", None), (None, "blarg", None), (3, insults[3][1], 0)]
    docs = spark.createDataFrame(insults + odd, "doc_id long, text string, toxic int").repartition(3)
    got = score_toxicity(docs, fit_toxicity(docs.where("doc_id % 3 > 0"))).collect()
    assert len(got) == len(insults) + len(odd)
    assert all((r.score >= 0.7) == (r.doc_id % 5 == 0) for r in got if r.doc_id is not None and r.doc_id < 600)
    by_id = {r.doc_id: r for r in got}
    assert by_id[900].score < 0.1 and by_id[901].nearest == [] and by_id[902].score >= 0.7 and by_id[None].score >= 0.7


def test_toxicity_knows_many_words(spark):
    rng = random.Random(8)
    harmless = lambda: " ".join(f"w{rng.randint(0, 300)}" for _ in range(40))
    rows = [(i, harmless(), 0) for i in range(1200)]
    for i in range(300):  # 300 invented insults are in 25 texts each, 100 more in 15 each
        words = [f"zonk{(25 * i + k) % 300}" for k in range(25)] + [f"fnord{(5 * i + k) % 100}" for k in range(5)]
        rows.append((2000 + i, harmless() + " " + " ".join(words), 1))
    asked = spark.createDataFrame([(i, f"{harmless()} fnord{i}") for i in range(100)] + [(100 + i, harmless()) for i in range(100)], "doc_id long, text string")
    got = score_toxicity(asked, fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))).collect()
    assert {r.doc_id for r in got if r.score >= 0.7} == set(range(100))


def test_toxicity_without_examples(spark, insults):
    docs = spark.createDataFrame(insults[:20], "doc_id long, text string, toxic int")
    got = score_toxicity(docs, fit_toxicity(docs.where("toxic = 0"))).collect()
    assert len(got) == 20 and all(r.score == 0 for r in got)
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0))).count() == 0
