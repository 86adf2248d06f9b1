"""Similar documents against all pairs, and the R-tree against its bound."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from textflock.llm.counttree import close_pairs, fine_counts, most_common
from textflock.llm import jaccard, words as W
from textflock.llm.components import connected_components
from textflock.llm.packed import pack
from textflock.llm.jaccard import similar_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows):
    sets = {}
    for doc, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {doc: doc for doc in sets}

    def top(x):
        while group[x] != x:
            x = group[x]
        return x

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                group[y] = x
    return {doc: (len(sets[doc]), top(doc)) for doc in docs}


def made_up_rows(seed):
    """Texts that are edited step by step, so that groups hold pairs on both sides of the threshold."""
    rng = random.Random(seed)
    line = " ".join(f"common{i}" for i in range(12))
    rows = []
    for k in range(12):
        words = [f"w{k}x{rng.randint(0, 400)}" for _ in range(rng.choice([3, 6, 30, 90, 200]))]
        for _ in range(rng.randint(1, 14)):
            rows.append(" ".join(words).replace("w", rng.choice("wW")) + (" " + line if rng.random() < 0.3 else ""))
            words = list(words)
            for _ in range(rng.randint(0, max(1, len(words) // 40))):
                words[rng.randrange(len(words))] = f"e{rng.random()}"
    rows += [line, line + " x", " ".join([line] * 3), "a b", "A  b", "a b c d e f", "a", "", " \n", None, None, "word " * 3000]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("seed", range(3))
def test_matches_all_pairs(spark, seed):
    rows = made_up_rows(seed)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, sketch_bits=14).collect()}
    want = plain(rows)
    assert got == want
    assert len({c for _, c in want.values()}) < len(want)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(5, "x y"), (5, "x y"), (7, "x y"), (None, "x y")], "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(docs, sketch_bits=12).collect())) == [(5, 1, 5), (5, 1, 5), (7, 1, 5)]
    assert similar_documents(docs.limit(0), sketch_bits=12).count() == 0


def test_sketch_grows_with_the_text():
    for size in (0, 1, 100_000_000, 6_000_000_000):
        assert 2 * size <= 2 ** jaccard.cell_bits(size) <= max(2**16, 4 * size)


@pytest.mark.parametrize("texts", [50, 1500])
def test_unlike_texts_are_left_out_at_any_size(spark, monkeypatch, texts):
    """Only sets that may have a partner are written and compared, however many others there are."""
    rng = random.Random(texts)
    rows = [(i, " ".join(f"w{rng.random()}" for _ in range(150))) for i in range(texts)]
    rows += [(texts, rows[7][1] + " more"), (texts + 1, rows[7][1])]
    compared = []
    links = jaccard._links_between
    monkeypatch.setattr(jaccard, "_links_between", lambda classes, *rest: compared.extend(r.doc for r in classes.collect()) or links(classes, *rest))
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).where("doc_id != component_id").collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(texts, 7), (texts + 1, 7)]
    assert sorted(compared) == [7, texts]


def test_rows_that_share_an_id_keep_their_own_sets(spark):
    a, b = (" ".join(f"{x}{i}" for i in range(40)) for x in "ab")
    docs = spark.createDataFrame([(5, a), (5, b), (3, b), (8, a + " x"), (8, a + " x")], "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(docs).collect())) == [(3, 36, 3), (5, 36, 3), (5, 36, 5), (8, 37, 5), (8, 37, 5)]


@pytest.mark.parametrize("n", [2, 7, 8, 9, 70, 300])
def test_tree_finds_every_pair_within_the_bound(n):
    rng = np.random.default_rng(n)
    base = rng.poisson(3, (4, 64))
    counts = np.maximum(base[rng.integers(0, 4, n)] + rng.integers(-1, 2, (n, 64)) * (rng.random((n, 64)) < 0.2), 0)
    sizes = counts.sum(1) + rng.integers(0, 5, n)
    a, b = close_pairs(counts, sizes, 75)
    want = {(i, j) for i in range(n) for j in range(i + 1, n) if 175 * np.minimum(counts[i], counts[j]).sum() >= 75 * (sizes[i] + sizes[j])}
    assert set(zip(a.tolist(), b.tolist())) == want and len(a) == len(want)


def test_fine_counts_bound_what_sets_share():
    rng = np.random.default_rng(8)
    pool = rng.integers(0, 2**63, 30_000).astype(np.uint64)
    for n, m in ((0, 5), (40, 700), (9000, 9000), (20_000, 16_000)):
        a, b = (np.unique(rng.choice(pool, k, replace=False)) for k in (n, m))
        most = most_common(fine_counts(a), fine_counts(b))
        assert len(np.intersect1d(a, b)) <= most <= min(n, m)
        assert most_common(fine_counts(a), fine_counts(a)) == n
    unlike = [fine_counts(x) for x in np.split(pool[:20_000], 2)]
    assert most_common(*unlike) < 0.85 * 10_000


def test_near_copies_meet_in_few_pairs(spark):
    rng = random.Random(11)
    rows = []
    for i in range(300):  # made-up variants of one text; not every two of them link
        words = [f"w{k}" for k in range(150)]
        for k in rng.sample(range(150), rng.randint(1, 3)):
            words[k] = f"w{rng.randint(0, 149)}"
        rows.append((i, " ".join(words)))
    found = [np.array(x) for x in W.shingle_sets(pa.array([text for _, text in rows]), 5)]
    classes = spark.createDataFrame([(i, len(x), pack(x)) for (i, _), x in zip(rows, found)], "doc long, n long, shared binary")
    links = [(r.a, r.b) for r in jaccard._links_between(classes, 75, 20).collect()]
    alike = lambda a, b: 100 * len(np.intersect1d(found[a], found[b])) >= 75 * len(np.union1d(found[a], found[b]))
    every = [(a, b) for b in range(300) for a in range(b) if alike(a, b)]
    groups = lambda pairs: {(r.id, r.component_id) for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert all(alike(*x) for x in links) and groups(links) == groups(every)
    assert len(links) < 4 * 300 < len(every)


def test_bitmap_holds_the_wanted_numbers(spark):
    wanted = {0, 7, 8, 32767, 32768, 65535, 131071}
    bits = np.unpackbits(jaccard._bitmap(spark.createDataFrame([(x,) for x in wanted], "cell long"), 1 << 17), bitorder="little")
    assert set(np.flatnonzero(bits).tolist()) == wanted
