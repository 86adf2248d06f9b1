"""Boilerplate lines, benchmark leaks and near vectors against plain statements of their rules."""

import random

import numpy as np

from textflock.llm.blockmax import BlockMaxIndex
from textflock.llm.components import connected_components
from textflock.llm.decontamination import benchmark_items, contaminated
from textflock.llm.embeddings import near_vectors
from textflock.llm.lines import drop_boilerplate


def test_boilerplate_lines(spark):
    rng = random.Random(4)
    rows = [(i, "\n".join(rng.choice(["menu", " menu ", "rare", "", f"own {i}"]) for _ in range(4)), rng.choice(["a", "a", "b", None])) for i in range(200)]
    rows += [(900, None, "a"), (901, "", "a"), (902, "menu", "tiny"), (903, "menu\n" * 20_000, "a"), (0, *rows[0][1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string").repartition(3)
    pages, holds, seen = {}, {}, set()
    for _, text, site in rows:
        if site is not None and text is not None and (site, *text.split()) not in seen:
            seen.add((site, *text.split()))  # copies are one page
            pages[site] = pages.get(site, 0) + 1
            for line in {x.strip(" ") for x in text.split("\n")} - {""}:
                holds[site, line] = holds.get((site, line), 0) + 1
    bad = {k for k, n in holds.items() if n >= 5 and n > 0.3 * pages[k[0]]}
    want = sorted((i, text if text is None else "\n".join(x for x in text.split("\n") if (site, x.strip(" ")) not in bad), site) for i, text, site in rows if site)
    got = drop_boilerplate(docs, "site", ratio=0.3)
    assert got.columns == docs.columns and got.count() == len(rows)
    key = lambda r: (r[0], r[1] or "", r[2])
    assert sorted(map(tuple, got.where("site is not null").collect()), key=key) == sorted(want, key=key) and bad
    assert drop_boilerplate(docs.limit(0), "site").count() == 0


def test_copied_pages_keep_their_lines(spark):
    rng = random.Random(6)
    page = lambda: [" ".join(f"w{rng.randint(0, 5000)}" for _ in range(12)) for _ in range(10)]
    copied, rows = page(), []
    for i in range(150):
        lines = copied[:] if i % 3 == 0 else page()
        if i % 6 == 0:
            lines[rng.randrange(10)] = f"changed on page {i}"
        rows.append((i, "\n".join(lines + ["footer"] * (i % 3 == 1)), "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string").repartition(3)
    got = {r.doc_id: r.text for r in drop_boilerplate(docs, "site").collect()}
    assert got == {i: text.removesuffix("\nfooter") for i, text, _ in rows}


def test_pages_that_are_mostly_menu(spark):
    rng = random.Random(9)
    line = lambda n: " ".join(f"w{rng.randint(0, 9000)}" for _ in range(n))
    menu = [line(rng.randint(1, 9)) for _ in range(40)]
    own = [line(sum(len(x.split()) for x in menu) // 9) for _ in range(300)]  # a tenth of its page
    copied = [line(25) for _ in range(8)]
    rows = [(i, "\n".join([*menu[:20], text, *menu[20:]] if i % 3 else [text]), "a") for i, text in enumerate(own)]
    for i in range(300, 500):  # copies of one document, with changed words in most lines
        rows.append((i, "\n".join(" ".join(w if rng.random() < 0.97 else "new" for w in x.split()) for x in copied), "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, site string").repartition(3)
    got = {r.doc_id: r.text for r in drop_boilerplate(docs, "site").collect()}
    assert got == {i: own[i] if i < 300 else text for i, text, _ in rows}


def test_footers_on_few_pages(spark):
    own = [" ".join(f"p{i}w{k}" for k in range(20)) for i in range(300)]
    footers = {**dict.fromkeys(range(0, 300, 10), "\nall rights reserved"), **dict.fromkeys(range(1, 270, 30), "\nprinted on paper"), 2: "\nonly twice", 3: "\nonly twice"}
    docs = spark.createDataFrame([(i, text + footers.get(i, ""), "a") for i, text in enumerate(own)], "doc_id long, text string, site string").repartition(3)
    got = {r.doc_id: r.text for r in drop_boilerplate(docs, "site").collect()}
    assert got == {i: text + "\nonly twice" * (i in (2, 3)) for i, text in enumerate(own)}


def test_benchmark_leaks(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randint(0, 800)}"
    items = [(i, " ".join(word() for _ in range(rng.randint(8, 90))), " ".join(word() for _ in range(3))) for i in range(60)]
    rows, want = [], set()
    for i in range(200):
        words = [word() for _ in range(rng.randint(0, 600))]
        if i % 4 == 0:
            item = rng.choice(items)
            at = rng.randint(0, len(words))
            words[at:at] = f"{item[1]}? {item[2].upper()}.".split()
            want.add((i, item[0]))
        rows.append((i, " ".join(words)))
    odd_items = [(100, None, None), (101, "", ""), (None, "w1 w2", "w3"), items[0]]
    docs = spark.createDataFrame(rows + [(900, None), (901, ""), rows[0], (None, "w1")], "doc_id long, text string").repartition(3)
    tests = spark.createDataFrame(items + odd_items, "item_id long, question string, answer string")
    for size in (1000, 25):
        assert {(r.doc_id, r.item_id) for r in contaminated(docs, tests, index_items=size).collect()} == want
    assert contaminated(docs.limit(0), tests).count() == 0 and contaminated(docs, tests.limit(0)).count() == 0


def test_items_without_answers_are_found_when_cut(spark, tmp_path):
    rng = random.Random(7)
    words = lambda n: " ".join(f"w{rng.randint(0, 3000)}" for _ in range(n))
    parts = [(words(30), words(10)) for _ in range(20)]
    spark.createDataFrame([(i, f"{a}. {b}.") for i, (a, b) in enumerate(parts)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(10 * i + k, f"{words(40)} {part} {words(40)}") for i, (a, b) in enumerate(parts) for k, part in enumerate((a, f"{a[a.index(' ', 40):]}. {b}", words(30)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark_items(spark, str(tmp_path))).collect()}
    assert got == {(10 * i + k, i) for i in range(20) for k in (0, 1)}


def test_index_is_exact():
    rng = np.random.default_rng(6)
    dense = rng.random((1500, 30)) * (rng.random((1500, 30)) < 0.2)
    item, term = np.nonzero(dense)
    index = BlockMaxIndex(item, term, dense[item, term], 30)
    weights = rng.random((50, 30)) * (rng.random((50, 30)) < 0.2)
    query, term = np.nonzero(weights)
    scores = weights @ dense.T
    for k in (7, 500):
        asked, item, best = index.nearest(query, term, weights[query, term], k)
        for i in range(50):
            assert np.allclose(best[asked == i], np.sort(scores[i][scores[i] > 0])[::-1][:k])
            assert np.allclose(scores[i, item[asked == i]], best[asked == i])
    queries = rng.random((90, 30)) < 0.2
    query, item, score = index.matches(*np.nonzero(queries), 0.9)
    want = queries @ dense.T
    assert set(zip(query.tolist(), item.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(want >= 0.9)))) and len(query)
    assert np.allclose(score, want[query, item])


def test_components(spark):
    rng = random.Random(7)
    links = [(rng.randint(0, 300), rng.randint(0, 300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 440)] + [(1, None), (5, 5)]
    group = {}
    for a, b in links:
        if b is not None and a != b:
            x, y = group.setdefault(a, {a}), group.setdefault(b, {b})
            if x is not y:
                x |= y
                for k in y:
                    group[k] = x
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: min(v) for k, v in group.items()}


def test_near_vectors(spark):
    rng = np.random.default_rng(8)
    base = rng.standard_normal((40, 16))
    v = base[rng.integers(0, 40, 700)] + rng.standard_normal((700, 16)) * rng.choice([0, 0.05, 0.2], (700, 1))
    label = rng.integers(0, 3, 700)
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] + [1.0] * 15, 1), (904, v[0].tolist(), None), (905, [None] + [1.0] * 15, 1), (906, [float("inf")] * 16, 1)]
    rows = [(i, x.tolist(), int(y)) for i, (x, y) in enumerate(zip(v, label))]
    table = spark.createDataFrame(rows + odd + [rows[3], (None, *rows[3][1:])], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_vectors(table).collect()}
    assert len(got) == 707
    links = np.array([got[i].n_links for i in range(700)])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.98 * near.sum() > 0
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 907))
    assert near_vectors(table.limit(0)).count() == 0
