"""Clustering jobs against plain-Python folds and reference SQL."""

import math
import tracemalloc

import numpy as np
from pyspark.sql import functions as F

from tests.brute import fold, sq
from tests.helpers import assert_same, duck
from textflock.plans import clustering as CL
from textflock.plans.vectors import usable_vectors
from textflock.sources.tables import read_table


def _usable_by_feed(spark, root):
    rows = usable_vectors(spark, root).select("seq", "feed_id", "unit", "threshold").collect()
    by_feed = {}
    for r in sorted(rows, key=lambda r: r.seq):
        by_feed.setdefault(r.feed_id, []).append(r)
    return by_feed


def test_birch_fit_keyed_matches_plain_fold(spark, any_root):
    got = {(r.feed_id, r.subcluster): r for r in CL.birch_fit_keyed(spark, any_root).collect()}
    expected, limits = {}, {}
    for feed, rows in _usable_by_feed(spark, any_root).items():
        items = [(1, r.unit, sum(x * x for x in r.unit), r.seq) for r in rows]
        limits[feed] = rows[0].threshold
        for j, (n, ls, ss, _) in enumerate(fold(items, rows[0].threshold)):
            expected[(feed, j)] = (n, ls, ss)
    assert set(got) == set(expected)
    for key, (n, ls, ss) in expected.items():
        row = got[key]
        assert row.n == n
        assert math.isclose(row.ss, ss, rel_tol=1e-9)
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(row.ls, ls))
        assert row.radius <= limits[key[0]] + 1e-9


def test_threshold_rule_edges(spark):
    # angles in degrees as 2-d unit vectors: 0/88 share, 0/89 do not,
    # and 0, 0, 90 share while 0, 90, 0 splits (order matters)
    cases = [([0, 88], 1), ([0, 89], 2), ([0, 0, 90], 1), ([0, 90, 0], 2)]
    rows = []
    for case, (angles, _) in enumerate(cases):
        for i, a in enumerate(angles):
            t = math.radians(a)
            rows.append((case, i, [math.cos(t), math.sin(t)]))
    df = spark.createDataFrame(rows, "feed_id long, seq long, unit array<double>")
    model = CL.fit_feeds(df, 0.7).groupBy("feed_id").count().collect()
    counts = {r.feed_id: r["count"] for r in model}
    assert [counts[i] for i in range(len(cases))] == [c for _, c in cases]


def test_merge_cluster_features_matches_plain_fold(spark, any_root):
    cf = read_table(spark, any_root, "cluster_features").collect()
    feeds = {r.feed_id: (r.radius_threshold or 0.7) for r in read_table(spark, any_root, "feeds").collect()}
    got = {(r.feed_id, r.merged): r for r in CL.merge_cluster_features(spark, any_root).collect()}
    by_feed = {}
    for r in sorted(cf, key=lambda r: (r.shard_id, r.subcluster, r.summary_id)):
        by_feed.setdefault(r.feed_id, []).append((r.n, r.ls, r.ss, r.summary_id))
    count = 0
    for feed, items in by_feed.items():
        for j, (n, ls, ss, members) in enumerate(fold(items, feeds.get(feed, 0.7))):
            row = got[(feed, j)]
            assert row.n == n and list(row.summaries) == sorted(members)
            count += 1
    assert count == len(got)


def test_assign_clusters_is_nearest_final_subcluster(spark, any_root):
    model = {}
    for r in CL.birch_fit_keyed(spark, any_root).collect():
        model.setdefault(r.feed_id, []).append((r.subcluster, [x / r.n for x in r.ls]))
    docs = {r.doc_uuid: r for r in CL.latest_documents(spark, any_root).collect()}
    got = CL.assign_clusters(spark, any_root).collect()
    assert len(got) == len(docs)
    for r in got:
        d = docs[r.doc_uuid]
        best = min(model[d.feed_id], key=lambda c: (round(sq(d.unit, c[1]), 9), c[0]))
        assert r.subcluster == best[0] and r.first_seq == d.first_seq
        assert math.isclose(r.sq_dist, sq(d.unit, best[1]), abs_tol=1e-9)


def test_many_blocks_of_centroids_give_the_same_answer(spark, root):
    a = CL.assign_to_summaries(spark, root)
    b = CL.assign_to_summaries(spark, root, block_bytes=20_000)
    key = lambda df: sorted((r.doc_uuid, r.summary_id, round(r.sq_dist, 9)) for r in df.collect())
    assert key(a) == key(b)


def test_assign_to_summaries_sql(spark, root):
    assert_same(CL.assign_to_summaries(spark, root), duck(root), CL.ASSIGN_TO_SUMMARIES_SQL)


def test_threshold_sweep_counts_do_not_depend_on_other_thresholds(spark, root):
    both = {(r.feed_id, r.threshold): r.subclusters
            for r in CL.threshold_sweep(spark, root, (0.5, 0.7)).collect()}
    alone = {(r.feed_id, r.threshold): r.subclusters
             for r in CL.threshold_sweep(spark, root, (0.7,)).collect()}
    assert all(both[k] == v for k, v in alone.items())


def test_birch_fit_global_counts_every_row(spark, root):
    model = CL.birch_fit(spark, root, shards=8, fan_in=2)
    total = model.agg(F.sum("n")).first()[0]
    assert total == usable_vectors(spark, root).count()
