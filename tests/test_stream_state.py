"""Streams that keep state: the document store's runs and feeds that expire."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck
from tests.test_online import _land
from textflock.plans import clustering
from textflock.plans.vectors import usable_vectors
from textflock.streaming import expiring, store


def test_store_is_merged_from_few_runs(spark, root):
    source, out = _land(spark, root, "doc_vectors", 11, "seq"), tempfile.mkdtemp(prefix="textflock-store-")
    assert_same(store.upsert_document_store(spark, root, out, source, fan_in=3), duck(root), store.UPSERT_DOCUMENT_STORE_SQL)
    assert store.live_runs(spark, out) == [(9, 8), (1, 9), (1, 10)]
    last = store.read_runs(spark, out, [(1, 10)])  # a micro-batch writes its own documents only
    landed = spark.read.parquet(f"{source}/drop=010")
    assert last.count() == landed.select("doc_uuid").distinct().count() < store.current_store(spark, out).count() / 5


def expected_models(rows, idle):
    """Feed, first row and number of documents of each model, by the rule that ends a model."""
    models, latest = {}, {}
    for r in sorted(rows, key=lambda r: r.seq):
        if r.feed_id not in latest or r.embedded_at - latest[r.feed_id][1] >= idle:
            latest[r.feed_id] = (r.seq, r.embedded_at)
        since, time = latest[r.feed_id]
        latest[r.feed_id] = (since, max(time, r.embedded_at))
        models[r.feed_id, since] = models.get((r.feed_id, since), 0) + 1
    return models


def test_active_feeds(spark, root):
    rows = usable_vectors(spark, root).select("feed_id", "seq", "embedded_at").collect()
    source = _land(spark, root, "doc_vectors", 4, "seq")
    got = {}
    for name, kwargs in {"one": {}, "many": {"source": source}}.items():
        got[name] = sorted(map(tuple, expiring.expire_idle_feeds(spark, root, idle_days=20, late_days=15, **kwargs).collect()))
    assert got["one"] == got["many"]
    count = {}
    for feed, since, *_ in got["one"]:
        count[feed, since] = count.get((feed, since), 0) + 1
    want = expected_models(rows, datetime.timedelta(days=20))
    assert count == want and len(want) > len({feed for feed, _ in want})


def test_feeds_that_never_expire_equal_the_batch_fit(spark, root):
    out = tempfile.mkdtemp(prefix="textflock-feeds-")
    found = expiring.expire_idle_feeds(spark, root, out, _land(spark, root, "doc_vectors", 3, "seq"), idle_days=1000, late_days=400)
    sizes = found.groupBy("feed_id", "subcluster").agg(F.max("size").alias("n"))
    want = clustering.birch_fit_keyed(spark, root).select("feed_id", "subcluster", "n")
    assert sorted(map(tuple, sizes.collect())) == sorted(map(tuple, want.collect()))


def test_state_of_idle_feeds_is_dropped(spark):
    source, out = tempfile.mkdtemp(prefix="textflock-idle-"), tempfile.mkdtemp(prefix="textflock-feeds-")
    day = lambda n: datetime.datetime(2026, 1, 1) + datetime.timedelta(days=n)
    schema = "seq long, doc_uuid string, feed_id long, unit array<double>, threshold double, embedded_at timestamp"
    drops = [[(1, "a", 1, day(0)), (2, "b", 2, day(0))], [(3, "c", 2, day(9))], [(4, "d", 2, day(18))], [(5, "e", 2, day(20)), (6, "f", 1, day(20))]]
    for i, drop in enumerate(drops):
        spark.createDataFrame([(s, u, f, [1.0, 0.0], 0.7, t) for s, u, f, t in drop], schema).coalesce(1).write.parquet(f"{source}/drop={i}")
        expiring.cluster_active_feeds(spark.readStream.schema(schema).parquet(source), out, idle_days=10, late_days=1)
        if i == 2:
            state = spark.read.format("statestore").option("path", f"{out}/_checkpoint").option("stateVarName", "activity").load()
            assert [r.key.feed_id for r in state.collect()] == [2]
    got = spark.read.parquet(f"{out}/labels").select("feed_id", "model_since", "seq", "size").collect()
    assert sorted(map(tuple, got)) == [(1, 1, 1, 1), (1, 6, 6, 1), (2, 2, 2, 1), (2, 2, 3, 2), (2, 2, 4, 3), (2, 2, 5, 4)]


@pytest.fixture(scope="module")
def without_usable_rows(spark, root, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    for name in os.listdir(root):
        rows = spark.read.parquet(f"{root}/{name}")
        if name == "doc_vectors.parquet":
            rows = rows.withColumn("embedding", F.lit(None).cast("array<float>"))
        elif name == "bus_messages.parquet":
            rows = rows.limit(0)
        elif name != "feeds.parquet":
            continue
        rows.write.parquet(f"{path}/{name}")
    return path
