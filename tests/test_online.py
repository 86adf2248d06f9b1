"""Online clusterers against non-incremental plain-Python statements, and restarts."""

import math
import os
import tempfile

import pytest

from pyspark.sql import Window, functions as F
from tests.helpers import assert_same, duck
from textflock.streaming import bursts, store, windows


def _angles(spark, angles, feed=1):
    rows = [(i + 1, u, feed, [math.cos(math.radians(a)), math.sin(math.radians(a))], 0.7)
            for i, (u, a) in enumerate(angles)]
    return spark.createDataFrame(rows, "seq long, doc_uuid string, feed_id long, "
                                       "unit array<double>, threshold double")


def _land(spark, root, table, drops, key):
    """Copy a table into a landing folder as ordered drops (made up for the test)."""
    src = tempfile.mkdtemp(prefix="textflock-land-")
    df = spark.read.parquet(os.path.join(root, f"{table}.parquet"))
    n = df.count()
    ordered = df.withColumn("_r", F.row_number().over(Window.orderBy(key)))
    size = (n + drops - 1) // drops
    for i in range(drops):
        ordered.where((F.col("_r") > i * size) & (F.col("_r") <= (i + 1) * size)).drop("_r") \
            .write.parquet(f"{src}/drop={i:03d}")
    return src


def test_store_same_for_any_batching(spark, root):
    src = _land(spark, root, "doc_vectors", 4, "seq")
    many = store.upsert_document_store(spark, root, source=src)
    one = store.upsert_document_store(spark, root)
    key = lambda df: sorted((r.doc_uuid, r.first_seq, r.last_seq, r.versions, r.text)
                            for r in df.collect())
    assert key(many) == key(one)


def test_windows_match_whole_table(spark, root):
    src = _land(spark, root, "bus_messages", 3, "publish_time")
    assert_same(windows.message_rate_windows(spark, root, source=src), duck(root),
                windows.MESSAGE_RATE_WINDOWS_SQL)
    src = _land(spark, root, "doc_vectors", 3, "seq")
    assert_same(windows.feed_daily_activity(spark, root, source=src), duck(root),
                windows.FEED_DAILY_ACTIVITY_SQL)


def test_bursts_with_late_messages_match_whole_table(spark, root):
    src = _land(spark, root, "bus_messages", 4, "offset")  # each drop reaches over the whole time
    assert_same(bursts.feed_bursts(spark, root, source=src), duck(root), bursts.FEED_BURSTS_SQL)


def test_days_do_not_follow_the_session_time_zone(spark, root):
    read = lambda: sorted(map(str, windows.feed_daily_activity(spark, root).collect()))
    want = read()
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert read() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
