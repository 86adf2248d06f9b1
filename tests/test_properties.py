"""Property tests: random inputs, including repeated ids and exact ties."""

import math

import numpy as np
import pandas as pd
from hypothesis import  strategies as st

# a small grid of directions makes exact ties and repeated vectors likely
ANGLES = st.sampled_from([0, 10, 45, 80, 88, 89, 90, 100, 135, 170, 180, 225, 270])


def _vec(a):
    t = math.radians(a)
    return [math.cos(t), math.sin(t)]


def test_repartitioning_changes_nothing(spark, root):
    from textflock.plans import clustering
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted((r.feed_id, r.subcluster, r.n) for r in clustering.birch_fit_keyed(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted((r.feed_id, r.subcluster, r.n) for r in clustering.birch_fit_keyed(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
