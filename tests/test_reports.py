"""Agreement of clusters with groups, and models continued in several runs."""

import math
import random

from pyspark.sql import functions as F
from textflock.plans.clustering import extend_feed_models, extend_models
from textflock.plans.vectors import feed_thresholds, usable_vectors, with_threshold


def test_two_runs_give_the_model_of_one(spark, root):
    key = lambda df: sorted((r.feed_id, r.subcluster, r.summary_id or -1, r.n, round(r.ss, 9), [round(x, 9) for x in r.ls]) for r in df.collect())
    usable, thresholds = usable_vectors(spark, root), feed_thresholds(spark, root)
    middle = usable.agg(F.median("seq")).first()[0]
    whole = extend_feed_models(spark, root)
    assert whole.agg(F.sum("added")).first()[0] == usable.count()
    nothing = with_threshold(whole.limit(0), thresholds)
    first = extend_models(nothing, usable.where(F.col("seq") <= middle))
    both = extend_models(with_threshold(first, thresholds), usable.where(F.col("seq") > middle))
    assert key(both) == key(extend_models(nothing, usable))
