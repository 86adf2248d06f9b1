"""Cluster-feature summaries: count, linear sum and squared sum of vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from textflock.functions import vectors as V


def feature_sums(df: DataFrame, keys: Sequence[str], vector_col: str) -> DataFrame:
    """``keys..., n, ls, ss`` with ``ls`` the element-wise sum of the vectors.

    The element-wise sum is a grouped sum over ``(keys, position)`` after
    ``posexplode``; the explode and the partial aggregation run in the same
    stage, so each task ships at most one partial sum per key and position
    and a hot key costs no more shuffle than a cold one.  Count and squared
    norm come from a separate per-key aggregate: that costs a second pass
    over the input but keeps per-element work to one sum, which measured
    about twice as fast as folding them into the exploded aggregate.
    """
    keys = list(keys)
    scalar = df.groupBy(*keys).agg(F.count("*").alias("n"),
                                   F.sum(V.sum_squares(vector_col)).alias("ss"))
    exploded = df.select(*keys, F.posexplode(vector_col).alias("pos", "x"))
    per_pos = exploded.groupBy(*keys, "pos").agg(F.sum(F.col("x").cast("double")).alias("s"))
    ls = per_pos.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "s"))), lambda e: e["s"]).alias("ls"))
    return scalar.join(ls, keys, "inner")
