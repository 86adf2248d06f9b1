"""Connected components of a table of links.

Alternating star contractions: every node's larger neighbours are linked to its
smallest neighbour, then its smaller ones are, until nothing changes.  The number of
links never grows, and the number of steps grows with the logarithm of the size.
Each step is a written table, so no link passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from textflock.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``id, component_id`` for every id with a link; the component is its smallest id.

    Links to oneself, nulls and repeated links change nothing.
    """
    low, high = F.least(a, b).alias("low"), F.greatest(a, b).alias("high")
    links = materialize(links.where(F.col(a) != F.col(b)).select(low, high).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("low", "high"))).first()
        if state == before or not state[0]:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component_id")).union(links.select("low", "low")).distinct()
        before = state
        both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).union(links.select("high", "low"))
        least = both.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
        large = both.where("other > node").join(least, "node").select(F.col("least").alias("low"), F.col("other").alias("high")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low > least").select(F.col("least").alias("low"), F.col("low").alias("high"))
        links = materialize(small.union(least.select("least", "high")).distinct(), "links")
