"""Bring the members of each cell together in groups of bounded size.

A cell of more than ``block`` members is cut into blocks, and every two of its
blocks meet in a group of their own.  So one hot cell is worked on by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

BLOCK = 512


def meet(rows: DataFrame, cell: str, member: str, groups: int, block: int = BLOCK) -> DataFrame:
    """Add ``left, right, side, bucket`` to the members of cells of two or more.

    Rows equal in ``cell, left, right`` are to be compared: with each other where left
    and right are equal, else those of ``side`` left with those of ``side`` right.
    ``bucket`` deals these groups to ``groups`` buckets.
    """
    sizes = rows.groupBy(cell).agg(F.count("*").alias("__n")).where("__n > 1")
    found = rows.join(sizes, cell).withColumn("__blocks", F.ceil(F.col("__n") / block).cast("int"))
    found = found.withColumn("side", F.pmod(F.xxhash64(member), F.col("__blocks")).cast("int"))
    found = found.withColumn("__other", F.explode(F.sequence(F.lit(0), F.col("__blocks") - 1)))
    found = found.withColumn("left", F.least("side", "__other")).withColumn("right", F.greatest("side", "__other"))
    return found.withColumn("bucket", F.pmod(F.xxhash64(cell, "left", "right"), F.lit(groups)).cast("int")).drop("__n", "__blocks", "__other")
