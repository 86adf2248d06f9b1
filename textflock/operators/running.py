"""Running maxima over an arrival order, without one task per ordered key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F


def prior_max(df: DataFrame, partition_by: Sequence[str], order_col: str, value_col: str,
              out_col: str = "prior_max", bucket_size: int = 1 << 20) -> DataFrame:
    """Add the maximum of ``value_col`` over earlier rows of the same partition.

    "Earlier" means a smaller ``order_col`` (unique within the partition).
    Rows are cut into buckets of ``bucket_size`` consecutive order values, so
    no window ever holds more than one bucket: the maximum of all earlier
    buckets comes from a small per-bucket table, and the running maximum
    inside a bucket from a bounded window.
    """
    parts = list(partition_by)
    b = F.floor(F.col(order_col) / F.lit(bucket_size)).cast("long")
    tagged = df.withColumn("_bucket", b)
    per_bucket = tagged.groupBy(*parts, "_bucket").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select(*parts, "_bucket", F.max("_bmax").over(earlier).alias("_carry"))
    inside = Window.partitionBy(*parts, "_bucket").orderBy(order_col) \
        .rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn("_inner", F.max(value_col).over(inside))
    joined = within.join(carried, [*parts, "_bucket"], "left")
    return joined.withColumn(out_col, F.greatest("_inner", "_carry")).drop("_bucket", "_inner", "_carry")
