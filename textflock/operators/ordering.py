"""Total order numbering without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def global_row_number(df: DataFrame, order_by: Sequence[str], name: str = "seq",
                      start: int = 1) -> DataFrame:
    """Number rows 1, 2, ... in ``order_by`` order over the whole DataFrame.

    ``row_number()`` over an unpartitioned window would move every row into
    one task.  Instead the rows are range-partitioned and sorted in
    parallel, each partition's row count is taken (one small row per
    partition), and a row's number is its partition's offset plus its
    position inside the partition.  The sorted rows are checkpointed first
    so the counting pass and the numbering pass see the same partitions.
    ``order_by`` must be a total order (end it with a unique column).
    """
    spark = df.sparkSession
    from textflock.session import materialize
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_pos", F.monotonically_increasing_id()
                           - F.shiftleft(F.spark_partition_id().cast("long"), 33)))
    ordered = materialize(ordered, "numbered")
    counts = {r["_part"]: r["n"] for r in
              ordered.groupBy("_part").agg(F.count("*").alias("n")).collect()}
    offsets, running = {}, start
    for part in sorted(counts):
        offsets[part] = running
        running += counts[part]
    offset_col = F.lit(0).cast("long")
    if offsets:
        offset_col = F.element_at(
            F.create_map(*[x for p, o in offsets.items() for x in (F.lit(p), F.lit(o))]),
            F.col("_part"))
    return ordered.withColumn(name, (offset_col + F.col("_pos")).cast("long")).drop("_part", "_pos")
