"""Bursts of messages: sessions of a feed that quiet time separates.

A micro-batch appends the spans of time in which it brought messages, one for each feed
and slot of the length of the gap.  Messages of one slot always belong together, so
these spans hold all that is needed, whatever order messages come in.  Joining spans
that lie closer than the gap gives the bursts; a late message can extend one or join two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from textflock.session import scratch_dir
from textflock.sources.tables import read_stream, read_stream_path
from textflock.streaming.ingest import without_redeliveries
from textflock.streaming.runner import run_until_caught_up, write_batch_partition

GAP_SECONDS = 3600
SPANS = "feed string, slot long, first long, last long, messages long, batch_id long"


def join_spans(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """The bursts that spans of messages form.  A feed has at most one span for each slot here."""
    slots = spans.groupBy("feed", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("messages").alias("messages"))
    in_order = Window.partitionBy("feed").orderBy("slot")
    starts = F.coalesce(F.col("first") - F.lag("last").over(in_order) >= gap_seconds * 1_000_000, F.lit(True))
    numbered = slots.withColumn("starts", starts).withColumn("burst", F.sum(F.col("starts").cast("long")).over(in_order))
    return numbered.groupBy("feed", "burst").agg(
        F.timestamp_micros(F.min("first")).alias("started_at"), F.timestamp_micros(F.max("last")).alias("ended_at"),
        F.sum("messages").alias("messages")).drop("burst")


def burst_stream(stream: DataFrame, out: str, gap_seconds: int = GAP_SECONDS) -> None:
    """Append the spans of each micro-batch's new messages to ``out/spans``."""
    time = F.unix_micros("publish_time")

    def handle(batch: DataFrame, batch_id: int) -> None:
        slots = batch.groupBy(F.col("ordering_key").alias("feed"), F.floor(time / F.lit(gap_seconds * 1_000_000)).alias("slot"))
        write_batch_partition(slots.agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count("*").alias("messages")), f"{out}/spans", batch_id)

    run_until_caught_up(without_redeliveries(stream), handle, f"{out}/_checkpoint")


def feed_bursts(spark: SparkSession, root: str, out: str | None = None, source: str | None = None, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Bursts of each feed's messages, with their times and number of messages."""
    out = out or scratch_dir(spark, "feed-bursts")
    stream = read_stream_path(spark, source, "bus_messages", 1) if source else read_stream(spark, root, "bus_messages")
    burst_stream(stream, out, gap_seconds)
    return join_spans(spark.read.schema(SPANS).parquet(f"{out}/spans"), gap_seconds)


FEED_BURSTS_SQL = """
WITH d AS (SELECT DISTINCT ON (message_id) message_id, ordering_key AS feed, publish_time FROM bus_messages),
s AS (SELECT *, coalesce(publish_time - lag(publish_time) OVER (PARTITION BY feed ORDER BY publish_time, message_id) >= INTERVAL 1 hour, true) AS starts FROM d),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY feed ORDER BY publish_time, message_id) AS burst FROM s)
SELECT feed, min(publish_time) AS started_at, max(publish_time) AS ended_at, count(*) AS messages FROM n GROUP BY feed, burst
"""
