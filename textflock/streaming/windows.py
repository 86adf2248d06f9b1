"""Streaming monitors: message rates per hour and embedded documents per day.

Both need exact distinct counts over the whole stream, including rows that
arrive late, which streaming aggregation cannot give (distinct aggregates
are not supported on streams and watermarks would drop late rows).  Each
micro-batch therefore appends a compact, deduplicated key table (replacing
its own partition on replay), emits the windows it touched with their
counts recomputed from that table, and the final result is one aggregate
over the key table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from textflock.functions import messages as M
from textflock.functions.vectors import quality_status
from textflock.session import scratch_dir
from textflock.sources.tables import read_stream, read_stream_path
from textflock.streaming.ingest import without_redeliveries
from textflock.streaming.runner import run_until_caught_up, write_batch_partition

MESSAGE_KEYS = T.StructType([
    T.StructField("message_id", T.StringType()), T.StructField("feed", T.StringType()),
    T.StructField("window_start", T.TimestampType()), T.StructField("uuid", T.StringType()),
    T.StructField("batch_id", T.LongType())])


def message_counts(keys: DataFrame) -> DataFrame:
    """Distinct messages and documents per feed and hour."""
    return keys.groupBy("feed", "window_start").agg(
        F.countDistinct("message_id").alias("messages"),
        F.countDistinct("uuid").alias("documents"))


def message_rate_stream(stream: DataFrame, out: str) -> None:
    """Append each micro-batch's message keys and emit the windows it updated.

    Only the micro-batch's span of time is read back: files of other times are skipped.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        keys = batch.select("message_id", F.col("ordering_key").alias("feed"),
                            F.window("publish_time", "1 hour")["start"].alias("window_start"),
                            M.attribute("uuid").alias("uuid"))
        write_batch_partition(keys, f"{out}/keys", batch_id)
        span = keys.agg(*(F.unix_micros(f("window_start")) for f in (F.min, F.max))).first()
        first, last = (F.timestamp_micros(F.lit(x).cast("long")) for x in span)
        upto = spark.read.schema(MESSAGE_KEYS).parquet(f"{out}/keys").where(
            (F.col("batch_id") <= batch_id) & F.col("window_start").between(first, last))
        touched = keys.select("feed", "window_start").distinct()
        updated = message_counts(upto.join(touched, [upto.feed.eqNullSafe(touched.feed),
                                                     upto.window_start == touched.window_start],
                                           "left_semi"))
        write_batch_partition(updated, f"{out}/updates", batch_id)

    run_until_caught_up(without_redeliveries(stream), handle, f"{out}/_checkpoint")


def message_rate_windows(spark: SparkSession, root: str, out: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Messages and distinct documents per feed and event-time hour."""
    out = out or scratch_dir(spark, "message-rates")
    stream = (read_stream_path(spark, source, "bus_messages", 1) if source
              else read_stream(spark, root, "bus_messages"))
    message_rate_stream(stream, out)
    return message_counts(spark.read.schema(MESSAGE_KEYS).parquet(f"{out}/keys"))


ROW_KEYS = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("feed_id", T.LongType()),
    T.StructField("day", T.DateType()), T.StructField("doc_uuid", T.StringType()),
    T.StructField("unusable", T.IntegerType()), T.StructField("batch_id", T.LongType())])


def daily_counts(rows: DataFrame) -> DataFrame:
    """Per (feed, day): rows, distinct docs, docs first seen there, unusable rows."""
    firsts = rows.groupBy("doc_uuid").agg(
        F.min_by(F.struct("feed_id", "day"), "seq").alias("f")).select(
        F.col("f.feed_id").alias("ff"), F.col("f.day").alias("fd"))
    new_docs = firsts.groupBy("ff", "fd").agg(F.count("*").alias("new_documents"))
    counts = rows.groupBy("feed_id", "day").agg(
        F.count("*").alias("rows"), F.countDistinct("doc_uuid").alias("documents"),
        F.sum("unusable").cast("long").alias("unusable"))
    joined = counts.join(new_docs, counts.feed_id.eqNullSafe(new_docs.ff)
                         & (counts.day == new_docs.fd), "left")
    return joined.select("feed_id", "day", "rows", "documents",
                         F.coalesce("new_documents", F.lit(0)).cast("long").alias("new_documents"),
                         "unusable")


def utc_day(time: str) -> Column:
    """The UTC calendar day of a timestamp, in any session time zone."""
    days = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def daily_activity_stream(stream: DataFrame, out: str) -> None:
    """Append each micro-batch's rows and emit the feed-days it updated."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("seq", "feed_id", utc_day("embedded_at").alias("day"), "doc_uuid",
                            F.when(quality_status() != "ok", 1).otherwise(0).alias("unusable"))
        write_batch_partition(rows, f"{out}/rows", batch_id)
        upto = spark.read.schema(ROW_KEYS).parquet(f"{out}/rows").where(F.col("batch_id") <= batch_id)
        touched = rows.select("feed_id", "day").distinct()
        current = daily_counts(upto)
        updated = current.join(touched, [current.feed_id.eqNullSafe(touched.feed_id),
                                         current.day == touched.day], "left_semi")
        write_batch_partition(updated, f"{out}/updates", batch_id)

    run_until_caught_up(stream, handle, f"{out}/_checkpoint")


def feed_daily_activity(spark: SparkSession, root: str, out: str | None = None,
                        source: str | None = None) -> DataFrame:
    """Embedded rows per feed and UTC day, with new and unusable documents."""
    out = out or scratch_dir(spark, "daily-activity")
    stream = (read_stream_path(spark, source, "doc_vectors", 1) if source
              else read_stream(spark, root, "doc_vectors"))
    daily_activity_stream(stream, out)
    return daily_counts(spark.read.schema(ROW_KEYS).parquet(f"{out}/rows"))


MESSAGE_RATE_WINDOWS_SQL = """
WITH d AS (SELECT DISTINCT ON (message_id) message_id, ordering_key, publish_time, attributes
           FROM bus_messages)
SELECT ordering_key AS feed, time_bucket(INTERVAL 1 hour, publish_time) AS window_start,
       count(DISTINCT message_id) AS messages, count(DISTINCT attributes['uuid']) AS documents
FROM d GROUP BY ALL
"""

FEED_DAILY_ACTIVITY_SQL = """
WITH r AS (SELECT seq, feed_id, CAST(embedded_at AS DATE) AS day, doc_uuid,
  CASE WHEN embedding IS NULL THEN 1 WHEN len(embedding) <> 64 THEN 1
       WHEN len(list_filter(embedding, lambda x: isnan(x) OR isinf(x))) > 0 THEN 1
       WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 1
       WHEN model_version IS NULL OR model_version <> 'enc-2' THEN 1 ELSE 0 END AS unusable
  FROM doc_vectors),
f AS (SELECT arg_min({'f': feed_id, 'd': day}, seq) AS x FROM r GROUP BY doc_uuid),
n AS (SELECT x.f AS feed_id, x.d AS day, count(*) AS new_documents FROM f GROUP BY ALL),
c AS (SELECT feed_id, day, count(*) AS rows, count(DISTINCT doc_uuid) AS documents,
             sum(unusable)::BIGINT AS unusable FROM r GROUP BY ALL)
SELECT c.feed_id, c.day, c.rows, c.documents, coalesce(n.new_documents, 0) AS new_documents,
       c.unusable
FROM c LEFT JOIN n ON c.feed_id IS NOT DISTINCT FROM n.feed_id AND c.day = n.day
"""
