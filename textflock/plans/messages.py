"""Message jobs: decode, deduplicate, sequence, quarantine and profile the bus.

Redeliveries share a ``message_id`` and are exact copies, so one row per id
is kept with ``dropDuplicates``; that plans as a hash aggregate with a
map-side partial step, which also absorbs a hot id cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from textflock.functions import messages as M, text as TX
from textflock.operators.ordering import global_row_number
from textflock.operators.running import prior_max
from textflock.sources.tables import read_table


def distinct_messages(spark: SparkSession, root: str) -> DataFrame:
    """Bus messages with redeliveries (equal ``message_id``) counted once."""
    return read_table(spark, root, "bus_messages").dropDuplicates(["message_id"])


def decode_split(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(documents, rejects).  Rejects lack the ``text`` or the ``uuid`` key."""
    good = messages.where(M.is_decodable()).select(
        "message_id", M.attribute("uuid").alias("uuid"), M.decoded_text().alias("text"))
    bad = messages.where(~M.is_decodable()).select(
        "message_id", M.bad_message_reason().alias("reason"))
    return good, bad


def decode_messages(spark: SparkSession, root: str, rejects_out: str | None = None) -> DataFrame:
    """Every row with both keys, decoded from its attributes; payload ignored.

    Rows missing either key are written, with the reason, to ``rejects_out``
    (default: a fresh folder under the checkpoint root).
    """
    from textflock.session import scratch_dir
    good, bad = decode_split(read_table(spark, root, "bus_messages"))
    bad.write.mode("overwrite").parquet(rejects_out or scratch_dir(spark, "decode-rejects"))
    return good


DECODE_MESSAGES_SQL = """
SELECT message_id, attributes['uuid'] AS uuid, replace(attributes['text'], chr(10), ' ') AS text
FROM bus_messages
WHERE list_contains(map_keys(attributes), 'text') AND list_contains(map_keys(attributes), 'uuid')
"""


def dedupe_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per message id, with the number of copies read."""
    bus = read_table(spark, root, "bus_messages")
    return bus.groupBy("message_id").agg(
        F.first("ordering_key").alias("ordering_key"), F.first("publish_time").alias("publish_time"),
        F.first("partition").alias("partition"), F.first("offset").alias("offset"),
        F.count("*").alias("copies"))


DEDUPE_MESSAGES_SQL = """
SELECT message_id, any_value(ordering_key) AS ordering_key, any_value(publish_time) AS publish_time,
       any_value("partition") AS "partition", any_value("offset") AS "offset", count(*) AS copies
FROM bus_messages GROUP BY message_id
"""


def sequence_numbers(messages: DataFrame) -> DataFrame:
    """``seq``: 1-based position by (publish_time, partition, offset)."""
    return global_row_number(messages, ["publish_time", "partition", "offset", "message_id"])


def sequence_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct message's 1-based arrival number by publish time, partition, offset."""
    msgs = distinct_messages(spark, root).select("message_id", "publish_time", "partition", "offset")
    return sequence_numbers(msgs).select("message_id", "seq")


SEQUENCE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT message_id, publish_time, "partition", "offset" FROM bus_messages)
SELECT message_id, row_number() OVER (ORDER BY publish_time, "partition", "offset", message_id) AS seq
FROM d
"""


def quarantine_bad_messages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages a decoder cannot use, with the first reason that applies."""
    msgs = distinct_messages(spark, root)
    return (msgs.select("message_id", M.bad_message_reason().alias("reason"))
            .where(F.col("reason").isNotNull()))


QUARANTINE_BAD_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT message_id, attributes FROM bus_messages),
r AS (SELECT message_id,
  CASE WHEN NOT list_contains(map_keys(attributes), 'text') THEN 'missing_text'
       WHEN NOT list_contains(map_keys(attributes), 'uuid') THEN 'missing_uuid'
       WHEN trim(attributes['uuid']) = '' THEN 'empty_uuid' END AS reason FROM d)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def payload_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Messages whose payload bytes differ from their ``text`` attribute."""
    msgs = distinct_messages(spark, root).where(M.has_attribute("text"))
    return (msgs.select("message_id", "ordering_key", M.payload_kind().alias("kind"))
            .where(F.col("kind").isNotNull()))


PAYLOAD_MISMATCH_SQL = """
WITH d AS (SELECT DISTINCT ON (message_id) message_id, ordering_key, payload, attributes
           FROM bus_messages WHERE list_contains(map_keys(attributes), 'text')),
k AS (SELECT message_id, ordering_key,
  CASE WHEN payload IS NULL THEN 'null_payload'
       WHEN try(decode(payload)) IS NULL THEN 'invalid_utf8'
       WHEN payload <> encode(attributes['text']) THEN 'differs' END AS kind FROM d)
SELECT * FROM k WHERE kind IS NOT NULL
"""


def late_messages(spark: SparkSession, root: str, lateness_seconds: int = 600) -> DataFrame:
    """Messages published well before messages that reached their partition earlier.

    Arrival order is the offset within a bus partition; the maximum publish
    time of earlier offsets comes from ``prior_max``, which bounds every
    window by an offset bucket, so a hot bus partition is still spread over
    many tasks.
    """
    msgs = distinct_messages(spark, root).select("message_id", "partition", "offset", "publish_time")
    prior = prior_max(msgs, ["partition"], "offset", "publish_time")
    lag = F.unix_micros("prior_max") - F.unix_micros("publish_time")
    return (prior.where(lag > lateness_seconds * 1_000_000)
            .select("message_id", "partition", "offset", "publish_time",
                    F.floor(lag / 1_000_000).cast("long").alias("lag_seconds")))


LATE_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT message_id, "partition", "offset", publish_time FROM bus_messages),
w AS (SELECT *, max(publish_time) OVER (PARTITION BY "partition" ORDER BY "offset"
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM d)
SELECT message_id, "partition", "offset", publish_time,
       ((epoch_us(prior_max) - epoch_us(publish_time)) // 1000000)::BIGINT AS lag_seconds
FROM w WHERE epoch_us(prior_max) - epoch_us(publish_time) > 600::BIGINT * 1000000
"""


def message_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: decoded texts that are empty or over the 140 / 500 limits."""
    msgs = distinct_messages(spark, root).where(M.is_decodable())
    length = TX.code_points(M.decoded_text())
    return (msgs.select(F.col("ordering_key").alias("feed"), length.alias("len"))
            .groupBy("feed").agg(
                F.count("*").alias("messages"),
                F.count(F.when(F.col("len") == 0, 1)).alias("empty"),
                F.count(F.when(F.col("len") > TX.PUBLISH_CHARS, 1)).alias("over_140"),
                F.count(F.when(F.col("len") > TX.EMBED_CHARS, 1)).alias("over_500"),
                F.max("len").cast("long").alias("max_length")))


MESSAGE_LENGTH_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT message_id, ordering_key, attributes FROM bus_messages
           WHERE list_contains(map_keys(attributes), 'text')
             AND list_contains(map_keys(attributes), 'uuid')),
l AS (SELECT ordering_key AS feed, length(replace(attributes['text'], chr(10), ' ')) AS len FROM d)
SELECT feed, count(*) AS messages, count(*) FILTER (WHERE len = 0) AS empty,
       count(*) FILTER (WHERE len > 140) AS over_140, count(*) FILTER (WHERE len > 500) AS over_500,
       max(len)::BIGINT AS max_length
FROM l GROUP BY feed
"""


def republished_messages(spark: SparkSession, root: str, within_days: int = 30) -> DataFrame:
    """Pairs of messages with equal id and text attributes, published at most ``within_days`` apart.

    Time is cut into spans of that length.  Both messages of a pair lie in one span or in
    two that follow each other, so the later one is offered to its own span and to the one
    before, and an equality join finds each pair once.
    """
    span = within_days * 86_400_000_000
    order = F.struct("publish_time", "partition", "offset", "message_id")
    time = F.unix_micros("publish_time")
    good = distinct_messages(spark, root).where(M.is_decodable()).select(
        "message_id", M.attribute("uuid").alias("uuid"), F.sha2(M.attribute("text"), 256).alias("text"),
        order.alias("place"), time.alias("time"), F.floor(time / F.lit(span)).alias("span"))
    same = ["uuid", "text", "span"]
    first = good.select(*same, F.col("message_id").alias("first_message"), F.col("place").alias("first_place"), F.col("time").alias("first_time"))
    second = good.withColumn("span", F.explode(F.array(F.col("span"), F.col("span") - 1))).withColumnRenamed("message_id", "second_message")
    pairs = first.join(second, same).where((F.col("first_place") < F.col("place")) & (F.col("time") - F.col("first_time") <= span))
    return pairs.select("first_message", "second_message", "uuid", F.expr("(time - first_time) div 1000000").alias("gap_seconds"))


REPUBLISHED_MESSAGES_SQL = """
WITH d AS (SELECT DISTINCT ON (message_id) * FROM bus_messages),
g AS (SELECT message_id, attributes['uuid'] AS uuid, attributes['text'] AS text, epoch_us(publish_time) AS us,
             {'a': publish_time, 'b': "partition", 'c': "offset", 'd': message_id} AS place
      FROM d WHERE list_contains(map_keys(attributes), 'text') AND list_contains(map_keys(attributes), 'uuid'))
SELECT a.message_id AS first_message, b.message_id AS second_message, a.uuid, (b.us - a.us) // 1000000 AS gap_seconds
FROM g a JOIN g b ON a.uuid = b.uuid AND a.text = b.text AND a.place < b.place AND b.us - a.us <= 30 * 86400000000
"""
