"""Declared schemas of the tables the jobs read.

Reading with a declared schema keeps plans stable (no inference pass over
the files) and makes streaming reads possible at all.
"""

from pyspark.sql import types as T

NEWSGROUPS = T.StructType([
    T.StructField("group_name", T.StringType()),
    T.StructField("hierarchy", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("moderated", T.BooleanType()),
])

FEEDS = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("feed_name", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("radius_threshold", T.DoubleType()),
    T.StructField("lang", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("raw_text", T.StringType()),
    T.StructField("posted_at", T.TimestampType()),
])

BUS_MESSAGES = T.StructType([
    T.StructField("message_id", T.StringType()),
    T.StructField("ordering_key", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("publish_time", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

DOC_VECTORS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("doc_uuid", T.StringType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("model_version", T.StringType()),
    T.StructField("embedded_at", T.TimestampType()),
])

CLUSTER_SNAPSHOTS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("step", T.LongType()),
    T.StructField("doc_uuid", T.StringType()),
    T.StructField("first_seq", T.LongType()),
    T.StructField("cluster", T.LongType()),
])

CLUSTER_FEATURES = T.StructType([
    T.StructField("summary_id", T.LongType()),
    T.StructField("shard_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("subcluster", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("ls", T.ArrayType(T.DoubleType())),
    T.StructField("ss", T.DoubleType()),
    T.StructField("as_of", T.TimestampType()),
])

SCHEMAS = {
    "newsgroups": NEWSGROUPS,
    "feeds": FEEDS,
    "posts": POSTS,
    "bus_messages": BUS_MESSAGES,
    "doc_vectors": DOC_VECTORS,
    "cluster_snapshots": CLUSTER_SNAPSHOTS,
    "cluster_features": CLUSTER_FEATURES,
}
