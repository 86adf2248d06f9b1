"""Embedded-document jobs: vector quality, normalization, document store, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from textflock.functions import text as TX, vectors as V
from textflock.operators.running import prior_max
from textflock.operators.summaries import feature_sums
from textflock.sources.tables import read_table


def doc_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The embedded documents with their declared schema."""
    return read_table(spark, root, "doc_vectors")


def feed_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """``feed_id, threshold``: the feed's radius threshold, default 0.7."""
    return read_table(spark, root, "feeds").select(
        "feed_id", F.coalesce("radius_threshold", F.lit(V.DEFAULT_THRESHOLD)).alias("threshold"))


def with_threshold(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Attach each row's feed threshold (0.7 for feeds not in the table)."""
    return (df.join(thresholds, "feed_id", "left")
            .withColumn("threshold", F.coalesce("threshold", F.lit(V.DEFAULT_THRESHOLD))))


def l2_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each row's embedding divided by its norm (NULL where undefined)."""
    return doc_vectors(spark, root).select("seq", "doc_uuid", V.unit_vector("embedding").alias("unit"))


L2_NORMALIZE_SQL = """
SELECT seq, doc_uuid,
  CASE WHEN embedding IS NULL OR len(embedding) = 0
         OR len(list_filter(embedding, lambda x: isnan(x) OR isinf(x))) > 0
         OR len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN NULL
       ELSE list_transform(embedding, lambda x: x::DOUBLE / sqrt(list_sum(
                list_transform(embedding, lambda y: y::DOUBLE * y::DOUBLE)))) END AS unit
FROM doc_vectors
"""


def vector_quality_rows(dv: DataFrame, dim: int = V.DEFAULT_DIM,
                        model: str = V.DEFAULT_MODEL) -> DataFrame:
    """Each row with its fitness ``status`` for clustering."""
    return dv.withColumn("status", V.quality_status("embedding", "model_version", dim, model))


def vector_quality(spark: SparkSession, root: str, dim: int = V.DEFAULT_DIM,
                   model: str = V.DEFAULT_MODEL) -> DataFrame:
    """Rows and distinct documents per feed and fitness status."""
    rows = vector_quality_rows(doc_vectors(spark, root), dim, model)
    return rows.groupBy("feed_id", "status").agg(
        F.count("*").alias("rows"), F.countDistinct("doc_uuid").alias("documents"))


_STATUS_SQL = """
  CASE WHEN embedding IS NULL THEN 'null'
       WHEN len(embedding) <> 64 THEN 'wrong_dim'
       WHEN len(list_filter(embedding, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
       WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero'
       WHEN model_version IS NULL OR model_version <> 'enc-2' THEN 'other_model'
       ELSE 'ok' END"""

VECTOR_QUALITY_SQL = f"""
SELECT feed_id, {_STATUS_SQL} AS status, count(*) AS rows, count(DISTINCT doc_uuid) AS documents
FROM doc_vectors GROUP BY ALL
"""


def usable_split(spark: SparkSession, root: str, dim: int = V.DEFAULT_DIM,
                 model: str = V.DEFAULT_MODEL) -> tuple[DataFrame, DataFrame]:
    """(usable, quarantine).  Usable rows carry the unit vector and threshold."""
    rows = vector_quality_rows(doc_vectors(spark, root), dim, model)
    status = F.when(F.col("status") != "ok", F.col("status")) \
        .when(F.col("feed_id").isNull(), F.lit("no_feed")).otherwise(F.lit("ok"))
    rows = rows.withColumn("status", status)
    usable = with_threshold(rows.where(F.col("status") == "ok"), feed_thresholds(spark, root)) \
        .select("seq", "doc_uuid", "feed_id", "text", V.unit_vector("embedding").alias("unit"),
                "threshold", "embedded_at")
    quarantine = rows.where(F.col("status") != "ok").select("seq", "doc_uuid", "feed_id", "status")
    return usable, quarantine


def usable_vectors(spark: SparkSession, root: str, dim: int = V.DEFAULT_DIM,
                   model: str = V.DEFAULT_MODEL) -> DataFrame:
    """The clustering input: usable rows with unit vectors and thresholds."""
    return usable_split(spark, root, dim, model)[0]


def normalize_valid_vectors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write usable unit vectors and the quarantined rows; return the usable table."""
    from textflock.session import scratch_dir
    out = out or scratch_dir(spark, "normalized-vectors")
    usable, quarantine = usable_split(spark, root)
    usable.drop("embedded_at").write.mode("overwrite").parquet(f"{out}/usable")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/usable")


_USABLE_SQL = f"""
WITH q AS (SELECT *, {_STATUS_SQL} AS status FROM doc_vectors),
u AS (SELECT q.seq, q.doc_uuid, q.feed_id, q.text,
             list_transform(q.embedding, lambda x: x::DOUBLE / sqrt(list_sum(
                 list_transform(q.embedding, lambda y: y::DOUBLE * y::DOUBLE)))) AS unit,
             coalesce(f.radius_threshold, 0.7) AS threshold
      FROM q LEFT JOIN feeds f USING (feed_id)
      WHERE q.status = 'ok' AND q.feed_id IS NOT NULL)"""

NORMALIZE_VALID_VECTORS_SQL = _USABLE_SQL + "\nSELECT * FROM u\n"


def upsert_documents(spark: SparkSession, root: str) -> DataFrame:
    """Latest text, vector and feed per document id, at its first position."""
    latest = F.max_by(F.struct("feed_id", "text", "embedding"), "seq")
    return (doc_vectors(spark, root).groupBy("doc_uuid")
            .agg(F.min("seq").alias("first_seq"), latest.alias("l"), F.count("*").alias("versions"))
            .select("doc_uuid", "first_seq", "l.feed_id", "l.text", "l.embedding", "versions"))


UPSERT_DOCUMENTS_SQL = """
WITH g AS (SELECT doc_uuid, min(seq) AS first_seq,
                  arg_max({'f': feed_id, 't': text, 'e': embedding}, seq) AS l, count(*) AS versions
           FROM doc_vectors GROUP BY doc_uuid)
SELECT doc_uuid, first_seq, l.f AS feed_id, l.t AS text, l.e AS embedding, versions FROM g
"""


def repeated_document_ids(spark: SparkSession, root: str) -> DataFrame:
    """Document ids seen more than once, and whether their text changed."""
    return (doc_vectors(spark, root).groupBy("doc_uuid")
            .agg(F.count("*").alias("versions"), F.min("seq").alias("first_seq"),
                 F.max("seq").alias("last_seq"),
                 F.countDistinct(F.sha2("text", 256)).alias("distinct_texts"),
                 F.array_sort(F.collect_set("feed_id")).alias("feeds"))
            .where(F.col("versions") >= 2))


REPEATED_DOCUMENT_IDS_SQL = """
SELECT doc_uuid, count(*) AS versions, min(seq) AS first_seq, max(seq) AS last_seq,
       count(DISTINCT text) AS distinct_texts,
       list_sort(list(DISTINCT feed_id) FILTER (WHERE feed_id IS NOT NULL)) AS feeds
FROM doc_vectors GROUP BY doc_uuid HAVING count(*) >= 2
"""


def cluster_features(spark: SparkSession, root: str) -> DataFrame:
    """One summary (n, linear sum, squared sum, radius) per feed's usable vectors."""
    usable = usable_vectors(spark, root).select("feed_id", "unit")
    sums = feature_sums(usable, ["feed_id"], "unit")
    return sums.select("feed_id", "n", "ls", "ss", V.radius_from_summary().alias("radius"))


CLUSTER_FEATURES_SQL = _USABLE_SQL + """,
e AS (SELECT feed_id, i, sum(unit[i]) AS s FROM u, range(1, 65) t(i) GROUP BY feed_id, i),
l AS (SELECT feed_id, list(s ORDER BY i) AS ls FROM e GROUP BY feed_id),
g AS (SELECT feed_id, count(*) AS n,
             sum(list_sum(list_transform(unit, lambda x: x * x))) AS ss FROM u GROUP BY feed_id)
SELECT g.feed_id, g.n, l.ls, g.ss,
       sqrt(greatest(0, g.ss / g.n - list_sum(list_transform(l.ls, lambda x: (x / g.n) * (x / g.n)))))
         AS radius
FROM g JOIN l USING (feed_id)
"""


def cluster_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Centroid, radius and centroid norm of every stored summary."""
    cf = read_table(spark, root, "cluster_features")
    with_c = cf.select("summary_id", "feed_id", "shard_id", "n", "ss", V.centroid().alias("centroid"))
    return with_c.select("summary_id", "feed_id", "shard_id", "centroid",
                         F.sqrt(F.greatest(F.lit(0.0), F.col("ss") / F.col("n")
                                           - V.sum_squares("centroid"))).alias("radius"),
                         V.l2_norm("centroid").alias("centroid_norm"))


CLUSTER_CENTROIDS_SQL = """
WITH c AS (SELECT summary_id, feed_id, shard_id, n, ss,
                  list_transform(ls, lambda x: x / n) AS centroid FROM cluster_features)
SELECT summary_id, feed_id, shard_id, centroid,
       sqrt(greatest(0, ss / n - list_sum(list_transform(centroid, lambda x: x * x)))) AS radius,
       sqrt(list_sum(list_transform(centroid, lambda x: x * x))) AS centroid_norm
FROM c
"""


def radius_violations(spark: SparkSession, root: str) -> DataFrame:
    """Stored summaries whose radius exceeds their feed's threshold."""
    cf = read_table(spark, root, "cluster_features")
    with_t = with_threshold(cf, feed_thresholds(spark, root))
    r = V.radius_from_summary()
    return (with_t.withColumn("radius", r)
            .where(F.col("radius") * F.col("radius") > F.col("threshold") * F.col("threshold") + 1e-9)
            .select("summary_id", "feed_id", "shard_id", "n", "radius", "threshold"))


RADIUS_VIOLATIONS_SQL = """
WITH c AS (SELECT cf.*, coalesce(f.radius_threshold, 0.7) AS threshold,
                  sqrt(greatest(0, ss / n - list_sum(list_transform(ls, lambda x: (x / n) * (x / n)))))
                    AS radius
           FROM cluster_features cf LEFT JOIN feeds f USING (feed_id))
SELECT summary_id, feed_id, shard_id, n, radius, threshold FROM c
WHERE radius * radius > threshold * threshold + 1e-9
"""


def feed_encoder_mix(spark: SparkSession, root: str) -> DataFrame:
    """Rows per feed and encoder version, with the feed's name."""
    names = read_table(spark, root, "feeds").select("feed_id", "feed_name")
    mix = doc_vectors(spark, root).groupBy("feed_id", "model_version").agg(
        F.count("*").alias("rows"), F.countDistinct("doc_uuid").alias("documents"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    return mix.join(names, "feed_id", "left").select(
        "feed_id", "model_version", "feed_name", "rows", "documents", "first_seq", "last_seq")


FEED_ENCODER_MIX_SQL = """
SELECT d.feed_id, d.model_version, any_value(f.feed_name) AS feed_name, count(*) AS rows,
       count(DISTINCT d.doc_uuid) AS documents, min(d.seq) AS first_seq, max(d.seq) AS last_seq
FROM doc_vectors d LEFT JOIN feeds f USING (feed_id) GROUP BY d.feed_id, d.model_version
"""


def late_documents(spark: SparkSession, root: str, lateness_seconds: int = 3600) -> DataFrame:
    """Rows whose event time lies far behind rows that arrived before them."""
    dv = doc_vectors(spark, root).select("seq", "doc_uuid", "feed_id", "embedded_at")
    prior = prior_max(dv, [], "seq", "embedded_at")
    lag = F.unix_micros("prior_max") - F.unix_micros("embedded_at")
    return (prior.where(lag > lateness_seconds * 1_000_000)
            .select("seq", "doc_uuid", "feed_id", "embedded_at",
                    F.floor(lag / 1_000_000).cast("long").alias("lag_seconds")))


LATE_DOCUMENTS_SQL = """
WITH w AS (SELECT seq, doc_uuid, feed_id, embedded_at,
                  max(embedded_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                    AS prior_max FROM doc_vectors)
SELECT seq, doc_uuid, feed_id, embedded_at,
       ((epoch_us(prior_max) - epoch_us(embedded_at)) // 1000000)::BIGINT AS lag_seconds
FROM w WHERE epoch_us(prior_max) - epoch_us(embedded_at) > 3600::BIGINT * 1000000
"""


def approx_distinct_docs_per_feed(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct documents per feed.

    HLL sketches merge map-side, so a hot feed costs one small sketch per
    task; ``rsd`` 1% keeps a 5% bound about five standard errors away.
    """
    return doc_vectors(spark, root).groupBy("feed_id").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("doc_uuid", rsd).alias("approx_documents"))


def approx_text_length_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile text length per feed.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it
    needs no sort of the feed; each answer is a length that occurs, within
    ``1/accuracy`` of the requested rank.
    """
    q = F.percentile_approx(TX.code_points("text"), [0.5, 0.9, 0.99], accuracy)
    return (doc_vectors(spark, root).groupBy("feed_id")
            .agg(F.count("*").alias("rows"), q.alias("q"))
            .select("feed_id", "rows", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99")))
