"""Checks of a running clustering: how old its models are, and how well clusters hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from textflock.functions import vectors as V
from textflock.operators import assign as A
from textflock.plans.clustering import _FEED_ITEMS, _USABLE_ROWS_SQL, _fold_sql, assign_clusters, birch_fit_keyed, latest_documents
from textflock.plans.vectors import _USABLE_SQL, usable_vectors
from textflock.session import materialize
from textflock.sources.tables import read_table


def newest_before(rows: DataFrame, versions: DataFrame, key: str, time: str, version: str) -> DataFrame:
    """Add to each row the newest version of its key at its time.

    ``versions`` has ``key, time, version``; ``version`` is NULL for rows before the first
    one.  Both tables are cut by day.  A row's version is the last one of its day so far,
    or else the last one of an earlier day, which a small table by key and day tells.  So a
    key with very many rows is spread over its days.
    """
    day = F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).alias("_day")
    found = F.struct(F.col(time).alias("t"), F.col(version).alias("v"))
    versions = versions.groupBy(key, time).agg(F.max(version).alias(version)).select(key, day, time, found.alias("_found"))
    days = versions.groupBy(key, "_day").agg(F.max("_found").alias("_last")).unionByName(rows.select(key, day).distinct(), allowMissingColumns=True)
    days = days.groupBy(key, "_day").agg(F.max("_last").alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_earlier"))
    both = rows.select("*", day, F.lit(True).alias("_row")).unionByName(versions, allowMissingColumns=True)
    so_far = Window.partitionBy(key, "_day").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumn("_found", F.max("_found").over(so_far)).where("_row").join(days, [key, "_day"], "left")
    best = F.coalesce("_found", "_earlier")
    return both.select(*rows.columns, best["v"].alias(version), best["t"].alias(f"{version}_time"))


def model_age_at_embedding(spark: SparkSession, root: str) -> DataFrame:
    """For each usable document, the newest summary its feed had when it was embedded, and its age."""
    rows = usable_vectors(spark, root).select("seq", "doc_uuid", "feed_id", "embedded_at")
    summaries = read_table(spark, root, "cluster_features").select("feed_id", F.col("as_of").alias("embedded_at"), "summary_id")
    found = newest_before(rows, summaries, "feed_id", "embedded_at", "summary_id")
    age = (F.unix_micros("embedded_at") - F.unix_micros("summary_id_time")) / 1_000_000
    return found.select("seq", "doc_uuid", "feed_id", "embedded_at", "summary_id", age.cast("long").alias("age_seconds"))


MODEL_AGE_AT_EMBEDDING_SQL = _USABLE_SQL + """,
s AS (SELECT u.seq, max({'t': c.as_of, 'i': c.summary_id}) AS best
      FROM u JOIN doc_vectors d USING (seq) JOIN cluster_features c ON c.feed_id = u.feed_id AND c.as_of <= d.embedded_at GROUP BY u.seq)
SELECT u.seq, u.doc_uuid, u.feed_id, d.embedded_at, s.best.i AS summary_id,
       (epoch_us(d.embedded_at) - epoch_us(s.best.t)) // 1000000 AS age_seconds
FROM u JOIN doc_vectors d USING (seq) LEFT JOIN s USING (seq)
"""


def nearest_other_centroid(points: DataFrame, model: DataFrame, point_id: str) -> DataFrame:
    """``point_id, other``: each point's distance to the nearest centroid of its feed but its own.

    ``points`` has ``feed_id, subcluster, vector``, ``model`` has ``feed_id, subcluster, centroid``.
    Points of a feed with one centroid are left out.
    """
    found = A.nearest_centroid(points, model, ["feed_id"], vector="vector", centroid_id="subcluster", centroid="centroid",
                               id_name="_nearest", other_than="subcluster")
    return found.select(point_id, F.sqrt("sq_dist").alias("other"))


def cluster_quality(spark: SparkSession, root: str) -> DataFrame:
    """How tight each feed's subclusters are and how far apart, by distances to centroids.

    ``cohesion`` is the mean distance of documents to their centroid, ``separation`` that of
    the nearest other centroid, and ``silhouette`` compares both for each document: near 1
    where clusters are clear, below 0 where documents lie nearer to another one.
    """
    model = materialize(birch_fit_keyed(spark, root).select("feed_id", "subcluster", V.centroid().alias("centroid")), "feed-model")
    labels = assign_clusters(spark, root, model=model).select("doc_uuid", "feed_id", "subcluster", F.sqrt("sq_dist").alias("own"))
    documents = materialize(labels.join(latest_documents(spark, root).select("doc_uuid", F.col("unit").alias("vector")), "doc_uuid"), "labelled-documents")
    a, b = F.col("own"), F.col("other")
    scored = documents.drop("vector").join(nearest_other_centroid(documents.drop("own"), model, "doc_uuid"), "doc_uuid", "left")
    scored = scored.withColumn("score", F.when(F.greatest(a, b) == 0, 0.0).when(b.isNotNull(), (b - a) / F.greatest(a, b)))
    quality = scored.groupBy("feed_id", "subcluster").agg(F.count("*").alias("documents"), F.avg("own").alias("cohesion"), F.avg("score").alias("silhouette"))
    places = model.withColumn("place", F.struct("feed_id", "subcluster"))
    separation = nearest_other_centroid(places.withColumnRenamed("centroid", "vector"), model, "place")
    separation = separation.select("place.feed_id", "place.subcluster", F.col("other").alias("separation"))
    return quality.join(separation, ["feed_id", "subcluster"], "left").select("feed_id", "subcluster", "documents", "cohesion", "separation",
                                                                              F.when(F.col("separation").isNotNull(), F.col("silhouette")).alias("silhouette"))


CLUSTER_QUALITY_SQL = ("WITH RECURSIVE" + _USABLE_ROWS_SQL + "," + _fold_sql("feed_id", _FEED_ITEMS) + """,
latest AS (SELECT doc_uuid, arg_max({'f': feed_id, 'u': unit}, seq) AS l FROM u GROUP BY doc_uuid),
c AS (SELECT feed_id, subcluster, list_transform(ls, lambda x: x / n) AS m FROM subclusters),
pairs AS (SELECT latest.doc_uuid, c.feed_id, c.subcluster, list_distance(latest.l.u, c.m) AS d FROM latest JOIN c ON c.feed_id = latest.l.f),
ranked AS (SELECT *, row_number() OVER (PARTITION BY doc_uuid ORDER BY round(d * d, 9), subcluster) AS r FROM pairs),
docs AS (SELECT doc_uuid, feed_id, max(subcluster) FILTER (WHERE r = 1) AS subcluster, max(d) FILTER (WHERE r = 1) AS a, min(d) FILTER (WHERE r > 1) AS b
         FROM ranked GROUP BY ALL),
apart AS (SELECT x.feed_id, x.subcluster, min(list_distance(x.m, y.m)) AS separation
          FROM c x JOIN c y ON x.feed_id = y.feed_id AND x.subcluster <> y.subcluster GROUP BY ALL)
SELECT feed_id, subcluster, count(*) AS documents, avg(a) AS cohesion, any_value(separation) AS separation,
       avg(CASE WHEN b IS NULL THEN NULL WHEN greatest(a, b) = 0 THEN 0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM docs LEFT JOIN apart USING (feed_id, subcluster) GROUP BY feed_id, subcluster
""")
