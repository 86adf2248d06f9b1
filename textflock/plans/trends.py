"""What the stream of all feeds talks about more than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from textflock.functions import vectors as V
from textflock.operators.assign import nearest_centroid
from textflock.plans.clustering import _GLOBAL_MODEL_SQL, birch_fit
from textflock.plans.vectors import doc_vectors
from textflock.session import materialize

_FIRST_MONDAY = 4  # 5 January 1970, in days since the epoch


def weekly_trends(spark: SparkSession, root: str, top: int = 10, weeks_before: int = 4) -> DataFrame:
    """The ``top`` topics of each week that grew most, with the document nearest to their centre.

    Topics are the subclusters of one clustering over all feeds; a document counts once, in the
    UTC week (from Monday) of its latest usable row.  Growth is a topic's number of documents
    less their mean over ``weeks_before`` weeks.  The first weeks have nothing to compare
    with, and give no rows.
    """
    model = materialize(birch_fit(spark, root).select(F.lit(0).alias("_k"), "subcluster", V.centroid().alias("centroid")), "topics")
    rows = doc_vectors(spark, root)
    usable = rows.where(V.quality_status("embedding", "model_version") == "ok")
    latest = usable.groupBy("doc_uuid").agg(F.max_by(F.struct("seq", "embedded_at", "embedding"), "seq").alias("l"))
    day = F.floor(F.unix_micros("l.embedded_at") / F.lit(86_400_000_000))
    documents = latest.select(F.lit(0).alias("_k"), "doc_uuid", "l.seq", F.floor((day - _FIRST_MONDAY) / 7).alias("_week"), V.unit_vector("l.embedding").alias("unit"))
    placed = nearest_centroid(documents, model, ["_k"], vector="unit", centroid_id="subcluster", centroid="centroid")
    central = F.min(F.struct(F.round("sq_dist", 9), "doc_uuid", "seq")).alias("central")
    counts = materialize(placed.groupBy("subcluster", "_week").agg(F.count("*").alias("documents"), central), "topics-by-week")

    first = counts.agg(F.min("_week")).first()[0] or 0
    before = Window.partitionBy("subcluster").orderBy("_week").rangeBetween(-weeks_before, -1)
    growth = F.col("documents") - F.coalesce(F.sum("documents").over(before), F.lit(0)) / weeks_before
    ranked = (counts.withColumn("growth", growth).where(F.col("_week") >= first + weeks_before)
              .withColumn("rank", F.row_number().over(Window.partitionBy("_week").orderBy(F.desc("growth"), "subcluster"))).where(F.col("rank") <= top))
    week = F.date_add(F.lit("1970-01-05").cast("date"), (7 * F.col("_week")).cast("int")).alias("week")
    best = ranked.select(week, "rank", "subcluster", "documents", "growth", F.col("central.doc_uuid").alias("central_doc"), "central.seq")
    best = materialize(best, "trends")  # a few rows for each week, so that the texts needn't be shuffled
    return best.join(rows.select("seq", F.col("text").alias("central_text")), "seq").drop("seq")


WEEKLY_TRENDS_SQL = _GLOBAL_MODEL_SQL + """,
latest AS (SELECT doc_uuid, max(seq) AS seq FROM q WHERE status = 'ok' GROUP BY doc_uuid),
docs AS (SELECT doc_uuid, text, (epoch_us(embedded_at) // 86400000000 - 4) // 7 AS w,
                list_transform(embedding, lambda x: x::DOUBLE / sqrt(list_sum(list_transform(embedding, lambda y: y::DOUBLE * y::DOUBLE)))) AS unit
         FROM latest JOIN q USING (doc_uuid, seq)),
c AS (SELECT subcluster, list_transform(ls, lambda x: x / n) AS m FROM round_two),
pairs AS (SELECT doc_uuid, text, w, subcluster, round(list_sum(list_transform(list_zip(unit, m), lambda z: (z[1] - z[2]) * (z[1] - z[2]))), 9) AS d FROM docs, c),
placed AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY doc_uuid ORDER BY d, subcluster) = 1),
counts AS (SELECT subcluster, w, count(*) AS documents, min({'d': d, 'u': doc_uuid, 't': text}) AS central FROM placed GROUP BY subcluster, w),
grown AS (SELECT a.*, a.documents - coalesce((SELECT sum(b.documents) FROM counts b WHERE b.subcluster = a.subcluster AND b.w BETWEEN a.w - 4 AND a.w - 1), 0) / 4 AS growth
          FROM counts a WHERE a.w >= (SELECT min(w) + 4 FROM counts)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY w ORDER BY growth DESC, subcluster) AS r FROM grown)
SELECT DATE '1970-01-05' + (7 * w)::INTEGER AS week, r::INTEGER AS rank, subcluster, documents, growth::DOUBLE AS growth, central.u AS central_doc, central.t AS central_text
FROM ranked WHERE r <= 10
"""
