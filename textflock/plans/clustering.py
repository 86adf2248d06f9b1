"""Clustering jobs: per-feed incremental fit, sharded global fit, assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from textflock.functions import vectors as V
from textflock.operators import assign as A, birch as B
from textflock.plans.vectors import feed_thresholds, usable_vectors, with_threshold
from textflock.session import materialize, scratch_dir
from textflock.sources.tables import read_table

SWEEP_THRESHOLDS = (0.5, 0.6, 0.7, 0.85)
ROWS_PER_SHARD = 20_000


def fit_feeds(usable: DataFrame, threshold="threshold", keys: Sequence[str] = ("feed_id",),
              **kw) -> DataFrame:
    """Fold each key's unit vectors in ``seq`` order; one row per subcluster."""
    model = B.fit_vectors(usable, list(keys), ["seq"], "unit", threshold, **kw)
    return B.with_radius(model)


def birch_fit_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, threshold subclusters of its usable vectors in arrival order."""
    usable = usable_vectors(spark, root).select("seq", "feed_id", "unit", "threshold")
    return fit_feeds(usable).select("feed_id", "subcluster", "n", "ls", "ss", "radius")


def feed_model_stats(model: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: rows fitted, subclusters, singletons, largest and mean radius of a model."""
    return model.groupBy(*keys).agg(
        F.sum("n").alias("rows_fitted"), F.count("*").alias("subclusters"),
        F.count(F.when(F.col("n") == 1, 1)).alias("singletons"),
        F.max("n").alias("largest_n"), F.avg("radius").alias("mean_radius"))


def feed_cluster_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: rows fitted, subclusters, singletons, largest and mean radius."""
    return feed_model_stats(birch_fit_keyed(spark, root), ["feed_id"])


def threshold_sweep(spark: SparkSession, root: str,
                    thresholds: Sequence[float] = SWEEP_THRESHOLDS) -> DataFrame:
    """Cluster counts per feed at several thresholds, from one fold pass.

    The usable rows are repeated once per threshold and folded keyed by
    ``(feed_id, threshold)``, so all thresholds run side by side.
    """
    usable = usable_vectors(spark, root).select("seq", "feed_id", "unit")
    swept = usable.withColumn("threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds])))
    model = fit_feeds(swept, "threshold", keys=("feed_id", "threshold"))
    return feed_model_stats(model, ["feed_id", "threshold"]).select(
        "feed_id", "threshold", "subclusters", "singletons", "largest_n")


def latest_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document id: its latest usable row and its first position overall.

    One aggregation over ``doc_vectors``: ``min(seq)`` over all rows, and
    ``max_by`` ordered by ``seq`` of usable rows only (NULL otherwise, which
    ``max_by`` skips).  Ids with no usable row are left out.
    """
    rows = read_table(spark, root, "doc_vectors")
    usable = (V.quality_status("embedding", "model_version") == "ok") & F.col("feed_id").isNotNull()
    latest = F.max_by(F.struct("feed_id", "embedding"), F.when(usable, F.col("seq")))
    docs = rows.groupBy("doc_uuid").agg(F.min("seq").alias("first_seq"), latest.alias("l"))
    return docs.where(F.col("l").isNotNull()).select(
        "doc_uuid", "l.feed_id", "first_seq", V.unit_vector("l.embedding").alias("unit"))


def assign_clusters(spark: SparkSession, root: str, block_bytes: int = A.DEFAULT_BLOCK_BYTES, model: DataFrame | None = None) -> DataFrame:
    """Every document labelled with the nearest final subcluster of its feed.

    ``model`` holds ``feed_id, subcluster, centroid`` of ``birch_fit_keyed``, where the caller has them.
    """
    if model is None:
        model = materialize(birch_fit_keyed(spark, root).select(
            "feed_id", "subcluster", V.centroid().alias("centroid")), "feed-model")
    docs = latest_documents(spark, root)
    out = A.nearest_centroid(docs, model, ["feed_id"], vector="unit",
                             centroid_id="subcluster", centroid="centroid", block_bytes=block_bytes)
    return out.select("doc_uuid", "feed_id", "first_seq", "subcluster", "sq_dist")


def _summary_centroids(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cluster_features").select(
        "feed_id", "summary_id", V.centroid().alias("centroid"))


def assign_to_summaries(spark: SparkSession, root: str, block_bytes: int = A.DEFAULT_BLOCK_BYTES) -> DataFrame:
    """Each document labelled with the nearest stored summary of its feed."""
    docs = latest_documents(spark, root)
    out = A.nearest_centroid(docs, _summary_centroids(spark, root), ["feed_id"],
                             vector="unit", centroid_id="summary_id",
                             centroid="centroid", block_bytes=block_bytes)
    return out.select("doc_uuid", "feed_id", "summary_id", "sq_dist")


ASSIGN_TO_SUMMARIES_SQL = """
WITH q AS (SELECT *, CASE WHEN embedding IS NULL THEN 'null'
       WHEN len(embedding) <> 64 THEN 'wrong_dim'
       WHEN len(list_filter(embedding, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
       WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero'
       WHEN model_version IS NULL OR model_version <> 'enc-2' THEN 'other_model'
       ELSE 'ok' END AS status FROM doc_vectors),
u AS (SELECT seq, doc_uuid, feed_id,
             list_transform(embedding, lambda x: x::DOUBLE / sqrt(list_sum(
                 list_transform(embedding, lambda y: y::DOUBLE * y::DOUBLE)))) AS unit
      FROM q WHERE status = 'ok' AND feed_id IS NOT NULL),
d AS (SELECT doc_uuid, arg_max({'f': feed_id, 'u': unit}, seq) AS l FROM u GROUP BY doc_uuid),
c AS (SELECT feed_id, summary_id, list_transform(ls, lambda x: x / n) AS centroid
      FROM cluster_features),
p AS (SELECT d.doc_uuid, c.feed_id, c.summary_id,
             list_sum(list_transform(list_zip(d.l.u, c.centroid),
                                     lambda z: (z[1] - z[2]) * (z[1] - z[2]))) AS sq_dist
      FROM d JOIN c ON d.l.f = c.feed_id)
SELECT doc_uuid, feed_id, arg_min(summary_id, (round(sq_dist, 9), summary_id)) AS summary_id,
       arg_min(sq_dist, (round(sq_dist, 9), summary_id)) AS sq_dist
FROM p GROUP BY doc_uuid, feed_id
"""


def approx_assign_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Like ``assign_to_summaries``, searching only the lists that may hold a nearer summary.

    The reported distance is always the true distance to the chosen summary,
    whose square is at most 10 % above the smallest.
    """
    docs = latest_documents(spark, root)
    out = A.nearest_centroid(docs, _summary_centroids(spark, root), ["feed_id"], vector="unit",
                             centroid_id="summary_id", centroid="centroid", approximate=True)
    return out.select("doc_uuid", "feed_id", "summary_id", "sq_dist")


def merge_cluster_features(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, fold stored summaries in (shard, subcluster, id) order into one model."""
    cf = with_threshold(read_table(spark, root, "cluster_features"), feed_thresholds(spark, root))
    merged = B.fold_summaries(cf, ["feed_id"], ["shard_id", "subcluster", "summary_id"],
                              n="n", ls="ls", ss="ss", threshold="threshold", member="summary_id")
    return merged.select("feed_id", F.col("subcluster").alias("merged"), "n", "ls", "ss",
                         F.col("members").alias("summaries"))


def extend_models(saved: DataFrame, usable: DataFrame) -> DataFrame:
    """Continue each feed's model with new unit vectors, in ``seq`` order.

    ``saved`` (``feed_id, subcluster, summary_id, n, ls, ss, threshold``) is taken over
    unchanged; new subclusters get the next numbers and no ``summary_id``.  ``added`` counts
    the vectors that joined a subcluster now.  The result, with a threshold, can be continued.
    """
    old = saved.select("feed_id", F.lit(0).alias("_g"), F.col("subcluster").alias("_o"), "n", "ls", "ss", "threshold")
    new = usable.select("feed_id", F.lit(1).alias("_g"), F.col("seq").alias("_o"), F.lit(1).cast("long").alias("n"),
                        F.col("unit").alias("ls"), V.sum_squares("unit").alias("ss"), "threshold")
    items = old.unionByName(new).withColumn("_saved", F.col("_g") == 0)
    model = B.fold_summaries(items, ["feed_id"], ["_g", "_o"], n="n", ls="ls", ss="ss", threshold="threshold", saved="_saved")
    before = saved.select("feed_id", "subcluster", "summary_id", F.col("n").alias("_before"))
    return model.join(before, ["feed_id", "subcluster"], "left").select(
        "feed_id", "subcluster", "summary_id", (F.col("n") - F.coalesce("_before", F.lit(0))).alias("added"), "n", "ls", "ss")


def extend_feed_models(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each feed's stored summaries, continued with its usable vectors and saved under ``out``."""
    out = out or scratch_dir(spark, "feed-models")
    order = Window.partitionBy("feed_id").orderBy("shard_id", "subcluster", "summary_id")
    saved = read_table(spark, root, "cluster_features").withColumn("subcluster", (F.row_number().over(order) - 1).cast("long"))
    extend_models(with_threshold(saved, feed_thresholds(spark, root)), usable_vectors(spark, root)).write.parquet(out)
    return spark.read.parquet(out)


def global_fit(usable: DataFrame, threshold: float = V.DEFAULT_THRESHOLD, shards: int = 64,
               fan_in: int = 8, previous: DataFrame | None = None) -> DataFrame:
    """One model over all rows: fold shards in parallel, then merge summaries.

    Rows go to shard ``pmod(seq, shards)`` (by data, not by Spark partition,
    so reruns agree), each shard is folded in ``seq`` order, and the shard
    models are merged in rounds of ``fan_in``.  ``previous`` (a model with
    ``subcluster, n, ls, ss``) is extended: its subclusters are taken over as
    they are, then the new summaries are added.
    """
    sharded = usable.withColumn("_shard", F.pmod(F.col("seq"), F.lit(shards)))
    shard_models = B.fit_vectors(sharded, ["_shard"], ["seq"], "unit", threshold)
    model = B.merge_rounds(shard_models, "_shard", ["subcluster"], threshold, fan_in=fan_in,
                           groups=shards)
    if previous is not None:
        columns = ["subcluster", "n", "ls", "ss"]
        both = (previous.select(*columns).withColumn("_saved", F.lit(True))
                .unionByName(model.select(*columns).withColumn("_saved", F.lit(False))))
        model = B.fold_summaries(both.withColumn("_k", F.lit(0)).withColumn("_g", F.when(F.col("_saved"), 0).otherwise(1)),
                                 ["_k"], ["_g", "subcluster"], n="n", ls="ls", ss="ss",
                                 threshold=threshold, saved="_saved").drop("_k")
    return B.with_radius(model)


def birch_fit(spark: SparkSession, root: str, threshold: float = V.DEFAULT_THRESHOLD,
              shards: int | None = None, fan_in: int = 8) -> DataFrame:
    """One threshold clustering over every feed's usable vectors.

    By default shards hold up to ``ROWS_PER_SHARD`` rows, and there are at least 64.
    """
    usable = usable_vectors(spark, root).select("seq", "unit")
    shards = shards or max(64, -(-usable.count() // ROWS_PER_SHARD))
    return global_fit(usable, threshold, shards, fan_in).select(
        "subcluster", "n", "ls", "ss", "radius")


def similar_document_pairs(spark: SparkSession, root: str, min_cosine: float = 0.98) -> DataFrame:
    """Exact near-duplicate pairs of latest document vectors within each feed."""
    from textflock.operators.similarity import similar_pairs
    docs = latest_documents(spark, root)
    pairs = similar_pairs(docs, "feed_id", "doc_uuid", "unit", min_cosine)
    return pairs.select(F.col("key").alias("feed_id"), "doc_a", "doc_b", "cosine")


def approx_similar_document_pairs(spark: SparkSession, root: str,
                                  min_cosine: float = 0.98) -> DataFrame:
    """Near-duplicate pairs from random-hyperplane buckets, each verified exactly."""
    from textflock.operators.similarity import approx_similar_pairs
    docs = latest_documents(spark, root)
    pairs = approx_similar_pairs(docs, "feed_id", "doc_uuid", "unit", V.DEFAULT_DIM, min_cosine)
    return pairs.select(F.col("key").alias("feed_id"), "doc_a", "doc_b", "cosine")


# ---------------------------------------------------------------- reference SQL
# The fold as a recursive query: each feed's model is a list of
# {n, ls, ss} structs, extended by one row per iteration in seq order.

_USABLE_ROWS_SQL = """
q AS (SELECT *, CASE WHEN embedding IS NULL THEN 'null'
       WHEN len(embedding) <> 64 THEN 'wrong_dim'
       WHEN len(list_filter(embedding, lambda x: isnan(x) OR isinf(x))) > 0 THEN 'not_finite'
       WHEN len(list_filter(embedding, lambda x: x <> 0)) = 0 THEN 'zero'
       WHEN model_version IS NULL OR model_version <> 'enc-2' THEN 'other_model'
       ELSE 'ok' END AS status FROM doc_vectors),
u AS (SELECT q.seq, q.doc_uuid, q.feed_id,
             list_transform(q.embedding, lambda x: x::DOUBLE / sqrt(list_sum(
                 list_transform(q.embedding, lambda y: y::DOUBLE * y::DOUBLE)))) AS unit,
             coalesce(f.radius_threshold, 0.7) AS t
      FROM q LEFT JOIN feeds f USING (feed_id) WHERE q.status = 'ok' AND q.feed_id IS NOT NULL)"""


def _fold_sql(keys: str, items: str, start: str | None = None) -> str:
    """Recursive fold over ``items(<keys>, i, x, x2, t)``; yields ``final(<keys>, model)``.

    ``start(<keys>, i, model)`` are the models to begin with, by default the first items alone.
    """
    start = start or f"SELECT {keys}, i, [{{'n': 1::BIGINT, 'ls': x, 'ss': x2}}] FROM r WHERE i = 1"
    on = " AND ".join(f"r.{k.strip()} = f.{k.strip()}" for k in keys.split(","))
    fk = ", ".join(f"f.{k.strip()}" for k in keys.split(","))
    return f"""
r AS ({items}),
fit({keys}, i, model) AS (
  {start}
  UNION ALL
  SELECT {keys}, i,
         CASE WHEN nss / nn - list_sum(list_transform(nls, lambda y: (y / nn) * (y / nn))) <= t * t
              THEN list_transform(range(1, len(model) + 1),
                     lambda p: CASE WHEN p = j THEN {{'n': nn, 'ls': nls, 'ss': nss}} ELSE model[p] END)
              ELSE list_append(model, {{'n': 1::BIGINT, 'ls': x, 'ss': x2}}) END
  FROM (SELECT {keys}, i, model, x, x2, t, j, model[j].n + 1 AS nn,
               list_transform(list_zip(model[j].ls, x), lambda z: z[1] + z[2]) AS nls,
               model[j].ss + x2 AS nss
        FROM (SELECT {fk}, r.i, f.model, r.x, r.x2, r.t, list_position(d, list_min(d)) AS j
              FROM fit f JOIN r ON {on} AND r.i = f.i + 1,
                   LATERAL (SELECT list_transform(f.model, lambda m: round(list_sum(list_transform(
                        list_zip(m.ls, r.x), lambda z: (z[1] / m.n - z[2]) * (z[1] / m.n - z[2]))),
                        9)) AS d) dd))),
final AS (SELECT {keys}, arg_max(model, i) AS model FROM fit GROUP BY {keys}),
subclusters AS (
  SELECT {keys}, (k - 1)::BIGINT AS subcluster, model[k].n AS n, model[k].ls AS ls,
         model[k].ss AS ss,
         sqrt(greatest(0, model[k].ss / model[k].n - list_sum(list_transform(model[k].ls,
              lambda y: (y / model[k].n) * (y / model[k].n))))) AS radius
  FROM final, range(1, len(model) + 1) rr(k))"""


_FEED_ITEMS = """SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY seq) AS i,
             unit AS x, list_sum(list_transform(unit, lambda y: y * y)) AS x2, t FROM u"""

BIRCH_FIT_KEYED_SQL = ("WITH RECURSIVE" + _USABLE_ROWS_SQL + "," + _fold_sql("feed_id", _FEED_ITEMS)
                       + "\nSELECT feed_id, subcluster, n, ls, ss, radius FROM subclusters\n")

EXTEND_FEED_MODELS_SQL = ("WITH RECURSIVE" + _USABLE_ROWS_SQL + """,
saved AS (SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY shard_id, subcluster, summary_id) - 1 AS k,
                 summary_id, n, ls, ss FROM cluster_features),""" + _fold_sql("feed_id", _FEED_ITEMS, """
SELECT a.feed_id, 0::BIGINT, coalesce(s.model, []) FROM
  (SELECT feed_id FROM saved UNION SELECT feed_id FROM u) a
  LEFT JOIN (SELECT feed_id, list({'n': n, 'ls': ls, 'ss': ss} ORDER BY k) AS model FROM saved GROUP BY feed_id) s USING (feed_id)""") + """
SELECT c.feed_id, c.subcluster, saved.summary_id, c.n - coalesce(saved.n, 0) AS added, c.n, c.ls, c.ss
FROM subclusters c LEFT JOIN saved ON saved.feed_id = c.feed_id AND saved.k = c.subcluster
""")

FEED_CLUSTER_SUMMARY_SQL = ("WITH RECURSIVE" + _USABLE_ROWS_SQL + ","
                            + _fold_sql("feed_id", _FEED_ITEMS) + """
SELECT feed_id, sum(n)::BIGINT AS rows_fitted, count(*) AS subclusters,
       count(*) FILTER (WHERE n = 1) AS singletons, max(n) AS largest_n, avg(radius) AS mean_radius
FROM subclusters GROUP BY feed_id
""")

THRESHOLD_SWEEP_SQL = ("WITH RECURSIVE" + _USABLE_ROWS_SQL + "," + _fold_sql("feed_id, t", """
SELECT feed_id, s.t, row_number() OVER (PARTITION BY feed_id, s.t ORDER BY seq) AS i,
       unit AS x, list_sum(list_transform(unit, lambda y: y * y)) AS x2
FROM u, (SELECT unnest([0.5, 0.6, 0.7, 0.85]) AS t) s""") + """
SELECT feed_id, t AS threshold, count(*) AS subclusters, count(*) FILTER (WHERE n = 1) AS singletons,
       max(n) AS largest_n
FROM subclusters GROUP BY feed_id, t
""")

ASSIGN_CLUSTERS_SQL = ("WITH RECURSIVE" + _USABLE_ROWS_SQL + ","
                       + _fold_sql("feed_id", _FEED_ITEMS) + """,
firsts AS (SELECT doc_uuid, min(seq) AS first_seq FROM doc_vectors GROUP BY doc_uuid),
latest AS (SELECT doc_uuid, arg_max({'f': feed_id, 'u': unit}, seq) AS l FROM u GROUP BY doc_uuid),
pairs AS (SELECT latest.doc_uuid, s.feed_id, s.subcluster,
                 list_sum(list_transform(list_zip(latest.l.u, s.ls),
                          lambda z: (z[1] - z[2] / s.n) * (z[1] - z[2] / s.n))) AS sq_dist
          FROM latest JOIN subclusters s ON s.feed_id = latest.l.f)
SELECT p.doc_uuid, p.feed_id, any_value(firsts.first_seq) AS first_seq,
       arg_min(p.subcluster, (round(p.sq_dist, 9), p.subcluster)) AS subcluster,
       arg_min(p.sq_dist, (round(p.sq_dist, 9), p.subcluster)) AS sq_dist
FROM pairs p JOIN firsts USING (doc_uuid) GROUP BY p.doc_uuid, p.feed_id
""")

MERGE_CLUSTER_FEATURES_SQL = """
WITH RECURSIVE r AS (
  SELECT c.feed_id, row_number() OVER (PARTITION BY c.feed_id
                                       ORDER BY c.shard_id, c.subcluster, c.summary_id) AS i,
         c.n AS m, c.ls, c.ss, c.summary_id, coalesce(f.radius_threshold, 0.7) AS t
  FROM cluster_features c LEFT JOIN feeds f USING (feed_id)),
fit(feed_id, i, model) AS (
  SELECT feed_id, i, [{'n': m, 'ls': ls, 'ss': ss, 'ids': [summary_id]}] FROM r WHERE i = 1
  UNION ALL
  SELECT feed_id, i,
         CASE WHEN nss / nn - list_sum(list_transform(nls, lambda y: (y / nn) * (y / nn))) <= t * t
              THEN list_transform(range(1, len(model) + 1),
                     lambda p: CASE WHEN p = j
                                    THEN {'n': nn, 'ls': nls, 'ss': nss,
                                          'ids': list_append(model[p].ids, summary_id)}
                                    ELSE model[p] END)
              ELSE list_append(model, {'n': m, 'ls': ls, 'ss': ss, 'ids': [summary_id]}) END
  FROM (SELECT feed_id, i, model, m, ls, ss, summary_id, t, j, model[j].n + m AS nn,
               list_transform(list_zip(model[j].ls, ls), lambda z: z[1] + z[2]) AS nls,
               model[j].ss + ss AS nss
        FROM (SELECT f.feed_id, r.i, f.model, r.m, r.ls, r.ss, r.summary_id, r.t,
                     list_position(d, list_min(d)) AS j
              FROM fit f JOIN r ON r.feed_id = f.feed_id AND r.i = f.i + 1,
                   LATERAL (SELECT list_transform(f.model, lambda mm: round(list_sum(list_transform(
                        list_zip(mm.ls, r.ls), lambda z: (z[1] / mm.n - z[2] / r.m)
                                                        * (z[1] / mm.n - z[2] / r.m))), 9)) AS d) dd))),
final AS (SELECT feed_id, arg_max(model, i) AS model FROM fit GROUP BY feed_id)
SELECT feed_id, (k - 1)::BIGINT AS merged, model[k].n AS n, model[k].ls AS ls, model[k].ss AS ss,
       list_sort(model[k].ids) AS summaries
FROM final, range(1, len(model) + 1) rr(k)
"""


SIMILAR_DOCUMENT_PAIRS_SQL = ("WITH" + _USABLE_ROWS_SQL + """,
latest AS (SELECT doc_uuid, arg_max({'f': feed_id, 'u': unit}, seq) AS l FROM u GROUP BY doc_uuid),
d AS (SELECT doc_uuid, l.f AS feed_id, l.u AS unit FROM latest)
SELECT a.feed_id, a.doc_uuid AS doc_a, b.doc_uuid AS doc_b,
       list_sum(list_transform(list_zip(a.unit, b.unit), lambda z: z[1] * z[2])) AS cosine
FROM d a JOIN d b ON a.feed_id = b.feed_id AND a.doc_uuid < b.doc_uuid
WHERE list_sum(list_transform(list_zip(a.unit, b.unit), lambda z: z[1] * z[2])) >= 0.98
""")


def _summary_fold_sql(name: str, keys: str, items: str) -> str:
    """Recursive fold of summaries ``items(<keys>, i, m, ls, ss, t)`` into ``<name>``:
    one row per (keys, subcluster) with n, ls, ss."""
    on = " AND ".join(f"r.{k.strip()} = f.{k.strip()}" for k in keys.split(","))
    fk = ", ".join(f"f.{k.strip()}" for k in keys.split(","))
    return f"""
{name}_r AS ({items}),
{name}_fit({keys}, i, model) AS (
  SELECT {keys}, i, [{{'n': m, 'ls': ls, 'ss': ss}}] FROM {name}_r WHERE i = 1
  UNION ALL
  SELECT {keys}, i,
         CASE WHEN nss / nn - list_sum(list_transform(nls, lambda y: (y / nn) * (y / nn))) <= t * t
              THEN list_transform(range(1, len(model) + 1),
                     lambda p: CASE WHEN p = j THEN {{'n': nn, 'ls': nls, 'ss': nss}} ELSE model[p] END)
              ELSE list_append(model, {{'n': m, 'ls': ls, 'ss': ss}}) END
  FROM (SELECT {keys}, i, model, m, ls, ss, t, j, model[j].n + m AS nn,
               list_transform(list_zip(model[j].ls, ls), lambda z: z[1] + z[2]) AS nls,
               model[j].ss + ss AS nss
        FROM (SELECT {fk}, r.i, f.model, r.m, r.ls, r.ss, r.t, list_position(d, list_min(d)) AS j
              FROM {name}_fit f JOIN {name}_r r ON {on} AND r.i = f.i + 1,
                   LATERAL (SELECT list_transform(f.model, lambda mm: round(list_sum(list_transform(
                        list_zip(mm.ls, r.ls), lambda z: (z[1] / mm.n - z[2] / r.m)
                                                        * (z[1] / mm.n - z[2] / r.m))), 9)) AS d) dd))),
{name} AS (
  SELECT {keys}, (k - 1)::BIGINT AS subcluster, model[k].n AS n, model[k].ls AS ls,
         model[k].ss AS ss
  FROM (SELECT {keys}, arg_max(model, i) AS model FROM {name}_fit GROUP BY {keys}),
       range(1, len(model) + 1) rr(k))"""


# birch_fit with its defaults: 64 shards by pmod(seq, 64), radius 0.7, merged
# in rounds of 8 (shards 0-7, 8-15, ... then the eight round results)
_GLOBAL_MODEL_SQL = ("WITH RECURSIVE" + _USABLE_ROWS_SQL + ","
                     + _summary_fold_sql("shard_model", "g", """
SELECT seq % 64 AS g, row_number() OVER (PARTITION BY seq % 64 ORDER BY seq) AS i,
       1::BIGINT AS m, unit AS ls, list_sum(list_transform(unit, lambda y: y * y)) AS ss,
       0.7 AS t FROM u""") + ","
                     + _summary_fold_sql("round_one", "g", """
SELECT g // 8 AS g, row_number() OVER (PARTITION BY g // 8 ORDER BY g, subcluster) AS i,
       n AS m, ls, ss, 0.7 AS t FROM shard_model""") + ","
                     + _summary_fold_sql("round_two", "g", """
SELECT g // 8 AS g, row_number() OVER (PARTITION BY g // 8 ORDER BY g, subcluster) AS i,
       n AS m, ls, ss, 0.7 AS t FROM round_one"""))
BIRCH_FIT_SQL = _GLOBAL_MODEL_SQL + """
SELECT subcluster, n, ls, ss,
       sqrt(greatest(0, ss / n - list_sum(list_transform(ls, lambda y: (y / n) * (y / n))))) AS radius
FROM round_two
"""
