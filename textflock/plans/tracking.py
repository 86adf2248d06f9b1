"""Cluster identity and change-feed jobs over per-step clusterings.

Input is ``cluster_snapshots``: for each run (an independent stream) and
step, every document seen so far with the raw label a clusterer gave it.
Raw labels are renumbered at every step; ``stable_cluster_ids`` turns them
into ids that survive growth and merges, and the other jobs derive the
change feed the online clusterer publishes: which clusters changed at each
step, their full membership, how often each id was emitted, and which ids
were retired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from textflock.operators.identity import stable_ids
from textflock.sources.tables import read_table


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Per-step clusterings with exact repeated rows counted once."""
    return read_table(spark, root, "cluster_snapshots").dropDuplicates(["run_id", "step", "doc_uuid"])


def cluster_members(spark: SparkSession, root: str) -> DataFrame:
    """Each raw cluster of each step: sorted members, size, earliest document."""
    return (snapshots(spark, root).groupBy("run_id", "step", "cluster")
            .agg(F.array_sort(F.collect_list("doc_uuid")).alias("members"),
                 F.count("*").alias("size"), F.min(F.struct("first_seq", "doc_uuid")).alias("_f"))
            .select("run_id", "step", "cluster", "members", "size",
                    F.col("_f.first_seq").alias("first_seq"), F.col("_f.doc_uuid").alias("first_doc")))


CLUSTER_MEMBERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM cluster_snapshots)
SELECT run_id, step, cluster, list_sort(list(doc_uuid)) AS members, count(*) AS size,
       min(first_seq) AS first_seq, arg_min(doc_uuid, first_seq) AS first_doc
FROM s GROUP BY run_id, step, cluster
"""


def match_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Previous-step clusters whose whole member set lies inside a current cluster.

    Each document of step s-1 is joined to its own row at step s; counting
    hits per (current, previous) pair and comparing with the previous size
    tests containment without building any member set.
    """
    snap = snapshots(spark, root)
    prev = snap.select("run_id", (F.col("step") + 1).alias("step"), "doc_uuid",
                       F.col("cluster").alias("prev_cluster"))
    cur = snap.select("run_id", "step", "doc_uuid", "cluster")
    sizes = snap.groupBy("run_id", "step", "cluster").agg(F.count("*").alias("size"))
    prev_sizes = sizes.select("run_id", (F.col("step") + 1).alias("step"),
                              F.col("cluster").alias("prev_cluster"), F.col("size").alias("prev_size"))
    hits = (prev.join(cur, ["run_id", "step", "doc_uuid"])
            .groupBy("run_id", "step", "cluster", "prev_cluster").agg(F.count("*").alias("hits")))
    return (hits.join(prev_sizes, ["run_id", "step", "prev_cluster"])
            .where(F.col("hits") == F.col("prev_size"))
            .join(sizes, ["run_id", "step", "cluster"])
            .select("run_id", "step", "cluster", "prev_cluster",
                    (F.col("size") == F.col("prev_size")).alias("exact"), "prev_size"))


MATCH_CLUSTERS_SQL = """
WITH s AS (SELECT DISTINCT * FROM cluster_snapshots),
sz AS (SELECT run_id, step, cluster, count(*) AS size FROM s GROUP BY ALL),
h AS (SELECT c.run_id, c.step, c.cluster, p.cluster AS prev_cluster, count(*) AS hits
      FROM s p JOIN s c ON c.run_id = p.run_id AND c.step = p.step + 1 AND c.doc_uuid = p.doc_uuid
      GROUP BY ALL)
SELECT h.run_id, h.step, h.cluster, h.prev_cluster, ps.size = cs.size AS exact, ps.size AS prev_size
FROM h JOIN sz ps ON ps.run_id = h.run_id AND ps.step = h.step - 1 AND ps.cluster = h.prev_cluster
       JOIN sz cs ON cs.run_id = h.run_id AND cs.step = h.step AND cs.cluster = h.cluster
WHERE h.hits = ps.size
"""


def assignments_and_history(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(assignments, resolved clusters, final history)."""
    snap = snapshots(spark, root)
    resolved, history = stable_ids(snap)
    assigned = snap.join(resolved.select("run_id", "step", "cluster", "cluster_id"),
                         ["run_id", "step", "cluster"])
    return assigned, resolved, history


def assignments(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot row with its stable ``cluster_id``."""
    return assignments_and_history(spark, root)[0]


def stable_cluster_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every document's stable cluster id at every step."""
    return assignments(spark, root).select("run_id", "step", "doc_uuid", "cluster_id")


def _with_previous(assigned: DataFrame) -> DataFrame:
    prev = assigned.select("run_id", (F.col("step") + 1).alias("step"), "doc_uuid",
                           F.col("cluster_id").alias("prev_cluster_id"))
    return assigned.join(prev, ["run_id", "step", "doc_uuid"], "left")


def changed_rows(assigned: DataFrame) -> DataFrame:
    """Rows whose (document, id) pair did not exist at the previous step."""
    return _with_previous(assigned).where(
        F.col("prev_cluster_id").isNull() | (F.col("prev_cluster_id") != F.col("cluster_id")))


def changed_assignments(spark: SparkSession, root: str) -> DataFrame:
    """(document, id) pairs that are new at their step, with the previous id."""
    return changed_rows(assignments(spark, root)).select(
        "run_id", "step", "doc_uuid", "cluster_id", "prev_cluster_id")


def changed_members(assigned: DataFrame) -> DataFrame:
    """All members of every cluster with a changed row at that step."""
    changed = changed_rows(assigned).select("run_id", "step", "cluster_id").distinct()
    return assigned.join(changed, ["run_id", "step", "cluster_id"], "left_semi")


def changed_cluster_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every member of every changed cluster, with its position by arrival."""
    members = changed_members(assignments(spark, root))
    w = Window.partitionBy("run_id", "step", "cluster_id").orderBy("first_seq", "doc_uuid")
    return members.select("run_id", "step", "doc_uuid", "cluster_id", "first_seq",
                          F.row_number().over(w).cast("int").alias("position"))


def change_feed(assigned: DataFrame) -> DataFrame:
    """One record per emitted cluster: full membership in first-arrival order.

    ``updates`` counts the id's emissions in its run so far; the window runs
    over emission records (one per changed cluster and step), not documents.
    """
    members = changed_members(assigned)
    records = members.groupBy("run_id", "step", "cluster_id").agg(
        F.count("*").alias("size"),
        F.array_sort(F.collect_list(F.struct("first_seq", "doc_uuid"))).alias("_m"))
    w = Window.partitionBy("run_id", "cluster_id").orderBy("step")
    return records.select(
        "run_id", "step", "cluster_id", F.col("_m")[0]["doc_uuid"].alias("first_doc"),
        F.row_number().over(w).cast("long").alias("updates"), "size",
        F.transform("_m", lambda m: m["doc_uuid"]).alias("members"))


def replay_change_feed_df(spark: SparkSession, root: str) -> DataFrame:
    """The change feed of every run, without writing it."""
    return change_feed(assignments(spark, root))


def cluster_updates(spark: SparkSession, root: str) -> DataFrame:
    """The records each run emits at its latest step."""
    assigned = assignments(spark, root)
    last = assigned.groupBy("run_id").agg(F.max("step").alias("step"))
    return change_feed(assigned).join(last, ["run_id", "step"], "left_semi").select(
        "run_id", "step", "cluster_id", "first_doc", "updates", "size", "members")


def count_updates(spark: SparkSession, root: str) -> DataFrame:
    """Emissions per stable id, with the first and last emitting step."""
    feed = replay_change_feed_df(spark, root)
    return feed.groupBy("run_id", "cluster_id").agg(
        F.count("*").alias("emissions"), F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.min_by("first_doc", "step").alias("first_doc"))


def caption(updates="updates", cluster_id="cluster_id"):
    """``New cluster: <id>`` for a first emission, else ``Update:`` + 6 spaces."""
    return F.when(F.col(updates) > 1, F.concat(F.lit("Update:      "), F.col(cluster_id))) \
        .otherwise(F.concat(F.lit("New cluster: "), F.col(cluster_id)))


def format_feed(feed: DataFrame) -> DataFrame:
    """Caption each change record and render its members as JSON."""
    docs = F.to_json(F.transform("members", lambda m: F.struct(m.alias("uuid"))))
    return feed.select("run_id", "step", "first_doc", "updates",
                       caption().alias("caption"), docs.alias("documents_json"))


def format_updates(spark: SparkSession, root: str) -> DataFrame:
    """Captioned change records with their documents as JSON."""
    return format_feed(replay_change_feed_df(spark, root))


def document_moves(spark: SparkSession, root: str) -> DataFrame:
    """Documents whose stable id differs from the previous step's."""
    moved = _with_previous(assignments(spark, root)).where(
        F.col("prev_cluster_id").isNotNull() & (F.col("prev_cluster_id") != F.col("cluster_id")))
    return moved.select("run_id", "step", "doc_uuid", F.col("prev_cluster_id").alias("from_id"),
                        F.col("cluster_id").alias("to_id"))


def cluster_size_history(spark: SparkSession, root: str) -> DataFrame:
    """Size and earliest document of every stable cluster at every step."""
    return (assignments(spark, root).groupBy("run_id", "step", "cluster_id")
            .agg(F.min(F.struct("first_seq", "doc_uuid")).alias("_f"), F.count("*").alias("size"))
            .select("run_id", "step", "cluster_id", F.col("_f.doc_uuid").alias("first_doc"), "size"))


def retired_cluster_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids in a run's final history that no document holds at its last step."""
    assigned, resolved, history = assignments_and_history(spark, root)
    last = resolved.groupBy("run_id").agg(F.max("step").alias("last_step"))
    held_last = resolved.join(last, "run_id").where(F.col("step") == F.col("last_step")) \
        .select("run_id", "cluster_id")
    in_history = history.select("run_id", "cluster_id").distinct()
    retired = in_history.join(held_last, ["run_id", "cluster_id"], "left_anti")
    last_held = resolved.groupBy("run_id", "cluster_id").agg(
        F.max_by(F.struct("step", "size", "first_doc"), "step").alias("_l"))
    return retired.join(last_held, ["run_id", "cluster_id"]).select(
        "run_id", "cluster_id", F.col("_l.step").alias("last_held_step"),
        F.col("_l.size").alias("last_size"), F.col("_l.first_doc").alias("last_first_doc"))


def latest_cluster_of_document(spark: SparkSession, root: str) -> DataFrame:
    """Each document's id at its run's last step, and since when it held it."""
    assigned, resolved, _ = assignments_and_history(spark, root)
    last = assigned.groupBy("run_id").agg(F.max("step").alias("last_step"))
    final = assigned.join(last, "run_id").where(F.col("step") == F.col("last_step")).select(
        "run_id", "doc_uuid", "cluster_id", "last_step")
    history = assigned.select("run_id", "doc_uuid", "step", F.col("cluster_id").alias("held"))
    per_doc = history.join(final, ["run_id", "doc_uuid"]).groupBy("run_id", "doc_uuid").agg(
        F.max(F.when(F.col("held") != F.col("cluster_id"), F.col("step"))).alias("last_other"),
        F.min("step").alias("first_step"))
    sizes = resolved.select("run_id", F.col("step").alias("last_step"), "cluster_id",
                            F.col("size").alias("cluster_size"))
    return (final.join(per_doc, ["run_id", "doc_uuid"])
            .join(sizes, ["run_id", "last_step", "cluster_id"])
            .select("run_id", "doc_uuid", "cluster_id",
                    F.coalesce(F.col("last_other") + 1, F.col("first_step")).alias("since_step"),
                    "cluster_size"))


CHANGE_FEED_COLUMNS = ["run_id", "step", "cluster_id", "first_doc", "updates", "size", "members"]


def replay_change_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay every run and write its change feed, partitioned by step.

    Each step's records replace that step's partition, so a replay that
    stopped half way and ran again leaves every emission exactly once.
    """
    from textflock.session import scratch_dir
    from textflock.sources.sinks import overwrite_partitions
    out = out or scratch_dir(spark, "change-feed")
    feed = replay_change_feed_df(spark, root).select(*CHANGE_FEED_COLUMNS)
    overwrite_partitions(feed, out, ["step"])
    return spark.read.schema(feed.schema).parquet(out).select(*CHANGE_FEED_COLUMNS)


# ---------------------------------------------------------------- reference SQL
# The history rules as a recursive query: each run's history is a list of
# {ord_step, ord_seq, id, members} structs kept in history order, advanced one
# step per iteration; new ids use the same MD5 layout as the jobs above.

_IDS_CTE = r"""
s AS (SELECT DISTINCT * FROM cluster_snapshots),
cl AS (SELECT run_id, step, cluster, list_sort(list(doc_uuid)) AS members,
              min(first_seq) AS first_seq, arg_min(doc_uuid, first_seq) AS first_doc
       FROM s GROUP BY run_id, step, cluster),
st AS (SELECT run_id, step, row_number() OVER (PARTITION BY run_id ORDER BY step) AS si,
              list({'cluster': cluster, 'members': members, 'first_seq': first_seq,
                    'first_doc': first_doc} ORDER BY first_seq) AS clusters
       FROM cl GROUP BY run_id, step),
walk(run_id, si, step, history, resolved) AS (
  SELECT run_id, 0::BIGINT, 0::BIGINT,
         []::STRUCT(ord_step BIGINT, ord_seq BIGINT, id VARCHAR, members VARCHAR[])[],
         []::STRUCT(cluster BIGINT, id VARCHAR, kind VARCHAR)[]
  FROM st WHERE si = 1
  UNION ALL
  SELECT run_id, si, step,
         list_concat(list_filter(history, lambda h: NOT list_contains(
                        list_transform(list_filter(res, lambda x: x.kind = 'inherit'),
                                       lambda x: x.id), h.id)),
                     list_transform(list_filter(res, lambda x: x.kind <> 'keep'),
                                    lambda x: {'ord_step': step, 'ord_seq': x.first_seq,
                                               'id': x.id, 'members': x.members})),
         list_transform(res, lambda x: {'cluster': x.cluster, 'id': x.id, 'kind': x.kind})
  FROM (SELECT w.run_id, st.si, st.step, w.history,
               list_transform(st.clusters, lambda c: {
                 'cluster': c.cluster, 'members': c.members, 'first_seq': c.first_seq,
                 'id': coalesce(
                    list_filter(w.history, lambda h: h.members = c.members)[1].id,
                    list_filter(w.history, lambda h: list_has_all(c.members, h.members))[1].id,
                    substring(md5('textflock/cluster' || chr(31) || w.run_id::VARCHAR || chr(31) || st.step::VARCHAR || chr(31) || c.first_doc), 1, 8) || '-' || substring(md5('textflock/cluster' || chr(31) || w.run_id::VARCHAR || chr(31) || st.step::VARCHAR || chr(31) || c.first_doc), 9, 4) || '-'
                    || substring(md5('textflock/cluster' || chr(31) || w.run_id::VARCHAR || chr(31) || st.step::VARCHAR || chr(31) || c.first_doc), 13, 4) || '-' || substring(md5('textflock/cluster' || chr(31) || w.run_id::VARCHAR || chr(31) || st.step::VARCHAR || chr(31) || c.first_doc), 17, 4) || '-'
                    || substring(md5('textflock/cluster' || chr(31) || w.run_id::VARCHAR || chr(31) || st.step::VARCHAR || chr(31) || c.first_doc), 21, 12)),
                 'kind': CASE WHEN len(list_filter(w.history, lambda h: h.members = c.members)) > 0
                              THEN 'keep'
                              WHEN len(list_filter(w.history,
                                       lambda h: list_has_all(c.members, h.members))) > 0
                              THEN 'inherit' ELSE 'mint' END}) AS res
        FROM walk w JOIN st ON st.run_id = w.run_id AND st.si = w.si + 1)),
resolved AS (SELECT run_id, step, unnest(resolved, recursive := true) FROM walk WHERE si > 0),
a AS (SELECT s.run_id, s.step, s.doc_uuid, s.first_seq, r.id AS cluster_id
      FROM s JOIN resolved r ON r.run_id = s.run_id AND r.step = s.step AND r.cluster = s.cluster),
chg AS (SELECT a.*, p.cluster_id AS prev_cluster_id
        FROM a LEFT JOIN a p ON p.run_id = a.run_id AND p.doc_uuid = a.doc_uuid
                            AND p.step = a.step - 1
        WHERE p.cluster_id IS NULL OR p.cluster_id <> a.cluster_id),
feed AS (SELECT a.run_id, a.step, a.cluster_id, arg_min(a.doc_uuid, a.first_seq) AS first_doc,
                count(*) AS size, list(a.doc_uuid ORDER BY a.first_seq) AS members
         FROM a JOIN (SELECT DISTINCT run_id, step, cluster_id FROM chg) c
              USING (run_id, step, cluster_id)
         GROUP BY a.run_id, a.step, a.cluster_id),
feed_n AS (SELECT run_id, step, cluster_id, first_doc,
                  row_number() OVER (PARTITION BY run_id, cluster_id ORDER BY step) AS updates,
                  size, members FROM feed),
last_step AS (SELECT run_id, max(step) AS step FROM s GROUP BY run_id)"""

STABLE_CLUSTER_IDS_SQL = ("WITH RECURSIVE " + _IDS_CTE
                          + "\nSELECT run_id, step, doc_uuid, cluster_id FROM a\n")

CHANGED_ASSIGNMENTS_SQL = ("WITH RECURSIVE " + _IDS_CTE
                           + "\nSELECT run_id, step, doc_uuid, cluster_id, prev_cluster_id FROM chg\n")

CHANGED_CLUSTER_DOCUMENTS_SQL = ("WITH RECURSIVE " + _IDS_CTE + """
SELECT a.run_id, a.step, a.doc_uuid, a.cluster_id, a.first_seq,
       (row_number() OVER (PARTITION BY a.run_id, a.step, a.cluster_id
                           ORDER BY a.first_seq, a.doc_uuid))::INT AS position
FROM a JOIN (SELECT DISTINCT run_id, step, cluster_id FROM chg) c USING (run_id, step, cluster_id)
""")

REPLAY_CHANGE_FEED_SQL = ("WITH RECURSIVE " + _IDS_CTE + """
SELECT run_id, step, cluster_id, first_doc, updates, size, members FROM feed_n
""")

CLUSTER_UPDATES_SQL = ("WITH RECURSIVE " + _IDS_CTE + """
SELECT f.run_id, f.step, f.cluster_id, f.first_doc, f.updates, f.size, f.members
FROM feed_n f JOIN last_step l ON l.run_id = f.run_id AND l.step = f.step
""")

COUNT_UPDATES_SQL = ("WITH RECURSIVE " + _IDS_CTE + """
SELECT run_id, cluster_id, count(*) AS emissions, min(step) AS first_step, max(step) AS last_step,
       arg_min(first_doc, step) AS first_doc
FROM feed_n GROUP BY run_id, cluster_id
""")

FORMAT_UPDATES_SQL = ("WITH RECURSIVE " + _IDS_CTE + """
SELECT run_id, step, first_doc, updates,
       CASE WHEN updates > 1 THEN 'Update:      ' || cluster_id ELSE 'New cluster: ' || cluster_id END
         AS caption,
       to_json(list_transform(members, lambda m: {'uuid': m}))::VARCHAR AS documents_json
FROM feed_n
""")

DOCUMENT_MOVES_SQL = ("WITH RECURSIVE " + _IDS_CTE + """
SELECT run_id, step, doc_uuid, prev_cluster_id AS from_id, cluster_id AS to_id
FROM chg WHERE prev_cluster_id IS NOT NULL
""")

CLUSTER_SIZE_HISTORY_SQL = ("WITH RECURSIVE " + _IDS_CTE + """
SELECT run_id, step, cluster_id, arg_min(doc_uuid, first_seq) AS first_doc, count(*) AS size
FROM a GROUP BY run_id, step, cluster_id
""")

RETIRED_CLUSTER_IDS_SQL = ("WITH RECURSIVE " + _IDS_CTE + """,
final_history AS (SELECT run_id, unnest(arg_max(history, si)).id AS cluster_id
                  FROM walk GROUP BY run_id),
held AS (SELECT run_id, step, cluster_id, count(*) AS size,
                arg_min(doc_uuid, first_seq) AS first_doc FROM a GROUP BY ALL)
SELECT h.run_id, h.cluster_id, max(x.step) AS last_held_step,
       arg_max(x.size, x.step) AS last_size, arg_max(x.first_doc, x.step) AS last_first_doc
FROM final_history h JOIN held x USING (run_id, cluster_id)
WHERE NOT EXISTS (SELECT 1 FROM held y JOIN last_step l ON l.run_id = y.run_id AND l.step = y.step
                  WHERE y.run_id = h.run_id AND y.cluster_id = h.cluster_id)
GROUP BY h.run_id, h.cluster_id
""")

LATEST_CLUSTER_OF_DOCUMENT_SQL = ("WITH RECURSIVE " + _IDS_CTE + """,
fin AS (SELECT a.run_id, a.doc_uuid, a.cluster_id, a.step FROM a JOIN last_step USING (run_id, step)),
sizes AS (SELECT run_id, step, cluster_id, count(*) AS cluster_size FROM a GROUP BY ALL)
SELECT f.run_id, f.doc_uuid, f.cluster_id,
       coalesce(max(a.step) FILTER (WHERE a.cluster_id <> f.cluster_id) + 1, min(a.step)) AS since_step,
       any_value(z.cluster_size) AS cluster_size
FROM fin f JOIN a USING (run_id, doc_uuid)
     JOIN sizes z ON z.run_id = f.run_id AND z.step = f.step AND z.cluster_id = f.cluster_id
GROUP BY f.run_id, f.doc_uuid, f.cluster_id
""")
