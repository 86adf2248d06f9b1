"""Identity and change-feed jobs against the history rules stated in plain Python."""

from pyspark.sql import functions as F

from tests.brute import canonical, stable_ids_by_rules
from tests.helpers import assert_same, duck
from textflock.plans import tracking as TR


def _rule_ids(spark, root):
    rows = [tuple(r) for r in TR.snapshots(spark, root).select(
        "run_id", "step", "doc_uuid", "first_seq", "cluster").collect()]
    first_seq = {(r[0], r[1], r[2]): r[3] for r in rows}
    return canonical(stable_ids_by_rules(rows), first_seq), first_seq


def test_stable_ids_match_rules_up_to_renaming(spark, any_root):
    want, first_seq = _rule_ids(spark, any_root)
    got = {(r.run_id, r.step, r.doc_uuid): r.cluster_id
           for r in TR.stable_cluster_ids(spark, any_root).collect()}
    assert canonical(got, first_seq) == want


def test_change_feed_matches_rules(spark, any_root):
    want, first_seq = _rule_ids(spark, any_root)
    by_step = {}
    for (run, step, doc), cid in want.items():
        by_step.setdefault((run, step), {})[doc] = cid
    expected, counts = set(), {}
    for (run, step) in sorted(by_step):
        cur, prev = by_step[(run, step)], by_step.get((run, step - 1), {})
        changed = {cid for d, cid in cur.items() if prev.get(d) != cid}
        for cid in changed:
            counts[(run, cid)] = counts.get((run, cid), 0) + 1
            members = sorted((first_seq[(run, step, d)], d) for d, c in cur.items() if c == cid)
            expected.add((run, step, members[0][1], counts[(run, cid)], len(members),
                          tuple(d for _, d in members)))
    got = {(r.run_id, r.step, r.first_doc, r.updates, r.size, tuple(r.members))
           for r in TR.replay_change_feed_df(spark, any_root).collect()}
    assert got == expected


def test_cluster_members_sql(spark, root):
    assert_same(TR.cluster_members(spark, root), duck(root), TR.CLUSTER_MEMBERS_SQL)


def test_match_clusters_sql(spark, root):
    assert_same(TR.match_clusters(spark, root), duck(root), TR.MATCH_CLUSTERS_SQL)


def test_size_history_sums_to_documents(spark, root):
    sizes = TR.cluster_size_history(spark, root).groupBy("run_id", "step").agg(F.sum("size").alias("s"))
    docs = TR.snapshots(spark, root).groupBy("run_id", "step").count()
    bad = sizes.join(docs, ["run_id", "step"]).where(F.col("s") != F.col("count")).count()
    assert bad == 0


def test_derived_jobs_run(spark, root):
    for fn in (TR.changed_assignments, TR.changed_cluster_documents, TR.cluster_updates,
               TR.count_updates, TR.format_updates, TR.document_moves, TR.retired_cluster_ids,
               TR.latest_cluster_of_document):
        assert fn(spark, root).count() >= 0
