"""Jobs without reference SQL, checked by plain-Python statements and laws."""

import math

from pyspark.sql import functions as F

from tests.brute import canonical, stable_ids_by_rules
from textflock.plans import corpus, messages, tracking, vectors


def test_payload_mismatch_by_rule(spark, root):
    rows = spark.read.parquet(f"{root}/bus_messages.parquet").collect()
    want = {}
    for r in rows:
        attrs = dict(r.attributes or {})
        if "text" not in attrs:
            continue
        if r.payload is None:
            kind = "null_payload"
        else:
            try:
                decoded = bytes(r.payload).decode("utf-8")
                kind = None if decoded.encode("utf-8") == attrs["text"].encode("utf-8") else "differs"
            except UnicodeDecodeError:
                kind = "invalid_utf8"
        if kind:
            want[r.message_id] = (r.ordering_key, kind)
    got = {r.message_id: (r.ordering_key, r.kind) for r in messages.payload_mismatch(spark, root).collect()}
    assert got == want


def test_approx_distinct_within_bound(spark, root):
    exact = {r.feed_id: (r.rows, r.d) for r in spark.read.parquet(f"{root}/doc_vectors.parquet")
             .groupBy("feed_id").agg(F.count("*").alias("rows"),
                                     F.countDistinct("doc_uuid").alias("d")).collect()}
    for r in vectors.approx_distinct_docs_per_feed(spark, root).collect():
        rows, d = exact[r.feed_id]
        assert r.rows == rows and abs(r.approx_documents - d) <= 0.05 * d


def test_approx_quantiles_within_rank_bound(spark, root):
    lengths = {}
    for r in spark.read.parquet(f"{root}/doc_vectors.parquet").select(
            "feed_id", F.char_length("text").alias("n")).collect():
        lengths.setdefault(r.feed_id, []).append(r.n)
    for r in vectors.approx_text_length_quantiles(spark, root).collect():
        values = sorted(lengths[r.feed_id])
        assert r.rows == len(values)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            slack = max(1, 0.01 * len(values))
            assert lo - slack <= q * len(values) <= hi + slack


def test_hash_embedding_laws(spark):
    # made-up texts: same tokens in another case, order and punctuation
    rows = [(1, "Alpha beta, GAMMA!"), (2, "gamma   alpha\nbeta"), (3, "x" * 600 + " tail"),
            (4, "x" * 600 + " other"), (5, "..."), (6, "")]
    df = spark.createDataFrame(rows, "seq long, text string")
    from textflock.functions.encoders import embed_column
    from textflock.functions.text import truncate
    out = {r.seq: r.v for r in df.select(
        "seq", embed_column(truncate("text", 500), normalize=True).alias("v")).collect()}
    assert out[1] == out[2]
    assert out[3] == out[4]
    assert out[5] is None and out[6] is None
    assert abs(math.sqrt(sum(x * x for x in out[1])) - 1.0) < 1e-9
    assert len(out[1]) == 384


def test_publish_rerun_gives_same_ids_and_distinct_ids(spark, root):
    a = corpus.publish_corpus(spark, root)
    b = corpus.publish_corpus(spark, root)
    key = lambda df: sorted((r.post_id, r.uuid) for r in df.collect())
    assert key(a) == key(b)
    uuids = [u for _, u in key(a)]
    assert len(uuids) == len(set(uuids))
    assert all(len(u) == 36 and u.count("-") == 4 for u in uuids)


def test_scan_corpus_rejects_unknown_groups(spark, root):
    kept, rejects = corpus.scan_corpus_split(spark, root, ["alt.tides", " ALT.Tides "])
    assert {r.category for r in kept.collect()} <= {"alt.tides"}
    assert all(r.target == 0 for r in kept.collect())
    total = corpus.distinct_posts(spark, root).count()
    assert kept.count() + rejects.count() == total


def _rule_assignments(spark, root):
    rows = [tuple(r) for r in tracking.snapshots(spark, root).select(
        "run_id", "step", "doc_uuid", "first_seq", "cluster").collect()]
    first_seq = {(r[0], r[1], r[2]): r[3] for r in rows}
    ids = stable_ids_by_rules(rows)
    return canonical(ids, first_seq), first_seq


def test_document_moves_and_latest_cluster_by_rule(spark, root):
    want, first_seq = _rule_assignments(spark, root)
    got_ids = {(r.run_id, r.step, r.doc_uuid): r.cluster_id
               for r in tracking.stable_cluster_ids(spark, root).collect()}
    rename = {}
    for k, cid in got_ids.items():
        rename[(k[0], cid)] = want[k]
    moves = {(r.run_id, r.step, r.doc_uuid): (rename[(r.run_id, r.from_id)], rename[(r.run_id, r.to_id)])
             for r in tracking.document_moves(spark, root).collect()}
    expected = {}
    for (run, step, doc), cid in want.items():
        before = want.get((run, step - 1, doc))
        if before is not None and before != cid:
            expected[(run, step, doc)] = (before, cid)
    assert moves == expected
    last = {}
    for (run, step, _doc) in want:
        last[run] = max(last.get(run, 0), step)
    latest = {(r.run_id, r.doc_uuid): (rename[(r.run_id, r.cluster_id)], r.since_step, r.cluster_size)
              for r in tracking.latest_cluster_of_document(spark, root).collect()}
    for (run, step, doc), cid in want.items():
        if step != last[run]:
            continue
        since = step
        while (run, since - 1, doc) in want and want[(run, since - 1, doc)] == cid:
            since -= 1
        size = sum(1 for (r2, s2, _d), c in want.items() if r2 == run and s2 == step and c == cid)
        assert latest[(run, doc)] == (cid, since, size)


def test_count_updates_and_captions_follow_the_feed(spark, root):
    feed = tracking.replay_change_feed_df(spark, root).collect()
    counts = {}
    for r in feed:
        counts.setdefault((r.run_id, r.cluster_id), []).append(r)
    got = {(r.run_id, r.cluster_id): r for r in tracking.count_updates(spark, root).collect()}
    assert set(got) == set(counts)
    for key, rows in counts.items():
        g = got[key]
        assert g.emissions == len(rows) == max(r.updates for r in rows)
        assert g.first_step == min(r.step for r in rows) and g.last_step == max(r.step for r in rows)
    for r in tracking.format_updates(spark, root).collect():
        assert r.caption.startswith("New cluster: ") == (r.updates == 1)
        assert r.caption.startswith("Update:      ") == (r.updates > 1)


def test_retired_ids_are_unheld_at_last_step(spark, root):
    assigned = tracking.stable_cluster_ids(spark, root)
    last = assigned.groupBy("run_id").agg(F.max("step").alias("step"))
    held = {(r.run_id, r.cluster_id) for r in assigned.join(last, ["run_id", "step"]).collect()}
    retired = tracking.retired_cluster_ids(spark, root).collect()
    assert all((r.run_id, r.cluster_id) not in held for r in retired)
    ever = {(r.run_id, r.cluster_id) for r in assigned.collect()}
    assert all((r.run_id, r.cluster_id) in ever for r in retired)


def test_decode_and_scan_write_their_rejects(spark, root, tmp_path):
    decoded = messages.decode_messages(spark, root, rejects_out=str(tmp_path / "decode"))
    rejects = spark.read.parquet(str(tmp_path / "decode"))
    total = spark.read.parquet(f"{root}/bus_messages.parquet").count()
    assert decoded.count() + rejects.count() == total
    assert {r.reason for r in rejects.collect()} <= {"missing_text", "missing_uuid"}
    kept = corpus.scan_corpus(spark, root, ["alt.tides"], rejects_out=str(tmp_path / "scan"))
    assert kept.count() + spark.read.parquet(str(tmp_path / "scan")).count() == \
        corpus.distinct_posts(spark, root).count()
