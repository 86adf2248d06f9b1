"""Near-duplicate search: exact against brute force, approximate precision and recall."""

import numpy as np
import pyarrow as pa
import pytest
from textflock.plans import clustering as CL


def _brute(points, t):
    by = {}
    for k, d, v in points:
        by.setdefault(k, []).append((d, np.asarray(v)))
    out = set()
    for k, rows in by.items():
        for i in range(len(rows)):
            for j in range(i + 1, len(rows)):
                c = float(rows[i][1] @ rows[j][1])
                if c >= t:
                    a, b = sorted((rows[i][0], rows[j][0]))
                    out.add((k, a, b))
    return out


def _planted(n_keys=3, n=400, dim=32, seed=3):
    # made-up vectors: random unit vectors plus jittered copies of some of them
    rnd = np.random.RandomState(seed)
    points = []
    for k in range(n_keys):
        base = rnd.standard_normal((n, dim))
        base /= np.linalg.norm(base, axis=1, keepdims=True)
        for i in range(n):
            points.append((k, f"k{k}-d{i}", base[i].tolist()))
            if i % 4 == 0:
                for c in range(2):
                    v = base[i] + rnd.standard_normal(dim) * 0.02
                    points.append((k, f"k{k}-d{i}-c{c}", (v / np.linalg.norm(v)).tolist()))
    return points


def test_exact_pairs_match_brute_force_on_feeds(spark, root):
    docs = CL.latest_documents(spark, root)
    rows = [(r.feed_id, r.doc_uuid, r.unit) for r in docs.collect()]
    for t in (0.98, 0.8):
        got = CL.similar_document_pairs(spark, root, t).collect()
        keys = [(r.feed_id, r.doc_a, r.doc_b) for r in got]
        assert len(keys) == len(set(keys))
        assert set(keys) == _brute(rows, t)
        assert all(r.doc_a < r.doc_b for r in got)
