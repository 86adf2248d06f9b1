"""Plain-Python statements of order-dependent rules, used as test oracles.

They follow the written rules step by step on small inputs, with no Spark
and no shared code with the library.
"""

from __future__ import annotations

import math


def sq(a, b):
    return sum((x - y) * (x - y) for x, y in zip(a, b))


def fold(items, limit):
    """items: (m, ls, ss, member) in order; returns [(n, ls, ss, members)]."""
    model = []
    for m, ls, ss, member in items:
        center = [x / m for x in ls]
        if model:
            dists = [round(sq([x / c[0] for x in c[1]], center), 9) for c in model]
            j = min(range(len(model)), key=lambda i: (dists[i], i))
            n2 = model[j][0] + m
            ls2 = [a + b for a, b in zip(model[j][1], ls)]
            ss2 = model[j][2] + ss
            r2 = ss2 / n2 - sum((x / n2) ** 2 for x in ls2)
            if r2 <= limit * limit:
                model[j] = (n2, ls2, ss2, model[j][3] + [member])
                continue
        model.append((m, list(ls), ss, [member]))
    return model


def unit(v):
    norm = math.sqrt(sum(float(x) * float(x) for x in v))
    return [float(x) / norm for x in v]


def stable_ids_by_rules(rows):
    """rows: (run_id, step, doc_uuid, first_seq, cluster), distinct.

    Returns {(run_id, step, doc_uuid): id} following the history-list rules
    literally: visit clusters by earliest document; exact set keeps its id;
    else the first subset entry in history order is moved to the end; else
    a new id is appended.
    """
    out = {}
    runs = {}
    for r in rows:
        runs.setdefault(r[0], {}).setdefault(r[1], []).append(r)
    counter = 0
    for run, steps in runs.items():
        history = []  # list of [frozenset, id]
        for step in sorted(steps):
            clusters = {}
            for _, _, doc, seq, label in steps[step]:
                clusters.setdefault(label, []).append((seq, doc))
            for label, members in sorted(clusters.items(), key=lambda kv: min(kv[1])):
                members_set = frozenset(d for _, d in members)
                exact = next((e for e in history if e[0] == members_set), None)
                if exact is not None:
                    cid = exact[1]
                else:
                    sub = next((e for e in history if e[0] <= members_set), None)
                    if sub is not None:
                        history.remove(sub)
                        cid = sub[1]
                    else:
                        counter += 1
                        cid = f"id{counter}"
                    history.append([members_set, cid])
                for _, d in members:
                    out[(run, step, d)] = cid
    return out


def canonical(assign, first_seq):
    """Rename ids per run by (step first seen, earliest member then)."""
    first = {}
    for (run, step, doc), cid in sorted(assign.items(), key=lambda kv: (kv[0][1], first_seq[kv[0]])):
        first.setdefault((run, cid), (step, doc))
    return {k: first[(k[0], cid)] for k, cid in assign.items()}


def online_keyed_by_rules(rows, limit):
    """rows: (seq, doc, vector) of one key in order.  Non-incremental statement:
    after each row, relabel every stored document against the whole model and
    apply the history rules to every cluster.  Returns emissions
    (step, first_doc, updates, size, members)."""
    docs, first, order = {}, {}, []
    model = []
    history = []
    prev = {}
    counts = {}
    out = []
    minted = 0
    for step, (seq, doc, vec) in enumerate(rows, start=1):
        if doc not in docs:
            order.append(doc)
            first[doc] = seq
        docs[doc] = vec
        model = fold_into(model, vec, limit)
        cents = [[x / n for x in ls] for n, ls, _ in model]
        labels = {}
        for d in order:
            dists = [round(sq(docs[d], c), 9) for c in cents]
            labels[d] = min(range(len(cents)), key=lambda j: (dists[j], j))
        clusters = {}
        for d in order:
            clusters.setdefault(labels[d], []).append(d)
        assign = {}
        for label, members in sorted(clusters.items(), key=lambda kv: first[kv[1][0]]):
            s = frozenset(members)
            exact = next((e for e in history if e[0] == s), None)
            if exact:
                cid = exact[1]
            else:
                sub = next((e for e in history if e[0] <= s), None)
                if sub:
                    history.remove(sub)
                    cid = sub[1]
                else:
                    minted += 1
                    cid = f"m{minted}"
                history.append([s, cid])
            for d in members:
                assign[d] = cid
        changed = {cid for d, cid in assign.items() if prev.get(d) != cid}
        emitted = []
        for cid in changed:
            counts[cid] = counts.get(cid, 0) + 1
            members = sorted((d for d in order if assign[d] == cid), key=lambda d: first[d])
            emitted.append((step, members[0], counts[cid], len(members), tuple(members)))
        out.extend(sorted(emitted, key=lambda e: first[e[1]]))
        prev = assign
    return out


def fold_into(model, vec, limit):
    """One vector into a model of (n, ls, ss) with the threshold rule."""
    ss = sum(x * x for x in vec)
    if model:
        dists = [round(sq([x / n for x in ls], vec), 9) for n, ls, _ in model]
        j = min(range(len(model)), key=lambda i: (dists[i], i))
        n, ls, s = model[j]
        n2, ls2, s2 = n + 1, [a + b for a, b in zip(ls, vec)], s + ss
        if s2 / n2 - sum((x / n2) ** 2 for x in ls2) <= limit * limit:
            model = list(model)
            model[j] = (n2, ls2, s2)
            return model
    return list(model) + [(1, list(vec), ss)]
