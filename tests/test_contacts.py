"""Contact clusters and resubmissions against brute-force versions in plain Python."""

import datetime as dt
import os
import re

from sluice.functions.text import JS_WHITESPACE
from sluice.operators.components import connected_components
from sluice.operators.contacts import contact_clusters, near_duplicates
from sluice.operators.normalize import normalize_quotes
from sluice.sources.tables import read_table

_WS = re.escape(JS_WHITESPACE)
_ADVISORY_EMAIL = re.compile(rf"[^{_WS}@]+@[^{_WS}@]+\.[^{_WS}@]+")


def _email_key(email):
    t = email.strip(JS_WHITESPACE)
    return t.lower() if _ADVISORY_EMAIL.fullmatch(t) else None


def _union_find_clusters(rows):
    parent = {r.submission_id: r.submission_id for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of = {}
    for r in rows:
        for g in (("u", r.user_id) if r.user_id is not None else None, ("e", _email_key(r.email))):
            if g is None or g[1] is None:
                continue
            if g in first_of:
                a, b = find(first_of[g]), find(r.submission_id)
                parent[max(a, b)] = min(a, b)
            else:
                first_of[g] = r.submission_id
    members = {}
    for sid in parent:
        members.setdefault(find(sid), []).append(sid)
    return {sid: (min(ms), len(ms)) for ms in members.values() for sid in ms}


def test_contact_clusters_match_union_find(spark, data_dir):
    reqs = normalize_quotes(read_table(spark, os.path.join(data_dir, "odd"), "quote_requests"))
    rows = reqs.collect()
    expected = _union_find_clusters(rows)
    got = {r.submission_id: (r.cluster_id, r.cluster_size) for r in contact_clusters(reqs).collect()}
    assert got == expected


def test_contact_clusters_long_chain(spark):
    # A made-up chain: request i shares its sender with i+1 and its e-mail with i-1.
    rows = []
    for i in range(1, 41):
        rows.append((i, None, 1000 + (i + 1) // 2, "", f"p{i // 2}@mail.example", "", "nieve", ""))
    rows.append((99, None, None, "", "not-an-email", "", "nieve", ""))
    df = spark.createDataFrame(
        rows, "submission_id bigint, ts timestamp, user_id bigint, name string, email string, phone string, "
        "service string, message string",
    )
    got = {r.submission_id: (r.cluster_id, r.cluster_size) for r in contact_clusters(df).collect()}
    assert got[99] == (99, 1)
    assert {got[i] for i in range(1, 41)} == {(1, 40)}


def test_near_duplicates_match_brute_force(spark):
    base = dt.datetime(2026, 5, 1)
    # Made-up requests: repeats at 0 s, 300 s, 600 s and 601 s, equal times, another
    # sender, different case and padding of the e-mail, and a null sender.
    rows = [
        (1, base, 7, "A@x.co", "pisos", "m"),
        (2, base + dt.timedelta(seconds=300), 7, " a@x.co ", "pisos", "m"),
        (3, base + dt.timedelta(seconds=600), 7, "a@x.co", "pisos", "m"),
        (4, base + dt.timedelta(seconds=1201), 7, "a@x.co", "pisos", "m"),
        (5, base + dt.timedelta(seconds=300), 7, "a@x.co", "pisos", "m"),
        (6, base, 8, "a@x.co", "pisos", "m"),
        (7, base + dt.timedelta(seconds=10), None, "a@x.co", "pisos", "m"),
        (8, base + dt.timedelta(seconds=20), None, "a@x.co", "pisos", "m"),
        (9, base + dt.timedelta(seconds=30), 7, "a@x.co", "pisos", "other"),
        (0, base + dt.timedelta(seconds=300), 7, "a@x.co", "pisos", "m"),
    ]
    df = spark.createDataFrame(
        [(i, t, u, "n", e, "", s, m) for i, t, u, e, s, m in rows],
        "submission_id bigint, ts timestamp, user_id bigint, name string, email string, phone string, "
        "service string, message string",
    )
    got = {r.submission_id: (r.original_id, r.gap_seconds) for r in near_duplicates(df).collect()}
    expected = {}
    for i, t, u, e, s, m in rows:
        if u is None:
            continue
        cands = [
            (t2, i2) for i2, t2, u2, e2, s2, m2 in rows
            if u2 == u and e2.strip(JS_WHITESPACE).lower() == e.strip(JS_WHITESPACE).lower() and s2 == s and m2 == m
            and (t2, i2) < (t, i) and (t - t2).total_seconds() <= 600
        ]
        if cands:
            t0, i0 = min(cands)
            expected[i] = (i0, (t - t0).total_seconds())
    assert got == expected


def test_long_chain_with_the_least_id_at_its_far_end(spark):
    # A made-up chain of 300 requests whose ids fall along it.
    edges = spark.createDataFrame([(i + 1, i) for i in range(300)], "a bigint, b bigint")
    assert {r.component for r in connected_components(edges).collect()} == {0}
