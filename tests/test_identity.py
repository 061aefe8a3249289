"""Identity clusters against a plain union-find over the same links."""

from __future__ import annotations

import re

from deskware import jobs
from deskware.plans.identity import identity_clusters


def _union_find(rows):
    parent = {r[0]: r[0] for r in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for inv_id, email, phone in rows:
        keys = []
        if email is not None:
            e = re.sub(r"\s", "", email).lower()
            if e:
                keys.append("e:" + e)
        if phone is not None:
            p = re.sub(r"[^0-9]", "", phone)
            if len(p) >= 7:
                keys.append("p:" + p)
        for k in keys:
            if k in by_key:
                a, b = find(by_key[k]), find(inv_id)
                parent[max(a, b)] = min(a, b)
            else:
                by_key[k] = inv_id
    comps = {}
    for r in rows:
        comps.setdefault(find(r[0]), []).append(r[0])
    return {i: (min(c), len(c)) for c in comps.values() for i in c}


def test_chains_and_a_hot_key(spark):
    # Made-up contact details: a chain linked alternately by email and phone, plus one shared phone.
    rows = [
        (1, "a@x.com", "111-1111"), (2, " A@X.com", "222-2222"), (3, "b@x.com", "2222222"),
        (4, "b@x.com", None), (5, None, "123"), (6, "", "123"), (7, "c@y.com", "999-9999"),
    ] + [(100 + i, f"u{i}@z.com", "555-0000-1") for i in range(50)]
    df = spark.createDataFrame(rows, "inv_id long, email string, phone string")
    got = {r.inv_id: (r.cluster_id, r.size) for r in identity_clusters(df).collect()}
    assert got == _union_find(rows)


def test_small_feeds(spark, small_dir):
    investors = jobs.dim_investor(spark, small_dir)
    rows = [(r.inv_id, r.email, r.phone) for r in investors.collect()]
    got = {r.inv_id: (r.cluster_id, r.size) for r in jobs.investor_identity_clusters(spark, small_dir).collect()}
    assert got == _union_find(rows)
