"""Misspelt stock names and merged investors on rows made up for the tests."""

from __future__ import annotations

import random

from deskware import jobs
from deskware.plans import identity, misspelt


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(9)
    names = ["blue corp", "blue corn", "é", "ab", "tiny mines", "tin mines"]
    texts = {"", "a", "note that is far longer than the name of any stock", *names}
    for name in names * 30:
        letters = list(name)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(letters) + 1)
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", "x", "é", "😀"])
        texts.add("".join(letters))
    stocks = spark.createDataFrame([(i, f"{n.upper()} ") for i, n in enumerate(names)] + [(9, None)], "num long, name string")
    got = {r.stock_text: (r.distance, r.stock_id) for r in misspelt.nearest_names(
        spark.createDataFrame([(t,) for t in sorted(texts)], "stock_text string"), stocks).collect()}
    expected = {}
    for t in texts:
        near = [_distance(t, n) for n in names]
        if min(near) <= 2:
            expected[t] = (min(near), near.index(min(near)) if near.count(min(near)) == 1 else None)
    assert got == expected


def test_merged_records_fill_each_other(spark):
    investors = spark.createDataFrame(
        [(1, "Ana", None, None, 3, None, None, "past"), (2, "Anna", "Bel", "a@x.com", 4, "", 70, "new"), (3, "Anne", "Bell", "b@x.com", None, "1-2", 80, "new"),
         (4, None, None, None, None, None, None, "new")],
        "inv_id long, first_name string, last_name string, email string, state_id long, phone string, annual_salary int, curr_status string")
    clusters = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 4)], "inv_id long, cluster_id long")
    rows = sorted((tuple(r) for r in identity.merged_investors(investors, clusters).collect()), key=lambda r: r[0])
    assert rows == [(1, "Ana", None, "a@x.com", 3, "", 70, "past", 3), (4, None, None, None, None, None, None, "new", 1)]
    facts = spark.createDataFrame([(1, 3, 7, 8), (2, 4, 7, 8), (3, None, 7, 8), (4, 99, None, None)], "call_id long, inv_id long, broker_id long, stock_id long")
    assert sorted(tuple(r)[:2] for r in identity.with_merged_ids(facts, clusters).collect()) == [(1, 1), (2, 4), (3, None), (4, 99)]


def test_merged_investors_account_for_every_record_and_call(spark, small_dir, scratch_dir):
    people = jobs.merge_duplicate_investors(spark, small_dir, scratch_dir)
    d = jobs.Desk(spark, small_dir)
    known = d.sales.join(d.investors.select("inv_id"), "inv_id", "left_semi").count()
    total = people.selectExpr("sum(records) AS records", "sum(calls) AS calls").first()
    assert (total.records, total.calls) == (d.investors.count(), known)
