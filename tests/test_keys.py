"""Gap-free keys and dense ranks, checked against a plain sort of the same rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from deskware.operators import assign_keys, dense_rank


def test_assign_keys_many_buckets_matches_sort(spark):
    rng = random.Random(7)
    seqs = rng.sample(range(10_000_000), 5000) + [10**15]  # one far outlier
    df = spark.createDataFrame([(s, f"r{s}") for s in seqs], "seq long, tag string")
    keyed = assign_keys(df, ["seq"], "k", 4001, rows_per_bucket=300)
    got = sorted((r.seq, r.k) for r in keyed.collect())
    expected = list(zip(sorted(seqs), range(4001, 4001 + len(seqs))))
    assert got == expected


def test_assign_keys_ties_and_nulls_first(spark):
    rows = [(None, 1), (3, 2), (3, 2), (1, 5), (None, 0), (2, 9)]
    df = spark.createDataFrame(rows, "d int, v int")
    keyed = assign_keys(df, ["d", "v"], "k", 9000, bucket_by=F.col("d"))
    got = [((r.d, r.v), r.k) for r in keyed.collect()]
    ids = [k for _, k in got]
    assert sorted(ids) == list(range(9000, 9006))
    order = [key for key, _ in sorted(got, key=lambda x: x[1])]
    assert order[:2] == [(None, 0), (None, 1)]
    assert order[2:] == [(1, 5), (2, 9), (3, 2), (3, 2)]


def test_dense_rank_matches_pandas(spark):
    rng = random.Random(3)
    values = [round(rng.uniform(-5000, 5000), 2) for _ in range(400)] + [0.0, 0.0, 1e-4, 1e9, None, None]
    values += values[:50]  # repeated values share ranks
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, revenue double")
    got = {r.id: r.d for r in dense_rank(df, "revenue", "d").collect()}
    distinct = sorted({v for v in values if v is not None}, reverse=True)
    rank_of = {v: i + 1 for i, v in enumerate(distinct)}
    for i, v in enumerate(values):
        assert got[i] == (rank_of[v] if v is not None else len(distinct) + 1)


def test_each_bucket_has_a_partition_of_its_own(spark):
    keyed = assign_keys(spark.range(20_000), ["id"], "k", rows_per_bucket=1000)
    sizes = [r["count"] for r in keyed.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 20 and max(sizes) < 1500
