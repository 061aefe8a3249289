"""Amounts, counts and feeds at the edges of what the desk delivers.  All rows are made up for the tests."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from deskware.functions.money import dollar_amount, share_count
from deskware.operators.components import connected_components
from deskware.plans import trades
from deskware.plans.identity import identity_clusters
from deskware.session import require_shared
from deskware.sources.feeds import read_csv_feed

TRADES = "broker_id long, stock_id long, date date, cost decimal(18,4), price decimal(18,4)"


def _day(i: int) -> datetime.date:
    return datetime.date(2024, 1, 1) + datetime.timedelta(days=i)


def test_amount_texts(spark):
    df = spark.createDataFrame([("0.123456789",), ("4000000000000",), ("5\n",), ("-7",)], "v string")
    assert [r[0] for r in df.select(share_count("v")).collect()] == [Decimal("0.1234567890"), Decimal(4 * 10**12), None, Decimal(7)]
    assert spark.createDataFrame([("5$\n",)], "v string").select(dollar_amount("v")).first()[0] is None


def test_an_integer_too_long_for_an_id_is_no_comment(spark):
    calls = spark.createDataFrame([(1, "99999999999999999999"), (2, "call back")], "src_seq long, stock string")
    stocks = spark.createDataFrame([(3001, "Acme", "Penny Stock")], "num long, name string, type string")
    got = {r.src_seq: (r.stock_id, r.comments) for r in trades.with_stock_ids(calls, stocks).collect()}
    assert got == {1: (None, None), 2: (None, "call back")}


def test_csv_files_are_numbered_by_name(spark, scratch_dir):
    folder = f"{scratch_dir}/call_log.csv"
    header = "broker,date,stock,value,iid,month,received_at\n"
    import os

    os.makedirs(folder)
    for name, count in (("a", 2), ("b", 50), ("c", 7)):
        with open(f"{folder}/{name}.csv", "w") as file:
            file.write(header + "".join(f"{name}{i},01/01/2024,0,,1,1,\n" for i in range(count)))
    got = [r.broker for r in read_csv_feed(spark, folder, "call_log").orderBy("src_seq").collect()]
    assert got == [f"{n}{i}" for n, count in (("a", 2), ("b", 50), ("c", 7)) for i in range(count)]


def test_long_chains_form_one_component(spark, monkeypatch):
    edges = spark.range(5000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges)
    assert found.agg(F.count("*"), F.max("component")).first()[:] == (5001, 0)
    assert connected_components(edges.limit(0)).count() == 0


def test_shared_contacts_chain_records(spark):
    n = 300
    rows = [(i, f"mail{i // 2}@x.com", f"555-{1000 + (i + 1) // 2}") for i in range(n)]
    df = spark.createDataFrame(rows, "inv_id long, email string, phone string")
    assert {(r.cluster_id, r.size) for r in identity_clusters(df).collect()} == {(0, n)}


@pytest.mark.parametrize("edges", [[(1, 1)], [(2, None)]])
def test_components_ignore_edges_to_nowhere(spark, edges):
    assert connected_components(spark.createDataFrame(edges, "a long, b long")).count() == 0


@pytest.mark.parametrize("master, folder, shared", [
    ("local[4]", "file:/tmp/warehouse", True), ("spark://host:7077", "file:/home/me/spark-warehouse", False),
    ("yarn", "/home/me/warehouse", False), ("local-cluster[2,1,1024]", "file:/tmp/warehouse", False), ("yarn", "hdfs://name/warehouse", True)])
def test_clusters_need_a_shared_folder(master, folder, shared):
    if shared:
        require_shared(master, folder)
    else:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            require_shared(master, folder)
