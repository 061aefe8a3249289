"""Table maintenance operators and the CSV feed reader, on rows built here."""

from __future__ import annotations
from deskware.sources import read_csv_feed, write_table


def test_csv_feed_round_trip(spark, scratch_dir):
    # A made-up call log in the delivered CSV form: LF endings, empty field = NULL.
    text = "broker,date,stock,value,iid,month,received_at\n" \
           "Yael,01/01/2023,Blue Corp,8580$,2001,1,2023-01-01 10:00:00\n" \
           "1001,01/01/2023,no sale,,2003,1,2023-01-01 11:00:00\n"
    path = f"{scratch_dir}/calls.csv"
    with open(path, "w") as fh:
        fh.write(text)
    df = read_csv_feed(spark, path, "call_log")
    rows = df.orderBy("src_seq").collect()
    assert [r.broker for r in rows] == ["Yael", "1001"] and rows[1].value is None
    assert rows[0].src_seq < rows[1].src_seq
    write_table(df, f"{scratch_dir}/calls_parquet")
    back = spark.read.parquet(f"{scratch_dir}/calls_parquet")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_a_csv_delivery_runs_the_marts(spark, small_dir, scratch_dir):
    from deskware import jobs
    from deskware.sources.feeds import FEED_NAMES, read_feed

    # The small feeds rewritten as CSV files, as a desk would deliver them.
    folder = f"{scratch_dir}/csv_feeds"
    for name in FEED_NAMES:
        df = read_feed(spark, small_dir, name)
        if name in ("call_log", "new_investors"):
            df = df.orderBy("src_seq").drop("src_seq")
        df.coalesce(1).write.option("header", True).csv(f"{folder}/{name}.csv")
    got = {(r.broker_id, r.month): (r.revenue, r.d_rank_num) for r in jobs.broker_sales_per_month(spark, folder).collect()}
    expected = {(r.broker_id, r.month): (r.revenue, r.d_rank_num)
                for r in jobs.broker_sales_per_month(spark, small_dir).collect()}
    assert got == expected
