"""Learned jobs: segments assign each investor to its nearest centre; the trade model beats chance."""

from __future__ import annotations

from pyspark.sql import functions as F

from deskware import jobs
from deskware.plans import models


def test_segments_cover_every_investor(spark, small_dir):
    seg = jobs.investor_segments(spark, small_dir)
    rows = seg.collect()
    assert len(rows) == jobs.dim_investor(spark, small_dir).count()
    assert {r.segment for r in rows} <= {0, 1, 2, 3}
    assert all(r.distance >= 0 for r in rows)


def test_unknown_income_is_no_income_of_zero(spark):
    # Two kinds of activity, each by investors with and without a known income.
    investors = spark.createDataFrame([(i, None if i % 2 else 50_000) for i in range(40)], "inv_id long, annual_salary int")
    trades = spark.createDataFrame([(i, 10 if i < 20 else 10 ** 6, "sold") for i in range(40)], "inv_id long, cost int, call_status string")
    rows = {r.inv_id: r for r in models.investor_segments(investors, trades, k=2).collect()}
    assert {i for i, r in rows.items() if r.income is None} == set(range(1, 40, 2))
    assert len({rows[i].segment for i in range(20)}) == len({rows[i].segment for i in range(20, 40)}) == 1
    assert rows[0].segment != rows[20].segment


def test_trade_model_beats_chance_on_held_out_calls(spark, small_dir):
    d = jobs.Desk(spark, small_dir)
    scored, found = models.trade_likelihood(d.trades, d.feeds.call_plan, d.investors, d.states)
    assert scored.count() == d.feeds.call_log.count()
    assert scored.where((F.col("trade_probability") < 0) | (F.col("trade_probability") > 1)).count() == 0
    assert found.auc > 0.6 and 0 < found.base_rate < 1


def test_the_outcome_of_a_call_is_no_feature(spark, small_dir):
    d = jobs.Desk(spark, small_dir)
    plan, investors, states = d.feeds.call_plan, d.investors, d.states
    known = models.call_features(d.trades, plan, investors, states).drop("label")
    # What is filled in with the outcome is blanked out; nothing may change but the label.
    blank = d.trades.withColumns({c: F.lit(None).cast(t) for c, t in d.trades.dtypes if c in (
        "call_status", "stock_id", "stock_type", "cost", "comments", "value", "price", "share_count")})
    assert known.exceptAll(models.call_features(blank, plan, investors, states).drop("label")).isEmpty()
