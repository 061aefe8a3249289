"""Sketch-based and fitted jobs against exact, brute-force answers on the same feeds."""

from __future__ import annotations

import math

import numpy as np
import pytest

from deskware import jobs


@pytest.fixture(scope="module")
def trades(spark, data_root):
    return jobs.call_trades(spark, f"{data_root}/sf0.01").toPandas()


def test_distinct_investors_within_tolerance(spark, data_root, trades):
    got = jobs.approx_distinct_investors(spark, f"{data_root}/sf0.01").toPandas()
    t = trades[trades.date.notna()].copy()
    t["year"] = t.date.map(lambda d: d.year)
    t["month"] = t.date.map(lambda d: d.month)
    exact = t.groupby(["broker_id", "year", "month"], dropna=False).inv_id.nunique().reset_index()
    assert len(got) == len(exact)
    merged = got.merge(exact, on=["broker_id", "year", "month"], how="outer", suffixes=("", "_exact"))
    for est, true in zip(merged.investors, merged.inv_id):
        assert abs(est - true) <= (1 if true < 20 else 0.05 * true)


def test_trade_value_quantiles_are_near_exact_ranks(spark, data_root, trades):
    got = jobs.approx_trade_value_quantiles(spark, f"{data_root}/sf0.01").toPandas()
    t = trades[trades.date.notna() & trades.cost.notna()].copy()
    t["stock_type_key"] = t.stock_type.map(lambda s: s.rstrip(" ").lower() if isinstance(s, str) else None)
    t["year"] = t.date.map(lambda d: d.year)
    t["month"] = t.date.map(lambda d: d.month)
    groups = {k: sorted(float(c) for c in g.cost) for k, g in t.groupby(["stock_type_key", "year", "month"], dropna=False)}
    assert len(got) == len(groups)
    for row in got.itertuples():
        key = (row.stock_type_key if isinstance(row.stock_type_key, str) else np.nan, row.year, row.month)
        costs = next(v for k, v in groups.items() if all((a == b) or (a != a and b != b) for a, b in zip(k, key)))
        n = len(costs)
        assert row.trades == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            lo, hi = target - 0.01 * n, target + 0.01 * n
            ranks = [i + 1 for i, c in enumerate(costs) if c == float(value)]
            assert ranks and any(lo - 1 <= r <= hi + 1 for r in ranks)


def test_top_stocks_are_the_largest(spark, data_root, trades):
    got = jobs.approx_top_stocks(spark, f"{data_root}/sf0.01").toPandas()
    exact = trades[trades.stock_id.notna()].groupby("stock_id").cost.sum().sort_values(ascending=False)
    assert list(got.stock_id)[: min(20, len(exact))] == [int(s) for s in exact.index[:20]]


def test_forecast_matches_a_least_squares_fit(spark, data_root, trades):
    """One common next month for every broker, with months without turnover as 0."""
    got = {r.broker_id: r for r in jobs.broker_revenue_forecast(spark, f"{data_root}/sf0.01").collect()}
    t = trades[trades.date.notna()].copy()
    t["t"] = t.date.map(lambda d: d.year * 12 + d.month - 1)
    t["cost"] = t.cost.astype(float)
    last = t.t.max()
    assert {(r.year, r.month) for r in got.values()} == {((last + 1) // 12, (last + 1) % 12 + 1)}
    for broker, g in t.groupby("broker_id", dropna=True):
        monthly = g.groupby("t").cost.sum()
        monthly = monthly.reindex(range(monthly.index.min(), last + 1), fill_value=0.0)
        xs, ys = np.array(monthly.index, dtype=float), np.array(monthly.values, dtype=float)
        slope, intercept = np.polyfit(xs - last, ys, 1) if len(xs) > 1 else (0.0, ys[0])
        assert got[int(broker)].forecast_revenue == pytest.approx(max(intercept + slope, 0.0), rel=1e-6, abs=0.02)
