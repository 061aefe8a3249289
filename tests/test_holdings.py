"""Realized gains against a plain queue of purchases.  All trades are made up for the tests."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

from deskware import jobs
from deskware.plans import holdings

TRADES = ("src_seq long, inv_id long, stock_id long, date date, call_status string, cost decimal(18,4), price decimal(18,4)")


def _queue(rows: list[tuple]) -> dict:
    """Gains by taking sold shares from the front of a queue, one sale at a time."""
    queues, out = defaultdict(list), defaultdict(lambda: [Fraction(0)] * 4)
    for _, inv, stock, day, status, cost, price in sorted(rows, key=lambda r: (r[3], r[0])):
        shares = Fraction((cost / price).quantize(Decimal("0.000001"), rounding="ROUND_HALF_UP"))
        if not shares:
            continue
        queue = queues[inv, stock]
        if status == "purchased":
            queue.append([shares, Fraction(cost) / shares])
            continue
        line = out[inv, stock, day.year] = list(out[inv, stock, day.year])
        line[0] += shares
        left = shares
        while left and queue:
            taken = min(left, queue[0][0])
            line[1] += taken
            line[2] += taken * Fraction(cost) / shares
            line[3] += taken * queue[0][1]
            queue[0][0] -= taken
            left -= taken
            if not queue[0][0]:
                queue.pop(0)
    return out


def _check_gains(trades, rows) -> None:
    expected = _queue(rows)
    got = {(r.inv_id, r.stock_id, r.year): r for r in holdings.realized_gains(trades).collect()}
    assert got.keys() == expected.keys()
    for key, (sold, matched, proceeds, basis) in expected.items():
        r = got[key]
        assert (Fraction(r.sold_shares), Fraction(r.matched_shares)) == (sold, matched), key
        assert (r.proceeds, r.cost_basis, r.gain) == pytest.approx((float(proceeds), float(basis), float(proceeds - basis)), abs=1e-6)


def test_gains_equal_a_queue(spark):
    rng = random.Random(6)
    start = datetime.date(2023, 11, 1)
    rows = [(i, rng.randint(1, 5), rng.randint(1, 3), start + datetime.timedelta(days=rng.randint(0, 90)),
             rng.choice(["purchased", "sold"]), Decimal(rng.randint(0, 400)), Decimal(rng.choice([1, 3, 7]))) for i in range(600)]
    _check_gains(spark.createDataFrame(rows, TRADES), rows)


def test_sales_without_stock_stay_unmatched(spark):
    day = datetime.date(2024, 1, 1)
    rows = [(1, 1, 7, day, "sold", Decimal(50), Decimal(1)), (2, 1, 7, day, "purchased", Decimal(30), Decimal(1)),
            (3, 1, 7, day, "sold", Decimal(20), Decimal(1)), (4, 2, 7, day, "sold", Decimal(9), Decimal(1))]
    trades = spark.createDataFrame(rows, TRADES)
    _check_gains(trades, rows)
    got = {r.inv_id: (r.sold_shares, r.matched_shares, r.gain) for r in holdings.realized_gains(trades).collect()}
    assert got == {1: (70, 20, 0.0), 2: (9, 0, 0.0)}
    assert holdings.realized_gains(trades.limit(0)).count() == 0


def test_gains_of_the_call_log(spark, small_dir):
    sales = jobs.Desk(spark, small_dir).sales
    usable = sales.where("inv_id IS NOT NULL AND date IS NOT NULL AND call_status IS NOT NULL AND cost IS NOT NULL AND price > 0")
    _check_gains(sales, [tuple(r) for r in usable.select(*[c.split(" ")[0] for c in TRADES.split(", ")]).collect()])


def test_a_month_without_trades_has_a_closing_value(spark):
    day = datetime.date
    trades = spark.createDataFrame(
        [(1, 1, 7, day(2024, 1, 5), "purchased", Decimal(10), Decimal(2)), (2, 2, 7, day(2024, 2, 5), "purchased", Decimal(6), Decimal(3)),
         (3, 1, 7, day(2024, 4, 5), "sold", Decimal(40), Decimal(4))], TRADES)
    prices = spark.createDataFrame([(7, day(2024, 1, 5), Decimal(2)), (7, day(2024, 2, 20), Decimal(5)), (7, day(2024, 4, 5), Decimal(4))],
                                   "stock_id long, date date, price decimal(18,4)")
    got = sorted(tuple(r) for r in holdings.monthly_statements(trades, prices).collect())
    assert got == [(1, 2024, 1, 10, 0, 1, 10), (1, 2024, 2, 0, 0, 1, 25), (1, 2024, 4, 0, 40, 1, -20), (2, 2024, 2, 6, 0, 1, 10), (2, 2024, 4, 0, 0, 1, 8)]


def test_monthly_positions_are_not_shuffled(spark, small_dir):
    plan = jobs.investor_monthly_statements(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    # The plan's last steps stand first, the one that repeats positions for each month among them.
    assert "Generate explode" in plan and "Exchange hashpartitioning" not in plan.split("Generate explode")[0]
