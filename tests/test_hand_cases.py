"""Results worked out by hand from the desk's rules on a three-call desk."""

from __future__ import annotations

from decimal import Decimal

import pytest

from deskware.plans import dimensions as dims
from deskware.plans import finance, trades
from tests.hand_feeds import three_call_feeds


@pytest.fixture(scope="module")
def desk(spark):
    f = three_call_feeds(spark)
    t = trades.trade_rows(f["call_log"], f["brokers"], f["stocks"], f["stock_spots"])
    states = dims.states_table(f["past_investors"])
    investors = dims.dim_investor(f["past_investors"], f["new_investors"], states)
    rates = dims.daily_rates(dims.exchange_rate_table(f["exchange_rates"]))
    return {"feeds": f, "trades": t, "states": states, "investors": investors, "rates": rates,
            "bridge": dims.broker_team_bridge(f["brokers"])}


def test_calls_resolve(desk):
    rows = {r.src_seq: r for r in desk["trades"].collect()}
    assert (rows[1].broker_id, rows[1].stock_id, rows[1].call_status, rows[1].cost) == (1005, 3006, "purchased", Decimal("8580.0000"))
    assert (rows[2].broker_id, rows[2].stock_id, rows[2].stock_type) == (1002, 3007, "Penny Stock")
    assert (rows[3].broker_id, rows[3].stock_id, rows[3].call_status, rows[3].comments) == (1001, None, None, "no sale")
    assert sorted(r.call_id for r in rows.values()) == [4001, 4002, 4003]


def test_payroll_income_and_profit(desk):
    salaries = finance.broker_salaries(desk["trades"])
    pay = {r.broker_id: r.salary for r in salaries.collect()}
    assert pay == {1005: Decimal("185.800000"), 1002: Decimal("298.000000"), 1001: Decimal("100.000000")}
    terms = finance.with_fee_terms(desk["trades"], desk["investors"], desk["states"], desk["rates"])
    revenue = finance.monthly_revenues(terms).collect()
    assert [(r.month, r.revenue) for r in revenue] == [(1, Decimal("24.43000000"))]
    profits = finance.monthly_gross_profits(finance.monthly_revenues(terms), salaries)
    assert [(r.month, r.profit) for r in profits.collect()] == [(1, Decimal("-559.37000000"))]
    assert finance.total_gross_profit(profits).first().total_profit == Decimal("-559.37000000")
    assert [(r.month, r.broker_id) for r in finance.highest_paid(salaries).collect()] == [(1, 1002)]
    assert [(r.month, r.broker_id) for r in finance.highest_paid(salaries, 7).collect()] == [(7, None)]


def test_new_investors(desk):
    rows = {r.inv_id: r for r in desk["investors"].collect()}
    assert sorted(rows) == [2001, 2002, 2003, 2004, 2005, 2006]
    assert rows[2005].phone == "972-509878656" and rows[2005].curr_status == "new"
    assert rows[2006].phone == "44-73998765" and rows[2006].annual_salary == 50000


def test_identical_trades_share_one_base(spark, desk):
    f = desk["feeds"]
    calls = spark.createDataFrame(
        [(i, "1005", "02/01/2023", "Blue Corp", "100$", 2001, 1) for i in range(3)]
        + [(10, "1005", "02/01/2023", "Tiny Mines", "10$", 2001, 1)],
        "src_seq long, broker string, date string, stock string, value string, iid long, month int",
    )
    t = trades.trade_rows(calls, f["brokers"], f["stocks"], f["stock_spots"])
    pay = finance.broker_salaries(t).first().salary
    assert pay == Decimal("2") * 100 + Decimal("300") * Decimal("0.01") + Decimal("10") * Decimal("0.5")
    daily = finance.broker_salaries(t, base_per="day").first().salary
    assert daily == Decimal("100") + Decimal("300") * Decimal("0.01") + Decimal("10") * Decimal("0.5")


def test_commission_statement_adds_up_to_pay(desk):
    statement = {r.broker_id: r for r in finance.broker_commission_statement(desk["trades"]).collect()}
    pay = {r.broker_id: r.salary for r in finance.broker_salaries(desk["trades"]).collect()}
    assert {b: r.salary for b, r in statement.items()} == pay
    assert statement[1005].blue_chip_commission == Decimal("85.800000")
    assert statement[1002].other_commission == Decimal("198.000000")
    assert statement[1001].base_pay == Decimal("100.000000")
