"""Plan shape: no pair-producing joins, no Python UDFs, filters and columns reach the scans."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from deskware import jobs
from deskware.operators import joins
from deskware.plans import finance, trades
from tests.hand_feeds import three_call_feeds

# Every batch job; streams, models and writing jobs are checked by their own tests.
SKIPPED = {
    "incremental_call_load", "stream_monthly_fee_income", "stream_broker_daily_revenue", "streaming_signup_guard",
    "investor_segments", "trade_likelihood_model", "investor_identity_clusters", "build_warehouse",
    "publish_marts", "nightly_warehouse_run", "guarded_investor_append", "cascade_delete_broker",
}
CHECKED = sorted(
    name for name, fn in vars(jobs).items()
    if callable(fn) and getattr(fn, "__module__", "") == jobs.__name__ and not name.startswith("_")
    and name not in SKIPPED and name[0].islower()
)


def _plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", CHECKED)
def test_no_pairs_and_no_python(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, f"{name} plans a {bad}"


def test_only_needed_call_columns_are_read(spark, small_dir):
    plan = _plan(jobs.broker_salaries(spark, small_dir))
    call_scans = [line for line in plan.splitlines() if "ReadSchema" in line and "src_seq" in line]
    assert call_scans and all("received_at" not in line and "month:" not in line for line in call_scans)


@pytest.mark.parametrize("name", ["broker_commission_statement", "highest_paid", "team_payroll_per_month"])
def test_more_calls_are_sorted_by_more_tasks(spark, small_dir, monkeypatch, name):
    monkeypatch.setattr(finance, "CALLS_PER_TASK", 100)
    tasks = -(-jobs.Feeds(spark, small_dir).call_log.count() // 100)
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and f", {tasks})" in line]


@pytest.mark.parametrize("name", ["broker_commission_statement", "broker_salaries", "highest_paid", "team_payroll_per_month"])
def test_pay_keeps_no_table_of_all_call_groups(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "HashAggregate(keys=" in line and "call_status" in line.split("functions=")[0]]


@pytest.mark.parametrize("name,key", [("team_payroll_per_month", "stock_id"), ("monthly_revenues", "inv_id")])
def test_more_calls_are_looked_up_by_more_tasks(spark, small_dir, monkeypatch, name, key):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    tasks = -(-jobs.Feeds(spark, small_dir).call_log.count() // 50)
    was = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", was)
    dealt = [line for line in plan.splitlines() if f"Exchange hashpartitioning({key}#" in line and "ENSURE_REQUIREMENTS" in line]
    assert any(f", {tasks})" in line for line in dealt)


def _optimized(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]


def test_calls_are_classified_after_they_are_priced(spark):
    """A shuffle join moves calls to their prices, so nothing is added to them before."""
    tables = three_call_feeds(spark)
    plan = _optimized(trades.trade_rows(*(tables[t] for t in ("call_log", "brokers", "stocks", "stock_spots")), keyed=False))
    # What is done last stands first.
    assert -1 < plan.find("AS call_status") < plan.find("_p_stock")
