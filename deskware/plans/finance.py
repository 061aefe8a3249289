"""Payroll, company fee income and gross profit.

Broker pay is a base per distinct call group plus a commission on traded
dollars; company income is a trading fee on cost plus a currency fee per
foreign trade.  Money stays in exact decimals throughout.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskware import config
from deskware.functions import match_key
from deskware.operators import dealt_for
from deskware.session import cores

SALARY_TYPE = "decimal(38,6)"
INCOME_TYPE = "decimal(38,8)"
SALARY_GROUP = ["broker_id", "stock_id", "date", "call_status", "cost", "stock_type"]
# Calls that one task sorts to find those that earn the base: about 100 MB.
CALLS_PER_TASK = 500_000


def _dec(value: str) -> Column:
    return F.lit(Decimal(value))


def _is_blue_chip(stock_type: Column) -> Column:
    return match_key(stock_type) == config.BLUE_CHIP


def commission(trades_cost: Column, stock_type: Column) -> Column:
    """Commission on an amount: the blue-chip rate, or the other rate for any other or NULL type."""
    rate = F.when(_is_blue_chip(stock_type), _dec(config.COMMISSION_BLUE_CHIP)).otherwise(_dec(config.COMMISSION_OTHER))
    return trades_cost * rate


def broker_salaries(trades: DataFrame, base_per: str = "group", calls: int | None = None) -> DataFrame:
    """Monthly pay per broker (month number, years merged; NULL broker and month kept).

    With ``base_per='group'`` calls are grouped by broker, stock, date,
    status, cost and stock type (NULLs together); each dated group earns the
    base once, so identical trades share one base, and traded groups add
    the commission on their summed cost.  With ``base_per='day'`` the base is
    paid once per broker and distinct call day and the commission per trade.
    ``calls`` is the number of calls, see ``paid_calls``.
    """
    if base_per == "day":
        return _salaries_daily_base(trades)
    return group_salaries(paid_calls(trades, calls))


def call_groups(trades: DataFrame) -> DataFrame:
    """Groups of calls that earn the base once, with their summed cost."""
    return trades.groupBy(*SALARY_GROUP).agg(F.sum("cost").alias("total"))


def paid_calls(trades: DataFrame, calls: int | None = None) -> DataFrame:
    """Every call with its cost as ``total``, and ``first`` for the one of its group that earns the base.

    Nearly every call is a group of its own.  Numbering the calls of a group
    sorts them, which takes less memory than a table of all groups.  Given the
    number of ``calls``, more of them are dealt to more tasks, so that none
    sorts more than about ``CALLS_PER_TASK``, whatever the session's number of
    shuffle partitions.
    """
    trades = trades.select(*SALARY_GROUP)
    if calls is not None:
        tasks = max(math.ceil(calls / CALLS_PER_TASK), cores(trades.sparkSession))
        trades = trades.repartition(tasks, *SALARY_GROUP)
    in_group = Window.partitionBy(*SALARY_GROUP).orderBy("cost")
    return trades.select(*SALARY_GROUP, F.col("cost").alias("total"), (F.row_number().over(in_group) == 1).alias("first"))


def group_salaries(groups: DataFrame) -> DataFrame:
    """Monthly pay per broker for groups of calls; those with a false column ``first`` earn no base."""
    traded = F.col("stock_id").isNotNull() & F.col("call_status").isNotNull() & F.col("cost").isNotNull()
    earns_base = F.col("date").isNotNull() & (F.col("first") if "first" in groups.columns else F.lit(True))
    pay = F.when(earns_base, _dec(config.BASE_PAY)).otherwise(_dec("0")) + F.when(
        traded, commission(F.col("total"), F.col("stock_type"))
    ).otherwise(_dec("0"))
    monthly = groups.groupBy("broker_id", F.month("date").alias("month")).agg(F.sum(pay).alias("salary"))
    return monthly.select("broker_id", "month", F.col("salary").cast(SALARY_TYPE).alias("salary"))


def payroll_corrections(trades: DataFrame) -> DataFrame:
    """What brokers are still owed per calendar month for calls that arrived after it was settled.

    A month is settled when the next one begins.  Pay follows
    ``broker_salaries``: ``paid`` counts the calls received before that,
    ``due`` all calls of the month.  A late call identical to one already paid
    adds its commission but no second base.  ``trades`` carries
    ``received_at``; a call without it counts as on time, one without a day
    is left out.
    """
    settled = F.add_months(F.trunc("date", "month"), 1).cast("timestamp")
    late = F.coalesce(F.col("received_at") >= settled, F.lit(False))
    groups = trades.where(F.col("date").isNotNull()).groupBy(*SALARY_GROUP).agg(
        F.sum("cost").alias("total"), F.sum(F.when(~late, F.col("cost"))).alias("in_time"),
        F.count_if(late).alias("late"), F.count_if(~late).alias("calls_in_time"),
    )
    traded = F.col("stock_id").isNotNull() & F.col("call_status").isNotNull()

    def pay(amount: str) -> Column:
        earned = F.when(traded, commission(F.col(amount), F.col("stock_type")))
        return _dec(config.BASE_PAY) + F.coalesce(earned, _dec("0"))

    monthly = groups.groupBy("broker_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("calls_in_time") > 0, pay("in_time"))), _dec("0")).cast(SALARY_TYPE).alias("paid"),
        F.sum(pay("total")).cast(SALARY_TYPE).alias("due"), F.sum("late").alias("late_calls"),
    )
    return monthly.select("broker_id", "year", "month", "paid", "due",
                          (F.col("due") - F.col("paid")).cast(SALARY_TYPE).alias("correction"), "late_calls")


def _salaries_daily_base(trades: DataFrame) -> DataFrame:
    traded = F.col("stock_id").isNotNull() & F.col("call_status").isNotNull() & F.col("cost").isNotNull()
    per_day = trades.groupBy("broker_id", "date").agg(
        F.sum(F.when(traded, commission(F.col("cost"), F.col("stock_type")))).alias("commission")
    )
    base = F.when(F.col("date").isNotNull(), _dec(config.BASE_PAY)).otherwise(_dec("0"))
    monthly = per_day.groupBy("broker_id", F.month("date").alias("month")).agg(
        F.sum(base + F.coalesce(F.col("commission"), _dec("0"))).alias("salary")
    )
    return monthly.select("broker_id", "month", F.col("salary").cast(SALARY_TYPE).alias("salary"))


def investor_currencies(investors: DataFrame, states: DataFrame) -> DataFrame:
    """inv_id -> currency match key of the investor's country (NULL when unknown)."""
    curs = states.select(F.col("state_id").alias("_sid"), F.col("cur").alias("currency"))
    inv = investors.select("inv_id", "state_id")
    return inv.join(curs, inv["state_id"] == curs["_sid"], "left").select(
        F.col("inv_id").alias("_inv"), match_key("currency").alias("currency")
    )


def with_fee_terms(trades: DataFrame, investors: DataFrame, states: DataFrame, rates: DataFrame,
                   calls: int = 0) -> DataFrame:
    """Add ``currency`` and ``fee_term``: the company's income from each call.

    term = cost x trading rate + currency fee.  The currency fee is the
    day's rate times its percentage, rounded up for purchases and down
    otherwise, for shekel and euro investors, and 0 for any other currency.
    A NULL cost or a missing needed rate makes the term NULL.  Investor and
    day lookups are broadcast while they are small; investors grow with the
    book, so past a size bound they are joined by a shuffle instead.  Given
    the number of ``calls``, more of them are joined by more tasks.
    """
    currencies = dealt_for(investor_currencies(investors, states), ["_inv"], calls)
    day_rates = rates.select(F.col("date").alias("_rate_day"), "s_to_d", "e_to_d")
    joined = trades.join(currencies, trades["inv_id"] == currencies["_inv"], "left").join(
        day_rates, trades["date"] == day_rates["_rate_day"], "left"
    )
    stock_type = F.col("stock_type")
    rate = (
        F.when(_is_blue_chip(stock_type), _dec(config.FEE_BLUE_CHIP))
        .when(stock_type.isNotNull(), _dec(config.FEE_OTHER))
        .otherwise(_dec("0"))
    )
    currency = F.col("currency")
    raw_fx = F.when(currency == config.SHEKEL, F.col("s_to_d") * _dec(config.FX_SHEKEL)).when(
        currency == config.EURO, F.col("e_to_d") * _dec(config.FX_EURO)
    )
    purchase = F.col("call_status") == config.PURCHASED
    fx = F.when(
        currency.isin(config.SHEKEL, config.EURO),
        F.when(purchase, F.ceil(raw_fx)).otherwise(F.floor(raw_fx)),
    ).otherwise(F.lit(0))
    term = F.col("cost") * rate + fx
    return joined.withColumn("fee_term", term).drop("_inv", "_rate_day", "s_to_d", "e_to_d")


def monthly_revenues(terms: DataFrame) -> DataFrame:
    """Company fee income per month number (years merged); NULL month kept."""
    agg = terms.groupBy(F.month("date").alias("month")).agg(F.sum("fee_term").alias("revenue"))
    return agg.select("month", F.col("revenue").cast(INCOME_TYPE).alias("revenue"))


def fee_income_by_currency(terms: DataFrame) -> DataFrame:
    """Fee income and trade count per month and investor currency."""
    agg = terms.groupBy(F.month("date").alias("month"), "currency").agg(
        F.sum("fee_term").alias("revenue"), F.count("call_status").alias("trades")
    )
    return agg.select("month", "currency", F.col("revenue").cast(INCOME_TYPE).alias("revenue"), "trades")


def monthly_gross_profits(revenues: DataFrame, salaries: DataFrame) -> DataFrame:
    """Fee income minus all salaries of the month, for months present in both."""
    payroll = salaries.where(F.col("month").isNotNull()).groupBy("month").agg(F.sum("salary").alias("_payroll"))
    joined = revenues.where(F.col("month").isNotNull()).join(payroll, "month")
    return joined.select("month", (F.col("revenue") - F.col("_payroll")).cast(INCOME_TYPE).alias("profit"))


def total_gross_profit(profits: DataFrame) -> DataFrame:
    """The sum of monthly profits, one row; NULL when there is none."""
    return profits.agg(F.sum("profit").cast(INCOME_TYPE).alias("total_profit"))


def highest_paid(salaries: DataFrame, month: int | None = None) -> DataFrame:
    """The best-paid broker per month; ties go to the lowest broker id.

    With ``month`` only that month's row, with a NULL broker when nobody was
    paid that month.
    """
    paid = salaries.where(F.col("broker_id").isNotNull() & F.col("month").isNotNull() & F.col("salary").isNotNull())
    if month is not None:
        paid = paid.where(F.col("month") == month)
    best = paid.groupBy("month").agg(
        F.max_by("broker_id", F.struct(F.col("salary"), -F.col("broker_id"))).alias("broker_id")
    )
    if month is None:
        return best
    wanted = salaries.sparkSession.createDataFrame([(month,)], "month int")
    return wanted.join(best, "month", "left")


def team_payroll_per_month(salaries: DataFrame, bridge: DataFrame) -> DataFrame:
    """Total pay per team and month; a broker in two teams counts in both."""
    members = bridge.select(F.col("broker_id").alias("_member"), "team_id")
    joined = salaries.join(members, salaries["broker_id"] == members["_member"], "left")
    agg = joined.groupBy("team_id", "month").agg(
        F.sum("salary").alias("payroll"), F.count_distinct("broker_id").alias("brokers")
    )
    return agg.select("team_id", "month", F.col("payroll").cast(SALARY_TYPE).alias("payroll"), "brokers")


def broker_commission_statement(trades: DataFrame, calls: int | None = None) -> DataFrame:
    """Monthly pay per broker split into base pay, blue-chip commission and other commission.

    Built from the same call groups as ``broker_salaries``, so the three
    parts add up to that salary; it lets payroll be reconciled with turnover.
    """
    traded = F.col("stock_id").isNotNull() & F.col("call_status").isNotNull() & F.col("cost").isNotNull()
    # A NULL stock type is not blue chip: it earns the other rate, as in pay.
    blue = F.coalesce(_is_blue_chip(F.col("stock_type")), F.lit(False))
    zero = _dec("0")
    parts = paid_calls(trades, calls).select(
        "broker_id",
        F.month("date").alias("month"),
        F.when(F.col("date").isNotNull() & F.col("first"), _dec(config.BASE_PAY)).otherwise(zero).alias("base"),
        F.when(traded & blue, commission(F.col("total"), F.col("stock_type"))).otherwise(zero).alias("blue"),
        F.when(traded & ~blue, commission(F.col("total"), F.col("stock_type"))).otherwise(zero).alias("other"),
    )
    monthly = parts.groupBy("broker_id", "month").agg(
        F.sum("base").alias("base"), F.sum("blue").alias("blue"), F.sum("other").alias("other")
    )
    return monthly.select(
        "broker_id", "month",
        F.col("base").cast(SALARY_TYPE).alias("base_pay"),
        F.col("blue").cast(SALARY_TYPE).alias("blue_chip_commission"),
        F.col("other").cast(SALARY_TYPE).alias("other_commission"),
        (F.col("base") + F.col("blue") + F.col("other")).cast(SALARY_TYPE).alias("salary"),
    )
