"""Desk analytics over the trade frame: activity, conversion, comments and sketches.

All of these are grouped aggregations, so Spark combines partial results
on each executor before the shuffle; a busy broker or investor is one
small partial record per task, never a hot partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskware import config
from deskware.plans.finance import INCOME_TYPE

MONEY_SUM_TYPE = "decimal(38,4)"


def _calendar(trades: DataFrame) -> DataFrame:
    return trades.where(F.col("date").isNotNull()).withColumns(
        {"year": F.year("date"), "month": F.month("date")}
    )


def broker_monthly_scorecard(terms: DataFrame) -> DataFrame:
    """Per broker and calendar month: calls, trades, turnover, fee income and investors reached.

    ``terms`` is the trade frame with fee terms (``with_fee_terms``).
    """
    agg = _calendar(terms).groupBy("broker_id", "year", "month").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count("call_status").alias("trades"),
        F.sum("cost").alias("revenue"),
        F.sum("fee_term").alias("fee_income"),
        F.count_distinct("inv_id").alias("investors"),
    )
    return agg.select(
        "broker_id", "year", "month", "calls", "trades",
        F.col("revenue").cast(MONEY_SUM_TYPE).alias("revenue"),
        F.col("fee_income").cast(INCOME_TYPE).alias("fee_income"),
        "investors",
    )


def investor_activity(trades: DataFrame) -> DataFrame:
    """Per investor: calls, purchases, sales, dollars bought and sold, first and last call day."""
    bought = F.col("call_status") == config.PURCHASED
    sold = F.col("call_status") == config.SOLD
    agg = trades.where(F.col("inv_id").isNotNull()).groupBy("inv_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(bought).alias("purchases"),
        F.count_if(sold).alias("sales"),
        F.sum(F.when(bought, F.col("cost"))).alias("bought"),
        F.sum(F.when(sold, F.col("cost"))).alias("sold"),
        F.min("date").alias("first_call"),
        F.max("date").alias("last_call"),
    )
    return agg.select(
        "inv_id", "calls", "purchases", "sales",
        F.col("bought").cast(MONEY_SUM_TYPE).alias("bought"),
        F.col("sold").cast(MONEY_SUM_TYPE).alias("sold"),
        "first_call", "last_call",
    )


def stock_daily_turnover(trades: DataFrame) -> DataFrame:
    """Dollars bought and sold and trade counts per stock and day."""
    bought = F.col("call_status") == config.PURCHASED
    sold = F.col("call_status") == config.SOLD
    rows = trades.where(F.col("stock_id").isNotNull() & F.col("date").isNotNull() & F.col("call_status").isNotNull())
    agg = rows.groupBy("stock_id", "date").agg(
        F.count_if(bought).alias("buys"),
        F.count_if(sold).alias("sells"),
        F.sum(F.when(bought, F.col("cost"))).alias("bought"),
        F.sum(F.when(sold, F.col("cost"))).alias("sold"),
    )
    return agg.select(
        "stock_id", "date", "buys", "sells",
        F.col("bought").cast(MONEY_SUM_TYPE).alias("bought"),
        F.col("sold").cast(MONEY_SUM_TYPE).alias("sold"),
    )


def broker_conversion_rate(trades: DataFrame) -> DataFrame:
    """Share of each broker's calls per calendar month that ended in a trade."""
    agg = _calendar(trades).groupBy("broker_id", "year", "month").agg(
        F.count(F.lit(1)).alias("calls"), F.count("call_status").alias("trades")
    )
    return agg.withColumn("rate", (F.col("trades") / F.col("calls")).cast("double"))


def comment_key(comments) -> "F.Column":
    """Comment text without surrounding (Unicode) white space, lower-cased."""
    col = F.col(comments) if isinstance(comments, str) else comments
    return F.lower(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""))


def comment_counts(trades: DataFrame) -> DataFrame:
    """How often each comment occurs, ignoring case and surrounding white space."""
    rows = trades.where(F.col("comments").isNotNull()).withColumn("comment_key", comment_key("comments"))
    return rows.groupBy("comment_key").agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("broker_id").alias("brokers")
    )


# -------------------------------------------------------------- sketches

def approx_distinct_investors(trades: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct investors per broker and calendar month (HyperLogLog++).

    Each task keeps a fixed-size sketch per group, so the estimate costs the
    same memory however many calls a busy broker makes.
    """
    agg = _calendar(trades).groupBy("broker_id", "year", "month").agg(
        F.approx_count_distinct("inv_id", rsd=relative_error).alias("investors")
    )
    return agg


def approx_trade_value_quantiles(trades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trade cost per stock type and month.

    Percentiles come from mergeable quantile summaries with rank error at
    most 1/``accuracy`` of the group size; the trade count is exact.
    """
    rows = _calendar(trades).where(F.col("cost").isNotNull()).withColumn(
        "stock_type_key", F.lower(F.rtrim("stock_type"))
    )
    agg = rows.groupBy("stock_type_key", "year", "month").agg(
        F.count(F.lit(1)).alias("trades"),
        F.percentile_approx("cost", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "stock_type_key", "year", "month", "trades",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def top_stocks(trades: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stocks with the largest dollar turnover.

    Turnover per stock is an aggregate over the whole call log with one row
    per listed stock, so it is computed exactly; the top ``k`` are then
    taken with a bounded per-partition heap (no global sort).
    """
    per_stock = trades.where(F.col("stock_id").isNotNull()).groupBy("stock_id").agg(
        F.sum("cost").cast(MONEY_SUM_TYPE).alias("turnover")
    )
    return per_stock.orderBy(F.col("turnover").desc_nulls_last(), "stock_id").limit(k)


# -------------------------------------------------------------- forecast

def broker_revenue_forecast(trades: DataFrame, last_day: Column) -> DataFrame:
    """Every broker's dollar turnover in the month after ``last_day``, from its monthly trend.

    A least-squares line through the broker's monthly turnover, from its
    first month with calls to the month of ``last_day``, is extended by one
    month.  Months without turnover count as 0, through closed-form sums over
    the month numbers, so no empty months are made up as rows.  A broker with
    one month of history forecasts that month's turnover; forecasts are never
    negative.
    """
    t = F.year("date") * 12 + F.month("date") - 1
    monthly = trades.where(F.col("date").isNotNull()).groupBy("broker_id", t.alias("t")).agg(
        F.coalesce(F.sum("cost"), F.lit(0)).cast("double").alias("revenue")
    )
    fit = monthly.groupBy("broker_id").agg(
        F.min("t").alias("first"), F.sum("revenue").alias("total"), F.sum(F.col("t") * F.col("revenue")).alias("moment")
    ).withColumn("last", F.year(last_day) * 12 + F.month(last_day) - 1)
    # For n months in a row the month numbers average (first + last) / 2 and deviate by n (n^2 - 1) / 12 in squares.
    months = F.col("last") - F.col("first") + 1
    middle = (F.col("first") + F.col("last")) / 2
    spread = months * (months * months - 1) / 12
    slope = F.when(months > 1, (F.col("moment") - middle * F.col("total")) / spread).otherwise(F.lit(0.0))
    following = F.col("last") + 1
    forecast = F.greatest(F.col("total") / months + slope * (following - middle), F.lit(0.0))
    return fit.select(
        "broker_id",
        F.floor(following / 12).cast("int").alias("year"),
        (following % 12 + 1).cast("int").alias("month"),
        months.cast("long").alias("months"),
        slope.alias("monthly_trend"),
        F.round(forecast, 2).alias("forecast_revenue"),
    )


def late_call_report(trades: DataFrame) -> DataFrame:
    """Per broker and calendar month of the call: calls, calls that reached the desk on a
    later day than they were made, and the longest delay in days.

    ``trades`` is the trade frame with ``received_at`` carried along.  Only
    calls with a valid day count.
    """
    delay = F.datediff(F.to_date("received_at"), F.col("date"))
    return _calendar(trades).groupBy("broker_id", "year", "month").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(delay > 0).alias("late_calls"),
        F.max(delay).alias("max_delay_days"),
    )


def team_conversion_rate(trades: DataFrame, bridge: DataFrame) -> DataFrame:
    """Share of calls that ended in a trade per sales team and calendar month.

    Calls are counted per broker and month first, then credited to each
    team of the broker (a broker in two teams counts in both; a call with an
    unknown or team-less broker counts under a NULL team).
    """
    per_broker = _calendar(trades).groupBy("broker_id", "year", "month").agg(
        F.count(F.lit(1)).alias("calls"), F.count("call_status").alias("trades")
    )
    members = bridge.select(F.col("broker_id").alias("_member"), "team_id")
    teams = per_broker.join(members, per_broker["broker_id"] == members["_member"], "left")
    agg = teams.groupBy("team_id", "year", "month").agg(
        F.sum("calls").alias("calls"), F.sum("trades").alias("trades")
    )
    return agg.withColumn("rate", (F.col("trades") / F.col("calls")).cast("double"))
