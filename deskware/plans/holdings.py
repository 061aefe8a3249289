"""What investors hold, gain and risk, worked out from the trades of the call log.

All jobs take the trade frame (``deskware.plans.trades.trade_rows``).  A trade
counts when it names investor, day and status and has a cost; jobs about
shares also need the stock's price on that day, above zero, and take the
shares as cost / price to six decimals.  Identical calls are separate trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskware import config
from deskware.sources.tables import stored

MONEY = "decimal(38,4)"
SHARES = "decimal(38,6)"
# Factors of a stock's worth: with these digits their product is exact.
POSITION, PRICE = "decimal(24,6)", "decimal(13,4)"


def share_trades(trades: DataFrame) -> DataFrame:
    """Trades with a number of shares: inv_id, stock_id, date, src_seq, sold, cost, shares."""
    priced = trades.where(F.col("inv_id").isNotNull() & F.col("date").isNotNull() & F.col("call_status").isNotNull()
                          & F.col("cost").isNotNull() & (F.col("price") != 0))
    return priced.select("inv_id", "stock_id", "date", "src_seq", (F.col("call_status") == config.SOLD).alias("sold"), "cost",
                         F.round(F.col("cost") / F.col("price"), 6).cast(POSITION).alias("shares"))


# ------------------------------------------------------------- realized gains

def realized_gains(trades: DataFrame) -> DataFrame:
    """Gain per investor, stock and year of sale, each sale taking its shares from the earliest purchases left.

    Shares sold without a purchase before them stay unmatched for good.  In
    running totals, the shares matched so far are those sold, less the most
    by which sales ever ran ahead of purchases.  The n-th share matched is
    then the n-th share bought, so purchases and sales lie on one line of
    shares, and what a sale takes from a purchase is where the two overlap.
    """
    def total(of: Column) -> Column:
        return F.sum(F.when(of, F.col("shares")).otherwise(0)).over(in_order).cast(SHARES)

    stock = Window.partitionBy("inv_id", "stock_id")
    in_order = stock.orderBy("date", "src_seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = share_trades(trades).where("shares > 0").withColumn("bought_to", total(~F.col("sold"))).withColumn(
        "sold_to", total(F.col("sold")))
    ahead = F.greatest(F.max(F.col("sold_to") - F.col("bought_to")).over(in_order), F.lit(0))
    matched = running.withColumn("matched_to", (F.col("sold_to") - ahead).cast(SHARES))
    before = F.coalesce(F.lag("matched_to").over(stock.orderBy("date", "src_seq")), F.lit(0)).cast(SHARES)

    # Where a trade starts on the line of shares; a sale that matches nothing has no place there.
    placed = matched.withColumn("before", before).withColumn("at", F.when(~F.col("sold"), F.col("bought_to") - F.col("shares")).when(
        F.col("matched_to") > F.col("before"), F.col("before")))
    trade = F.struct(F.year("date").alias("year"), "matched_to", (F.col("cost").cast("double") / F.col("shares").cast("double")).alias("rate"))
    along = stock.orderBy(F.col("at").asc_nulls_last())
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on_line = F.col("at").isNotNull()
    stretches = placed.withColumns({
        "sale": F.last(F.when(F.col("sold") & on_line, trade), ignorenulls=True).over(so_far),
        "purchase": F.last(F.when(~F.col("sold"), trade), ignorenulls=True).over(so_far),
        "next": F.lead("at").over(along)})
    end = F.least(F.coalesce("next", "sale.matched_to"), F.col("sale.matched_to"))
    shares = F.when(on_line & (end > F.col("at")), end - F.col("at")).otherwise(0).cast(SHARES)

    def part(year: Column, sold: Column, taken: Column) -> Column:
        return F.struct(year.alias("year"), sold.cast(SHARES).alias("sold"), taken.alias("taken"),
                        (taken.cast("double") * F.col("sale.rate")).alias("proceeds"),
                        (taken.cast("double") * F.col("purchase.rate")).alias("basis"))

    nothing = F.lit(0).cast(SHARES)
    parts = stretches.select("inv_id", "stock_id", F.explode(F.array(
        part(F.when(F.col("sold"), F.year("date")), F.col("shares"), nothing),
        part(F.when(shares > 0, F.col("sale.year")), nothing, shares))).alias("p")).where("p.year IS NOT NULL")
    sums = parts.groupBy("inv_id", "stock_id", F.col("p.year").alias("year")).agg(
        F.sum("p.sold").cast(SHARES).alias("sold_shares"), F.sum("p.taken").cast(SHARES).alias("matched_shares"),
        F.coalesce(F.sum("p.proceeds"), F.lit(0.0)).alias("proceeds"), F.coalesce(F.sum("p.basis"), F.lit(0.0)).alias("cost_basis"))
    return sums.withColumn("gain", F.col("proceeds") - F.col("cost_basis"))


# --------------------------------------------------------- monthly statements

def _filled(rows: DataFrame, keys: list[str], months: Column) -> DataFrame:
    """Each row repeated for the months up to the key's next row, or to the last of ``months``."""
    following = F.lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    held = rows.withColumn("_next", following).withColumn("_months", F.filter(
        months, lambda m: (m >= F.col("month")) & (F.col("_next").isNull() | (m < F.col("_next")))))
    return held.withColumnRenamed("month", "since").withColumn("month", F.explode("_months")).drop("_next", "_months")


def monthly_statements(trades: DataFrame, prices: DataFrame) -> DataFrame:
    """Per investor and month: dollars bought and sold, stocks held and their worth at the month's end.

    There is a row for every month in which anyone traded, from the
    investor's first one on.  ``prices`` has one price per stock and day; a
    stock is worth its latest price above zero.  Positions may be negative.
    """
    def sum_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("cost"))), F.lit(0)).cast(MONEY)

    signed = F.when(F.col("sold"), -F.col("shares")).otherwise(F.col("shares"))
    moves = stored(share_trades(trades).groupBy("inv_id", "stock_id", F.trunc("date", "month").alias("month")).agg(
        F.sum(signed).alias("change"), sum_if(~F.col("sold")).alias("bought"), sum_if(F.col("sold")).alias("sold")), "monthly-moves")
    # At most one entry for each month of the calendar.
    months = F.lit(sorted(r.month for r in moves.select("month").distinct().collect())).cast("array<date>")

    so_far = Window.partitionBy("inv_id", "stock_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # With all of an investor's stocks in one partition, the many rows per stock and month below are never shuffled.
    positions = _filled(moves.repartition("inv_id").withColumn("position", F.sum("change").over(so_far).cast(POSITION)), ["inv_id", "stock_id"], months)
    newest = prices.where("price != 0").groupBy("stock_id", F.trunc("date", "month").alias("month")).agg(
        F.max_by("price", "date").cast(PRICE).alias("price"))
    worth = _filled(newest, ["stock_id"], months).select("stock_id", "month", "price")
    own = F.col("since") == F.col("month")
    # One row for each listed stock and month.
    lines = positions.join(F.broadcast(worth), ["stock_id", "month"], "left").groupBy("inv_id", "month").agg(
        F.sum(F.when(own, F.col("bought")).otherwise(0)).cast(MONEY).alias("bought"),
        F.sum(F.when(own, F.col("sold")).otherwise(0)).cast(MONEY).alias("sold"),
        F.count_if(F.col("position") != 0).alias("stocks_held"),
        F.round(F.sum(F.col("position") * F.col("price")), 4).cast(MONEY).alias("closing_value"))
    return lines.select("inv_id", F.year("month").alias("year"), F.month("month").alias("month"), "bought", "sold",
                        "stocks_held", "closing_value")


# ------------------------------------------------------------ advice and risk

def later_prices(prices: DataFrame, days: int) -> DataFrame:
    """For each stock and day with a price, the first price at least ``days`` later, where there is one."""
    usable = prices.where("price != 0")
    asked = usable.select("stock_id", F.date_add("date", days).alias("day"), F.lit(None).cast(PRICE).alias("price"), "date")
    known = usable.select("stock_id", F.col("date").alias("day"), "price", F.lit(None).cast("date").alias("date"))
    from_here = Window.partitionBy("stock_id").orderBy(F.desc("day")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return asked.unionByName(known).withColumn("later", F.last("price", ignorenulls=True).over(from_here)).where(
        "date IS NOT NULL AND later IS NOT NULL").select("stock_id", "date", "later")


def advice_returns(trades: DataFrame, prices: DataFrame, days: int = 30) -> DataFrame:
    """What each broker's trades had gained or lost investors ``days`` later, per year of the trade.

    A purchase gains as the price rises, a sale as it falls.  Trades so recent
    that no later price is known are left out.
    """
    priced = trades.where(F.col("date").isNotNull() & F.col("call_status").isNotNull() & F.col("cost").isNotNull() & (F.col("price") != 0))
    change = F.col("later").cast("double") / F.col("price").cast("double") - 1
    gain = F.col("cost").cast("double") * F.when(F.col("call_status") == config.SOLD, -change).otherwise(change)
    rows = priced.join(later_prices(prices, days), ["stock_id", "date"]).select("broker_id", F.year("date").alias("year"), "cost", gain.alias("gain"))
    sums = rows.groupBy("broker_id", "year").agg(
        F.count(F.lit(1)).alias("trades"), F.count_if(F.col("gain") > 0).alias("winners"),
        F.sum("cost").cast(MONEY).alias("volume"), F.sum("gain").alias("gain"))
    return sums.withColumn("gain_rate", F.when(F.col("volume") != 0, F.col("gain") / F.col("volume").cast("double")))


def purchases_above_income(trades: DataFrame, investors: DataFrame, days: int = 365) -> DataFrame:
    """Investors whose purchases within ``days`` came to more than their yearly income.

    The amount of a day on which an investor bought is the cost of all their
    purchases on it and the days before; sales don't lower it.
    """
    bought = trades.where((F.col("call_status") == config.PURCHASED) & F.col("date").isNotNull() & F.col("cost").isNotNull())
    daily = bought.groupBy("inv_id", "date").agg(F.sum("cost").alias("cost"))
    period = Window.partitionBy("inv_id").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    amounts = daily.withColumn("amount", F.sum("cost").over(period).cast(MONEY))
    incomes = investors.where(F.col("annual_salary").isNotNull()).select("inv_id", "annual_salary")
    above = F.col("amount") > F.col("annual_salary")
    found = amounts.join(incomes, "inv_id").where(above).groupBy("inv_id", "annual_salary").agg(
        F.min("date").alias("first_day"), F.count(F.lit(1)).alias("days_above"),
        F.max(F.struct("amount", (-F.unix_date("date")).alias("day"))).alias("peak"))
    return found.select("inv_id", "annual_salary", "first_day", "days_above",
                        F.date_from_unix_date(-F.col("peak.day")).alias("peak_day"), F.col("peak.amount").alias("peak_amount"))


def retention(trades: DataFrame) -> DataFrame:
    """Of the investors who first traded in a month, how many traded in each month since, and for how much."""
    known = trades.where(F.col("inv_id").isNotNull() & F.col("date").isNotNull() & F.col("call_status").isNotNull())
    monthly = known.groupBy("inv_id", F.trunc("date", "month").alias("month")).agg(F.sum("cost").alias("traded"))
    active = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("inv_id"))).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.coalesce(F.sum("traded"), F.lit(0)).cast(MONEY).alias("traded"))
    # One row for each month of the calendar from here on.
    cohorts = active.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "traded")))).alias("by_month"), F.max("month").alias("last"))
    grid = cohorts.withColumn("last", F.max("last").over(Window.partitionBy())).select(
        "cohort", "by_month", F.explode(F.sequence("cohort", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    investors, now = F.col("by_month")[F.col("cohort")]["active"], F.col("by_month")[F.col("month")]
    count = F.coalesce(now["active"], F.lit(0))
    return grid.select("cohort", F.months_between("month", "cohort").cast("int").alias("months_later"), investors.alias("investors"),
                       count.alias("active"), (count / investors).alias("rate"), F.coalesce(now["traded"], F.lit(0)).cast(MONEY).alias("traded"))
