"""Sales, payroll and profit marts kept up to date from new calls alone.

Between deliveries of calls the marts' sums are kept at the coarsest level
from which every mart can still be worked out: per broker and day, broker and
stock, and month.  A delivery adds its own sums to them.  Base pay needs more
than sums, since identical calls earn it once: the groups of calls paid so far
are kept too, and only groups not among them earn the base.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskware.plans import dimensions as dims
from deskware.plans import finance, marts, trades
from deskware.plans.warehouse import mart_total
from deskware.sources import Feeds
from deskware.sources.runs import Run, labels
from deskware.sources.tables import stored

REPORT = "reports/deliveries"


def _added(run: Run, name: str, sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a delivery's sums per key to those kept so far."""
    if name in run:
        values = [c for c in sums.columns if c not in keys]
        types = {c: t for c, t in run[name].dtypes}
        sums = run[name].unionByName(sums).groupBy(*keys).agg(*[F.sum(c).cast(types[c]).alias(c) for c in values])
    return run.replace(name, sums)


def _pay(run: Run, calls: DataFrame) -> DataFrame:
    """Monthly pay that new calls add: commissions, and the base for groups of calls not paid before."""
    groups = finance.call_groups(calls)
    if "sums/paid_groups" in run:
        # Identical calls are of the same day, so only groups of the days that new calls are about are looked up.
        days = calls.select(F.col("date").alias("day")).distinct()
        paid = run["sums/paid_groups"].join(F.broadcast(days), F.col("date").eqNullSafe(F.col("day")), "left_semi")
        paid = paid.withColumn("seen", F.lit(True)).alias("p")
        same = reduce(lambda a, b: a & b, [F.col(f"g.{c}").eqNullSafe(F.col(f"p.{c}")) for c in finance.SALARY_GROUP])
        groups = groups.alias("g").join(paid, same, "left").select("g.*", F.col("p.seen").isNull().alias("first"))
    groups = stored(groups, "call-groups")
    new = (groups.where("first") if "first" in groups.columns else groups).select(*finance.SALARY_GROUP)
    run.append("sums/paid_groups", new)
    return finance.group_salaries(groups)


def _investors(feeds: Feeds) -> DataFrame:
    """Every investor's country, stored since each delivery looks investors up."""
    investors = dims.dim_investor(feeds.past_investors, feeds.new_investors, dims.states_table(feeds.past_investors))
    return stored(investors.select("inv_id", "state_id"), "investors")


def add_delivery(run: Run, feeds: Feeds, calls: DataFrame, investors: DataFrame | None = None) -> dict[str, DataFrame]:
    """Add new ``calls`` to the sums kept in ``run`` and store every mart worked out from them.

    The other feeds are read in full; earlier calls are not read.  Several
    deliveries in a row can share the stored ``investors``.
    """
    new = stored(trades.trade_rows(calls, feeds.brokers, feeds.stocks, feeds.stock_spots, keyed=False), "delivered-calls")
    states = dims.states_table(feeds.past_investors)
    investors = investors or _investors(feeds)
    rates = dims.daily_rates(dims.exchange_rate_table(feeds.exchange_rates))
    bridge = dims.broker_team_bridge(feeds.brokers)

    days = _added(run, "sums/broker_days", marts.sales_sums(new, ["broker_id", "date"]), ["broker_id", "date"])
    costs = _added(run, "sums/broker_stocks", new.groupBy("broker_id", "stock_id").agg(F.sum("cost").cast(marts.REVENUE_TYPE).alias("cost")),
                   ["broker_id", "stock_id"])
    fees = _added(run, "sums/month_fees", finance.monthly_revenues(finance.with_fee_terms(new, investors, states, rates)), ["month"])
    pay = _added(run, "sums/month_pay", _pay(run, new), ["broker_id", "month"])
    found = {
        "broker_sales_per_month": marts.broker_sales_per_month(days),
        "broker_ranking": marts.broker_ranking(costs, feeds.stock_spots),
        "team_sales_per_day": marts.team_sales_per_day(days, bridge),
        "team_sales_per_month": marts.team_sales_per_month(days, bridge),
        "team_ranking": marts.team_ranking(days, bridge),
        "broker_salaries": pay,
        "monthly_revenues": fees,
        "monthly_gross_profits": finance.monthly_gross_profits(fees, pay),
    }
    return {name: run.replace(f"marts/{name}", df) for name, df in found.items()}


def refresh_by_delivery(spark: SparkSession, feeds_dir: str, out_dir: str) -> DataFrame:
    """Take in the call log as one delivery per calendar year of arrival, and bring the marts up to date after each.

    A delivery is published whole under its year, so one that failed is taken
    in again and one that is published is never counted twice.  Returns one
    row per delivery and mart: new calls, and the mart's rows and total after it.
    """
    feeds = Feeds(spark, feeds_dir)
    year = F.year("received_at")
    years = [r[0] for r in feeds.call_log.select(year.alias("y")).distinct().orderBy(F.asc_nulls_first("y")).collect()]
    done = labels(spark, out_dir)
    run = Run(spark, out_dir)
    investors = None
    for y in years:
        if f"calls of {y}" in done:
            continue
        run = Run(spark, out_dir)
        calls = feeds.call_log.where(year.eqNullSafe(F.lit(y).cast("int")))
        investors = investors or _investors(feeds)
        found = add_delivery(run, feeds, calls, investors)
        count = calls.count()
        rows = [df.agg(F.count(F.lit(1)).alias("row_count"), mart_total(df).alias("total")).select(
            F.lit(y).cast("int").alias("delivery"), F.lit(name).alias("mart_name"), F.lit(count).cast("long").alias("new_calls"),
            "row_count", "total") for name, df in found.items()]
        run.append(REPORT, reduce(DataFrame.unionByName, rows))
        run.publish(f"calls of {y}")
    return run[REPORT]
