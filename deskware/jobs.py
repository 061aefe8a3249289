"""Runnable jobs: each takes a session and the folder of raw feeds and returns a DataFrame.

The feeds folder holds one Parquet file per feed (``call_log.parquet``,
``brokers.parquet`` and so on).  Nothing is collected: the caller decides
whether to show, write or collect the result.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from deskware.plans import analytics, holdings, quality, warehouse
from deskware.plans import dimensions as dims
from deskware.plans import finance, marts, trades
from deskware.session import scratch_path
from deskware.sources import Feeds
from deskware.sources.feeds import load_raw_feeds as _load_raw_feeds
from deskware.sources.tables import stored, write_table

log = logging.getLogger(__name__)


class Desk:
    """The frames most jobs share, derived lazily from one feeds folder."""

    def __init__(self, spark: SparkSession, feeds_dir: str):
        self.spark = spark
        self.feeds = Feeds(spark, feeds_dir)
        self._memo: dict[str, DataFrame] = {}

    def _get(self, key, build):
        if key not in self._memo:
            self._memo[key] = build()
        return self._memo[key]

    @property
    def trades(self) -> DataFrame:
        f = self.feeds
        return self._get("trades", lambda: trades.trade_rows(f.call_log, f.brokers, f.stocks, f.stock_spots))

    @property
    def sales(self) -> DataFrame:
        """The trade frame without call ids, for roll-ups."""
        f = self.feeds
        return self._get("sales", lambda: trades.trade_rows(f.call_log, f.brokers, f.stocks, f.stock_spots, keyed=False))

    @property
    def arrivals(self) -> DataFrame:
        """The trade frame without call ids, with the time each call reached the desk."""
        f = self.feeds
        return self._get("arrivals", lambda: trades.trade_rows(
            f.call_log, f.brokers, f.stocks, f.stock_spots, keyed=False, carry=("received_at",)))

    @property
    def states(self) -> DataFrame:
        return self._get("states", lambda: dims.states_table(self.feeds.past_investors))

    @property
    def investors(self) -> DataFrame:
        f = self.feeds
        return self._get("investors", lambda: dims.dim_investor(f.past_investors, f.new_investors, self.states))

    @property
    def bridge(self) -> DataFrame:
        return self._get("bridge", lambda: dims.broker_team_bridge(self.feeds.brokers))

    @property
    def rates(self) -> DataFrame:
        return self._get("rates", lambda: dims.daily_rates(dims.exchange_rate_table(self.feeds.exchange_rates)))

    @property
    def prices(self) -> DataFrame:
        """One price per stock and day."""
        return self._get("prices", lambda: dims.daily_prices(dims.parsed_prices(self.feeds.stock_spots)))

    @property
    def fee_terms(self) -> DataFrame:
        return self._get("fee_terms", lambda: finance.with_fee_terms(
            self.sales, self.investors, self.states, self.rates, self.feeds.call_log.count()))

    @property
    def salaries(self) -> DataFrame:
        return self._get("salaries", lambda: finance.broker_salaries(self.sales, calls=self.feeds.call_log.count()))


# ------------------------------------------------------------------ feeds

def load_raw_feeds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows read and unparseable day texts per feed."""
    return _load_raw_feeds(spark, feeds_dir)


# ------------------------------------------------------------- call log

def key_calls(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every raw call with a gap-free call id from 4001 in feed order."""
    return trades.key_calls(Feeds(spark, feeds_dir).call_log).select("call_id", "src_seq")


def resolve_call_brokers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The broker id of every call: the id written, or the one broker with that name."""
    f = Feeds(spark, feeds_dir)
    calls = trades.key_calls(f.call_log.select("src_seq", "broker"))
    return trades.with_broker_ids(calls, f.brokers).select("call_id", "broker_id")


def resolve_call_stocks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The stock id of every call: the id written, the stock named, or NULL for '0' and comments."""
    f = Feeds(spark, feeds_dir)
    calls = trades.key_calls(f.call_log.select("src_seq", "stock"))
    return trades.with_stock_ids(calls, f.stocks).select("call_id", "stock_id")


def extract_comments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The free text callers wrote in the stock field, where it names no stock."""
    f = Feeds(spark, feeds_dir)
    calls = trades.key_calls(f.call_log.select("src_seq", "stock"))
    return trades.with_stock_ids(calls, f.stocks).select("call_id", "comments")


def classify_calls(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every call labelled purchased, sold or no trade."""
    calls = trades.key_calls(Feeds(spark, feeds_dir).call_log.select("src_seq", "stock", "value"))
    return calls.select("call_id", trades.call_status("stock", "value").alias("call_status"))


def price_trades(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The dollar cost of every call's trade: the amount written, or shares times that day's price."""
    return Desk(spark, feeds_dir).trades.select("call_id", "cost")


def call_trades(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The wide trade frame: one typed, resolved and priced row per raw call."""
    return Desk(spark, feeds_dir).trades.select(*trades.CALL_TRADES_COLUMNS)


def dim_call(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The call dimension: date, status, cost and comment of every call."""
    return trades.dim_call(Desk(spark, feeds_dir).trades)


def fact_call(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The call fact: each call's investor, broker and stock."""
    return trades.fact_call(Desk(spark, feeds_dir).trades)


# ----------------------------------------------------------- dimensions

def email_providers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct email providers of past investors."""
    return dims.email_providers(Feeds(spark, feeds_dir).past_investors)


def approved_providers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The provider allow-list: past investors' providers plus the manually approved ones."""
    return dims.approved_providers(Feeds(spark, feeds_dir).past_investors)


def price_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily stock prices keyed from 5000."""
    return dims.price_table(Feeds(spark, feeds_dir).stock_spots)


def exchange_rate_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Daily shekel and euro rates keyed from 9000."""
    return dims.exchange_rate_table(Feeds(spark, feeds_dir).exchange_rates)


def states_table(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Countries of past investors with currency and dialling code."""
    return Desk(spark, feeds_dir).states


def past_investor_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Past investors conformed to the investor dimension."""
    d = Desk(spark, feeds_dir)
    return dims.past_investor_rows(d.feeds.past_investors, d.states)


def new_investor_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """New investors conformed to the investor dimension, ids after the past ones."""
    d = Desk(spark, feeds_dir)
    return dims.new_investor_rows(d.feeds.new_investors, d.feeds.past_investors, d.states)


def normalized_phones(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """New investors' phones in international form."""
    d = Desk(spark, feeds_dir)
    return dims.normalized_phones(d.feeds.new_investors, d.feeds.past_investors, d.states)


def dim_investor(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The investor dimension: past and new investors, phones normalized."""
    return Desk(spark, feeds_dir).investors


def new_investors_mart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Investors whose status is new, for sales team managers."""
    return dims.new_investors_mart(Desk(spark, feeds_dir).investors)


def dim_broker(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The broker dimension with split names and birth dates."""
    return dims.dim_broker(Feeds(spark, feeds_dir).brokers)


def dim_sales_team(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """One sales team per manager."""
    return dims.dim_sales_team(Feeds(spark, feeds_dir).brokers)


def broker_team_bridge(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Team memberships; a broker may sit in two teams."""
    return dims.broker_team_bridge(Feeds(spark, feeds_dir).brokers)


def dim_stock(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The stock dimension."""
    return dims.dim_stock(Feeds(spark, feeds_dir).stocks)


# ------------------------------------------------------------------ marts

def broker_sales_per_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Brokers ranked by turnover per month number, across all months."""
    return marts.broker_sales_per_month(Desk(spark, feeds_dir).sales)


def broker_sales_by_year_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Broker turnover per calendar month, ranked within each month."""
    return marts.broker_sales_by_year_month(Desk(spark, feeds_dir).sales)


def broker_ranking(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """All-time broker ranking with every trade weighted by all prices of its stock."""
    d = Desk(spark, feeds_dir)
    return marts.broker_ranking(d.sales, d.feeds.stock_spots)


def broker_ranking_dated(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """All-time broker ranking with each trade priced on its own day."""
    return marts.broker_ranking_dated(Desk(spark, feeds_dir).sales)


def team_sales_per_day(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales teams ranked by turnover per day."""
    d = Desk(spark, feeds_dir)
    return marts.team_sales_per_day(d.sales, d.bridge)


def team_sales_per_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales teams ranked by turnover per month number."""
    d = Desk(spark, feeds_dir)
    return marts.team_sales_per_month(d.sales, d.bridge)


def team_sales_ranked_within_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Team turnover per calendar month, ranked within each month."""
    d = Desk(spark, feeds_dir)
    return marts.team_sales_ranked_within_month(d.sales, d.bridge)


def team_ranking(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """All-time ranking of sales teams by turnover."""
    d = Desk(spark, feeds_dir)
    return marts.team_ranking(d.sales, d.bridge)


# ---------------------------------------------------------------- finance

def broker_salaries(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly broker pay: a base per distinct call group plus commission."""
    return Desk(spark, feeds_dir).salaries


def broker_salaries_daily_base(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly broker pay with the base paid once per working day."""
    return finance.broker_salaries(Desk(spark, feeds_dir).sales, base_per="day")


def team_payroll_per_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Total broker pay per sales team and month."""
    d = Desk(spark, feeds_dir)
    return finance.team_payroll_per_month(d.salaries, d.bridge)


def monthly_revenues(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Company fee income per month number."""
    return finance.monthly_revenues(Desk(spark, feeds_dir).fee_terms)


def fee_income_by_currency(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Company fee income per month and investor currency."""
    return finance.fee_income_by_currency(Desk(spark, feeds_dir).fee_terms)


def monthly_gross_profits(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fee income minus all broker pay, per month."""
    d = Desk(spark, feeds_dir)
    return finance.monthly_gross_profits(finance.monthly_revenues(d.fee_terms), d.salaries)


def total_gross_profit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Total gross profit over all months, one row."""
    d = Desk(spark, feeds_dir)
    profits = finance.monthly_gross_profits(finance.monthly_revenues(d.fee_terms), d.salaries)
    return finance.total_gross_profit(profits)


def highest_paid(spark: SparkSession, feeds_dir: str, month: int | None = None) -> DataFrame:
    """The best-paid broker of each month, or of ``month`` alone."""
    return finance.highest_paid(Desk(spark, feeds_dir).salaries, month)


# ------------------------------------------------------------ data quality

def check_email_providers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Submitted investors whose email provider is not approved."""
    f = Feeds(spark, feeds_dir)
    return quality.check_email_providers(f.investor_signups, dims.approved_providers(f.past_investors))


def check_phone_codes(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Submitted investors whose country is unknown or whose phone prefix is not its code."""
    d = Desk(spark, feeds_dir)
    return quality.check_phone_codes(d.feeds.investor_signups, d.states)


def check_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Repeated or missing keys the warehouse relies on."""
    d = Desk(spark, feeds_dir)
    f = d.feeds
    return quality.check_keys(f.stock_spots, f.exchange_rates, d.states, f.stocks, d.investors)


def check_foreign_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Call facts and memberships pointing at no investor, broker or stock."""
    d = Desk(spark, feeds_dir)
    f = d.feeds
    facts = d.sales.select("src_seq", "inv_id", "broker_id", "stock_id")
    found = quality.check_foreign_keys(
        facts, d.investors, dims.dim_broker(f.brokers), dims.dim_stock(f.stocks), d.bridge, fact_row_id="src_seq"
    )
    # Calls are found by their place in the feed, which only those in the result then exchange for an id.
    ids = trades.key_calls(f.call_log.select("src_seq"))
    of_call = F.col("fk").startswith("call_") & (F.col("row_id") == F.col("src_seq"))
    return found.join(ids, of_call, "left").select("fk", F.coalesce("call_id", "row_id").alias("row_id"), "value")


def ambiguous_broker_names(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Broker names shared by several brokers, with the calls they leave unresolved."""
    f = Feeds(spark, feeds_dir)
    return quality.ambiguous_broker_names(f.brokers, f.call_log)


def check_price_grid(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Price days repeated, zero or NULL, and share trades without a price row."""
    d = Desk(spark, feeds_dir)
    return quality.check_price_grid(dims.parsed_prices(d.feeds.stock_spots), d.sales)


def check_rate_days(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rate days repeated or incomplete, and call days without rates."""
    f = Feeds(spark, feeds_dir)
    rates = f.exchange_rates.select(dims.parse_day("date").alias("date"), "s_to_d", "e_to_d")
    return quality.check_rate_days(rates, f.call_log)


def quarantine_bad_calls(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Calls that do not resolve fully, with the first reason."""
    d = Desk(spark, feeds_dir)
    f = d.feeds
    flagged = quality.quarantine_reasons(d.sales, dims.dim_broker(f.brokers), dims.dim_stock(f.stocks), d.investors)
    problems = flagged.where(F.col("reason").isNotNull()).select("src_seq", "reason")
    return trades.with_call_ids(problems, f.call_log).select("call_id", "src_seq", "reason")


def duplicate_call_groups(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Runs of identical raw calls."""
    calls = Feeds(spark, feeds_dir).call_log
    return quality.duplicate_call_groups(calls, trades.key_calls(calls.select("src_seq")))


def cascade_delete_broker(spark: SparkSession, feeds_dir: str, broker_id: int | None = None,
                          team_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Memberships after deleting a broker or a team (default: the broker with the highest id) under ``out_dir``."""
    return warehouse.write_broker_delete(spark, feeds_dir, out_dir or scratch_path(spark, "broker-delete"), broker_id, team_id)


# ---------------------------------------------------------------- analytics

def broker_monthly_scorecard(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per broker and calendar month: calls, trades, turnover, fee income, investors reached."""
    return analytics.broker_monthly_scorecard(Desk(spark, feeds_dir).fee_terms)


def investor_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per investor: calls, purchases, sales, dollars bought and sold, first and last call."""
    return analytics.investor_activity(Desk(spark, feeds_dir).sales)


def stock_daily_turnover(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Dollars bought and sold and trade counts per stock and day."""
    return analytics.stock_daily_turnover(Desk(spark, feeds_dir).sales)


def broker_conversion_rate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Share of each broker's calls per calendar month that ended in a trade."""
    return analytics.broker_conversion_rate(Desk(spark, feeds_dir).sales)


def comment_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How often each comment occurs, ignoring case and surrounding white space."""
    return analytics.comment_counts(Desk(spark, feeds_dir).sales)


def approx_distinct_investors(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate distinct investors per broker and calendar month."""
    return analytics.approx_distinct_investors(Desk(spark, feeds_dir).sales)


def approx_trade_value_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Approximate trade cost percentiles per stock type and calendar month."""
    return analytics.approx_trade_value_quantiles(Desk(spark, feeds_dir).sales)


def approx_top_stocks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The twenty stocks with the largest turnover."""
    return analytics.top_stocks(Desk(spark, feeds_dir).sales)


def broker_revenue_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Each broker's turnover in the month after the newest call, from its monthly trend."""
    d = Desk(spark, feeds_dir)
    newest = d.feeds.call_log.agg(F.max(dims.parse_day("date"))).scalar()
    return analytics.broker_revenue_forecast(d.sales, newest)


# ---------------------------------------------------------------- warehouse

def build_warehouse(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the warehouse into ``out_dir`` (default: a new folder under the checkpoint root)."""
    return warehouse.build_warehouse(spark, feeds_dir, out_dir or scratch_path(spark, "warehouse"))


def publish_marts(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the warehouse, register every mart over it for SQL and report its row count."""
    return warehouse.publish_marts(spark, feeds_dir, out_dir or scratch_path(spark, "marts"))


def nightly_warehouse_run(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """The nightly run: store the checked warehouse and every mart, and report rows and money totals."""
    return warehouse.nightly_run(spark, feeds_dir, out_dir or scratch_path(spark, "nightly"))


def guarded_investor_append(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append clean signup batches to the investors under ``out_dir``; returns each batch's size and verdict."""
    return warehouse.write_guarded_append(spark, feeds_dir, Feeds(spark, feeds_dir).investor_signups,
                                          out_dir or scratch_path(spark, "signups"))


def apply_warehouse_changes(spark: SparkSession, feeds_dir: str, out_dir: str | None = None, team_id: int | None = None,
                            broker_id: int | None = None) -> DataFrame:
    """Append signups and delete a team and a broker in the stored warehouse, and update its marts."""
    return warehouse.apply_changes(spark, feeds_dir, out_dir or scratch_path(spark, "nightly"), team_id, broker_id)


def refresh_marts_by_delivery(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bring the marts stored under ``out_dir`` up to date after each year's calls, reading only the new ones."""
    from deskware.plans import refresh

    return refresh.refresh_by_delivery(spark, feeds_dir, out_dir or scratch_path(spark, "marts"))


# ---------------------------------------------------------------- streaming

def _stream_dirs(spark: SparkSession, purpose: str) -> tuple[str, str]:
    out = scratch_path(spark, purpose)
    return out, f"{out}/_checkpoint"


def incremental_call_load(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stream the call log into dim_call and fact_call and return every loaded call."""
    from deskware.streaming import call_load

    out, checkpoint = _stream_dirs(spark, "call_load")
    source = f"{feeds_dir.rstrip('/')}/call_log.parquet"
    call_load.start_call_load(spark, feeds_dir, source, out, checkpoint).awaitTermination()
    return call_load.loaded_calls(spark, out)


def stream_monthly_fee_income(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stream the call log into running fee income per month and return the current totals."""
    from deskware.streaming import rollups

    out, checkpoint = _stream_dirs(spark, "fee_income")
    source = f"{feeds_dir.rstrip('/')}/call_log.parquet"
    rollups.start_monthly_fee_income(spark, feeds_dir, source, out, checkpoint).awaitTermination()
    return rollups.monthly_fee_income(spark, out)


def stream_broker_daily_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stream the call log into running turnover per broker and day and return the current totals."""
    from deskware.streaming import rollups

    out, checkpoint = _stream_dirs(spark, "broker_daily")
    source = f"{feeds_dir.rstrip('/')}/call_log.parquet"
    rollups.start_broker_daily_revenue(spark, feeds_dir, source, out, checkpoint).awaitTermination()
    return rollups.broker_daily_revenue(spark, out)


def streaming_signup_guard(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Stream investor signups through the batch guard and return the investors it added."""
    from deskware.streaming import signups

    out, checkpoint = _stream_dirs(spark, "signups")
    source = f"{feeds_dir.rstrip('/')}/investor_signups.parquet"
    query, guard = signups.start_signup_guard(spark, feeds_dir, source, out, checkpoint)
    query.awaitTermination()
    signups.finish(guard)
    return signups.added_investors(spark, out)


# ------------------------------------------------------------ identity, models

def investor_identity_clusters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Investor records of one person, linked by shared email or phone."""
    from deskware.plans import identity

    return identity.identity_clusters(Desk(spark, feeds_dir).investors)


def investor_segments(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Investor segments by income, trade volume and frequency."""
    from deskware.plans import models

    d = Desk(spark, feeds_dir)
    return models.investor_segments(d.investors, d.sales)


def trade_likelihood_model(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every call's predicted chance of ending in a trade, with the held-out flag."""
    from deskware.plans import models

    d = Desk(spark, feeds_dir)
    scored, quality_found = models.trade_likelihood(d.trades, d.feeds.call_plan, d.investors, d.states)
    log.info("trade model on held-out calls: %s", quality_found)
    return scored


def late_call_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per broker and month: calls, calls reaching the desk late, and the longest delay."""
    return analytics.late_call_report(Desk(spark, feeds_dir).arrivals)


def payroll_corrections(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """What brokers are still owed for past months because calls arrived after the month was settled."""
    return finance.payroll_corrections(Desk(spark, feeds_dir).arrivals)


def team_conversion_rate(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Share of calls that ended in a trade per sales team and calendar month."""
    d = Desk(spark, feeds_dir)
    return analytics.team_conversion_rate(d.sales, d.bridge)


def broker_commission_statement(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly broker pay split into base pay, blue-chip and other commission."""
    d = Desk(spark, feeds_dir)
    return finance.broker_commission_statement(d.sales, d.feeds.call_log.count())


# ------------------------------------------------- investors' trades and holdings

def realized_gains(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Gain per investor, stock and year of sale, sales matched to the earliest purchases first."""
    return holdings.realized_gains(Desk(spark, feeds_dir).sales)


def investor_monthly_statements(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per investor and month: dollars bought and sold, stocks held and their worth at the month's end."""
    d = Desk(spark, feeds_dir)
    return holdings.monthly_statements(d.sales, d.prices)


def broker_advice_returns(spark: SparkSession, feeds_dir: str, days: int = 30) -> DataFrame:
    """Per broker and year: what trades had gained or lost investors ``days`` later."""
    d = Desk(spark, feeds_dir)
    return holdings.advice_returns(d.sales, d.prices, days)


def purchases_above_income(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Investors who bought stocks for more than a year's income within 365 days."""
    d = Desk(spark, feeds_dir)
    return holdings.purchases_above_income(d.sales, d.investors)


def investor_retention(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per month of first trade: the share of investors still trading in each later month."""
    return holdings.retention(Desk(spark, feeds_dir).sales)


def recover_misspelt_stocks(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Trades filed as comments because the stock was misspelt: the stock meant and what they cost."""
    from deskware.plans import misspelt

    d = Desk(spark, feeds_dir)
    return misspelt.recovered_trades(d.sales, d.feeds.stocks, d.prices)


def merge_duplicate_investors(spark: SparkSession, feeds_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the records of each person, and store them and the call facts that point at them under ``out_dir``."""
    from deskware.plans import identity

    d = Desk(spark, feeds_dir)
    out = f"{out_dir.rstrip('/')}/{uuid.uuid4().hex}" if out_dir else scratch_path(spark, "merged-investors")
    investors = stored(d.investors, "investors")
    clusters = stored(identity.identity_clusters(investors), "investor-clusters")
    facts = spark.read.parquet(write_table(identity.with_merged_ids(trades.fact_call(d.trades), clusters), f"{out}/fact_call"))
    calls = facts.groupBy("inv_id").agg(F.count(F.lit(1)).alias("calls"))
    people = identity.merged_investors(investors, clusters).join(calls, "inv_id", "left").fillna(0, ["calls"])
    return spark.read.parquet(write_table(people, f"{out}/dim_investor"))
