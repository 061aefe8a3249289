"""The whole warehouse load, published marts and guarded changes to the tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskware.functions import match_key
from deskware.operators import new_rows, reshape_columns
from deskware.operators.checks import require_unique
from deskware.plans import dimensions as dims
from deskware.plans import finance, marts, quality, trades
from deskware.plans.dimensions import INVESTOR_COLUMNS, state_ids
from deskware.sources import Feeds
from deskware.sources.runs import Run, current_run
from deskware.sources.tables import stored

# Warehouse tables in load order, with the key that must be unique.
TABLE_KEYS = {
    "approved_providers": "provider",
    "stock_spots": "stockspot_id",
    "exchange_rates": "exrate_id",
    "states": "state_id",
    "dim_investor": "inv_id",
    "dim_broker": "broker_id",
    "dim_sales_team": "team_id",
    "fact_broker_team": None,
    "dim_stock": "stock_id",
    "dim_call": "call_id",
    "fact_call": None,
}

# The resolved calls with their working columns, stored beside the warehouse tables for the marts.
CALL_TRADES = "call_trades"
# Their sums per broker and day, from which most sales marts are worked out without reading the calls again.
BROKER_DAYS = "broker_days"

# Keys whose repetition stops the load.
ENFORCED_KEYS = ("approved_providers", "dim_investor", "dim_broker", "dim_stock", "dim_call")

log = logging.getLogger(__name__)

MARTS = (
    "new_investors_mart", "broker_sales_per_month", "broker_ranking", "team_sales_per_day",
    "team_sales_per_month", "team_ranking", "broker_salaries", "monthly_revenues", "monthly_gross_profits",
)


@dataclass
class Warehouse:
    """The eleven warehouse tables as frames."""

    tables: dict[str, DataFrame]

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]


def warehouse_tables(feeds: Feeds, trade_frame: DataFrame | None = None) -> Warehouse:
    """Every warehouse table derived lazily from the raw feeds."""
    states = dims.states_table(feeds.past_investors)
    t = trade_frame if trade_frame is not None else trades.trade_rows(
        feeds.call_log, feeds.brokers, feeds.stocks, feeds.stock_spots
    )
    return Warehouse({
        "approved_providers": dims.approved_providers(feeds.past_investors),
        "stock_spots": dims.price_table(feeds.stock_spots),
        "exchange_rates": dims.exchange_rate_table(feeds.exchange_rates),
        "states": states,
        "dim_investor": dims.dim_investor(feeds.past_investors, feeds.new_investors, states),
        "dim_broker": dims.dim_broker(feeds.brokers),
        "dim_sales_team": dims.dim_sales_team(feeds.brokers),
        "fact_broker_team": dims.broker_team_bridge(feeds.brokers),
        "dim_stock": dims.dim_stock(feeds.stocks),
        "dim_call": trades.dim_call(t),
        "fact_call": trades.fact_call(t),
    })


def read_warehouse(spark: SparkSession, out_dir: str) -> Warehouse:
    """The stored tables under ``out_dir`` as last published, with the resolved calls as ``call_trades``."""
    current_run(spark, out_dir)
    return _tables_of(Run(spark, out_dir))


def _tables_of(run: Run) -> Warehouse:
    return Warehouse({name: run[name] for name in (*TABLE_KEYS, CALL_TRADES, BROKER_DAYS) if name in run})


def store_tables(spark: SparkSession, feeds_dir: str, run: Run) -> Warehouse:
    """Write the warehouse tables and the reports on them as part of ``run``.

    Keys that must be unique are checked before the tables are written, and
    the load stops on a violation.  Resolved calls are written once
    (``call_trades``); both call tables are projected from them and the marts
    read them.  Reports for review: dangling references
    (``reports/foreign_key_orphans``), repeated keys such as price days, rate
    days and country names (``reports/key_violations``), and calls that do
    not resolve fully (``reports/quarantined_calls``; they are still loaded).
    """
    feeds = Feeds(spark, feeds_dir)
    resolved = run.replace(CALL_TRADES, trades.trade_rows(feeds.call_log, feeds.brokers, feeds.stocks, feeds.stock_spots))
    w = warehouse_tables(feeds, resolved)
    for name in ENFORCED_KEYS:
        require_unique(w[name], [TABLE_KEYS[name]], f"{name}.{TABLE_KEYS[name]}")
    for name, df in w.tables.items():
        run.replace(name, df)
    run.replace(BROKER_DAYS, marts.sales_sums(resolved, ["broker_id", "date"]))
    written = _tables_of(run)
    unknown = stored(quality.unknown_investors(written["fact_call"], written["dim_investor"]), "unknown-investors")
    run.replace("reports/foreign_key_orphans", quality.check_foreign_keys(
        written["fact_call"], written["dim_investor"], written["dim_broker"], written["dim_stock"],
        written["fact_broker_team"], unknown=unknown))
    run.replace("reports/key_violations", quality.check_keys(
        feeds.stock_spots, feeds.exchange_rates, written["states"], feeds.stocks, written["dim_investor"]))
    run.replace("reports/quarantined_calls", quality.quarantine_bad_calls(
        written[CALL_TRADES], written["dim_broker"], written["dim_stock"], written["dim_investor"], unknown))
    return written


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _row_count(df: DataFrame, label: str, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(label), "row_count")


def build_warehouse(spark: SparkSession, feeds_dir: str, out_dir: str) -> DataFrame:
    """Load the seven raw feeds into the eleven warehouse tables under ``out_dir``.

    Every run writes a fresh run folder (see ``store_tables``) and is published
    only once all of it is written, so readers (``read_warehouse``) switch from
    the previous run to the new one whole and a failed run is never seen.
    Returns one row per table with its row count.
    """
    run = Run(spark, out_dir, fresh=True)
    written = store_tables(spark, feeds_dir, run)
    run.publish()
    return _union([_row_count(written[name], "table_name", name) for name in TABLE_KEYS])


# ------------------------------------------------------------------- marts

def mart_frames(w: Warehouse) -> dict[str, DataFrame]:
    """Every mart that reads the stored warehouse tables; gross profits build on two of these."""
    sales, bridge = w[CALL_TRADES], w["fact_broker_team"]
    days = w.tables.get(BROKER_DAYS, sales)
    calls = sales.count()
    terms = finance.with_fee_terms(sales, w["dim_investor"], w["states"], dims.daily_rates(w["exchange_rates"]), calls)
    return {
        "new_investors_mart": dims.new_investors_mart(w["dim_investor"]),
        "broker_sales_per_month": marts.broker_sales_per_month(days),
        "broker_ranking": marts.broker_ranking(sales, reshape_columns(w["stock_spots"], rename={"stock_id": "num"})),
        "team_sales_per_day": marts.team_sales_per_day(days, bridge),
        "team_sales_per_month": marts.team_sales_per_month(days, bridge),
        "team_ranking": marts.team_ranking(days, bridge),
        "broker_salaries": finance.broker_salaries(sales, calls=calls),
        "monthly_revenues": finance.monthly_revenues(terms),
    }


def _publish_views(spark: SparkSession, frames: dict[str, DataFrame], prefix: str) -> None:
    """Name each frame for SQL and register ``highest_paid(month)`` over the salaries."""
    for name, df in frames.items():
        df.createOrReplaceTempView(f"{prefix}{name}")
    finance.highest_paid(spark.table(f"{prefix}broker_salaries")).createOrReplaceTempView(f"{prefix}highest_paid")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {prefix}highest_paid(m INT) RETURNS BIGINT
        RETURN SELECT max(broker_id) FROM {prefix}highest_paid WHERE month = m
    """)


def register_marts(spark: SparkSession, out_dir: str, prefix: str = "") -> list[str]:
    """Publish the stored warehouse under ``out_dir`` and its marts as temporary views for SQL.

    The marts read the stored tables of the current run, never the raw feeds.
    ``highest_paid(month)`` is registered as a SQL function.
    """
    w = read_warehouse(spark, out_dir)
    frames = mart_frames(w)
    frames["monthly_gross_profits"] = finance.monthly_gross_profits(frames["monthly_revenues"], frames["broker_salaries"])
    _publish_views(spark, w.tables | frames, prefix)
    return [f"{prefix}{m}" for m in MARTS]


def publish_marts(spark: SparkSession, feeds_dir: str, out_dir: str) -> DataFrame:
    """Store the warehouse under ``out_dir``, register every mart over it and report each one's row count."""
    build_warehouse(spark, feeds_dir, out_dir)
    names = register_marts(spark, out_dir)
    return _union([_row_count(spark.table(n), "mart_name", m) for n, m in zip(names, MARTS)])


def store_marts(run: Run, names: tuple[str, ...] = MARTS) -> None:
    """Compute the named marts from the tables of ``run`` and store them as ``marts/<name>``."""
    for name, df in mart_frames(_tables_of(run)).items():
        if name in names:
            run.replace(f"marts/{name}", df)
    if "monthly_gross_profits" in names:
        run.replace("marts/monthly_gross_profits", finance.monthly_gross_profits(
            run["marts/monthly_revenues"], run["marts/broker_salaries"]))


def mart_total(df: DataFrame) -> Column:
    """The exact total of a table's money column; NULL for one without money."""
    money = next((c for c in ("cost", "revenue", "salary", "profit") if c in df.columns), None)
    return (F.sum(money) if money else F.lit(None)).cast(finance.INCOME_TYPE)


def _summaries(run: Run, rows: str, total: str) -> DataFrame:
    """Rows and money total of every stored table and mart."""
    def summary(layer: str, name: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(rows), mart_total(df).alias(total)).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), rows, total)

    return _union([summary("warehouse", n, run[n]) for n in TABLE_KEYS] + [summary("mart", n, run[f"marts/{n}"]) for n in MARTS])


def nightly_run(spark: SparkSession, feeds_dir: str, out_dir: str) -> DataFrame:
    """Load and check the feeds, store the warehouse, then store every mart computed from it.

    Tables, reports and marts (``marts/<name>``) are published together when
    all of them are written, so a rerun replaces the earlier output whole.  The
    stored tables are then registered for SQL together with
    ``highest_paid(month)``.  Returns one row per table with its row count and
    the exact total of its money column, where it has one.
    """
    run = Run(spark, out_dir, fresh=True)
    w = store_tables(spark, feeds_dir, run)
    store_marts(run)
    run.publish()
    _publish_views(spark, w.tables | {m: run[f"marts/{m}"] for m in MARTS}, "")
    return _summaries(run, "row_count", "total")


# ------------------------------------------------------- investor signups

def signup_violations(signups: DataFrame, approved: DataFrame, states: DataFrame) -> DataFrame:
    """Every email and phone violation of submitted rows, as submitted (no phone rewriting)."""
    email = quality.check_email_providers(signups, approved).select("signup_id", "batch_id", "reason")
    phone = quality.check_phone_codes(signups, states).select("signup_id", "batch_id", "reason")
    return email.unionByName(phone)


def batch_verdicts(signups: DataFrame, violations: DataFrame) -> DataFrame:
    """One row per batch: its row count and whether no row of it broke a rule."""
    bad = violations.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_bad"))
    sizes = signups.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    return sizes.join(bad, "batch_id", "left").select("batch_id", "rows", F.col("_bad").isNull().alias("accepted"))


def conform_signups(rows: DataFrame, states: DataFrame) -> DataFrame:
    """Signup rows in the investor dimension's shape (state looked up, phone as submitted)."""
    ids = state_ids(states).withColumnRenamed("state_name", "_state_key")
    staged = rows.withColumn("_state_key", match_key("state")).join(ids, "_state_key", "left")
    return staged.drop("_state_key")


def guarded_append(investors: DataFrame, signups: DataFrame, approved: DataFrame, states: DataFrame,
                   order_by: tuple[str, ...] = ("submitted_at", "signup_id")) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Judge submitted batches all-or-nothing.

    Returns the batch verdicts, the accepted rows in the investor table's
    shape (ids after the current largest, in ``order_by`` order), and the
    rejected rows with their reasons.  A batch with any violation adds
    nothing.
    """
    violations = signup_violations(signups, approved, states)
    verdicts = batch_verdicts(signups, violations)
    accepted = signups.join(verdicts.where("accepted").select("batch_id"), "batch_id", "left_semi")
    keyed = new_rows(investors, conform_signups(accepted, states), "inv_id", list(order_by),
                     bucket_by=F.unix_date(F.col(order_by[0]).cast("date")) if order_by[0] == "submitted_at" else None)
    rejected = signups.join(verdicts.where(~F.col("accepted")).select("batch_id"), "batch_id", "left_semi").join(
        violations.select("signup_id", "reason"), "signup_id", "left"
    )
    return verdicts, keyed.select(*INVESTOR_COLUMNS), rejected


def append_signups(run: Run, signups: DataFrame) -> None:
    """Append the accepted batches of ``signups`` to the stored investors as part of ``run``.

    ``signup_verdicts`` keeps every batch judged so far, and a batch in it is
    not judged again, so the same submissions can be given repeatedly.
    ``rejected_signups`` keeps rejected rows with their reasons.
    """
    if "signup_verdicts" in run:
        signups = signups.join(run["signup_verdicts"].select("batch_id"), "batch_id", "left_anti")
    parts = guarded_append(run["dim_investor"], signups, run["approved_providers"], run["states"])
    for name, df in zip(("signup_verdicts", "dim_investor", "rejected_signups"), parts):
        run.append(name, df)


def write_guarded_append(spark: SparkSession, feeds_dir: str, signups: DataFrame, out_dir: str) -> DataFrame:
    """Append accepted batches to the investors stored under ``out_dir`` and return all verdicts so far.

    The folder may hold a whole warehouse; where it holds no investors yet,
    those of the feeds are stored first.  The append is published whole.
    """
    run = Run(spark, out_dir)
    if "dim_investor" not in run:
        tables = warehouse_tables(Feeds(spark, feeds_dir))
        for name in ("approved_providers", "states", "dim_investor"):
            run.replace(name, tables[name])
    append_signups(run, signups)
    run.publish()
    return run["signup_verdicts"]


# ----------------------------------------------------- deletes and all changes

def delete_members(run: Run, broker_id: int | None = None, team_id: int | None = None) -> bool:
    """Delete a broker, a team or both as part of ``run``; False when the broker's delete is refused.

    A team leaves the teams and the memberships, a broker the brokers and the
    memberships.  While calls refer to the broker its delete is refused: it
    stays in both, a warning is logged and ``reports/refused_deletes`` tells
    how many calls there are.
    """
    if team_id is not None:
        for name in ("dim_sales_team", "fact_broker_team"):
            run.replace(name, run[name].where(F.col("team_id") != team_id))
    if broker_id is None:
        return True
    calls = run["fact_call"].where(F.col("broker_id") == broker_id)
    if not calls.isEmpty():
        log.warning("delete of broker %s refused: calls still refer to it", broker_id)
        run.append("reports/refused_deletes", calls.groupBy("broker_id").agg(F.count(F.lit(1)).alias("calls")))
        return False
    for name in ("dim_broker", "fact_broker_team"):
        run.replace(name, run[name].where(F.col("broker_id") != broker_id))
    return True


def write_broker_delete(spark: SparkSession, feeds_dir: str, out_dir: str, broker_id: int | None = None,
                        team_id: int | None = None) -> DataFrame:
    """Delete a broker, a team or both in the tables stored under ``out_dir``, and return the memberships left.

    See ``delete_members``.  By default the broker with the highest id goes.
    Where the folder holds no brokers yet, those of the feeds are stored first.
    """
    run = Run(spark, out_dir)
    if "fact_broker_team" not in run:
        feeds = Feeds(spark, feeds_dir)
        sales = trades.with_broker_ids(feeds.call_log.select("src_seq", "broker"), feeds.brokers)
        run.replace("fact_call", sales.select("broker_id"))
        for name, build in (("dim_broker", dims.dim_broker), ("dim_sales_team", dims.dim_sales_team),
                            ("fact_broker_team", dims.broker_team_bridge)):
            run.replace(name, build(feeds.brokers))
    if broker_id is None and team_id is None:
        broker_id = run["dim_broker"].agg(F.max("broker_id")).first()[0]
    delete_members(run, broker_id, team_id)
    run.publish()
    return run["fact_broker_team"]


# Marts that read tables which signups and deletes change.
CHANGED_MARTS = ("new_investors_mart", "team_sales_per_day", "team_sales_per_month", "team_ranking")
# Those that signups change only when calls refer to the new investors.
FEE_MARTS = ("monthly_revenues", "monthly_gross_profits")


def changed_marts(run: Run, largest: int, appended: bool) -> tuple[str, ...]:
    """Marts to work out again once investors with ids above ``largest`` have joined.

    ``appended`` tells that others joined earlier, perhaps without a refresh of the marts.
    """
    fees_change = appended or not run["fact_call"].where(F.col("inv_id") > largest).isEmpty()
    return CHANGED_MARTS + (FEE_MARTS if fees_change else ())


def apply_changes(spark: SparkSession, feeds_dir: str, out_dir: str, team_id: int | None = None,
                  broker_id: int | None = None) -> DataFrame:
    """Apply pending signups and deletes to the stored warehouse and bring its marts up to date.

    Starts from what ``nightly_run`` stored under ``out_dir``, running it when
    there is nothing yet.  Accepted signup batches join the investors; the team
    (by default the one with the smallest id) and the broker (by default the
    one with the largest) are deleted, see ``delete_members``.  Changed tables
    and the marts that read them are published together.  The same changes
    again change nothing.  Returns one row per table and mart with its rows
    before and after, and its money total after.
    """
    if "marts/team_ranking" not in Run(spark, out_dir):
        nightly_run(spark, feeds_dir, out_dir)
    run = Run(spark, out_dir)
    before = _summaries(run, "rows_before", "total_before")
    if team_id is None:
        team_id = run["dim_sales_team"].agg(F.min("team_id")).first()[0]
    if broker_id is None:
        broker_id = run["dim_broker"].agg(F.max("broker_id")).first()[0]
    appended = "signup_verdicts" in run
    largest = run["dim_investor"].agg(F.max("inv_id")).first()[0] or 0
    append_signups(run, Feeds(spark, feeds_dir).investor_signups)
    delete_members(run, broker_id, team_id)
    store_marts(run, changed_marts(run, largest, appended))
    run.publish()
    after = _summaries(run, "rows_after", "total_after")
    return before.join(after, ["layer", "table_name"]).select("layer", "table_name", "rows_before", "rows_after", "total_after")
