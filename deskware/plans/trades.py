"""The call log turned into typed, resolved and priced trades.

Every raw call becomes one row of the wide trade frame, trades and
no-trade calls alike; ``dim_call`` and ``fact_call`` are projections of it.
The roster, stock list and daily price grid are lookups joined by key,
broadcast by Spark while their size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskware import config
from deskware.functions import dollar_amount, integer_text, is_integer_text, match_key, parse_day, share_count
from deskware.operators import assign_keys, dealt_for, unique_lookup
from deskware.plans.dimensions import daily_prices, parsed_prices
from deskware.sources.feeds import spread

CALL_TRADES_COLUMNS = [
    "call_id", "src_seq", "date", "broker_id", "inv_id", "stock_id",
    "call_status", "cost", "comments", "stock_type",
]
DIM_CALL_COLUMNS = ["call_id", "date", "call_status", "cost", "comments"]
FACT_CALL_COLUMNS = ["call_id", "inv_id", "broker_id", "stock_id"]
COST_TYPE = "decimal(18,4)"


def key_calls(call_log: DataFrame, start: int = config.CALL_ID_START) -> DataFrame:
    """Give every raw call a gap-free ``call_id`` from ``start`` in feed (src_seq) order.

    Identical calls are separate calls and each gets its own id.
    """
    return assign_keys(call_log, ["src_seq"], "call_id", start)


def with_call_ids(rows: DataFrame, call_log: DataFrame, start: int = config.CALL_ID_START) -> DataFrame:
    """Add ``call_id`` to rows carrying ``src_seq``, numbered as ``key_calls`` numbers the feed.

    Numbering moves only the ``src_seq`` column, so jobs that report a few
    calls find them first and look their ids up afterwards.
    """
    ids = key_calls(call_log.select("src_seq"), start)
    return rows.join(ids, "src_seq")


def broker_name_lookup(brokers: DataFrame) -> DataFrame:
    """Broker name match key -> broker id; NULL when the name belongs to several ids."""
    named = brokers.where(F.col("name").isNotNull()).select(match_key("name").alias("name_key"), "num")
    return unique_lookup(named, ["name_key"], "num", "named_broker")


def with_broker_ids(calls: DataFrame, brokers: DataFrame) -> DataFrame:
    """Add ``broker_id``: the integer in ``broker``, else the one broker with that name."""
    table = broker_name_lookup(brokers)
    as_id = integer_text("broker")
    keyed = calls.withColumn("_broker_int", as_id).withColumn(
        "_broker_key", F.when(F.col("_broker_int").isNull(), match_key("broker"))
    )
    joined = keyed.join(table, keyed["_broker_key"] == table["name_key"], "left")
    return joined.withColumn("broker_id", F.coalesce("_broker_int", "named_broker")).drop(
        "_broker_int", "_broker_key", "name_key", "named_broker"
    )


def stock_lookup(stocks: DataFrame) -> DataFrame:
    """Stock name match key -> id (NULL when ambiguous) and whether any stock carries it."""
    named = stocks.where(F.col("name").isNotNull()).select(match_key("name").alias("name_key"), "num")
    return unique_lookup(named, ["name_key"], "num", "named_stock", matches="name_matches")


def with_stock_ids(calls: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add ``stock_id``, ``comments`` and ``stock_type`` from the stock text.

    '0' means no trade; an integer is taken as the id even when no stock has
    it; a known name gives its id; any other text is a comment.
    """
    return _with_stock_details(_with_stock_numbers(calls, stocks), stocks)


def _with_stock_numbers(calls: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add ``stock_id``, and ``name_matches`` for ``_with_stock_details``."""
    names = stock_lookup(stocks)
    key = match_key("stock")
    staged = calls.withColumn("_stock_int", integer_text("stock")).withColumn(
        "_stock_key", F.when(F.col("_stock_int").isNull(), key)
    ).withColumn("_no_trade", key == "0")
    joined = staged.join(names, staged["_stock_key"] == names["name_key"], "left")
    resolved = joined.withColumn(
        "stock_id",
        F.when(F.col("_no_trade"), F.lit(None).cast("long"))
        .when(F.col("_stock_int").isNotNull(), F.col("_stock_int"))
        .otherwise(F.col("named_stock")),
    )
    return resolved.drop("_stock_int", "_stock_key", "_no_trade", "name_key", "named_stock")


def _with_stock_details(calls: DataFrame, stocks: DataFrame) -> DataFrame:
    """Add ``comments`` and ``stock_type`` to calls with stock ids."""
    types = stocks.select(F.col("num").alias("_type_num"), F.rtrim("type").alias("stock_type"))
    resolved = calls.withColumn(
        "comments",
        F.when(~is_integer_text("stock") & ~F.coalesce("name_matches", F.lit(False)), F.col("stock")),
    )
    typed = resolved.join(types, resolved["stock_id"] == types["_type_num"], "left")
    return typed.drop("name_matches", "_type_num")


def call_status(stock, value) -> "F.Column":
    """'sold', 'purchased' or NULL: '0' stock means no trade, a leading '-' a sale."""
    stock = F.col(stock) if isinstance(stock, str) else stock
    value = F.col(value) if isinstance(value, str) else value
    return (
        F.when(match_key(stock) == "0", F.lit(None).cast("string"))
        .when(value.startswith("-"), F.lit(config.SOLD))
        .when(value.isNotNull(), F.lit(config.PURCHASED))
    )


def with_cost(calls: DataFrame, prices: DataFrame, count: int = 0) -> DataFrame:
    """Add ``price`` (the stock's price on the call day) and ``cost`` in dollars.

    A value ending in '$' is a dollar amount; any other value is a share
    count priced at that day's price.  Signs are dropped, malformed text
    gives NULL and the result is rounded half up to cents of a cent.  Given
    the ``count`` of calls, more of them are priced by more tasks.
    """
    table = prices.select(
        F.col("stock_id").alias("_p_stock"), F.col("date").alias("_p_date"), "price"
    )
    table = dealt_for(table, ["_p_stock", "_p_date"], count)
    joined = calls.join(
        table, (calls["stock_id"] == table["_p_stock"]) & (calls["date"] == table["_p_date"]), "left"
    ).drop("_p_stock", "_p_date")
    value = F.col("value")
    dollars = value.endswith("$")
    shares = F.when(~dollars, share_count(value))
    cost = F.when(dollars, dollar_amount(value)).otherwise(F.round(shares * F.col("price"), 4).try_cast(COST_TYPE))
    return joined.withColumn("share_count", shares).withColumn("cost", cost)


def trade_rows(call_log: DataFrame, brokers: DataFrame, stocks: DataFrame, stock_spots: DataFrame,
               keyed: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """The wide trade frame with working columns kept.

    Besides the ``call_trades`` columns it carries the raw ``value``, the
    parsed ``share_count`` and the ``price`` used, which the marts and the
    data-quality jobs read.  Roll-ups that never look at ``call_id`` pass
    ``keyed=False`` and skip numbering the calls.  ``carry`` names further
    feed columns to keep.
    """
    calls = call_log.select("src_seq", "broker", "date", "stock", "value", "iid", *carry)
    calls = key_calls(calls) if keyed else spread(calls, "src_seq")
    return trade_rows_from_keyed(calls, brokers, stocks, stock_spots, 0 if call_log.isStreaming else call_log.count())


def trade_rows_from_keyed(calls: DataFrame, brokers: DataFrame, stocks: DataFrame, stock_spots: DataFrame,
                          count: int = 0) -> DataFrame:
    """Resolve, classify and price raw call rows (numbered or not, batch or stream); ``count`` is that of ``with_cost``.

    Prices may be too many to be sent to every task; calls are then moved to
    them.  So only what finds the price is worked out before.
    """
    calls = calls.withColumn("date", parse_day("date")).withColumnRenamed("iid", "inv_id")
    prices = daily_prices(parsed_prices(stock_spots))
    calls = with_cost(_with_stock_numbers(calls, stocks), prices, count)
    calls = with_broker_ids(_with_stock_details(calls, stocks), brokers)
    return calls.withColumn("call_status", call_status("stock", "value"))


def call_trades(call_log: DataFrame, brokers: DataFrame, stocks: DataFrame, stock_spots: DataFrame) -> DataFrame:
    """One typed, resolved and priced row per raw call."""
    return trade_rows(call_log, brokers, stocks, stock_spots).select(*CALL_TRADES_COLUMNS)


def dim_call(trades: DataFrame) -> DataFrame:
    """Date, status, cost and comment of every call."""
    return trades.select(*DIM_CALL_COLUMNS)


def fact_call(trades: DataFrame) -> DataFrame:
    """Each call linked to its investor, broker and stock."""
    return trades.select(*FACT_CALL_COLUMNS)
