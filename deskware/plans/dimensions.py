"""Lookup tables and dimensions built from the roster, stock and investor feeds."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskware import config
from deskware.functions import email_provider, first_name, last_name, match_key, parse_day
from deskware.operators import assign_keys, unique_lookup

INVESTOR_COLUMNS = ["inv_id", "first_name", "last_name", "email", "state_id", "phone", "annual_salary", "curr_status"]


# ---------------------------------------------------------------- providers

def email_providers(past_investors: DataFrame) -> DataFrame:
    """Distinct email providers (lower case) of past investors' emails that have one."""
    return (
        past_investors.select(email_provider("email").alias("provider"))
        .where(F.col("provider").isNotNull())
        .distinct()
    )


def approved_providers(past_investors: DataFrame, manual: Sequence[str] = config.MANUAL_PROVIDERS) -> DataFrame:
    """The allow-list: providers of past investors plus the manually approved ones, once each."""
    spark = past_investors.sparkSession
    extra = spark.createDataFrame([(m.lower(),) for m in manual], "provider string")
    return email_providers(past_investors).unionByName(extra).distinct()


# ---------------------------------------------------------- prices and rates

def parsed_prices(stock_spots: DataFrame) -> DataFrame:
    """Price rows with the day parsed: stock_id, date, value."""
    return stock_spots.select(F.col("num").alias("stock_id"), parse_day("time").alias("date"), F.col("value"))


def price_table(stock_spots: DataFrame, start: int = config.STOCKSPOT_ID_START) -> DataFrame:
    """Daily prices keyed from ``start`` in (date, stock_id, value) order, NULLs first.

    Repeated rows are kept.  Keys are numbered per day in parallel: a day
    holds at most one row per listed stock and repeat.
    """
    keyed = assign_keys(parsed_prices(stock_spots), ["date", "stock_id", "value"], "stockspot_id", start,
                        bucket_by=F.unix_date(F.col("date")))
    return keyed.select("stockspot_id", "stock_id", "date", "value")


def daily_prices(prices: DataFrame) -> DataFrame:
    """The price of a stock on a day: its one distinct non-NULL value, else NULL.

    Input has stock_id, date and value, as ``parsed_prices`` gives.  A stock-day with no
    value or several different values has no price.
    """
    dated = prices.where(F.col("stock_id").isNotNull() & F.col("date").isNotNull())
    return unique_lookup(dated, ["stock_id", "date"], "value", "price").where(F.col("price").isNotNull())


def exchange_rate_table(exchange_rates: DataFrame, start: int = config.EXRATE_ID_START) -> DataFrame:
    """Daily shekel and euro rates keyed from ``start`` in (date, s_to_d, e_to_d) order."""
    rows = exchange_rates.select(parse_day("date").alias("date"), "s_to_d", "e_to_d")
    keyed = assign_keys(rows, ["date", "s_to_d", "e_to_d"], "exrate_id", start,
                        bucket_by=F.unix_date(F.col("date")))
    return keyed.select("exrate_id", "date", "s_to_d", "e_to_d")


def daily_rates(rates: DataFrame) -> DataFrame:
    """One row per day: each rate is the day's one distinct non-NULL value, else NULL."""
    dated = rates.where(F.col("date").isNotNull())
    s = unique_lookup(dated, ["date"], "s_to_d")
    e = unique_lookup(dated, ["date"], "e_to_d")
    return s.join(e, "date")


# ------------------------------------------------------------------- states

def _dialling_code(state_name: Column, codes: Mapping[str, str]) -> Column:
    expr = None
    for country, code in codes.items():
        expr = F.when(state_name == country, F.lit(code)) if expr is None else expr.when(state_name == country, F.lit(code))
    return expr.otherwise(state_name) if expr is not None else state_name


def states_table(past_investors: DataFrame, codes: Mapping[str, str] = config.DIALLING_CODES,
                 start: int = config.STATE_ID_START) -> DataFrame:
    """Countries of past investors with currency and dialling code.

    One row per distinct (country, currency) match key; ids follow the
    country name then the currency.  A country with two currencies gives two
    rows, which ``check_keys`` reports.  The set of countries is bounded, so
    numbering them in one task is safe.
    """
    pairs = (
        past_investors.where(F.col("state").isNotNull())
        .select(match_key("state").alias("state_name"), match_key("cur").alias("cur"))
        .distinct()
    )
    keyed = assign_keys(pairs, ["state_name", "cur"], "state_id", start, bounded=True)
    return keyed.select("state_id", "state_name", "cur", _dialling_code(F.col("state_name"), codes).alias("phone_code"))


def state_ids(states: DataFrame) -> DataFrame:
    """Country name -> id, NULL when the name is on several rows."""
    return unique_lookup(states, ["state_name"], "state_id")


def _with_state_id(df: DataFrame, key: Column, states: DataFrame) -> DataFrame:
    table = state_ids(states).withColumnRenamed("state_name", "_state_key")
    return df.withColumn("_state_key", key).join(table, "_state_key", "left").drop("_state_key")


# ---------------------------------------------------------------- investors

def past_investor_rows(past_investors: DataFrame, states: DataFrame) -> DataFrame:
    """Past investors conformed to the investor dimension, status 'past'."""
    rows = past_investors.select(
        F.col("num").alias("inv_id"),
        first_name("name").alias("first_name"),
        last_name("name").alias("last_name"),
        "email",
        "phone",
        "annual_salary",
        F.lit("past").alias("curr_status"),
        F.col("state"),
    )
    return _with_state_id(rows, match_key("state"), states).select(*INVESTOR_COLUMNS)


def largest_past_id(past_investors: DataFrame) -> Column:
    """The largest past investor number (or the empty-book default), as a scalar subquery."""
    return past_investors.agg(F.coalesce(F.max("num"), F.lit(config.EMPTY_INVESTOR_MAX))).scalar()


def _alias_state(key: Column, aliases: Mapping[str, str]) -> Column:
    expr = key
    for demonym, country in aliases.items():
        expr = F.when(key == demonym, F.lit(country)).otherwise(expr)
    return expr


def new_investor_rows(new_investors: DataFrame, past_investors: DataFrame, states: DataFrame,
                      aliases: Mapping[str, str] = config.STATE_ALIASES) -> DataFrame:
    """The second investor feed conformed: ids after past investors in feed order, status 'new'.

    Phones stay raw here; ``normalized_phones`` rewrites them.
    """
    keyed = assign_keys(new_investors, ["src_seq"], "inv_id", largest_past_id(past_investors) + 1)
    rows = keyed.select(
        "inv_id",
        first_name("investor_name").alias("first_name"),
        last_name("investor_name").alias("last_name"),
        "email",
        "phone",
        F.col("income").alias("annual_salary"),
        F.lit("new").alias("curr_status"),
        "state",
    )
    key = _alias_state(match_key("state"), aliases)
    return _with_state_id(rows, key, states).select(*INVESTOR_COLUMNS)


def normalize_phone(phone: Column, state_name: Column, phone_code: Column,
                    local_country: str = config.LOCAL_FORMAT_COUNTRY) -> Column:
    """International form ``code-tail`` of a local phone; NULL when the state is unknown.

    In the local-format country the tail is characters 2-3 and 5 onward
    (the trunk zero and the dash dropped); elsewhere the whole phone.  A NULL
    phone gives the bare prefix.
    """
    tail = F.when(state_name == local_country, F.concat(F.substring(phone, 2, 2), phone.substr(F.lit(5), F.length(phone)))).otherwise(phone)
    return F.when(phone_code.isNotNull(), F.concat(phone_code, F.lit("-"), F.coalesce(tail, F.lit(""))))


def with_normalized_phones(new_rows: DataFrame, states: DataFrame) -> DataFrame:
    """Rewrite the phones of conformed new investors that have a known state."""
    codes = states.select(F.col("state_id").alias("_sid"), F.col("state_name").alias("_sname"), F.col("phone_code").alias("_code"))
    joined = new_rows.join(codes, new_rows["state_id"] == codes["_sid"], "left")
    phone = F.coalesce(normalize_phone(F.col("phone"), F.col("_sname"), F.col("_code")), F.col("phone"))
    return joined.withColumn("phone", phone).select(*new_rows.columns)


def normalized_phones(new_investors: DataFrame, past_investors: DataFrame, states: DataFrame) -> DataFrame:
    """inv_id and international phone of every new investor."""
    rows = new_investor_rows(new_investors, past_investors, states)
    return with_normalized_phones(rows, states).select("inv_id", "phone")


def dim_investor(past_investors: DataFrame, new_investors: DataFrame, states: DataFrame) -> DataFrame:
    """Past and new investors in one id sequence, new investors' phones normalized.

    No de-duplication across feeds: a person in both is two rows.
    """
    past = past_investor_rows(past_investors, states)
    new = with_normalized_phones(new_investor_rows(new_investors, past_investors, states), states)
    return past.unionByName(new)


def new_investors_mart(investors: DataFrame) -> DataFrame:
    """Investors whose status is new, all dimension columns, for sales team managers."""
    return investors.where(F.col("curr_status") == "new")


# ------------------------------------------------------ brokers and stocks

def dim_broker(brokers: DataFrame) -> DataFrame:
    """One row per broker id with split name and parsed birth date.

    A broker listed in two teams is one row; when its rows differ, the row
    with the lowest manager id wins.
    """
    picked = brokers.where(F.col("num").isNotNull()).groupBy("num").agg(
        F.min_by(F.struct("name", "bdate"), F.struct("managerid", "name", "bdate")).alias("r")
    )
    return picked.select(
        F.col("num").alias("broker_id"),
        first_name("r.name").alias("first_name"),
        last_name("r.name").alias("last_name"),
        parse_day("r.bdate").alias("bdate"),
    )


def dim_sales_team(brokers: DataFrame) -> DataFrame:
    """One team per distinct manager; a team is named by its manager's broker id."""
    return brokers.where(F.col("managerid").isNotNull()).select(F.col("managerid").alias("team_id")).distinct()


def broker_team_bridge(brokers: DataFrame) -> DataFrame:
    """Team membership pairs; a broker in two teams has two rows."""
    return (
        brokers.where(F.col("managerid").isNotNull())
        .select(F.col("managerid").alias("team_id"), F.col("num").alias("broker_id"))
        .distinct()
    )


def dim_stock(stocks: DataFrame) -> DataFrame:
    """Stock id, name and type exactly as listed."""
    return stocks.select(F.col("num").alias("stock_id"), F.col("name").alias("stock_name"), F.col("type").alias("stock_type"))
