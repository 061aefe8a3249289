"""Trades that the desk filed as comments because the stock's name was misspelt.

Comparing every comment with every name grows with both.  Instead, two texts
that differ by at most two single-character edits become equal once up to two
characters are left out of each, so names and comments meet in a join on
their texts with characters left out, and only those pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskware.functions import match_key
from deskware.plans.trades import with_cost
from deskware.sources.tables import stored

MONEY = "decimal(38,4)"


def left_out(text: Column, most: int) -> Column:
    """The text and all texts left when up to ``most`` of its characters are left out."""
    found = F.array(text)
    for _ in range(most):
        shorter = F.flatten(F.transform(found, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))))
        found = F.array_distinct(F.concat(found, shorter))
    return found


def nearest_names(texts: DataFrame, stocks: DataFrame, most: int = 2) -> DataFrame:
    """The stock nearest to each ``stock_text`` and its distance in edits, for texts at most ``most`` edits away.

    ``stock_id`` is NULL when several stocks are equally near.  Texts much
    longer than any name are notes and have no variants made.
    """
    names = stocks.where(F.col("name").isNotNull()).select(match_key("name").alias("name"), "num").distinct()
    longest = names.agg(F.max(F.length("name"))).scalar()
    short = texts.where(F.length("stock_text") <= longest + most)
    index = names.select("name", "num", F.explode(left_out(F.col("name"), most)).alias("variant"))
    pairs = short.select("stock_text", F.explode(left_out(F.col("stock_text"), most)).alias("variant")).join(index, "variant").select(
        "stock_text", "name", "num").distinct()
    compared = pairs.withColumn("distance", F.levenshtein("stock_text", "name")).where(F.col("distance") <= most)
    ranked = compared.groupBy("stock_text", "distance").agg(F.min("num").alias("low"), F.max("num").alias("high"))
    best = ranked.groupBy("stock_text").agg(F.min(F.struct("distance", "low", "high")).alias("b"))
    return best.select("stock_text", "b.distance", F.when(F.col("b.low") == F.col("b.high"), F.col("b.low")).alias("stock_id"))


def recovered_trades(trades: DataFrame, stocks: DataFrame, prices: DataFrame, most: int = 2) -> DataFrame:
    """Per misspelt text: the stock meant, its calls, and their cost before and after it is known.

    ``trades`` is the trade frame, ``prices`` has one price per stock and day.
    Share counts have no cost until their stock, and so its price, is known.
    """
    calls = stored(trades.where(F.col("comments").isNotNull() & F.col("call_status").isNotNull()).select(
        match_key("comments").alias("stock_text"), "date", "value", F.col("cost").alias("before")), "commented-trades")
    nearest = nearest_names(calls.select("stock_text").distinct(), stocks, most)
    priced = with_cost(calls.join(nearest, "stock_text"), prices)
    return priced.groupBy("stock_text", "distance", "stock_id").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("before").cast(MONEY).alias("cost_before"), F.sum("cost").cast(MONEY).alias("cost_after"))
