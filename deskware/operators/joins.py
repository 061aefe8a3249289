"""Lookups with one row per key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task sorts to look them up in a large table: about 100 MB.
ROWS_PER_TASK = 500_000


def dealt_for(lookup: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """``lookup``, dealt by ``keys`` so that ``rows`` rows can be joined with it, whatever the session's number of shuffle partitions.

    Where Spark joins by a shuffle, it deals the rows to as many tasks as
    their partner has, so none sorts more than about ``ROWS_PER_TASK``.  Only
    the lookup itself is moved for that; a small one is still broadcast.
    """
    tasks = math.ceil(rows / ROWS_PER_TASK)
    if tasks <= int(lookup.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return lookup
    return lookup.repartition(tasks, *keys)


def unique_lookup(df: DataFrame, keys: Sequence[str], value: str, alias: str | None = None,
                  matches: str | None = None) -> DataFrame:
    """One row per key with its single distinct non-NULL ``value``.

    When a key carries no value or several different ones the result is
    NULL, so an ambiguous key never picks one arbitrarily.  ``matches``
    optionally names a flag telling whether the key carries any value.
    One value exactly when the smallest equals the largest, so a plain
    aggregate does it without a distinct count.
    """
    agg = df.groupBy(*keys).agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
    cols = [*keys, F.when(F.col("_low") == F.col("_high"), F.col("_low")).alias(alias or value)]
    if matches:
        cols.append(F.col("_low").isNotNull().alias(matches))
    return agg.select(*cols)
