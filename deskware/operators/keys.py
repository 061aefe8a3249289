"""Gap-free surrogate keys and dense ranks without a single-partition sort.

A global ``row_number()`` or ``dense_rank()`` with no partition moves every
row into one task.  Both operators here split the rows into buckets that
preserve the order, number the rows inside each bucket in parallel, and add
the count of all earlier buckets.  Only the per-bucket counts, one row per
bucket, meet in one place.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.ml.feature import Bucketizer

from deskware.session import cores


# Rows one bucket aims at, the fewest rows worth a bucket of their own, and
# the most buckets one key assignment uses.
ROWS_PER_BUCKET = 500_000
MIN_ROWS_PER_BUCKET = 10_000
MAX_BUCKETS = 20_000

_BUCKET = "_key_bucket"
_ROW = "_key_row"
_OFFSET = "_key_offset"


def _numeric(df: DataFrame, column: str) -> Column:
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(column))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(column).cast("timestamp"))
    if isinstance(dtype, T.NumericType):
        return F.col(column)
    raise TypeError(f"cannot bucket by {column} of type {dtype.simpleString()}; pass bucket_by")


def _quantile_splits(df: DataFrame, numeric: Column, rows_per_bucket: int) -> list[float]:
    """Split points giving buckets of about equal size: enough to use every core,
    and finer when the data outgrows ``rows_per_bucket``.  One pass over the
    key column, a second only when the data is large."""
    slots = cores(df.sparkSession)
    probe = df.select(numeric.cast("double").alias("_q"))

    def quantiles(buckets: int) -> list[float]:
        probs = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
        accuracy = max(10_000, 10 * buckets)
        return probe.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("_q", probs, accuracy).alias("q")).first()

    first = quantiles(slots) if slots > 1 else None
    rows = first["n"] if first else probe.count()
    wanted = min(MAX_BUCKETS, max(math.ceil(rows / rows_per_bucket), min(slots, math.ceil(rows / MIN_ROWS_PER_BUCKET))))
    if wanted <= 1:
        return []
    points = first["q"] if first and wanted <= slots else quantiles(wanted)["q"]
    return sorted({x for x in (points or []) if x is not None and math.isfinite(x)})


def _with_quantile_bucket(df: DataFrame, column: str, rows_per_bucket: int) -> tuple[DataFrame, int]:
    """Add an order-preserving bucket of a numeric or date column, split at its quantiles."""
    numeric = _numeric(df, column)
    splits = _quantile_splits(df, numeric, rows_per_bucket)
    if not splits:
        return df.withColumn(_BUCKET, F.lit(0)), 1
    # NULL sorts first, so it joins the lowest bucket.
    staged = df.withColumn("_bucket_in", F.coalesce(numeric.cast("double"), F.lit(-math.inf)))
    bucketizer = Bucketizer(splits=[-math.inf, *splits, math.inf], inputCol="_bucket_in", outputCol="_bucket_out")
    out = (
        bucketizer.transform(staged)
        .withColumn(_BUCKET, F.col("_bucket_out").cast("int"))
        .drop("_bucket_in", "_bucket_out")
    )
    return out, len(splits) + 1


def _start(start: int | Column) -> Column:
    return start if isinstance(start, Column) else F.lit(start)


def _number_in_one_task(df: DataFrame, order_by: Sequence[str | Column], name: str, start: int | Column) -> DataFrame:
    return df.withColumn(name, (_start(start) - 1 + F.row_number().over(Window.orderBy(*order_by))).cast("long"))


def assign_keys(df: DataFrame, order_by: Sequence[str | Column], name: str, start: int | Column = 1, *,
                bucket_by: Column | None = None, rows_per_bucket: int = ROWS_PER_BUCKET,
                bounded: bool = False) -> DataFrame:
    """Add ``name``: consecutive integers from ``start`` following ``order_by``.

    ``start`` may be a column, such as a scalar subquery over another table.
    Rows that tie on the whole order get consecutive keys in either order.
    ``bucket_by`` must never decrease along the order (NULL counts as the
    smallest) and must take a bounded number of values, such as days or
    orders of magnitude: the per-bucket counts are broadcast.  When omitted
    the first order column, numeric or a date and sorted ascending, is split
    at its approximate quantiles into at most ``MAX_BUCKETS`` buckets.
    ``bounded=True`` declares an input whose size has a fixed bound (such as
    the list of countries); it is numbered in one task.
    """
    if bounded:
        return _number_in_one_task(df, order_by, name, start)
    if bucket_by is None:
        first = order_by[0]
        if not isinstance(first, str):
            raise TypeError("pass bucket_by when the first order key is an expression")
        bucketed, buckets = _with_quantile_bucket(df, first, rows_per_bucket)
        if buckets == 1:
            # Too few rows (or cores) to be worth splitting.
            return _number_in_one_task(df, order_by, name, start)
        # Each bucket gets a partition of its own, which the numbering window reuses.  Hashing would put
        # several into one, whose sort then takes as many times the memory.
        bucketed = bucketed.repartitionById(buckets, _BUCKET)
    else:
        bucketed = df.withColumn(_BUCKET, F.coalesce(bucket_by.cast("long"), F.lit(-(1 << 62))))
    numbered = bucketed.withColumn(_ROW, F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order_by)))
    # The counts read only the bucket column: keys are assigned to raw feeds,
    # which are cheap to read again, and cheaper than sharing one shuffle of
    # every column.
    counts = bucketed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per bucket: the only step that sees all buckets together.
    offsets = counts.select(
        _BUCKET,
        F.coalesce(
            F.sum("_rows").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    # One row per bucket, a bound the bucket function guarantees.
    keyed = numbered.join(F.broadcast(offsets), _BUCKET)
    return keyed.withColumn(name, (_start(start) + F.col(_OFFSET) + F.col(_ROW) - 1).cast("long")).drop(
        _BUCKET, _ROW, _OFFSET
    )


def _log_bucket(value: Column) -> Column:
    """Monotone bucket of a number: about 100 buckets per power of ten on each side of zero."""
    v = value.cast("double")
    magnitude = F.floor(F.log10(F.abs(v)) * 100).cast("long") + F.lit(1_000_000)
    return F.when(v > 0, magnitude).when(v < 0, -magnitude).otherwise(F.lit(0))


def dense_rank(df: DataFrame, value: str, name: str, descending: bool = True, nulls_last: bool = True) -> DataFrame:
    """Add ``name``: the dense rank of ``value`` over all rows of ``df``.

    Rows are bucketed by the value's order of magnitude (about 100 buckets
    per power of ten, a bounded set needing no statistics), ranked densely
    inside their bucket in parallel, and shifted by the number of distinct
    values in all earlier buckets.  Only one row per bucket meets in one
    place.  Equal values share a rank; NULL ranks after (or before) every
    number.

    The input is read twice: for the ranks and for the per-bucket counts.
    The count is taken as the largest struct of (rank, every column), which
    is the largest rank but reads every column, so both reads are the same
    plan and Spark computes the input once and shares its shuffle.
    """
    col = F.col(value)
    bucket = _log_bucket(col)
    if descending:
        bucket = -bucket
    null_bucket = F.lit((1 << 40) if nulls_last else -(1 << 40))
    if descending:
        order = col.desc_nulls_last() if nulls_last else col.desc_nulls_first()
    else:
        order = col.asc_nulls_last() if nulls_last else col.asc_nulls_first()
    bucketed = df.withColumn(_BUCKET, F.when(col.isNull(), null_bucket).otherwise(bucket))
    ranked = bucketed.withColumn(_ROW, F.dense_rank().over(Window.partitionBy(_BUCKET).orderBy(order)))
    everything = F.struct(F.col(_ROW), *[F.col(c) for c in df.columns])
    distinct_per_bucket = ranked.groupBy(_BUCKET).agg(F.max(everything)[_ROW].alias("_values"))
    offsets = distinct_per_bucket.select(
        _BUCKET,
        F.coalesce(
            F.sum("_values").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    # One row per magnitude bucket: a bounded broadcast.
    out = ranked.join(F.broadcast(offsets), _BUCKET)
    return out.withColumn(name, (F.col(_OFFSET) + F.col(_ROW)).cast("int")).drop(_BUCKET, _ROW, _OFFSET)
