"""Mixing sources to target weights.

Every document gets a random-looking but fixed key.  Within a source the
documents lie in key order; running word totals over ranges of keys find the
one range in which the source's budget ends, and running totals inside it
find the document and the word where it does.  The cut is one row per source,
so applying it to the documents moves no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskware.llm.tables import WORD, stored

# Key ranges per source: a source's ranges are summed in parallel and only one of them is sorted.
RANGE_BITS = 12


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def order_key(seed: int) -> Column:
    """Place of a document within its source; rows repeating id and text share a place."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """Give sources, in code point order with NULL last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int")))


def targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: ``share`` of all words dealt out by weight.

    No source gets more than ``most`` times its own words; what it cannot
    take goes to the others by weight.  That settles at one level of words per
    unit of weight: sources whose limit lies below the level take their limit.
    ``sources`` has one row per source: source, source_size, weight.
    """
    limit = F.col("source_size") * F.lit(float(most))
    rising = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("_limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    whole = Window.partitionBy(F.lit(0))
    levels = (sources
              .withColumn("_limit", limit)
              .withColumn("_full_at", F.col("_limit") / F.col("weight"))
              .withColumn("_budget", F.sum("source_size").over(whole) * F.lit(float(share)))
              .withColumn("_level", (F.col("_budget") - before) / left))
    level = F.max(F.when(F.col("_level") <= F.col("_full_at"), F.col("_level"))).over(whole)
    return (levels
            .withColumn("_level", level)
            .withColumn("target", F.coalesce(F.least("_limit", F.col("_level") * F.col("weight")), F.col("_limit")))
            .drop("_limit", "_full_at", "_budget", "_level"))


def cuts(sized: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """One row per source: source_size, target, whole passes, and where the last pass ends: a key and words of it.

    ``sized`` holds source, size and key per document.
    """
    piece = F.shiftright("key", 64 - RANGE_BITS)
    ranges = sized.groupBy("source", piece.alias("piece")).agg(F.sum("size").alias("words"))
    sources = targets(cyclic_weights(
        ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights), share, most)
    plan = (sources
            .withColumn("passes", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
            .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    along = Window.partitionBy("source").orderBy("piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ending = (ranges.withColumn("upto", F.sum("words").over(along)).alias("r")
              .join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
              .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest")))
              .select("r.source", "piece", "rest", (F.col("upto") - F.col("words")).alias("before")))
    inside = (sized.withColumn("piece", piece).alias("s")
              .join(ending.alias("e"), F.col("s.source").eqNullSafe(F.col("e.source"))
                    & (F.col("s.piece") == F.col("e.piece")))
              .groupBy("s.source", "key")
              .agg(F.count("*").alias("tied"), F.sum("size").alias("words"),
                   F.first("rest").alias("rest"), F.first("before").alias("before")))
    upto = F.col("before") + F.sum("words").over(Window.partitionBy("source").orderBy("key"))
    last = (inside.withColumn("upto", upto)
            .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("words") <= F.col("rest")))
            .select("source", F.col("key").alias("cut_key"),
                    F.round((F.col("rest") - F.col("upto") + F.col("words")) / F.col("tied")).cast("long")
                    .alias("cut_words")))
    return (plan.alias("p").join(last.alias("l"), F.col("p.source").eqNullSafe(F.col("l.source")), "left")
            .select("p.source", "source_size", "target", "passes", "cut_key", "cut_words"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
          seed: int = 17) -> DataFrame:
    """``docs`` with size, source_size, target, ``taken`` words and whole ``copies``.

    A source is read in key order, as often as its target asks for; the last
    pass ends inside the document where the budget is used up, so a source's
    ``taken`` words equal its target to the word.  ``copies`` rounds that one
    document up or down for users who mix whole documents.  A NULL or empty
    text has no words and is never taken.  NULL sources form one source.  The
    same rows always give the same mix, whatever their order or partitioning.
    """
    keyed = docs.withColumn("size", word_count()).withColumn("key", order_key(seed))
    sized = stored(keyed.select("source", "size", "key"), "mix-sizes")
    cut = stored(cuts(sized, weights, share, most), "mix-cuts")
    own = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken", "copies", "key")]
    last_pass = (F.when(F.col("key") < F.col("cut_key"), F.col("size"))
                 .when(F.col("key") == F.col("cut_key"), F.least("cut_words", "size")).otherwise(0))
    full = F.col("passes") * F.col("size")
    copies = F.when(F.col("size") > 0, F.col("passes") + (2 * last_pass >= F.col("size")).cast("long")).otherwise(0)
    return (keyed.alias("d").join(cut.alias("c"), F.col("d.source").eqNullSafe(F.col("c.source")))
            .select(*(F.col(f"d.`{c}`") for c in own), "size", "source_size", "target",
                    (full + last_pass).alias("taken"), copies.alias("copies")))
