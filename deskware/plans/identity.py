"""Investor records of one person across feeds, linked by shared email or phone.

Two records are linked when their emails (white space removed, lower case)
are equal and non-empty, or their phones (ASCII digits only, at least 7)
are equal.  Clusters are the connected components of those links.

Records sharing a key are never paired with each other: each links with the
smallest record of the key, so a key shared by a third of all records is one
aggregate, not a quadratic set of pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskware.operators import connected_components, update_from

MIN_PHONE_DIGITS = 7


def identity_keys(investors: DataFrame) -> DataFrame:
    """(inv_id, key) pairs: one per usable email and phone of each record."""
    email = F.lower(F.regexp_replace(F.col("email"), r"(?U)\s", ""))
    phone = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    emails = investors.select("inv_id", F.concat(F.lit("e:"), email).alias("key")).where(
        email.isNotNull() & (F.length(email) > 0)
    )
    phones = investors.select("inv_id", F.concat(F.lit("p:"), phone).alias("key")).where(
        phone.isNotNull() & (F.length(phone) >= MIN_PHONE_DIGITS)
    )
    return emails.unionByName(phones).distinct()


def identity_clusters(investors: DataFrame) -> DataFrame:
    """One row per investor record: ``cluster_id`` (smallest inv_id of its component) and ``size``."""
    keys = identity_keys(investors)
    low = keys.groupBy("key").agg(F.min("inv_id").alias("low"))
    found = connected_components(keys.join(low, "key").select("inv_id", "low"))
    labels = investors.select("inv_id").distinct().join(found, F.col("inv_id") == F.col("node"), "left").select(
        "inv_id", F.coalesce("component", "inv_id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "cluster_id").select("inv_id", "cluster_id", "size")


def merged_investors(investors: DataFrame, clusters: DataFrame) -> DataFrame:
    """One row per person: the record that stays, with what it lacks taken from the person's other records.

    The smallest id stays, with its own name and status.  Email, country,
    phone and income are each the first known value in order of id.
    ``records`` counts the person's records.
    """
    members = investors.join(clusters.select("inv_id", "cluster_id"), "inv_id")
    own = ["first_name", "last_name", "curr_status"]
    filled = ["email", "state_id", "phone", "annual_salary"]
    merged = members.groupBy("cluster_id").agg(
        F.min_by(F.struct(*own), "inv_id").alias("own"), F.count(F.lit(1)).alias("records"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("inv_id"))).alias(c) for c in filled])
    return merged.select(F.col("cluster_id").alias("inv_id"), "own.first_name", "own.last_name", *filled, "own.curr_status", "records")


def with_merged_ids(facts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Call facts pointing at the record that stays; missing and unknown ids stay as they are."""
    # Only records that go need a new id: a small part, as most people have one record.
    gone = clusters.where("inv_id != cluster_id").select("inv_id", "cluster_id")
    return update_from(facts, gone, ["inv_id"], {"inv_id": F.col("cluster_id")})
