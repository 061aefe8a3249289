"""Shards of near-equal bytes by Karmarkar-Karp differencing.

Rows with equal texts form a group that stays in one shard.  Each task
divides its groups over the shards by differencing: it keeps combining the
two partial partitions with the largest spread, the largest shard of one with
the smallest of the other.  What each task arrives at is again a partial
partition, one total per shard, and the same step combines those of all tasks.
Only these totals (tasks x shards) reach the session.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskware.llm.tables import stored

# Ranges numbered in parallel within a shard when its rows get their slots.
SLOT_RANGES = 512


def differenced(parts: np.ndarray) -> np.ndarray:
    """Combine partial partitions into one; ``parts`` has a row for each and a column per shard.

    Returns, in the same shape, the final shard of every column of every part.
    """
    n, k = parts.shape
    order = np.argsort(-parts, axis=1, kind="stable")
    sums = list(np.take_along_axis(parts, order, axis=1))
    heap = [(int(s[-1]) - int(s[0]), i) for i, s in enumerate(sums)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        joint = sums[a] + sums[b][::-1]
        sums[a] = sums[b] = None
        by_size = np.argsort(-joint, kind="stable")
        joint = joint[by_size]
        merges.append((a, b, by_size))
        heapq.heappush(heap, (int(joint[-1]) - int(joint[0]), len(sums)))
        sums.append(joint)
    places: list = [None] * len(sums)
    if places:
        places[-1] = np.arange(k)
    for node in range(len(sums) - 1, n - 1, -1):
        a, b, by_size = merges[node - n]
        whole = np.empty(k, dtype=np.int64)
        whole[by_size] = places[node]
        places[a], places[b] = whole, whole[::-1]
        places[node] = None
    final = np.empty((n, k), dtype=np.int64)
    for i in range(n):
        final[i, order[i]] = places[i]
    return final


def _dealt(batches: Iterator[pd.DataFrame], shards: int) -> Iterator[pd.DataFrame]:
    """Divide one task's groups, a batch at a time, keeping only the totals so far."""
    totals = np.zeros(shards, dtype=np.int64)
    task = TaskContext.get().partitionId()
    for batch in batches:
        sizes = batch["bytes"].to_numpy(np.int64)
        single = np.zeros((len(sizes), shards), dtype=np.int64)
        single[:, 0] = sizes
        column = differenced(single)[:, 0]
        own = np.zeros(shards, dtype=np.int64)
        np.add.at(own, column, sizes)
        # The batch's largest share goes where the task has least so far.
        place = np.empty(shards, dtype=np.int64)
        place[np.argsort(-own, kind="stable")] = np.argsort(totals, kind="stable")
        np.add.at(totals, place, own)
        yield pd.DataFrame({"digest": batch["digest"], "bytes": sizes, "task": task, "part": place[column]})


def sharded(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) in a shard: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus 8.  A NULL text has no bytes and
    counts as equal to an empty one.  Groups are never split, so a group
    larger than an even share fills a shard of its own.  ``slot`` numbers the
    rows of a shard from 0 without gaps, by range of the id's hash, then by id.
    """
    body = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select("doc_id", (F.octet_length(body) + 8).cast("long").alias("size"),
                              F.crc32(body.cast("binary")).alias("text_crc32"), F.unhex(F.md5(body.cast("binary"))).alias("digest")),
                  "shard-sizes")
    groups = rows.groupBy("digest").agg(F.sum("size").alias("bytes"))
    dealt = stored(groups.sortWithinPartitions(F.desc("bytes"), "digest").mapInPandas(
        lambda batches: _dealt(batches, shards), "digest binary, bytes long, task int, part int"), "shard-groups")

    totals = dealt.groupBy("task", "part").agg(F.sum("bytes").alias("bytes")).toPandas()
    table = totals.pivot(index="task", columns="part", values="bytes").reindex(columns=range(shards)).fillna(0)
    final = differenced(table.to_numpy(np.int64))
    shard_of = docs.sparkSession.createDataFrame(
        [(int(t), p, int(final[i, p])) for i, t in enumerate(table.index) for p in range(shards)],
        "task int, part int, shard int")
    placed = stored(rows.join(dealt.join(F.broadcast(shard_of), ["task", "part"]).select("digest", "shard"), "digest")
                    .select("doc_id", "size", "text_crc32", "shard",
                            F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_RANGES)).cast("int").alias("range")), "shard-rows")

    earlier = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("shard", "range").count()
               .select("shard", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    within = F.row_number().over(Window.partitionBy("shard", "range").orderBy("doc_id", "text_crc32"))
    return (placed.withColumn("within", within).join(offsets, ["shard", "range"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("within") - 1).alias("slot")))
