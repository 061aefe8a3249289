"""Nearest neighbours by inner product over randomly rotated one-bit codes.

A vector is rotated at random and only the sign of each coordinate is kept.
With two numbers per vector the signs give an unbiased estimate of its inner
product with any query, and a bound on the estimate's error.  A search
rounds each rotated query to a few bits per coordinate, so that estimates come
from counting the bits that packed words have in common, and computes true
inner products only for vectors whose upper bound reaches the best found so
far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskware.llm.tables import stored

# Queries and vectors that meet in one cell.  Each vector travels once per block of queries and
# each query once per block of vectors, so larger blocks move less data.
QUERY_BLOCK = 8192
VECTOR_BLOCK = 8192
# More cells than this share tasks.
MAX_TASKS = 20_000
# Bits kept of each coordinate of a rotated query.
QUERY_BITS = 4
# Vectors whose products set the bar in each batch, for each neighbour wanted.
PROBED = 16
# Width of the error bound in standard deviations.
CONFIDENCE = 3.0


def usable(vector: str) -> Column:
    """Whether a vector is there, has only finite components and is not all zero."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(size: int, seed: int) -> np.ndarray:
    turned, upper = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return (turned * np.sign(np.diag(upper))).astype(np.float32)


def coded(vectors: DataFrame, size: int, seed: int = 7) -> DataFrame:
    """The index: vec_id, vector, packed sign bits ``code``, ``scale`` and ``error`` per row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn = rotation(size, seed)
        for batch in batches:
            if not len(batch):
                continue
            rows = np.stack(batch["vector"].to_numpy()).astype(np.float64)
            length = np.linalg.norm(rows, axis=1)
            turned = (rows / length[:, None]) @ turn
            # How well the signs alone point in the vector's direction.
            fit = np.abs(turned).sum(axis=1) / np.sqrt(size)
            spread = np.sqrt(np.maximum(0, 1 - fit ** 2)) / fit / np.sqrt(max(1, size - 1))
            yield pd.DataFrame({
                "vec_id": batch["vec_id"], "vector": batch["vector"],
                "code": [c.tobytes() for c in _packed(turned > 0)],
                "scale": length / fit / np.sqrt(size), "error": length * (CONFIDENCE * spread + 1e-5)})

    return vectors.select("vec_id", "vector").mapInPandas(
        run, "vec_id long, vector array<float>, code binary, scale double, error double")


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as packed bytes, filled up to whole 64-bit words."""
    return np.packbits(np.pad(bits, ((0, 0), (0, -bits.shape[1] % 64))), axis=1)


class _Search:
    """The best candidates so far of one block of queries."""

    def __init__(self, queries: pd.DataFrame, size: int, seed: int, count: int):
        self.ids = queries["vec_id"].to_numpy(np.int64)
        self.vectors = np.stack(queries["vector"].to_numpy()).astype(np.float64)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.directions = (self.vectors / self.lengths[:, None]).astype(np.float32)
        turned = self.vectors @ rotation(size, seed)
        self.low = turned.min(axis=1)
        self.step = np.maximum(np.ptp(turned, axis=1), np.finfo(float).tiny) / (2 ** QUERY_BITS - 1)
        levels = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.uint8)
        rounded = self.low[:, None] + self.step[:, None] * levels
        self.total = rounded.sum(axis=1)
        self.rounding = CONFIDENCE * np.linalg.norm(turned - rounded, axis=1)
        # Per query one packed row for each bit of its levels: words x bits x 1.
        self.planes = np.stack([_packed(levels >> k & 1).view("<u8") for k in range(QUERY_BITS)], axis=2)[..., None]
        self.count = count
        self.found = [(np.empty(0), np.empty(0, dtype=np.int64)) for _ in self.ids]

    def add(self, batch: pd.DataFrame) -> None:
        ids = batch["vec_id"].to_numpy(np.int64)
        rows = np.stack(batch["vector"].to_numpy()).astype(np.float32)
        # Products in single precision are off by less than this for a query of length 1.
        blur = rows.shape[1] * np.finfo(np.float32).eps * np.linalg.norm(rows.astype(np.float64), axis=1).max()
        codes = np.frombuffer(b"".join(batch["code"]), dtype="<u8").reshape(len(ids), 1, -1).T.copy()
        ones = np.bitwise_count(codes).sum(axis=(0, 1), dtype=np.float32)
        scale = batch["scale"].to_numpy()
        spread, rounding = batch["error"].to_numpy() ** 2, scale ** 2
        weights = 2.0 ** np.arange(QUERY_BITS, dtype=np.float32)
        for q, planes in enumerate(self.planes):
            # Sum of the query's levels where the vector's sign is positive, from common bits alone.
            levels = weights @ np.bitwise_count(codes & planes).sum(axis=0, dtype=np.float32)
            about = (2 * (self.low[q] * ones + self.step[q] * levels) - self.total[q]) * scale
            slack = np.sqrt(spread * self.lengths[q] ** 2 + rounding * self.rounding[q] ** 2)
            scores, near = self.found[q]
            query, known = self.directions[q], scores / self.lengths[q]
            # Products with the highest estimates set the bar for all others.
            first = PROBED * self.count
            high = np.argpartition(about, -first)[-first:] if len(ids) > first else np.arange(len(ids))
            high = high[ids[high] != self.ids[q]]
            floor = (self._bar(np.append(known, rows[high] @ query)) - blur) * self.lengths[q]
            at = np.flatnonzero((about + slack >= floor) & (ids != self.ids[q]))
            products = rows[at] @ query
            at = at[products >= self._bar(np.append(known, products)) - 2 * blur]
            scores = np.append(scores, (rows[at] * self.vectors[q]).sum(axis=1))
            near = np.append(near, ids[at])
            best = np.lexsort((near, -scores))[:self.count]
            self.found[q] = scores[best], near[best]

    def _bar(self, scores: np.ndarray) -> float:
        """The lowest score that is still among the best."""
        return np.partition(scores, -self.count)[-self.count] if len(scores) >= self.count else -np.inf

    def result(self) -> pd.DataFrame:
        counts = [len(near) for _, near in self.found]
        return pd.DataFrame({"query_id": np.repeat(self.ids, counts),
                             "vec_id": np.concatenate([near for _, near in self.found]),
                             "score": np.concatenate([scores for scores, _ in self.found])})


def nearest(vectors: DataFrame, is_query: Column, count: int = 20, seed: int = 7) -> DataFrame:
    """The ``count`` nearest rows of ``vectors`` (vec_id, vector) to each row where ``is_query`` holds.

    Returns query_id, rank from 1, vec_id and score, the inner product in
    double precision; ties go to the smaller vec_id.  Rows without an id, and
    vectors that are NULL, zero, not finite or of another length than most,
    take no part.  A query repeated under one id is searched once, and rows
    under the query's own id are no candidates.
    """
    sound = vectors.where(F.col("vec_id").isNotNull() & usable("vector"))
    lengths = sound.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = lengths["size"] if lengths else 1
    index = stored(coded(sound.where(F.size("vector") == size), size, seed), "vector-codes")
    queries = index.where(is_query).dropDuplicates(["vec_id"])
    rows, asked = index.count(), queries.count()
    across, down = -(-asked // QUERY_BLOCK) or 1, -(-rows // VECTOR_BLOCK) or 1
    tasks = min(across * down, MAX_TASKS)

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks))

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))

    # Each block of queries meets each block of vectors in one cell; the queries come first in it.
    columns = ["cell", "candidate", "vec_id", "vector", "code", "scale", "error"]
    asking = (queries.withColumn("row", every(down)).withColumn("cell", F.col("row") * across + block(across))
              .withColumn("candidate", F.lit(False)).select(columns))
    offered = (index.withColumn("column", every(across)).withColumn("cell", block(down) * across + F.col("column"))
               .withColumn("candidate", F.lit(True)).select(columns))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, asked, search = None, [], None
        for batch in batches:
            for (place, candidate), part in batch.groupby(["cell", "candidate"], sort=False):
                if place != cell:
                    if search:
                        yield search.result()
                    cell, asked, search = place, [], None
                if not candidate:
                    asked.append(part)
                elif asked:
                    search = search or _Search(pd.concat(asked), size, seed, count)
                    search.add(part)
        if search:
            yield search.result()

    found = (asking.unionByName(offered).repartitionById(tasks, F.pmod("cell", F.lit(tasks)).cast("int"))
             .sortWithinPartitions("cell", "candidate")
             .mapInPandas(run, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
