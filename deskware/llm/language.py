"""Language identification: multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of a bounded, hash-chosen sample of labelled texts
per language.  The model is one matrix of log probabilities, n-gram buckets
by languages, which is broadcast; texts are scored batch by batch in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskware.llm.tables import prepare_workers

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
# Characters scored at once: bounds a task's memory whatever the length of the texts.
BLOCK = 1 << 18
UNKNOWN = "und"
# One multiplier per position in an n-gram and one per length; any odd 64-bit numbers do.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_probability: np.ndarray  # buckets x languages


def _blocks(text: str) -> Iterator[np.ndarray]:
    """Code points of the lower-cased text, in blocks that overlap so that no n-gram is lost."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    for start in range(0, len(points), BLOCK):
        yield points[max(0, start - max(ORDERS) + 1):start + BLOCK] if start else points[:BLOCK]


def _buckets(points: np.ndarray, order: int) -> np.ndarray:
    """Bucket of the n-gram starting at each place but the last ``order - 1``."""
    wide = points.astype(np.uint64)
    h = np.full(max(0, len(wide) - order + 1), order, dtype=np.uint64)
    for k in range(order):
        h += wide[k:k + len(h)] * _MIX[k]
    h ^= h >> np.uint64(29)
    h *= _MIX[0]
    return (h >> np.uint64(48)).astype(np.int32)


def _text_counts(text: str) -> np.ndarray:
    total = np.zeros(BUCKETS, dtype=np.int64)
    for n, points in enumerate(_blocks(text)):
        for order in ORDERS:
            # A later block begins max(ORDERS) - 1 places early; shorter n-grams there were counted before.
            grams = _buckets(points[max(ORDERS) - order if n else 0:], order)
            total += np.bincount(grams, minlength=BUCKETS)
    return total


def train(labelled: DataFrame, per_language: int = 3000) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language in ``labelled`` (doc_id, text, lang).

    The sample is fixed by a hash of the id, so reruns learn the same model.
    Rows without text or language are left out.  Without any labelled row the
    model knows no language and every text is undetermined.
    """
    prepare_workers(labelled.sparkSession)
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    found = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(found))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), dtype=np.float32))
    chance = F.lit(0.0)
    for lang in languages:
        chance = F.when(F.col("lang") == lang, F.lit(min(1.0, per_language / found[lang]))).otherwise(chance)
    place = F.shiftrightunsigned(F.xxhash64(F.lit("language sample"), "doc_id"), 11) / F.lit(float(1 << 53))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                sums[lang] = sums.get(lang, 0) + _text_counts(text)
        for lang, total in sums.items():
            at = np.nonzero(total)[0]
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": total[at]})

    counts = (rows.where(place < chance).select("lang", "text")
              .mapInPandas(count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    matrix = np.ones((BUCKETS, len(languages)))
    matrix[counts["bucket"].to_numpy(int), counts["lang"].map(languages.index).to_numpy(int)] += counts["n"].to_numpy()
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32))


def scored(texts: list[str], weights: np.ndarray) -> np.ndarray:
    """Log likelihood per n-gram of each whole text under each language."""
    out = np.zeros((len(texts), weights.shape[1]))
    for row, text in enumerate(texts):
        grams = 0
        for n, points in enumerate(_blocks(text)):
            for order in ORDERS:
                at = _buckets(points[max(ORDERS) - order if n else 0:], order)
                out[row] += weights.take(at, axis=0).sum(axis=0, dtype=np.float64)
                grams += len(at)
        out[row] /= max(1, grams)
    return out


def identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``.

    ``score`` is the posterior of the chosen language with the evidence of a
    text counted as that of at most 60 n-grams, so that long texts do not all
    score 1.  A text that is NULL or has no letter gets ``und`` and score 0.
    """
    languages = model.languages
    if not languages:
        return docs.withColumn("lang_pred", F.lit(UNKNOWN)).withColumn("score", F.lit(0.0))
    prepare_workers(docs.sparkSession)
    weights = docs.sparkSession.sparkContext.broadcast(model.log_probability)

    @F.pandas_udf("lang_pred string, score double")
    def choose(batch: pd.Series) -> pd.DataFrame:
        texts = batch.fillna("").tolist()
        evidence = scored(texts, weights.value)
        evidence *= np.minimum([[len(ORDERS) * len(t)] for t in texts], 60)
        posterior = np.exp(evidence - evidence.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        best = posterior.argmax(axis=1)
        return pd.DataFrame({"lang_pred": np.array(languages, dtype=object)[best],
                             "score": posterior[np.arange(len(best)), best]})

    def known(column: str, otherwise) -> Column:
        return F.when(F.col("_has_letter"), F.col(f"_choice.{column}")).otherwise(F.lit(otherwise))

    return (docs.withColumn("_has_letter", F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
            .withColumn("_choice", choose(F.col(text)))
            .withColumn("lang_pred", known("lang_pred", UNKNOWN))
            .withColumn("score", known("score", 0.0))
            .drop("_has_letter", "_choice"))
