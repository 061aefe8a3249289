"""Learned views of the desk: investor segments and the chance that a call ends in a trade.

Both are Spark ML pipelines: features are assembled with built-in
expressions and the estimators train on partitioned data.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskware.functions import match_key
from deskware.sources.tables import stored

SEED = 42


def investor_features(investors: DataFrame, trades: DataFrame) -> DataFrame:
    """Per investor: income (NULL when unknown), dollars traded and number of trades (0 when none)."""
    activity = trades.where(F.col("inv_id").isNotNull()).groupBy("inv_id").agg(
        F.coalesce(F.sum("cost"), F.lit(0)).cast("double").alias("traded"),
        F.count("call_status").alias("trades"),
    )
    return investors.select("inv_id", "annual_salary").join(activity, "inv_id", "left").select(
        "inv_id",
        F.col("annual_salary").cast("double").alias("income"),
        F.coalesce("traded", F.lit(0.0)).alias("traded"),
        F.coalesce("trades", F.lit(0)).cast("double").alias("trades"),
    )


def investor_segments(investors: DataFrame, trades: DataFrame, k: int = 4) -> DataFrame:
    """Investors clustered by income, trade volume and frequency (k-means on scaled log values).

    Returns each investor's segment with its features and the distance to
    its segment's centre in the scaled space.  An unknown income stands at the
    average, so it says nothing about the segment, and stays NULL in the result.
    """
    logs = stored(investor_features(investors, trades).withColumns(
        {f"log_{c}": F.log1p(F.col(c)) for c in ("income", "traded", "trades")}
    ), "investor-features")
    average = logs.agg(F.coalesce(F.avg("log_income"), F.lit(0.0))).first()[0]
    features = logs.fillna(average, ["log_income"])
    assembler = VectorAssembler(inputCols=["log_income", "log_traded", "log_trades"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    scored = model.transform(features)
    centres = model.stages[-1].clusterCenters()
    spark = investors.sparkSession
    centre_df = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centres)], "segment int, centre array<double>")
    scored = scored.join(F.broadcast(centre_df), "segment").withColumn("_v", vector_to_array("features"))
    distance = F.sqrt(F.aggregate(
        F.zip_with("_v", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
    ))
    return scored.select(
        "inv_id", F.col("segment").cast("int").alias("segment"), "income", "traded",
        F.col("trades").cast("bigint").alias("trades"), distance.alias("distance"),
    )


def call_features(trades: DataFrame, plan: DataFrame, investors: DataFrame, states: DataFrame) -> DataFrame:
    """Per call: whether it ended in a trade, and what was known before it was made.

    The plan tells why the investor is called, their interest last time and
    the days since.  Nothing written down during or after the call is used:
    its stock, for one, is only filled in when there is a trade.
    """
    inv = investors.select("inv_id", "annual_salary", "state_id").join(
        states.select("state_id", F.col("cur").alias("currency")), "state_id", "left"
    )
    rows = trades.select("call_id", "src_seq", "inv_id", "broker_id", "date", "call_status").join(inv, "inv_id", "left").join(
        plan.select("src_seq", "reason", "interest", "days_since_contact"), "src_seq", "left")
    numbers = {"interest": F.col("interest"), "log_days": F.log1p("days_since_contact"), "log_income": F.log1p("annual_salary")}
    return rows.select(
        "call_id",
        F.col("call_status").isNotNull().cast("double").alias("label"),
        F.coalesce(F.col("broker_id").cast("string"), F.lit("unknown")).alias("broker"),
        F.coalesce(match_key("reason"), F.lit("unplanned")).alias("reason"),
        F.coalesce(F.col("currency"), F.lit("unknown")).alias("currency"),
        F.coalesce(F.month("date"), F.lit(0)).cast("string").alias("month"),
        F.coalesce(F.dayofweek("date"), F.lit(0)).cast("string").alias("weekday"),
        *[F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for name, c in numbers.items()],
        *[c.isNull().cast("string").alias(f"no_{name}") for name, c in numbers.items()],
    )


class Quality(NamedTuple):
    """How well a model does on held-out calls: area under the ROC curve (0.5 is chance) and share of trades."""

    auc: float
    base_rate: float


def trade_likelihood(trades: DataFrame, plan: DataFrame, investors: DataFrame, states: DataFrame,
                     held_out: int = 20) -> tuple[DataFrame, Quality]:
    """Logistic regression of 'the call ends in a trade', from what is known before the call.

    ``held_out`` percent of the calls, chosen by a hash of their id, are not
    learned from.  Returns every call's predicted probability with a flag for
    the held-out part, and the model's quality on that part.
    """
    features = call_features(trades, plan, investors, states)
    # Read many times in training.  Texts are hashed to places of the vector, which takes no pass over the calls.
    marked = stored(features.withColumn("held_out", F.pmod(F.xxhash64("call_id"), F.lit(100)) < held_out), "call-features")
    inputs = [c for c in features.columns if c not in ("call_id", "label")]
    hasher = FeatureHasher(inputCols=inputs, outputCol="raw", numFeatures=1 << 14)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=False)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01, standardization=False)
    model = Pipeline(stages=[hasher, scaler, lr]).fit(marked.where(~F.col("held_out")))
    scored = model.transform(marked)
    held = scored.where("held_out")
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(held)
    out = scored.select(
        "call_id", F.col("label").cast("boolean").alias("traded"),
        vector_to_array("probability")[1].alias("trade_probability"), "held_out",
    )
    return out, Quality(auc, held.agg(F.avg("label")).first()[0])
