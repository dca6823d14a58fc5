"""Return-risk model: each clean order's probability of being returned.

A Spark ML pipeline (category indexing, one-hot encoding, a logistic
regression) learns from payment method, city tier, category, discount,
quantity and rating. Training is distributed (each optimiser step is one
tree-aggregate over the partitions), and scoring is a row-wise transform,
so both grow with the cluster. Orders are split into training and
held-out sets by a hash of the order id, so the split is stable across
reruns and partitionings; the held-out rows measure the model's quality.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import materialize

CATEGORICAL = ("payment_method", "city_tier", "category")
NUMERIC = ("discount_pct", "quantity", "rating")
HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def _features(enriched: DataFrame) -> DataFrame:
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(HOLDOUT_BUCKETS))
    return enriched.select(
        "order_id",
        *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in CATEGORICAL],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMERIC],
        F.col("returned").cast("double").alias("label"),
        F.when(bucket == 0, F.lit("holdout")).otherwise(F.lit("train")).alias("split"))


def risk_pipeline(reg_param: float = 0.0, max_iter: int = 50) -> Pipeline:
    """Indexing, one-hot encoding and logistic regression as one pipeline."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
                for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(NUMERIC),
                                outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label",
                               regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def _fit(features: DataFrame, reg_param: float) -> PipelineModel:
    return risk_pipeline(reg_param).fit(features.filter(F.col("label").isNotNull() & (F.col("split") == "train")))


def fit_return_risk(enriched: DataFrame, reg_param: float = 0.0) -> PipelineModel:
    """Fit the pipeline on the training split of clean orders with a known outcome."""
    return _fit(_features(enriched), reg_param)


def _score(model: PipelineModel, features: DataFrame) -> DataFrame:
    return model.transform(features).select(
        "order_id", *CATEGORICAL, *NUMERIC,
        F.col("label").cast("int").alias("returned"),
        vector_to_array("probability")[1].alias("return_probability"),
        "split")


def score_returns(model: PipelineModel, enriched: DataFrame) -> DataFrame:
    """Return probability of every clean order.

    Columns: order_id, payment_method, city_tier, category, discount_pct,
    quantity, rating, returned, return_probability, split.
    """
    return _score(model, _features(enriched))


def return_risk_scores(enriched: DataFrame, reg_param: float = 0.0) -> DataFrame:
    """Fit on the training split and score every clean order.

    The features are stored once, since fitting reads them several times.
    """
    features = materialize(_features(enriched), name="risk-features")
    return _score(_fit(features, reg_param), features)
