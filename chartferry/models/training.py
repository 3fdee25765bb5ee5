"""Helpers for reproducible MLlib training: the same rows always produce the same model."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartferry.sources.folders import materialize
from chartferry.sources.tables import create_literal_table

ROWS_PER_PARTITION = 25_000
_MAX_PARTITIONS = 4_096
_HASH_BUCKETS = 4_096


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], min_partitions: int = 1
) -> DataFrame:
    """Repartition and sort a materialized DataFrame using only its unique keys and row count.

    Floating-point sums and seeded sampling depend on partitioning and row order, which would
    otherwise vary with the input files and the cluster size.
    """
    required_partitions = math.ceil(df.count() / ROWS_PER_PARTITION)
    num_partitions = min(max(required_partitions, min_partitions), _MAX_PARTITIONS)
    return df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)


def fit_classifier(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a logistic regression that predicts a boolean label from low-cardinality features.

    String features are treated as categorical and numeric features are used as is; null or unseen
    values contribute nothing to the score. Identical examples are first aggregated into weighted
    rows, so the optimizer iterates over a small table regardless of the input size.
    """
    label = F.col(label_col).cast("double").alias("label")
    weighted = examples.groupBy(*feature_cols, label).agg(
        F.count("*").cast("double").alias("weight")
    )
    # A pseudocount of 0.5 per class (Jeffreys prior) keeps the fit defined if a class never occurs.
    prior = create_literal_table(
        examples.sparkSession,
        [{"label": 0.0, "weight": 0.5}, {"label": 1.0, "weight": 0.5}],
        "label double, weight double",
    )
    training_data = materialize(
        weighted.unionByName(prior, allowMissingColumns=True), "training"
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=_HASH_BUCKETS,
        ),
        LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-5),
    ]
    return Pipeline(stages=stages).fit(
        repartition_deterministically(training_data, training_data.columns)
    )


def save_and_reload_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save a fitted model, overwriting any existing one, and reload it for scoring.

    A fitted model references the SparkSession through its training summary, which Spark cannot
    serialize into a task once the session has observed any metric. The reloaded model has no summary.
    """
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive-class probability as ``output_col``, rounded to six decimal places."""
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return model.transform(df).select(*df.columns, probability.alias(output_col))
