"""Classifier training and model persistence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tieout.sources.scratch import checkpoint
from tieout.sources.store import VersionedFolder


def fit_classifier(
    examples: DataFrame,
    feature_columns: Sequence[str],
    label: Column,
    encoder: Transformer,
    classifier: LogisticRegression,
) -> PipelineModel:
    """Fit a logistic regression on the distinct combinations of features and label, weighted by frequency.

    This keeps the training table small regardless of the number of examples. A pseudo-count of 0.5 per class
    is added as a prior, so that single-class or empty training data still produces a model.
    """
    weighted_examples = examples.groupBy(
        *feature_columns, label.cast("double").alias("label")
    ).agg(count("*").alias("weight"))
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        col("id").alias("label"), lit(0.5).alias("weight")
    )
    training = checkpoint(
        weighted_examples.unionByName(prior, allowMissingColumns=True).fillna(0)
    )
    return Pipeline(stages=[encoder, classifier.setWeightCol("weight")]).fit(training)


def positive_class_probability() -> Column:
    """Extract the positive-class probability from a fitted classifier's output."""
    return vector_to_array(col("probability"))[1]


class ModelStore:
    """Versioned storage for a single model. Scoring always uses the latest fully saved version."""

    def __init__(self, spark: SparkSession, location: str):
        self._versions = VersionedFolder(spark, location)

    def save(self, model: PipelineModel) -> None:
        """Save the model as a new version."""
        with self._versions.new_version() as pending_version:
            model.save(pending_version.path)

    def load(self) -> PipelineModel:
        """Load the latest version of the model."""
        paths = self._versions.current_paths()
        if not paths:
            raise FileNotFoundError(f"no model is stored in {self._versions.location}")
        return PipelineModel.load(paths[-1])
