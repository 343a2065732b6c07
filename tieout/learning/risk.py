"""Predict the risk that a request never reaches the ledger, using only features from the downstream system."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, struct, when

from tieout.functions.dates import micros_between
from tieout.functions.text import is_valid_key
from tieout.learning.models import fit_classifier, positive_class_probability
from tieout.plans.entries import (
    build_downstream_entries,
    is_ledger_entry,
    journal_entries,
    filter_usable_keys,
)
from tieout.plans.extracts import downstream_rows
from tieout.scope import Scope
from tieout.sources.tables import Tables

# All features are categorical, so the model assumes no functional form for their effects. They were chosen by
# forward selection on the training months, where branch, amount, direction, time and postings added only noise.
FEATURE_COLUMNS = ("channel", "response", "forwarded")

# Exclusive upper bounds of the response time buckets, in seconds.
RESPONSE_TIME_BUCKETS = (0, 1, 2, 4)


def _bucket_response_time() -> Column:
    seconds = micros_between(col("request_datetime"), col("response_datetime")) / 1e6
    buckets = (
        when(seconds < upper_bound, f"under {upper_bound}s")
        for upper_bound in RESPONSE_TIME_BUCKETS
    )
    return coalesce(*buckets, when(seconds.isNull(), "none").otherwise("slow"))


def build_request_examples(tables: Tables, scope: Scope) -> DataFrame:
    """Build one example per usable downstream key, with its first request's features and a ``missing_from_gl`` label."""
    request = struct(
        col("request_datetime").alias("requested_at"),
        "channel",
        _bucket_response_time().alias("response"),
        is_valid_key(col("forward_key")).alias("forwarded"),
    )
    downstream = build_downstream_entries(
        downstream_rows(tables, scope, extra_members=["channel"])
    )
    entries = downstream.select(
        "side", "reference_no", request.alias("request")
    ).unionByName(
        journal_entries(tables, scope).select("side", "reference_no"),
        allowMissingColumns=True,
    )
    examples = (
        filter_usable_keys(entries)
        .groupBy("reference_no")
        .agg(
            F.min("request").alias("request"),
            (~bool_or(is_ledger_entry())).alias("missing_from_gl"),
        )
    )
    return examples.dropna(subset="request").select(
        "reference_no", "request.*", "missing_from_gl"
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit the risk model. Feature hashing needs no vocabulary, so null and unseen values need no special handling."""
    encoder = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS), outputCol="features", numFeatures=2**14
    )
    classifier = LogisticRegression(
        regParam=0.001, standardization=False, maxIter=30, tol=1e-4
    )
    return fit_classifier(
        examples, FEATURE_COLUMNS, col("missing_from_gl"), encoder, classifier
    )


def score(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Return each example's predicted ``risk`` and its actual label, which is not used for scoring."""
    scored = model.transform(examples)
    return scored.select(
        "reference_no",
        "requested_at",
        "missing_from_gl",
        positive_class_probability().alias("risk"),
    )
