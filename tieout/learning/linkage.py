"""Record linkage of journals to downstream events without references, trained on pairs matched by reference.

An event is a candidate if it matches on account, or on amount and branch, regardless of the time difference.
The coefficients are constrained so that a matching field never lowers a score and a larger time gap never raises it.
The best candidate is therefore always the nearest earlier or later event for one of the ``BLOCKING_KEYS``, so only
those events need to be scored.
"""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    struct,
    when,
    xxhash64,
)

from tieout.functions.dates import to_micros, epoch_micros
from tieout.learning.models import fit_classifier, positive_class_probability
from tieout.operators.proximity import find_nearest_unbounded
from tieout.plans.entries import (
    customer_account,
    is_ledger_entry,
    net_amount,
    filter_usable_keys,
)

BLOCKING_KEYS = (("amount", "account"), ("amount", "branch_code"), ("account",))

_TIME_BUCKET = timedelta(hours=1)

# Lower and upper bounds on each feature's coefficient.
_WEIGHT_BOUNDS = {
    "same_amount": (0.0, 50.0),
    "same_account": (0.0, 50.0),
    "log_seconds_earlier": (-50.0, 0.0),
    "log_seconds_later": (-50.0, 0.0),
}


def aggregate_by_document_and_key(line_entries: DataFrame) -> DataFrame:
    """Aggregate entries to one row per document and key, as input for both ``documents`` and ``find_known_pairs``."""
    line_attributes = struct(
        F.abs(when(is_ledger_entry(), net_amount()).otherwise(col("amount"))).alias(
            "amount"
        ),
        customer_account().alias("account"),
        "branch_code",
    )
    return (
        line_entries.withColumn("largest", line_attributes)
        .groupBy("reference_no", "document_id", "side")
        .agg(*_summary_aggregates())
    )


def _summary_aggregates() -> list[Column]:
    return [
        F.min("posted_at").alias("posted_at"),
        F.min("occurred_at").alias("occurred_at"),
        F.max("largest").alias("largest"),
    ]


def documents(aggregated: DataFrame) -> DataFrame:
    """Return one row per journal or event, identified by ``label``.

    Each row has the document's timestamps and the amount, account and branch of its largest line.
    """
    grouped = aggregated.groupBy(col("document_id").alias("label"), "side").agg(
        *_summary_aggregates()
    )
    return grouped.select(
        "side",
        "label",
        "posted_at",
        epoch_micros(col("occurred_at")).alias("at"),
        "largest.*",
    )


def find_known_pairs(entries: DataFrame) -> DataFrame:
    """Return the ``journal_no`` and ``known_event`` for each usable key with exactly one journal and one event."""

    def unique_document_id(side_filter: Column) -> Column:
        document_id = when(side_filter, col("document_id"))
        return when(F.min(document_id) == F.max(document_id), F.min(document_id))

    by_key = filter_usable_keys(entries).groupBy("reference_no")
    pairs = by_key.agg(
        unique_document_id(is_ledger_entry()).alias("journal_no"),
        unique_document_id(~is_ledger_entry()).alias("known_event"),
    )
    return pairs.dropna().drop("reference_no")


def generate_candidate_pairs(document_summaries: DataFrame) -> DataFrame:
    """Generate candidate journal-event pairs and their features from the output of ``documents``."""

    def build_blocking_key(fields: tuple[str, ...]) -> Column:
        all_non_null = reduce(and_, (isnotnull(name) for name in fields))
        key_hash = when(all_non_null, xxhash64(lit(" ".join(fields)), *fields))
        match_flags = (
            lit(float(name in fields)).alias(f"same_{name}")
            for name in ("amount", "account")
        )
        return struct(key_hash.alias("agreed"), *match_flags)

    keyed = document_summaries.select(
        "side",
        "label",
        "posted_at",
        "at",
        inline(array(*map(build_blocking_key, BLOCKING_KEYS))),
    )
    keyed = keyed.dropna(subset="agreed")
    pairs = find_nearest_unbounded(
        keyed.filter(is_ledger_entry()),
        keyed.filter(~is_ledger_entry()),
        ["agreed"],
        to_micros(_TIME_BUCKET),
    )
    lag = F.max(col("at") - col("point.at"))

    def log_seconds(gap_micros: Column) -> Column:
        return F.round(log1p(greatest(gap_micros, lit(0)) / 1e6), 1)

    return pairs.groupBy(
        col("label").alias("journal_no"),
        "posted_at",
        col("point.label").alias("event_id"),
    ).agg(
        F.max("same_amount").alias("same_amount"),
        F.max("same_account").alias("same_account"),
        F.abs(lag).alias("distance"),
        log_seconds(lag).alias("log_seconds_earlier"),
        log_seconds(-lag).alias("log_seconds_later"),
    )


def train(candidates: DataFrame, known_pairs: DataFrame) -> PipelineModel:
    """Fit the model on the candidate pairs of journals with a known matching event."""
    lower_bounds, upper_bounds = (
        Matrices.dense(1, len(bounds), bounds)
        for bounds in zip(*_WEIGHT_BOUNDS.values())
    )
    classifier = LogisticRegression(
        regParam=0.001,
        maxIter=30,
        tol=1e-4,
        lowerBoundsOnCoefficients=lower_bounds,
        upperBoundsOnCoefficients=upper_bounds,
    )
    encoder = VectorAssembler(inputCols=list(_WEIGHT_BOUNDS), outputCol="features")
    is_match = col("event_id") == col("known_event")
    return fit_classifier(
        candidates.join(known_pairs, "journal_no"),
        list(_WEIGHT_BOUNDS),
        is_match,
        encoder,
        classifier,
    )


def link(model: PipelineModel, journals: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each ``journal_no`` with its highest-scoring event, or with nulls if it has no candidates."""
    ranking_key = struct(
        positive_class_probability().alias("score"), -col("distance"), "event_id"
    )
    best_matches = (
        model.transform(candidates)
        .groupBy("journal_no")
        .agg(F.max(ranking_key).alias("best"))
    )
    return journals.join(best_matches, "journal_no", "left").select(
        "journal_no", "best.event_id", "best.score"
    )
