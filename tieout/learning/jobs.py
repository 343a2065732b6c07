"""Machine learning jobs. Each takes a Spark session and the directory containing the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.functions.dates import midnight
from tieout.learning import clusters, linkage, risk, volumes
from tieout.learning.models import ModelStore
from tieout.matching.amounts import DEFAULT_TOLERANCE
from tieout.matching.explanations import UNEXPLAINED, explain_breaks
from tieout.plans.entries import (
    is_ledger_entry,
    build_line_entries,
    build_posting_entries,
)
from tieout.scope import DEFAULT_SCOPE, Scope
from tieout.sources.scratch import resolve_output_folder, write_scratch_table
from tieout.sources.tables import ParquetTables

# By default, models are trained on data before this date and applied to data on or after it.
DEFAULT_SPLIT_DATE = date(2024, 9, 1)


def break_risk_model(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
    split_date: date = DEFAULT_SPLIT_DATE,
) -> DataFrame:
    """Train and save a model that predicts which requests fail to reach the ledger, then score newer requests."""
    examples = write_scratch_table(
        risk.build_request_examples(ParquetTables(spark, data_dir), scope.all_dates())
    )
    is_training = col("requested_at") < midnight(split_date)
    store = ModelStore(spark, f"{resolve_output_folder(spark, output_dir)}/risk_model")
    store.save(risk.train(examples.filter(is_training)))
    return risk.score(store.load(), examples.filter(~is_training))


def learned_record_linkage(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
    split_date: date = DEFAULT_SPLIT_DATE,
) -> DataFrame:
    """Train and save a journal-to-event linkage model, then link newer journals without using their references."""
    aggregated = write_scratch_table(
        linkage.aggregate_by_document_and_key(
            build_line_entries(ParquetTables(spark, data_dir), scope.all_dates())
        )
    )
    documents = write_scratch_table(linkage.documents(aggregated))
    candidates = write_scratch_table(linkage.generate_candidate_pairs(documents))
    is_training = col("posted_at") < midnight(split_date)
    store = ModelStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/linkage_model"
    )
    store.save(
        linkage.train(
            candidates.filter(is_training), linkage.find_known_pairs(aggregated)
        )
    )
    journals = documents.filter(is_ledger_entry() & ~is_training).select(
        col("label").alias("journal_no")
    )
    return linkage.link(store.load(), journals, candidates.filter(~is_training))


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    split_date: date = DEFAULT_SPLIT_DATE,
    days: int = 30,
) -> DataFrame:
    """Compare expected and actual daily event counts per branch to help detect truncated extracts."""
    daily_volumes = volumes.compute_daily_volumes(
        build_posting_entries(ParquetTables(spark, data_dir), scope.all_dates())
    )
    return volumes.forecast(write_scratch_table(daily_volumes), split_date, days)


def break_clusters(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    count: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Cluster the unexplained breaks by description, channel, time of day and amount."""
    history = write_scratch_table(
        clusters.build_enriched_history(ParquetTables(spark, data_dir), scope)
    )
    explained = explain_breaks(history, scope, DEFAULT_TOLERANCE)
    unexplained = explained.filter(col("explanation") == UNEXPLAINED).drop(
        "explanation", "row_count"
    )
    return clusters.cluster_breaks(
        clusters.enrich_breaks(unexplained, history, scope), count, seed
    )
