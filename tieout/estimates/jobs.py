"""Jobs that compute approximate results. Each takes a SparkSession and the source table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from tieout.estimates import sketches
from tieout.operators.membership import filter_definitely_absent
from tieout.plans.entries import (
    build_entries,
    journal_entries,
    build_line_entries,
    build_posting_entries,
    filter_usable_keys,
)
from tieout.plans.extracts import filter_period_journals, union_request_logs
from tieout.scope import DEFAULT_SCOPE, Scope
from tieout.sources.scratch import resolve_output_folder
from tieout.sources.store import StoredTable
from tieout.sources.tables import ParquetTables


def approx_reference_counts(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Estimate each side's distinct key count per day and overall, as an initial completeness check."""
    return sketches.estimate_distinct_keys(
        build_entries(ParquetTables(spark, data_dir), scope.all_dates())
    )


def approx_monthly_overlap(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
) -> DataFrame:
    """Store a theta sketch of each side's keys per month, and estimate the key overlap from the sketches."""
    sketch_table = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/key_sketches",
        sketches.MONTHLY_SKETCH_SCHEMA,
    )
    sketch_table.replace(
        sketches.build_monthly_sketches(
            build_entries(ParquetTables(spark, data_dir), scope.all_dates())
        )
    )
    return sketches.estimate_overlap(sketch_table.read())


def approx_missing_screen(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Flag downstream keys missing from the ledger. May miss a few, but never flags a key that is present."""
    tables = ParquetTables(spark, data_dir)
    journals = filter_usable_keys(journal_entries(tables, scope))
    postings = filter_usable_keys(build_posting_entries(tables, scope))
    unmatched = filter_definitely_absent(
        postings,
        journals,
        "reference_no",
        capacity=filter_period_journals(tables, scope).count(),
    )
    return unmatched.groupBy("reference_no").agg(count("*").alias("downstream_rows"))


def approx_frequent_references(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    share: float = 0.003,
) -> DataFrame:
    """Find high-frequency keys, such as bulk and placeholder references, for which a key match is unreliable."""
    return sketches.find_frequent_keys(
        build_line_entries(ParquetTables(spark, data_dir), scope.all_dates()), share
    )


def approx_response_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily response time quantiles and count unanswered requests for each request log."""
    return sketches.summarize_response_times(
        union_request_logs(ParquetTables(spark, data_dir))
    )
