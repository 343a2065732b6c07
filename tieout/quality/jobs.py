"""Data quality jobs. Each takes a Spark session and the directory containing the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.plans.entries import build_entries, build_line_entries
from tieout.plans.extracts import (
    PAYLOAD_MEMBERS,
    union_request_logs,
    with_payload_members,
)
from tieout.quality import cells, completeness, references, requests, tracing
from tieout.quality.storage import audit_stored_columns
from tieout.scope import DEFAULT_SCOPE, Scope
from tieout.sources.scratch import resolve_output_folder
from tieout.sources.tables import ParquetTables


def request_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the references and description from every logged request, flagging unparseable payloads."""
    parsed = with_payload_members(union_request_logs(ParquetTables(spark, data_dir)))
    return parsed.select(
        "history", "event_id", "request_datetime", "payload_state", *PAYLOAD_MEMBERS
    )


def payload_member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload members over time to detect schema drift, such as a renamed reference field."""
    return requests.profile_payload_members(
        union_request_logs(ParquetTables(spark, data_dir))
    )


def history_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that are logged more than once, which duplicates their postings in the extract."""
    tables = ParquetTables(spark, data_dir)
    return requests.find_duplicate_events(
        union_request_logs(tables), tables["gl_posting"]
    )


def source_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned records with no matching header, lines, account, request or postings."""
    return completeness.find_orphaned_records(ParquetTables(spark, data_dir))


def extract_funnel(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count all ledger lines and postings by outcome: extracted, or dropped for a given reason."""
    tables = ParquetTables(spark, data_dir)
    return completeness.count_line_outcomes(tables, scope).unionByName(
        completeness.count_posting_outcomes(tables, scope)
    )


def unbalanced_journals(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find journals whose debits and credits differ, a sign of missing or duplicate lines."""
    return completeness.find_unbalanced_journals(
        ParquetTables(spark, data_dir), scope.account
    )


def reference_quality(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure the row count and gross amount affected by missing, blank or padded references."""
    return references.summarize_quality_by_branch(
        build_entries(ParquetTables(spark, data_dir), scope)
    )


def repeated_references(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find retries and double bookings, which are hidden in reports deduplicated by key."""
    return references.find_reused_keys(
        build_line_entries(ParquetTables(spark, data_dir), scope)
    )


def normalize_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse staged amounts with dot thousands separators and a decimal comma into exact decimals."""
    return cells.parse_decimal_comma_amounts(
        ParquetTables(spark, data_dir)["staged_downstream"]
    )


def snapshot_typing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the all-string staged ledger to a typed table, quarantining rows that fail to parse."""
    staged = ParquetTables(spark, data_dir)["staged_ledger"]
    return cells.cast_and_store_ledger(
        staged, f"{resolve_output_folder(spark, output_dir)}/typed_ledger"
    )


def break_source_trace(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Classify each break as missing from the other system or dropped by its extract, with the drop reason."""
    return tracing.trace_breaks(ParquetTables(spark, data_dir), scope)


def control_account_discovery(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Infer the ledger control account for each downstream product from their shared movements."""
    return tracing.match_products_to_accounts(ParquetTables(spark, data_dir), scope)


def stored_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the file schemas of every table to catch schema drift before it fails a job."""
    return audit_stored_columns(spark, data_dir)
