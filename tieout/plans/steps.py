"""Individual batch steps, each exposed as a standalone job over full tables.

Use these to debug a missing reference by inspecting the output of each filter, join and cleaning rule.
They call the same functions as the batch itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, desc, lit, substring_index

from tieout.functions.dates import (
    format_display_date,
    truncate_to_month,
    try_parse_date,
)
from tieout.functions.text import BRANCH_WIDTH, null_if_missing, strip, zero_pad
from tieout.operators.columns import normalize_column_names
from tieout.operators.joins import join_as_text, mark_presence, anti_join
from tieout.operators.ordering import keep_first, number_rows
from tieout.plans import comparison, entries, exchange, extracts, reports, reruns
from tieout.plans.batch import Batch, TableSource
from tieout.plans.publishing import DEFAULT_LABELS
from tieout.scope import DEFAULT_SCOPE, Scope
from tieout.sources.delimited import REPORT_SEPARATOR, read_delimited
from tieout.sources.schemas import DOWNSTREAM_ROW_SCHEMA
from tieout.sources.scratch import resolve_output_folder
from tieout.sources.tables import ParquetTables
from tieout.terms import DOWNSTREAM, GL, REPORT_NAMES

_KEY_COLUMNS = ["reference_no"]


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the journal header columns to match the ledger extract."""
    return ParquetTables(spark, data_dir)["journal"].withColumnsRenamed(
        extracts.HEADER_ALIASES
    )


def period_half_open(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter to journals booked in the period (start inclusive, end exclusive)."""
    return extracts.filter_period_journals(ParquetTables(spark, data_dir), scope)


def period_closed(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter to requests made in the period (start and end inclusive)."""
    return extracts.filter_period_requests(
        union_event_histories(spark, data_dir), scope
    )


def account_filter(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter journal lines to the reconciled account."""
    return extracts.filter_account_lines(ParquetTables(spark, data_dir), scope)


def product_filter(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Filter downstream accounts to the reconciled products."""
    return extracts.filter_product_accounts(ParquetTables(spark, data_dir), scope)


def union_event_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the two request logs, keeping duplicates."""
    return extracts.union_request_logs(ParquetTables(spark, data_dir))


def json_extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the references and description from each JSON payload, skipping invalid payloads."""
    parsed = extracts.with_payload_members(union_event_histories(spark, data_dir))
    return parsed.filter(~extracts.has_invalid_payload()).select(
        "event_id", *extracts.PAYLOAD_MEMBERS
    )


def journal_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all journal headers to their lines."""
    tables = ParquetTables(spark, data_dir)
    return extracts.join_lines(tables["journal"], tables["journalitem"])


def account_posting_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all postings to their accounts to add the branch and product."""
    tables = ParquetTables(spark, data_dir)
    return extracts.join_accounts(tables["gl_posting"], tables["account_created"])


def event_text_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add request timestamps to all postings, joining on the event id as a string."""
    tables = ParquetTables(spark, data_dir)
    return join_as_text(
        tables["gl_posting"],
        extracts.union_request_logs(tables).drop("request_data"),
        "event_id",
    )


def debit_credit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split posting amounts into debit and credit columns."""
    return extracts.with_debit_and_credit(ParquetTables(spark, data_dir)["gl_posting"])


def alias_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the request references into columns named as in the ledger."""
    return extracts.with_reference_copies(json_extract_fields(spark, data_dir))


def extract_counts(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the rows in both extracts, including duplicates."""
    return (
        entries.build_entries(ParquetTables(spark, data_dir), scope)
        .agg(*comparison.side_count_aggregates())
        .fillna(0)
    )


def csv_snapshot_sink(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the ledger extract as semicolon-separated files and read all its columns back."""
    batch = Batch(spark, scope, output_dir)
    batch.stage_ledger(TableSource(ParquetTables(spark, data_dir)))
    return exchange.export_ledger(batch)


def batch_scoped_io(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage both extracts under a new batch id, reopen the batch by that id, and return its entries."""
    source = TableSource(ParquetTables(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir)
    staged_batch = Batch(spark, scope, folder)
    staged_batch.stage(source, source)
    reopened_batch = Batch(spark, scope, folder, staged_batch.batch_id)
    return reopened_batch.entries().select(
        "side", "document_id", "posted_at", "raw_reference"
    )


def empty_input_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each staged batch is compared. Batches with no downstream rows are skipped."""
    row_counts = (
        reruns.staged_entries(ParquetTables(spark, data_dir))
        .groupBy("batch_id")
        .agg(*comparison.side_count_aggregates())
    )
    return row_counts.withColumn("compared", reports.is_compared())


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged ledger with its column names trimmed and uppercased."""
    return normalize_column_names(ParquetTables(spark, data_dir)["staged_ledger"])


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw references, raising if either staged extract lacks its reference column."""
    tables = ParquetTables(spark, data_dir)

    def select_references(table_name: str, side: str) -> DataFrame:
        reference = col(reports.SOURCE_COLUMNS[side]["reference_no"])
        validated = reports.validate_extract(tables[table_name], side).select(
            lit(side), "batch_id", "record_no", reference
        )
        return validated.toDF("side", "batch_id", "record_no", "raw_reference")

    return select_references("staged_ledger", GL).unionByName(
        select_references("staged_downstream", DOWNSTREAM)
    )


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value tokens with null in every data column of the staged downstream extract."""
    staged = ParquetTables(spark, data_dir)["staged_downstream"]
    return staged.withColumns(
        {
            name: null_if_missing(col(name))
            for name in staged.drop("batch_id", "record_no").columns
        }
    )


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journal's reference before and after trimming whitespace."""
    journals = ParquetTables(spark, data_dir)["journal"]
    return journals.select(
        "journal_no", "reference_no", strip(col("reference_no")).alias("stripped")
    )


def zero_pad_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each journal's branch code before and after zero-padding."""
    journals = ParquetTables(spark, data_dir)["journal"]
    return journals.select(
        "journal_no",
        "branch_code",
        zero_pad(col("branch_code"), BRANCH_WIDTH).alias("padded"),
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date from each staged booking timestamp. Values reformatted by a spreadsheet become null."""
    date_text = substring_index("journaldate", " ", 1)
    staged = ParquetTables(spark, data_dir)["staged_ledger"]
    return staged.select(
        "batch_id",
        "record_no",
        "journaldate",
        try_parse_date(date_text).alias("booking_date"),
    )


def format_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count journals per month, with the month's bounds formatted as in a run summary."""
    monthly_counts = (
        ParquetTables(spark, data_dir)["journal"]
        .groupBy(truncate_to_month(col("journal_date")).alias("month"))
        .count()
    )
    return monthly_counts.select(
        format_display_date(col("month")).alias("period_start"),
        format_display_date(add_months("month", 1)).alias("period_end"),
        col("count").alias("journals"),
    )


def distinct_keys(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the distinct keys on each side."""
    return (
        entries.build_entries(ParquetTables(spark, data_dir), scope)
        .select("side", *_KEY_COLUMNS)
        .distinct()
    )


def _build_both_report_rows(
    spark: SparkSession, data_dir: str, scope: Scope
) -> tuple[DataFrame, DataFrame]:
    tables = ParquetTables(spark, data_dir)
    ledger = extracts.ledger_rows(tables, scope)
    downstream = extracts.downstream_rows(tables, scope)
    return reports.build_report_rows(ledger, GL), reports.build_report_rows(
        downstream, DOWNSTREAM
    )


def report_projection(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Project every row of both extracts to the report columns."""
    ledger, downstream = (
        df.drop("place") for df in _build_both_report_rows(spark, data_dir, scope)
    )
    return ledger.unionByName(downstream)


def presence_mark_join(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Add a match status to each downstream row based on whether its key exists in the ledger."""
    ledger, downstream = _build_both_report_rows(spark, data_dir, scope)
    flagged = mark_presence(downstream, ledger, _KEY_COLUMNS, "in_gl")
    return flagged.withColumn(
        "status", comparison.match_status(col("in_gl"), lit(True))
    ).drop("side", "place", "in_gl")


def missing_rows_anti_join(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the ledger rows with no matching downstream key."""
    return anti_join(
        *_build_both_report_rows(spark, data_dir, scope), _KEY_COLUMNS
    ).drop("side", "place")


def key_difference(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the distinct ledger keys that are missing downstream."""
    ledger_keys, downstream_keys = (
        df.select(*_KEY_COLUMNS).distinct()
        for df in _build_both_report_rows(spark, data_dir, scope)
    )
    return ledger_keys.subtract(downstream_keys)


def dedup_keep_first(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Deduplicate downstream rows by key, keeping the latest request."""
    return _get_latest_per_key(spark, data_dir, scope).drop("place")


def _get_latest_per_key(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    downstream = extracts.downstream_rows(ParquetTables(spark, data_dir), scope)
    return keep_first(
        reports.build_report_rows(downstream, DOWNSTREAM).drop("side"),
        _KEY_COLUMNS,
        [col("place")],
    )


def report_row_number(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Assign consecutive row numbers to the downstream keys, newest first, starting at 1."""
    return number_rows(
        _get_latest_per_key(spark, data_dir, scope), ["place", *_KEY_COLUMNS]
    ).drop("place")


def sort_newest_first(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Number the downstream rows by descending request time, breaking ties on the remaining columns."""
    downstream = extracts.downstream_rows(ParquetTables(spark, data_dir), scope)
    return number_rows(
        downstream,
        [desc("request_datetime"), *DOWNSTREAM_ROW_SCHEMA.names[1:]],
        name="place",
    )


def reconcile(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare the two extracts and return both reports, without staging or publishing anything."""
    tables = ParquetTables(spark, data_dir)
    return reports.compare_extracts(
        extracts.ledger_rows(tables, scope), extracts.downstream_rows(tables, scope)
    )


def mismatch_filter(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the unmatched report rows, preserving their original row numbers."""
    return comparison.filter_unmatched(reconcile(spark, data_dir, scope))


def union_mismatches(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Union the mismatches from both reports and number them, downstream first."""
    mismatches = comparison.filter_unmatched(
        reports.period_report_rows(ParquetTables(spark, data_dir), scope)
    )
    return number_rows(
        mismatches, ["report", *reports.REPORT_ORDER], name="place"
    ).select("place", *_KEY_COLUMNS, "status")


def distinct_rows(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the deduplicated mismatch summary for both reports."""
    return reports.build_mismatch_list(
        reports.period_report_rows(ParquetTables(spark, data_dir), scope)
    ).distinct()


def report_counts(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the rows of both reports and the mismatches."""
    presence = comparison.aggregate_key_presence(
        entries.build_entries(ParquetTables(spark, data_dir), scope)
    )
    return presence.agg(*reports.report_sizes())


def csv_report_sink(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write both reports as CSV files with status codes, and read them back."""
    batch = Batch(spark, scope, output_dir)
    reconciled = reconcile(spark, data_dir, scope)

    def publish_and_read(name: str) -> DataFrame:
        path = batch.publish_report(
            name, reports.select_report(reconciled, name), DEFAULT_LABELS
        )
        return read_delimited(
            spark, path, REPORT_SEPARATOR, reports.REPORT_SCHEMA
        ).select(lit(name).alias("report"), "*")

    return DataFrame.unionByName(*map(publish_and_read, REPORT_NAMES))
