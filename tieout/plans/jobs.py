"""Job entry points for extraction, reconciliation and publishing.

Most jobs take a SparkSession and the source table directory. Jobs that write output also take ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tieout.plans import (
    comparison,
    entries,
    exchange,
    incremental,
    publishing,
    reports,
    reruns,
    snapshots,
)
from tieout.plans.batch import Batch, TableSource, batch_folder, new_batch_id
from tieout.plans.database_extracts import DatabaseSource
from tieout.scope import DEFAULT_SCOPE, Period, Scope
from tieout.session import run_concurrently
from tieout.sources.database import Database
from tieout.sources.delimited import EXTRACT_SEPARATOR
from tieout.sources.schemas import (
    HISTORY_TABLES,
    INTEGER,
    TABLE_SCHEMAS,
    TEXT,
    schema_of,
)
from tieout.sources.scratch import resolve_output_folder, write_scratch_table
from tieout.sources.store import StoredTable, VersionedFolder, bind_folder_to_scope
from tieout.sources.tables import ParquetTables
from tieout.terms import (
    DOWNSTREAM,
    DOWNSTREAM_TO_GL_REPORT,
    GL,
    GL_TO_DOWNSTREAM_REPORT,
)


def reconcile_period(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Run or resume a batch end to end: stage and compare both extracts, then publish and return both reports."""
    source = TableSource(ParquetTables(spark, data_dir))
    return Batch(spark, scope, output_dir, batch_id).run(source, source)


def reconcile_databases(
    spark: SparkSession,
    ledger_db: Database,
    downstream_db: Database,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Run or resume a batch end to end, extracting from the ledger and downstream databases."""
    batch = Batch(spark, scope, output_dir, batch_id)
    return batch.run(
        DatabaseSource(spark, ledger_db), DatabaseSource(spark, downstream_db)
    )


def reconcile_files(
    spark: SparkSession,
    ledger_path: str,
    downstream_path: str,
    ledger_separator: str = EXTRACT_SEPARATOR,
    downstream_separator: str = EXTRACT_SEPARATOR,
    output_dir: str | None = None,
    batch_id: str | None = None,
    period: Period | None = None,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Compare two delimited extracts (files or directories) in file order and publish the reports.

    Records with too many fields are quarantined. Nothing is published if a file lacks its reference column or has an
    unbalanced quote that merges records. If ``quoted_line_breaks`` is false, any multiline record is such an error.
    """
    extracts = run_concurrently(
        spark,
        partial(
            exchange.load_extract,
            spark,
            GL,
            ledger_path,
            ledger_separator,
            quoted_line_breaks,
        ),
        partial(
            exchange.load_extract,
            spark,
            DOWNSTREAM,
            downstream_path,
            downstream_separator,
            quoted_line_breaks,
        ),
    )
    return exchange.reconcile_loaded(
        *extracts,
        resolve_output_folder(spark, output_dir),
        batch_id or new_batch_id(),
        period,
    )[0]


def export_batch(spark: SparkSession, output_dir: str, batch_id: str) -> DataFrame:
    """Export a batch's staged rows, regardless of later source changes, and return the exported records."""
    exported_df = exchange.export_extracts(Batch.reopen(spark, output_dir, batch_id))
    return exported_df.select(lit(batch_id).alias("batch_id"), "*")


def reconcile_export(
    spark: SparkSession, output_dir: str, batch_id: str, period: Period
) -> DataFrame:
    """Reconcile a batch from its exported files only, publish, and return both reports with run summary columns."""
    paths = {
        side: exchange.exported_path(spark, output_dir, batch_id, side)
        for side in (GL, DOWNSTREAM)
    }
    extracts = run_concurrently(
        spark,
        *(
            partial(exchange.load_extract, spark, *side_and_path)
            for side_and_path in paths.items()
        ),
    )
    reports_df, summary_df = exchange.reconcile_loaded(
        *extracts, output_dir, batch_id, period
    )
    summary_cols = {
        name: lit(value) for name, value in summary_df.first().asDict().items()
    }
    in_gl_report = col("report") == GL_TO_DOWNSTREAM_REPORT
    row_count = when(in_gl_report, summary_cols["gl_report_rows"]).otherwise(
        summary_cols["downstream_report_rows"]
    )
    return reports_df.select(
        summary_cols["batch_id"].alias("batch_id"),
        "*",
        summary_cols["period_start"].alias("period_start"),
        summary_cols["period_end"].alias("period_end"),
        row_count.cast("long").alias("report_rows"),
        summary_cols["mismatches"].cast("long").alias("mismatches"),
    )


def ledger_extract(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Stage the ledger lines for one account and period, and return the staged rows."""
    batch = Batch(spark, scope, output_dir, batch_id)
    batch.stage_ledger(TableSource(ParquetTables(spark, data_dir)))
    return batch.ledger.read()


def downstream_extract(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Stage one period's product postings with their request references, and return the staged rows."""
    batch = Batch(spark, scope, output_dir, batch_id)
    batch.stage_downstream(TableSource(ParquetTables(spark, data_dir)))
    return batch.downstream.read()


def reference_presence(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Count the occurrences of each key on each side."""
    return comparison.aggregate_key_presence(
        entries.build_entries(ParquetTables(spark, data_dir), scope)
    )


def mismatch_summary(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return the keys present in only one of the two systems."""
    return comparison.find_mismatched_keys(
        entries.build_entries(ParquetTables(spark, data_dir), scope)
    )


def mismatch_summary_strict(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Return mismatches using the same period end on both sides and treating null keys as unmatched."""
    aligned_scope = replace(scope, downstream_end_included=False)
    entries_df = entries.build_entries(ParquetTables(spark, data_dir), aligned_scope)
    return comparison.find_mismatched_keys(entries_df, null_keys_match=False)


def _publish_report(name: str, deduplicated_df: DataFrame, batch: Batch) -> DataFrame:
    report_df = reports.select_report(
        reports.number_reports(deduplicated_df.filter(col("report") == name)), name
    )
    batch.publish_report(name, report_df)
    return report_df


def downstream_to_gl(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Publish one row per downstream key, newest first, marked as matched or missing from the ledger."""
    deduplicated_df = reports.period_report_rows(
        ParquetTables(spark, data_dir), scope, described=[DOWNSTREAM_TO_GL_REPORT]
    )
    return _publish_report(
        DOWNSTREAM_TO_GL_REPORT,
        deduplicated_df,
        Batch(spark, scope, output_dir, batch_id),
    )


def gl_to_downstream(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Publish one row per ledger key that is missing downstream, oldest first."""
    deduplicated_df = reports.ledger_only_report_rows(
        ParquetTables(spark, data_dir), scope
    )
    return _publish_report(
        GL_TO_DOWNSTREAM_REPORT,
        deduplicated_df,
        Batch(spark, scope, output_dir, batch_id),
    )


def run_summary(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    batch_id: str | None = None,
) -> DataFrame:
    """Return a period's extract and report row counts, mismatch count and outcome, without staging any data."""
    counts_df = reference_presence(spark, data_dir, scope).agg(
        *reports.extract_count_aggregates(), *reports.report_sizes()
    )
    return reports.summarize_run(
        counts_df, batch_id or new_batch_id(), scope.required_period()
    )


def snapshot_export(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Stage both extracts if not already staged, export them as semicolon-delimited files, and read them back."""
    source = TableSource(ParquetTables(spark, data_dir))
    batch = Batch(spark, scope, output_dir, batch_id)
    batch.stage(source, source)
    return exchange.export_extracts(batch)


def _compare_staged_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ParquetTables(spark, data_dir)
    return reports.compare_extracts(
        tables["staged_ledger"], tables["staged_downstream"], per=["batch_id"]
    )


def reconcile_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the string-typed extracts of every historical batch and publish each batch's reports."""
    reports_df = _compare_staged_tables(spark, data_dir)
    publishing.publish_batches(
        reports_df, f"{resolve_output_folder(spark, output_dir)}/table_reports"
    )
    return reports_df


def report_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export every historical batch's reports with localized labels, and return the exported records."""
    with VersionedFolder(
        spark, f"{resolve_output_folder(spark, output_dir)}/report_export"
    ).new_version() as version:
        publishing.write_batch_reports(
            _compare_staged_tables(spark, data_dir), version.path
        )
    return publishing.read_batch_reports(spark, version.path)


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header and per-record field counts of each staged file."""
    tables = ParquetTables(spark, data_dir)
    return snapshots.audit_files(
        snapshots.validate_file_headers(tables["staged_files"]),
        tables["staged_records"],
    )


def snapshot_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid staged files as strings into a table partitioned by batch and side, quarantining overlong records."""
    tables = ParquetTables(spark, data_dir)
    folder = f"{resolve_output_folder(spark, output_dir)}/loaded_files"
    parsed_df = snapshots.parse_records(
        snapshots.validate_file_headers(tables["staged_files"]),
        tables["staged_records"],
    )
    record_schema = schema_of(
        file_name=TEXT,
        record_no=INTEGER,
        **dict.fromkeys(snapshots.LOADED_COLUMNS, TEXT),
    )
    records_table = StoredTable(
        spark,
        f"{folder}/records",
        schema_of(record_schema, batch_id=TEXT, side=TEXT),
        ["batch_id", "side"],
    )
    quarantine_table = StoredTable(
        spark, f"{folder}/quarantine", TABLE_SCHEMAS["staged_records"]
    )
    run_concurrently(
        spark,
        lambda: records_table.replace(snapshots.load_records(parsed_df)),
        lambda: quarantine_table.replace(snapshots.filter_overlong_records(parsed_df)),
    )
    return records_table.read().select(*record_schema.names)


def reconcile_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str | None = None,
) -> DataFrame:
    """Reconcile one or all batches from their staged files, recording which were rejected and why."""
    tables = ParquetTables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    files_df = tables["staged_files"]
    records_df = tables["staged_records"]
    if batch_id is not None:
        files_df = files_df.filter(col("batch_id") == batch_id)
        folder = batch_folder(folder, batch_id)
        if files_df.isEmpty():
            raise ValueError(f"batch {batch_id} has no staged files")
    headers_df = write_scratch_table(snapshots.validate_file_headers(files_df))
    parsed_df = snapshots.parse_records(headers_df, records_df, reports.CLEANERS)
    reports_df = snapshots.compare_files(headers_df, parsed_df)
    publishing.publish_batches(
        reports_df,
        f"{folder}/file_reports",
        rejected_batches=snapshots.find_rejected_batches(headers_df),
        quarantine=snapshots.filter_overlong_records(parsed_df),
    )
    return reports_df


def batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the periods of historical runs and return their row counts and outcomes."""
    return reruns.run_outcomes(ParquetTables(spark, data_dir))


def period_rerun_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one mismatch list per period, overwritten by each rerun, and return all current lists."""
    mismatch_store = reruns.PeriodMismatchStore(
        spark, f"{resolve_output_folder(spark, output_dir)}/period_lists"
    )
    mismatch_store.apply_runs(ParquetTables(spark, data_dir))
    return mismatch_store.read()


def rerun_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches that each rerun of a period resolved, raised or moved."""
    return reruns.find_status_changes(ParquetTables(spark, data_dir))


def snapshot_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the journals that were added, removed or altered between consecutive runs of a period."""
    return reruns.find_journal_changes(ParquetTables(spark, data_dir))


def monthly_backfill(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
) -> DataFrame:
    """Reconcile every month in the sources in one run and store each month's mismatches as a separate batch."""
    entries_df = entries.build_entries(
        ParquetTables(spark, data_dir), scope.all_dates()
    )
    mismatches_df = incremental.monthly_mismatches(
        entries_df, scope.downstream_end_included
    )
    return incremental.store_backfill(
        mismatches_df, f"{resolve_output_folder(spark, output_dir)}/backfill"
    )


def break_register_merge(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the break register (unmatched references) incrementally by month and return it."""
    folder = bind_folder_to_scope(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/break_register",
        scope.all_dates(),
    )
    register = incremental.BreakRegister(spark, folder)
    register.catch_up(
        entries.build_entries(ParquetTables(spark, data_dir), scope.all_dates())
    )
    return register.read()


def late_arrival_refresh(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
) -> DataFrame:
    """Store a comparison from the initial request log, merge the late-arriving log, and return key status changes.

    A rerun after new source data has been appended writes only the delta.
    """
    tables = ParquetTables(spark, data_dir)
    initial_log, late_log = HISTORY_TABLES
    folder = bind_folder_to_scope(
        spark, f"{resolve_output_folder(spark, output_dir)}/comparison", scope
    )
    stored_comparison = incremental.StoredComparison(spark, folder)
    ledger_df = entries.journal_entries(tables, scope)
    stored_comparison.create(
        entries.union_entries(
            ledger_df, entries.build_posting_entries(tables, scope, [initial_log])
        )
    )
    return stored_comparison.add_delivery(
        late_log, entries.build_posting_entries(tables, scope, [late_log])
    )


def event_history_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert both request logs into a stored table, keeping the latest version of each event, and return it."""
    tables = ParquetTables(spark, data_dir)
    event_table = incremental.EventTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/event_history"
    )
    for table_name in HISTORY_TABLES:
        event_table.merge(table_name, tables[table_name])
    return event_table.read()
