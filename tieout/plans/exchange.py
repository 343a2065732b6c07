"""Export a batch's extracts as delimited files, and reconcile extracts received in that format."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tieout.plans.batch import Batch, batch_folder, sort_by_request_time_desc
from tieout.plans.publishing import write_comparison
from tieout.plans.reports import (
    SOURCE_COLUMNS,
    compare_stored_extracts,
    report_sizes,
    summarize_run,
)
from tieout.scope import Period
from tieout.session import run_concurrently
from tieout.sources.delimited import (
    EXTRACT_SEPARATOR,
    REPORT_SEPARATOR,
    DelimitedLoadResult,
    load_delimited,
    read_delimited,
    write_delimited,
)
from tieout.sources.store import StoredTable, VersionedFolder
from tieout.terms import DOWNSTREAM, GL

log = logging.getLogger(__name__)

_EXPORT_FOLDERS = {GL: "ledger_export", DOWNSTREAM: "downstream_export"}


def _export_extract(
    batch: Batch, side: str, staged: StoredTable, rows: DataFrame
) -> DataFrame:
    """Export a staged extract, committing the files only if the row count read back matches the staged count."""
    with VersionedFolder(
        batch.spark, f"{batch.folder}/{_EXPORT_FOLDERS[side]}"
    ).new_version() as version:
        write_delimited(rows, version.path, EXTRACT_SEPARATOR, byte_order_mark=True)
        exported_df = read_delimited(
            batch.spark, version.path, EXTRACT_SEPARATOR, staged.schema
        )
        version.facts["rows"], expected_count = (
            exported_df.count(),
            staged.facts()["rows"],
        )
        if version.facts["rows"] != expected_count:
            raise RuntimeError(
                f"{version.path} holds {version.facts['rows']} records, but {expected_count} were staged"
            )
    return exported_df


def export_ledger(batch: Batch) -> DataFrame:
    """Export a batch's staged ledger extract, replacing any previous export, and return the rows read back."""
    return _export_extract(batch, GL, batch.ledger, batch.ledger.read())


def export_extracts(batch: Batch) -> DataFrame:
    """Export exactly the rows that a batch staged, and return the main columns of both sides as read back."""
    batch.staged_rows()
    postings_df = sort_by_request_time_desc(batch.downstream.read())
    ledger_df, downstream_df = run_concurrently(
        batch.spark,
        partial(export_ledger, batch),
        partial(_export_extract, batch, DOWNSTREAM, batch.downstream, postings_df),
    )

    def select_common_columns(
        df: DataFrame, side: str, id_col: str, timestamp_col: str, description_col: str
    ) -> DataFrame:
        return df.select(
            lit(side).alias("side"),
            col(id_col).alias("document_id"),
            col(timestamp_col).alias("posted_at"),
            "branch_code",
            "reference_no",
            "reference_no_fwd",
            col(description_col).alias("description"),
            "amount_debit",
            "amount_credit",
        )

    return select_common_columns(
        ledger_df, GL, "journal_no", "journaldate", "description"
    ).unionByName(
        select_common_columns(
            downstream_df, DOWNSTREAM, "event_id", "request_datetime", "keterangan"
        )
    )


def exported_path(
    spark: SparkSession, output_dir: str, batch_id: str, side: str
) -> str:
    """Return the path of a batch's latest export for the given side."""
    paths = VersionedFolder(
        spark, f"{batch_folder(output_dir, batch_id)}/{_EXPORT_FOLDERS[side]}"
    ).current_paths()
    if not paths:
        raise FileNotFoundError(
            f"{output_dir} holds no exported {side} extract of a batch {batch_id}"
        )
    return paths[-1]


def load_extract(
    spark: SparkSession,
    side: str,
    path: str,
    separator: str = EXTRACT_SEPARATOR,
    quoted_line_breaks: bool = True,
) -> DelimitedLoadResult:
    """Load one side's files. Each must have that side's reference column and may be a concatenation of files."""
    required_cols = [SOURCE_COLUMNS[side]["reference_no"]]
    return load_delimited(
        spark, path, separator, quoted_line_breaks, required_cols, later_headers=True
    )


def reconcile_loaded(
    ledger: DelimitedLoadResult,
    downstream: DelimitedLoadResult,
    output_dir: str,
    batch_id: str,
    period: Period | None,
) -> tuple[DataFrame, DataFrame]:
    """Compare two loaded extracts in file order, and return both reports and the run summary.

    These are committed together with the mismatch list and the quarantined records. If the downstream extract is
    empty, the comparison is skipped and only the summary and the quarantined records are written.
    """
    spark = ledger.records.sparkSession
    reports_df = compare_stored_extracts(ledger.records, downstream.records).filter(
        lit(downstream.record_count > 0)
    )
    counts = {
        "gl_rows": lit(ledger.record_count),
        "downstream_rows": lit(downstream.record_count),
    }
    summary_df = summarize_run(
        reports_df.agg(*report_sizes()).withColumns(counts), batch_id, period
    )
    quarantined_count = ledger.overlong_count + downstream.overlong_count
    if quarantined_count:
        log.warning(
            "batch %s: %d records have too many fields and are quarantined",
            batch_id,
            quarantined_count,
        )
    extra_outputs = {
        "run_summary": summary_df.withColumn(
            "quarantined_records", lit(quarantined_count)
        ),
        "quarantine": ledger.overlong.withColumn("side", lit(GL)).unionByName(
            downstream.overlong.withColumn("side", lit(DOWNSTREAM))
        ),
    }
    with VersionedFolder(
        spark, f"{batch_folder(output_dir, batch_id)}/extract_reports"
    ).new_version() as version:
        writes = [
            partial(write_delimited, df, f"{version.path}/{name}", REPORT_SEPARATOR)
            for name, df in extra_outputs.items()
        ]
        if downstream.record_count:
            writes.append(partial(write_comparison, reports_df, version.path))
        run_concurrently(spark, *writes)
    return reports_df, summary_df
