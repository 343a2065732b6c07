"""Publish reports as CSV files with localized headers and status labels.

Each report is a directory of part files. Reading them in file name order yields the records in ``row_no`` order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.plans.comparison import MISMATCH_COLUMNS, filter_unmatched
from tieout.plans.reports import (
    REPORT_SCHEMA,
    build_mismatch_list,
    select_report,
    report_sizes,
)
from tieout.session import run_concurrently
from tieout.sources.delimited import REPORT_SEPARATOR, read_delimited, write_delimited
from tieout.sources.files import Folder
from tieout.sources.schemas import TEXT, schema_of
from tieout.sources.store import VersionedFolder
from tieout.terms import DOWNSTREAM_ONLY, GL_ONLY, MATCHED, REPORT_NAMES


@dataclass(frozen=True)
class ReportLabels:
    """Display labels for column names and status codes. Unmapped values are written unchanged."""

    headers: Mapping[str, str] = field(default_factory=dict)
    statuses: Mapping[str, str] = field(default_factory=dict)

    def apply(self, rows: DataFrame) -> DataFrame:
        """Replace status codes and column names with their display labels."""
        labelled_df = (
            rows.replace(dict(self.statuses), subset=["status"])
            if self.statuses
            else rows
        )
        return labelled_df.withColumnsRenamed(dict(self.headers))


DEFAULT_LABELS = ReportLabels()

# Headers and status labels used by the bank's back office.
INDONESIAN_LABELS = ReportLabels(
    headers={
        "row_no": "No",
        "reference_no": "Nomor_Referensi",
        "reference_no_fwd": "Nomor_Referensi_FWD",
        "branch_code": "Branch_Code",
        "description": "Deskripsi",
        "status": "Status Compare",
    },
    statuses={
        MATCHED: "Cocok",
        DOWNSTREAM_ONLY: "Tidak Cocok, Ada di Downstream namun tidak ada di GL",
        GL_ONLY: "Tidak Cocok, Ada di GL namun tidak ada di Downstream",
    },
)


def write_report(
    rows: DataFrame, path: str, wording: ReportLabels = INDONESIAN_LABELS
) -> None:
    """Write a report or mismatch list, preserving row order. The header is written even if there are no rows."""
    write_delimited(wording.apply(rows), path, REPORT_SEPARATOR)


def write_comparison(
    reports: DataFrame, path: str, wording: ReportLabels = INDONESIAN_LABELS
) -> None:
    """Write a comparison's two reports and mismatch list, each to a subdirectory named after it."""
    outputs = {name: select_report(reports, name) for name in REPORT_NAMES} | {
        "mismatch_summary": build_mismatch_list(reports)
    }
    write_tasks = (
        partial(write_report, df, f"{path}/{name}", wording)
        for name, df in outputs.items()
    )
    run_concurrently(reports.sparkSession, *write_tasks)


def _write_by_batch(
    reports: DataFrame,
    columns: Sequence[str],
    folders: Sequence[str],
    path: str,
    wording: ReportLabels,
) -> None:
    """Write ``columns`` of multiple batches' sorted reports in a single job, partitioned by the ``folders`` columns."""
    sorted_df = reports.sortWithinPartitions("batch_id", "report", "row_no").select(
        *folders, *columns
    )
    write_delimited(
        wording.apply(sorted_df), path, REPORT_SEPARATOR, partition_by=folders
    )


def _list_batch_folders(spark: SparkSession, path: str) -> list[str]:
    return [
        name for name in Folder(spark, path).names() if name.startswith("batch_id=")
    ]


def _ensure_listing(
    spark: SparkSession, path: str, columns: Sequence[str], wording: ReportLabels
) -> None:
    """Write a header-only file if the partition has no files.

    Partitioned writes skip empty partitions, but consumers need to distinguish empty output from missing output.
    """
    folder = Folder(spark, path)
    if not folder.names():
        header = REPORT_SEPARATOR.join(
            wording.headers.get(name, name) for name in columns
        )
        folder.create_text("part-00000.csv", header + "\n")


def write_batch_reports(
    reports: DataFrame, path: str, wording: ReportLabels = INDONESIAN_LABELS
) -> None:
    """Write both reports for every batch, partitioned as ``batch_id=<id>/report=<name>``."""
    _write_by_batch(reports, REPORT_SCHEMA.names, ["batch_id", "report"], path, wording)
    for batch_dir, report_name in product(
        _list_batch_folders(reports.sparkSession, path), REPORT_NAMES
    ):
        _ensure_listing(
            reports.sparkSession,
            f"{path}/{batch_dir}/report={report_name}",
            REPORT_SCHEMA.names,
            wording,
        )


def publish_batches(
    reports: DataFrame,
    location: str,
    wording: ReportLabels = INDONESIAN_LABELS,
    **extra_tables: DataFrame,
) -> str:
    """Commit every batch's reports, mismatch list and row counts, plus any extra tables, as a single version.

    Returns the path of the published version, which contains one subdirectory per output.
    """
    spark = reports.sparkSession
    tables = {
        "report_sizes": reports.groupBy("batch_id").agg(*report_sizes()),
        **extra_tables,
    }
    with VersionedFolder(spark, location).new_version() as version:
        report_path = f"{version.path}/reports"
        mismatch_path = f"{version.path}/mismatch_summary"
        run_concurrently(
            spark,
            partial(write_batch_reports, reports, report_path, wording),
            partial(
                _write_by_batch,
                filter_unmatched(reports),
                MISMATCH_COLUMNS,
                ["batch_id"],
                mismatch_path,
                wording,
            ),
            *(
                partial(
                    write_delimited,
                    tables[name],
                    f"{version.path}/{name}",
                    REPORT_SEPARATOR,
                )
                for name in tables
            ),
        )
        for batch_dir in _list_batch_folders(spark, report_path):
            _ensure_listing(
                spark, f"{mismatch_path}/{batch_dir}", MISMATCH_COLUMNS, wording
            )
    return version.path


def read_batch_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_batch_reports``, returning the published status as ``status_label``."""
    reports_df = read_delimited(
        spark,
        path,
        REPORT_SEPARATOR,
        schema_of(REPORT_SCHEMA, batch_id=TEXT, report=TEXT),
    )
    return reports_df.select(
        "batch_id",
        "report",
        *REPORT_SCHEMA.names[:-1],
        col("status").alias("status_label"),
    )
