"""Batch run for one period: stage both extracts, compare the staged data, and publish the reports.

All output is written under ``<output>/batch_id=<id>``. Each stage commits independently, so restarting an
interrupted batch with the same id reruns only the incomplete stages.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import getitem
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tieout.plans import extracts
from tieout.plans.entries import (
    build_downstream_entries,
    build_ledger_entries,
    union_entries,
)
from tieout.plans.publishing import (
    INDONESIAN_LABELS,
    ReportLabels,
    write_comparison,
    write_report,
)
from tieout.plans.reports import (
    COMBINED_REPORTS_SCHEMA,
    compare_stored_extracts,
    report_sizes,
    summarize_run,
)
from tieout.scope import Scope
from tieout.session import build_concurrently, run_concurrently
from tieout.sources.delimited import REPORT_SEPARATOR, write_delimited
from tieout.sources.schemas import (
    DOWNSTREAM_EXTRACT_SCHEMA,
    DOWNSTREAM_ROW_SCHEMA,
    DOWNSTREAM_TABLES,
    LEDGER_EXTRACT_SCHEMA,
    LEDGER_TABLES,
    LOGGED_REQUEST_SCHEMA,
)
from tieout.sources.scratch import resolve_output_folder, write_scratch_table
from tieout.sources.store import (
    StoredTable,
    VersionedFolder,
    bind_folder_to_scope,
    read_bound_scope,
)
from tieout.sources.tables import Tables, empty_table

log = logging.getLogger(__name__)

# The batch id is used in a folder name, so it must not contain path separators or wildcards.
_BATCH_ID = re.compile(r"[A-Za-z0-9][A-Za-z0-9._-]*")


class DownstreamExtractResult(NamedTuple):
    """The downstream extract and the period's requests that were excluded because of invalid JSON."""

    rows: DataFrame
    invalid_requests: DataFrame


class LedgerSource(Protocol):
    """Source of a batch's ledger extract."""

    def ledger(self, scope: Scope) -> DataFrame: ...


class DownstreamSource(Protocol):
    """Source of a batch's downstream extract."""

    def downstream(self, scope: Scope) -> DownstreamExtractResult: ...


@dataclass(frozen=True)
class TableSource:
    """Ledger and downstream source backed by tables that Spark can scan."""

    tables: Tables

    def ledger(self, scope: Scope) -> DataFrame:
        return extracts.ledger_rows(self._open(LEDGER_TABLES), scope)

    def downstream(self, scope: Scope) -> DownstreamExtractResult:
        tables = self._open(DOWNSTREAM_TABLES)
        requests_df = extracts.filter_period_requests(
            extracts.union_request_logs(tables), scope
        )
        parsed_df = write_scratch_table(
            extracts.parse_requests_for_quarantine(requests_df)
        )
        postings_df = extracts.get_request_postings(tables, scope, parsed_df)
        return DownstreamExtractResult(
            postings_df.select(*DOWNSTREAM_ROW_SCHEMA.names),
            parsed_df.filter(extracts.has_invalid_payload()),
        )

    def _open(self, names: Sequence[str]) -> Tables:
        return dict(
            zip(
                names,
                build_concurrently(
                    *(partial(getitem, self.tables, name) for name in names)
                ),
            )
        )


def new_batch_id() -> str:
    """Generate a unique batch id."""
    return str(uuid.uuid4())


def batch_folder(output_dir: str, batch_id: str) -> str:
    """Validate the batch id and return the batch's output folder."""
    if not _BATCH_ID.fullmatch(batch_id):
        raise ValueError(
            f"the batch id {batch_id!r} may only hold letters, digits, '.', '_' and '-'"
        )
    return f"{output_dir}/batch_id={batch_id}"


def sort_by_request_time_desc(downstream_df: DataFrame) -> DataFrame:
    """Sort a downstream extract newest first. Secondary sort keys reduce skew when rows share a timestamp or event."""
    return downstream_df.orderBy(
        desc("request_datetime"), "event_id", "account_id", "amount"
    )


class Batch:
    """The persisted stages of one run. Failed reads and writes raise and are never treated as an empty extract."""

    def __init__(
        self,
        spark: SparkSession,
        scope: Scope,
        output_dir: str | None = None,
        batch_id: str | None = None,
    ):
        self.batch_id = new_batch_id() if batch_id is None else batch_id
        self.spark = spark
        self.scope = scope
        self.folder = bind_folder_to_scope(
            spark,
            batch_folder(resolve_output_folder(spark, output_dir), self.batch_id),
            scope,
        )
        self.ledger = StoredTable(spark, f"{self.folder}/ledger", LEDGER_EXTRACT_SCHEMA)
        self.downstream = StoredTable(
            spark, f"{self.folder}/downstream", DOWNSTREAM_EXTRACT_SCHEMA
        )
        self.quarantine = StoredTable(
            spark, f"{self.folder}/quarantine", LOGGED_REQUEST_SCHEMA
        )
        self.reports = VersionedFolder(spark, f"{self.folder}/reports")

    @classmethod
    def reopen(cls, spark: SparkSession, output_dir: str, batch_id: str) -> Batch:
        """Load an existing batch with its saved scope. Raises ``FileNotFoundError`` for an unknown id."""
        return cls(
            spark,
            read_bound_scope(spark, batch_folder(output_dir, batch_id)),
            output_dir,
            batch_id,
        )

    def run(
        self,
        ledger_source: LedgerSource,
        downstream_source: DownstreamSource,
        labels: ReportLabels = INDONESIAN_LABELS,
    ) -> DataFrame:
        """Run any incomplete stages and return both reports."""
        self.scope.required_period()
        self.stage(ledger_source, downstream_source)
        reports_df = self.compare()
        if not self.reports.is_written():
            self._publish(reports_df, labels)
        return reports_df

    def stage(
        self, ledger_source: LedgerSource, downstream_source: DownstreamSource
    ) -> None:
        """Stage both extracts concurrently."""
        run_concurrently(
            self.spark,
            partial(self.stage_ledger, ledger_source),
            partial(self.stage_downstream, downstream_source),
        )

    def stage_ledger(self, source: LedgerSource) -> None:
        """Stage the ledger extract unless it is already staged."""
        if not self.ledger.is_written():
            self.ledger.replace(source.ledger(self.scope))

    def stage_downstream(self, source: DownstreamSource) -> None:
        """Stage the downstream extract (newest request first) and its quarantine table unless both already exist."""
        if self.downstream.is_written() and self.quarantine.is_written():
            return
        extract = source.downstream(self.scope)
        run_concurrently(
            self.spark,
            partial(
                self.downstream.replace,
                extracts.with_reference_copies(sort_by_request_time_desc(extract.rows)),
            ),
            partial(self.quarantine.replace, extract.invalid_requests),
        )

    def staged_rows(self) -> tuple[int, int]:
        """Return the recorded row counts of the ledger and downstream extracts. Both must be fully staged."""
        if not (self.ledger.is_written() and self.downstream.is_written()):
            raise RuntimeError(
                f"the extracts of batch {self.batch_id} are not completely staged"
            )
        return self.ledger.facts()["rows"], self.downstream.facts()["rows"]

    def entries(self) -> DataFrame:
        """Return both staged extracts as entries, so that any control report can be run on this batch."""
        self.staged_rows()
        return union_entries(
            build_ledger_entries(self.ledger.read()),
            build_downstream_entries(self.downstream.read()),
        )

    def compare(self) -> DataFrame:
        """Compare the staged extracts and return both reports, which are empty if the downstream extract is empty."""
        _, downstream_count = self.staged_rows()
        if downstream_count == 0:
            log.warning(
                "batch %s: the downstream extract is empty, so nothing is compared",
                self.batch_id,
            )
            return empty_table(self.spark, COMBINED_REPORTS_SCHEMA)
        return compare_stored_extracts(self.ledger.read(), self.downstream.read())

    def summarize(self, reports_df: DataFrame) -> DataFrame:
        """Build the single-row run summary from the result of ``compare``."""
        gl_count, downstream_count = self.staged_rows()
        counts_df = reports_df.agg(*report_sizes()).withColumns(
            {"gl_rows": lit(gl_count), "downstream_rows": lit(downstream_count)}
        )
        return summarize_run(counts_df, self.batch_id, self.scope.required_period())

    def publish_report(
        self, name: str, report_df: DataFrame, labels: ReportLabels = INDONESIAN_LABELS
    ) -> str:
        """Publish a single report under the batch folder without a full run, and return its path."""
        with VersionedFolder(
            self.spark, f"{self.folder}/{name}"
        ).new_version() as version:
            write_report(report_df, version.path, labels)
        return version.path

    def _publish(self, reports_df: DataFrame, labels: ReportLabels) -> None:
        """Commit both reports, the mismatch list and the run summary together. Skipped runs write only the summary."""
        _, downstream_count = self.staged_rows()
        with self.reports.new_version() as version:
            writes = [
                partial(
                    write_delimited,
                    self.summarize(reports_df),
                    f"{version.path}/run_summary",
                    REPORT_SEPARATOR,
                )
            ]
            if downstream_count > 0:
                writes.append(
                    partial(write_comparison, reports_df, version.path, labels)
                )
            run_concurrently(self.spark, *writes)
