"""Compute outcomes and rerun differences for historical runs whose extracts were staged as tables."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    lag,
    lit,
    when,
)

from tieout.functions.dates import format_display_date, try_parse_date
from tieout.functions.text import reference_key
from tieout.plans.comparison import (
    aggregate_key_presence,
    find_mismatched_keys,
    match_status,
)
from tieout.plans.entries import is_ledger_entry
from tieout.plans.reports import (
    extract_count_aggregates,
    is_compared,
    report_sizes,
    run_outcome,
)
from tieout.session import run_concurrently
from tieout.sources.files import Folder
from tieout.sources.schemas import DAY, LEDGER_EXTRACT_SCHEMA, TEXT, schema_of
from tieout.sources.scratch import write_scratch_table
from tieout.sources.store import StoredTable
from tieout.sources.tables import Tables, empty_table
from tieout.terms import DOWNSTREAM, GL, INVALID_PERIOD, MATCHED

_PERIOD_COLUMNS = ("period_start", "period_end")
_MISMATCH_SCHEMA = schema_of(batch_id=TEXT, reference_no=TEXT, status=TEXT)
_PERIOD_MISMATCH_SCHEMA = schema_of(
    schema_of(period_start=DAY, period_end=DAY), _MISMATCH_SCHEMA
)


def staged_entries(tables: Tables) -> DataFrame:
    """Return the batch ID, key and side of every staged row."""

    def select_entries(table_name: str, side: str, reference_col: str) -> DataFrame:
        key = reference_key(col(reference_col)).alias("reference_no")
        return tables[table_name].select(
            "batch_id", key, lit(side).alias("side"), lit(1).alias("row_count")
        )

    ledger_df = select_entries("staged_ledger", GL, "reference_no")
    return ledger_df.unionByName(
        select_entries("staged_downstream", DOWNSTREAM, "nomor_referensi")
    )


def with_period_dates(runs_df: DataFrame) -> DataFrame:
    """Parse the input date strings into ``period_start`` and ``period_end``. Invalid dates become null."""
    return runs_df.withColumns(
        {
            "period_start": try_parse_date(col("start_date")),
            "period_end": try_parse_date(col("end_date")),
        }
    )


def _has_valid_period() -> Column:
    return col("period_start").isNotNull() & col("period_end").isNotNull()


def filter_eligible_runs(runs_df: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Return the runs with a valid period and at least one row in ``staged_df``."""
    valid_runs_df = with_period_dates(runs_df).filter(_has_valid_period())
    return valid_runs_df.join(
        staged_df.select("batch_id").distinct(), "batch_id", "left_semi"
    )


def run_outcomes(tables: Tables) -> DataFrame:
    """Return the period, row counts and outcome of each run, excluding runs staged as files."""
    presence_df = aggregate_key_presence(staged_entries(tables), per=["batch_id"])
    counts_df = presence_df.groupBy("batch_id").agg(
        *extract_count_aggregates(), *report_sizes()
    )
    runs_df = with_period_dates(tables["batch_runs"]).join(
        tables["staged_files"], "batch_id", "left_anti"
    )
    run_counts_df = runs_df.join(counts_df, "batch_id", "left").fillna(
        0, ["gl_rows", "downstream_rows"]
    )
    return run_counts_df.select(
        "batch_id",
        *(format_display_date(col(name)).alias(name) for name in _PERIOD_COLUMNS),
        "gl_rows",
        "downstream_rows",
        when(_has_valid_period() & is_compared(), col("mismatches")).alias(
            "mismatches"
        ),
        when(_has_valid_period(), run_outcome())
        .otherwise(INVALID_PERIOD)
        .alias("outcome"),
    )


def _assign_rerun_comparisons(staged_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Pair consecutive runs of each period and join each staged row to the pairs that include its run.

    ``batch_id`` and ``previous_batch_id`` identify the pair, and ``later`` is true for rows from the later run.
    """
    period_window = Window.partitionBy(*_PERIOD_COLUMNS).orderBy(
        "requested_at", "batch_id"
    )
    run_pairs_df = runs_df.select(
        "batch_id", lag("batch_id").over(period_window).alias("previous_batch_id")
    ).dropna()
    exploded_df = run_pairs_df.withColumn(
        "staged_by", explode(array("batch_id", "previous_batch_id"))
    )
    exploded_df = exploded_df.withColumn("later", col("staged_by") == col("batch_id"))
    return staged_df.withColumnRenamed("batch_id", "staged_by").join(
        exploded_df, "staged_by"
    )


def find_status_changes(tables: Tables) -> DataFrame:
    """Return the mismatches that each rerun resolved, raised or moved to the other side."""
    entries_df = _assign_rerun_comparisons(
        staged_entries(tables),
        filter_eligible_runs(tables["batch_runs"], tables["staged_downstream"]),
    )

    def aggregate_status(in_run: Column) -> Column:
        return match_status(
            bool_or(in_run & is_ledger_entry()), bool_or(in_run & ~is_ledger_entry())
        )

    statuses_df = entries_df.groupBy(
        "batch_id", "previous_batch_id", "reference_no"
    ).agg(
        aggregate_status(~col("later")).alias("old_status"),
        aggregate_status(col("later")).alias("new_status"),
    )
    old_status = col("old_status")
    new_status = col("new_status")
    change_kind = (
        when((old_status != MATCHED) & (new_status != MATCHED), "MOVED")
        .when(new_status != MATCHED, "RAISED")
        .when(old_status != MATCHED, "RESOLVED")
    )
    return (
        statuses_df.filter(~old_status.eqNullSafe(new_status))
        .withColumn("change_kind", change_kind)
        .dropna(subset="change_kind")
    )


def find_journal_changes(tables: Tables) -> DataFrame:
    """Return the journals whose staged rows, compared as multisets, differ between consecutive runs of a period."""
    staged_df = tables["staged_ledger"]
    row_counts_df = (
        _assign_rerun_comparisons(
            staged_df, filter_eligible_runs(tables["batch_runs"], staged_df)
        )
        .groupBy("batch_id", *LEDGER_EXTRACT_SCHEMA.names)
        .agg(count_if(~col("later")).alias("before"), count_if("later").alias("after"))
    )
    count_delta = col("after") - col("before")
    change_kind = (
        when(F.sum("before") == 0, "ADDED")
        .when(F.sum("after") == 0, "REMOVED")
        .otherwise("ALTERED")
    )
    journals_df = row_counts_df.groupBy("batch_id", "journal_no").agg(
        F.sum(greatest(count_delta, lit(0))).alias("added_rows"),
        F.sum(greatest(-count_delta, lit(0))).alias("removed_rows"),
        change_kind.alias("change_kind"),
    )
    return journals_df.filter(col("added_rows") + col("removed_rows") > 0)


class PeriodMismatchStore:
    """Stores the current mismatch lists, partitioned by period."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def replace(
        self, start: date, end: date, batch_id: str, mismatches_df: DataFrame
    ) -> None:
        """Overwrite a period's partition with a run's mismatches, even if empty. Other periods are unaffected."""
        if self._current_run(start, end) != batch_id:
            self._list(start, end).replace(
                mismatches_df.withColumn("batch_id", lit(batch_id)), batch_id=batch_id
            )

    def apply_runs(self, tables: Tables) -> None:
        """Apply eligible runs in request order, each overwriting its period's mismatch list.

        Each period resumes after its last applied run, so reapplying the runs never restores a stale list.
        """
        mismatches_df = write_scratch_table(
            find_mismatched_keys(staged_entries(tables), per=["batch_id"]), ["batch_id"]
        )
        runs_df = filter_eligible_runs(
            tables["batch_runs"], tables["staged_downstream"]
        )
        batch_ids_by_period = defaultdict(list)
        # Collect only one small row per run to the driver; the staged rows stay on the executors.
        for _, batch_id, start, end in sorted(
            runs_df.select("requested_at", "batch_id", *_PERIOD_COLUMNS).collect()
        ):
            batch_ids_by_period[start, end].append(batch_id)

        def apply_pending_runs(start: date, end: date) -> None:
            batch_ids = batch_ids_by_period[start, end]
            current_id = self._current_run(start, end)
            pending_ids = (
                batch_ids[batch_ids.index(current_id) + 1 :]
                if current_id in batch_ids
                else batch_ids
            )
            for batch_id in pending_ids:
                self.replace(
                    start,
                    end,
                    batch_id,
                    mismatches_df.filter(col("batch_id") == batch_id),
                )

        run_concurrently(
            self._spark,
            *(partial(apply_pending_runs, *period) for period in batch_ids_by_period),
        )

    def read(self) -> DataFrame:
        """Read the current mismatches for all periods, including the period columns."""
        periods = (
            (
                start_dir.removeprefix("period_start="),
                end_dir.removeprefix("period_end="),
            )
            for start_dir in Folder(self._spark, self._location).names()
            for end_dir in Folder(self._spark, f"{self._location}/{start_dir}").names()
        )
        paths = [
            path for period in periods for path in self._list(*period).current_paths()
        ]
        if not paths:
            return empty_table(self._spark, _PERIOD_MISMATCH_SCHEMA)
        mismatches_df = (
            self._spark.read.schema(_PERIOD_MISMATCH_SCHEMA)
            .option("basePath", self._location)
            .parquet(*paths)
        )
        return mismatches_df.select(*_PERIOD_MISMATCH_SCHEMA.names)

    def _current_run(self, start: date, end: date) -> str | None:
        return (self._list(start, end).facts() or {}).get("batch_id")

    def _list(self, start: date | str, end: date | str) -> StoredTable:
        return StoredTable(
            self._spark,
            f"{self._location}/period_start={start}/period_end={end}",
            _MISMATCH_SCHEMA,
        )
