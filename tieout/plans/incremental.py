"""Multi-period backfills and incrementally updated result tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_xor,
    bool_or,
    col,
    concat,
    count,
    greatest,
    grouping,
    isnull,
    least,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tieout.functions.dates import truncate_to_month
from tieout.operators.joins import lookup_join
from tieout.plans.comparison import (
    aggregate_key_presence,
    side_count_aggregates,
    match_status,
    filter_unmatched,
    with_status,
)
from tieout.plans.entries import is_ledger_entry, filter_usable_keys
from tieout.session import run_concurrently
from tieout.sources.schemas import DAY, INTEGER, REQUEST_SCHEMA, TEXT, schema_of
from tieout.sources.scratch import write_scratch_table_with_metrics, write_scratch_table
from tieout.sources.store import REMOVED, KeyedTable, StoredTable
from tieout.terms import DOWNSTREAM_ONLY, GL_ONLY, MATCHED

MONTHLY_MISMATCH_SCHEMA = schema_of(month_start=DAY, reference_no=TEXT, status=TEXT)


def monthly_mismatches(
    entries_df: DataFrame, downstream_end_inclusive: bool = True
) -> DataFrame:
    """Find mismatches for every calendar month with entries in a single pass, treating each month as its own batch.

    By default, a request exactly at the start of a month also counts toward the previous month. Months without
    downstream rows are skipped, as they would be in a batch run.
    """
    month = truncate_to_month(col("posted_at"))
    is_on_boundary = (
        lit(downstream_end_inclusive)
        & ~is_ledger_entry()
        & (col("posted_at") == month.cast("timestamp_ntz"))
    )
    months = when(is_on_boundary, array(month, add_months(month, -1))).otherwise(
        array(month)
    )
    exploded_df = entries_df.select(
        "*", posexplode(months).alias("months_back", "month_start")
    )

    counts_df = exploded_df.groupingSets(
        [["month_start", "reference_no"], ["month_start"]],
        "month_start",
        "reference_no",
    ).agg(
        *side_count_aggregates(),
        bool_or(col("months_back") == 0).alias("has_own_rows"),
        (grouping("reference_no") == 1).alias("whole_month"),
    )
    status_df = write_scratch_table(
        with_status(counts_df).filter(col("whole_month") | (col("status") != MATCHED))
    )
    eligible_months_df = status_df.filter(
        col("whole_month") & col("has_own_rows") & (col("downstream_rows") > 0)
    )
    unmatched_df = filter_unmatched(status_df.filter(~col("whole_month")))
    return unmatched_df.join(
        eligible_months_df.select("month_start"), "month_start", "left_semi"
    ).select(*MONTHLY_MISMATCH_SCHEMA.names)


def store_backfill(mismatches_df: DataFrame, location: str) -> DataFrame:
    """Overwrite the backfill table, partitioned by the batch id ``month-YYYY-MM-01``, and read it back."""
    table = StoredTable(
        mismatches_df.sparkSession,
        location,
        schema_of(MONTHLY_MISMATCH_SCHEMA, batch_id=TEXT),
        ["batch_id"],
    )
    table.replace(
        mismatches_df.withColumn(
            "batch_id", concat(lit("month-"), col("month_start").cast("string"))
        )
    )
    return table.read().drop("batch_id")


class BreakRegister:
    """Tracks reconciliation breaks (unmatched references) as they are opened and resolved each month.

    The table stores the month each key was first seen on each side. Matched keys are stored too, because a key
    already seen on both sides must not be reopened.
    """

    _FIRST_MONTHS = ("gl_month", "downstream_month")

    def __init__(self, spark: SparkSession, location: str):
        schema = schema_of(reference_no=TEXT, gl_month=DAY, downstream_month=DAY)
        self.table = KeyedTable(spark, location, schema, ["reference_no"])

    def catch_up(self, entries_df: DataFrame) -> None:
        """Merge each month that is new or whose keys have changed since it was merged, in chronological order."""
        monthly_keys_df = filter_usable_keys(entries_df).select(
            "reference_no", "side", truncate_to_month(col("posted_at")).alias("month")
        )
        monthly_keys_df = write_scratch_table(
            monthly_keys_df.distinct(), partition_by=["month"]
        )
        checksums_df = monthly_keys_df.groupBy("month").agg(
            F.hex(bit_xor(xxhash64("reference_no", "side")))
        )
        for month, checksum in sorted(checksums_df.collect()):
            self._merge_month(
                month,
                monthly_keys_df.filter(col("month") == month),
                f"{month}-{checksum}",
            )

    def _merge_month(
        self, month: date, entries_df: DataFrame, commit_label: str
    ) -> None:
        """Upsert the month's new keys and those whose first-seen month changed. Idempotent per ``commit_label``."""
        incoming_df = entries_df.groupBy("reference_no").agg(
            when(bool_or(is_ledger_entry()), month).alias("new_gl_month"),
            when(bool_or(~is_ledger_entry()), month).alias("new_downstream_month"),
        )
        first_months = [
            least(name, f"new_{name}").alias(name) for name in self._FIRST_MONTHS
        ]
        joined_df = lookup_join(
            incoming_df, self.table.read(), ["reference_no"], "left"
        )
        changes_df = joined_df.filter(
            struct(*first_months) != struct(*self._FIRST_MONTHS)
        )
        self.table.upsert(
            changes_df.select("reference_no", *first_months), commit_label
        )

    def read(self) -> DataFrame:
        """Return open and resolved breaks: keys seen on only one side, or first seen in different months."""
        gl_month, downstream_month = map(col, self._FIRST_MONTHS)
        opened_month = least(gl_month, downstream_month)
        is_resolved = gl_month.isNotNull() & downstream_month.isNotNull()
        breaks_df = self.table.read().filter(~gl_month.eqNullSafe(downstream_month))
        return breaks_df.select(
            "reference_no",
            opened_month.alias("opened_month"),
            when(opened_month == gl_month, GL_ONLY)
            .otherwise(DOWNSTREAM_ONLY)
            .alias("opened_as"),
            when(is_resolved, greatest(gl_month, downstream_month)).alias(
                "resolved_month"
            ),
            when(is_resolved, "RESOLVED").otherwise("OPEN").alias("state"),
        )


class StoredComparison:
    """A persisted comparison for one period that accepts late-arriving downstream rows without re-extracting.

    Row counts are stored per key and delivery. Reprocessing a delivery overwrites its counts, so an unchanged
    delivery is not double-counted and one with additional rows is counted in full.
    """

    _FIRST = ""
    _COUNTS = ("gl_rows", "downstream_rows")

    def __init__(self, spark: SparkSession, location: str):
        schema = schema_of(
            reference_no=TEXT, delivery=TEXT, gl_rows=INTEGER, downstream_rows=INTEGER
        )
        self.table = KeyedTable(spark, location, schema, ["reference_no", "delivery"])

    def create(self, entries_df: DataFrame) -> None:
        """Create or refresh the initial comparison."""
        self._replace(self._FIRST, entries_df)

    def add_delivery(self, name: str, late_entries_df: DataFrame) -> DataFrame:
        """Store a delivery of late-arriving downstream rows and return the keys whose status would differ without it."""
        self._replace(name, late_entries_df)
        added_rows = F.sum(when(col("delivery") == name, col("downstream_rows"))).alias(
            "added_rows"
        )
        old_status = match_status(
            col("gl_rows") > 0, col("downstream_rows") > col("added_rows")
        ).alias("old_status")
        status_df = self._totals(added_rows).select(
            "reference_no", old_status, col("status").alias("new_status"), "added_rows"
        )
        return status_df.filter(
            "added_rows > 0 AND old_status IS DISTINCT FROM new_status"
        )

    def read(self) -> DataFrame:
        """Return each key's per-side row counts and match status."""
        return self._totals()

    def _totals(self, *extra_aggs: Column) -> DataFrame:
        sum_aggs = (F.sum(name).alias(name) for name in self._COUNTS)
        return with_status(
            self.table.read().groupBy("reference_no").agg(*sum_aggs, *extra_aggs)
        )

    def _replace(self, delivery: str, entries_df: DataFrame) -> None:
        """Upsert or delete the keys whose counts in this delivery have changed. Commits nothing if there are none."""
        counts = struct(*self._COUNTS)
        incoming_df = aggregate_key_presence(entries_df).select(
            "reference_no", counts.alias("offered")
        )
        existing_df = (
            self.table.read()
            .filter(col("delivery") == delivery)
            .select("reference_no", counts.alias("stored"))
        )
        grouped = incoming_df.unionByName(
            existing_df, allowMissingColumns=True
        ).groupBy("reference_no")
        comparison_df = grouped.agg(
            F.max("offered").alias("offered"), F.max("stored").alias("stored")
        )
        changes_df = comparison_df.filter("offered IS DISTINCT FROM stored").select(
            "reference_no",
            lit(delivery).alias("delivery"),
            "offered.*",
            isnull("offered").alias(REMOVED),
        )
        changes_df, metrics = write_scratch_table_with_metrics(
            changes_df, keys=count("*")
        )
        if metrics["keys"]:
            self.table.upsert(
                changes_df, f"change-{len(self.table.versions.commits())}"
            )


class EventTable:
    """The latest version of every event, merged from request logs in any order."""

    # Columns that rank an event's versions, in order of precedence. Nulls rank lowest.
    _RANKING = ("response_datetime", "request_datetime", "request_data")

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self.table = KeyedTable(
            spark, f"{location}/events", REQUEST_SCHEMA, ["event_id"]
        )

    def quarantine(self, history_name: str) -> StoredTable:
        """Return the quarantine table for a request log's rows with a null event id."""
        return StoredTable(
            self._spark,
            f"{self._location}/quarantine/history={history_name}",
            REQUEST_SCHEMA,
        )

    def merge(self, history_name: str, history_df: DataFrame) -> None:
        """Upsert a request log's new events and newer versions. Re-merging the same log leaves the data unchanged."""
        has_id = col("event_id").isNotNull()
        incoming_df = (
            history_df.filter(has_id)
            .groupBy("event_id")
            .agg(F.max(self._version()).alias("offered"))
        )
        existing_df = self.read().select("event_id", self._version().alias("stored"))
        joined_df = incoming_df.join(existing_df, "event_id", "left")
        changes_df = joined_df.filter(
            col("stored").isNull() | (col("offered") > col("stored"))
        )
        commit_label = f"merge-{len(self.table.versions.commits())}"
        run_concurrently(
            self._spark,
            lambda: self.table.upsert(
                changes_df.select("event_id", "offered.*"), commit_label
            ),
            lambda: self.quarantine(history_name).replace(history_df.filter(~has_id)),
        )

    def read(self) -> DataFrame:
        """Return the latest record for each event."""
        return self.table.read()

    def _version(self) -> Column:
        return struct(*self._RANKING)
