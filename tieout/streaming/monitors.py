"""Live tables over GL and downstream entries: per-key status, overdue requests and hourly totals."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable, Mapping
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from tieout.functions.amounts import total
from tieout.functions.dates import epoch_micros, truncate_to_slot
from tieout.plans import entries, extracts
from tieout.plans.comparison import aggregate_key_timelines, with_status
from tieout.scope import Scope
from tieout.session import run_concurrently
from tieout.sources.clustered import ClusteredKeyedTable
from tieout.sources.schemas import INTEGER, MONEY_TOTAL, TEXT, TIME, schema_of
from tieout.sources.store import REMOVED, bind_folder_to_scope
from tieout.sources.tables import Tables
from tieout.streaming.feeds import STREAMED_TABLES, StreamSources
from tieout.streaming.live import MicroBatchHandler, LiveTable, cached
from tieout.streaming.lookups import LineLookup, PostingLookup

DEFAULT_DEADLINE = timedelta(hours=24)

_WAITING = "WAITING"


class MicroBatch(NamedTuple):
    """The journal headers and parsed requests of one micro-batch."""

    headers: DataFrame
    requests: DataFrame


def prepare_micro_batch(tables: Tables, scope: Scope) -> MicroBatch:
    """Filter journal headers and requests to the scope and parse the request payloads."""
    requests = extracts.with_payload_members(
        extracts.filter_period_requests(extracts.union_request_logs(tables), scope)
    )
    return MicroBatch(
        extracts.filter_period_journals(tables, scope), requests.drop("request_data")
    )


def build_micro_batch_entries(
    batch: MicroBatch, tables: Tables, journal_totals: DataFrame, scope: Scope
) -> DataFrame:
    """Build the GL and downstream entries for one micro-batch."""
    headers, requests = batch
    postings = extracts.get_request_postings(tables, scope, requests)
    return entries.union_entries(
        entries.build_header_entries(headers, journal_totals),
        entries.build_downstream_entries(postings),
    )


class _Monitor(LiveTable):
    """A keyed table of aggregates over GL and downstream entries, updated incrementally by each micro-batch.

    The streaming query is stateless. Each micro-batch is joined and aggregated as a batch job, so adaptive query
    execution can handle skew from bulk events and duplicate headers. Reads of the stored tables are pruned by the
    micro-batch's keys.
    """

    follows = STREAMED_TABLES
    schema: StructType
    keys: tuple[str, ...]
    cluster_by: str
    mergers: Mapping[str, Callable]

    def __init__(self, spark: SparkSession, location: str, scope: Scope):
        super().__init__(spark, bind_folder_to_scope(spark, location, scope))
        self._scope = scope
        self.table = ClusteredKeyedTable(
            spark, f"{location}/rows", self.schema, self.keys, self.cluster_by
        )

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _aggregate(self, batch_entries: DataFrame) -> DataFrame:
        """Aggregate one micro-batch's entries by the table's keys."""

    def _intake(self, sources: StreamSources) -> MicroBatchHandler:
        lookup_factories = (
            partial(lookup_cls, sources, self.location, self._scope)
            for lookup_cls in (LineLookup, PostingLookup)
        )
        line_lookup, posting_lookup = run_concurrently(self.spark, *lookup_factories)

        def process_batch(batch_tables: Tables, label: str) -> None:
            batch = prepare_micro_batch(batch_tables, self._scope)
            with cached(batch.requests) as requests:
                lookup_tasks = partial(line_lookup.totals_for, batch.headers), partial(
                    posting_lookup.tables_for, requests
                )
                totals, tables = run_concurrently(self.spark, *lookup_tasks)
                batch_aggregates = self._aggregate(
                    build_micro_batch_entries(batch, tables, totals, self._scope)
                )
                with cached(batch_aggregates), cached(
                    self._merged(batch_aggregates)
                ) as merged:
                    self._take_in(batch_aggregates, merged, label)

        return process_batch

    def _merged(self, batch_aggregates: DataFrame) -> DataFrame:
        """Merge a micro-batch's aggregates with the stored rows for the same keys."""
        combined = batch_aggregates.select(*self.schema.names).unionByName(
            self.table.find(batch_aggregates)
        )
        return combined.groupBy(*self.keys).agg(
            *(agg_func(name).alias(name) for name, agg_func in self.mergers.items())
        )

    def _take_in(
        self, batch_aggregates: DataFrame, merged: DataFrame, label: str
    ) -> None:
        self.table.upsert(merged, label)


class ReferenceStatus(_Monitor):
    """The match status of each key, with its row count and earliest timestamp on each side."""

    keys = ("reference_no",)
    cluster_by = "reference_no"
    mergers = {
        "gl_rows": F.sum,
        "downstream_rows": F.sum,
        "first_booked_at": F.min,
        "first_requested_at": F.min,
    }
    schema = schema_of(
        reference_no=TEXT,
        gl_rows=INTEGER,
        downstream_rows=INTEGER,
        first_booked_at=TIME,
        first_requested_at=TIME,
    )

    def read(self) -> DataFrame:
        return with_status(self.table.read())

    def _aggregate(self, batch_entries: DataFrame) -> DataFrame:
        return aggregate_key_timelines(
            batch_entries, F.max("posted_at").alias("last_seen_at")
        )


class HourlyTotals(_Monitor):
    """Row counts, debits and credits per side, hour and branch. Late rows update their event-time hour."""

    keys = ("side", "hour_start", "branch_code")
    cluster_by = "hour_start"
    mergers = dict.fromkeys(("row_count", "total_debit", "total_credit"), F.sum)
    schema = schema_of(
        side=TEXT,
        hour_start=TIME,
        branch_code=TEXT,
        row_count=INTEGER,
        total_debit=MONEY_TOTAL,
        total_credit=MONEY_TOTAL,
    )

    def _aggregate(self, batch_entries: DataFrame) -> DataFrame:
        return batch_entries.groupBy(
            "side",
            truncate_to_slot(col("posted_at"), 60).alias("hour_start"),
            "branch_code",
        ).agg(
            F.sum("row_count").alias("row_count"),
            total(col("debit")).alias("total_debit"),
            total(col("credit")).alias("total_credit"),
        )


class OverdueRequests(ReferenceStatus):
    """Alerts for usable keys that the ledger did not book within the deadline of their first request.

    Deadlines are checked against a watermark, the latest event time seen. A separate watch list table tracks keys
    not booked in time. This lets an alert be raised when the watermark passes the deadline of a key with no new
    rows, and retracted when a late-arriving journal shows that the key was booked in time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        scope: Scope,
        deadline: timedelta = DEFAULT_DEADLINE,
    ):
        super().__init__(spark, location, scope)
        self._deadline = deadline
        watch_list_schema = schema_of(
            reference_no=TEXT,
            requested_at=TIME,
            due_at=TIME,
            booked_at=TIME,
            state=TEXT,
        )
        self.watch_list = ClusteredKeyedTable(
            spark,
            f"{location}/watch_list",
            watch_list_schema,
            self.keys,
            self.cluster_by,
        )

    def read(self) -> DataFrame:
        return self.watch_list.read().filter(col("state") != _WAITING)

    def _take_in(
        self, batch_aggregates: DataFrame, merged: DataFrame, label: str
    ) -> None:
        """Upsert the merged rows, advance the watermark and upsert watch list rows whose timestamps or state changed.

        Each watch list commit records the watermark as ``clock``. The watch list uses only the earliest timestamps
        of the merged rows, which stay the same if a micro-batch is replayed after a restart.
        """
        super()._take_in(batch_aggregates, merged, label)
        batch_max_time = batch_aggregates.agg(
            epoch_micros(F.max("last_seen_at"))
        ).first()[0]
        previous_watermark = (self.watch_list.versions.facts() or {}).get("clock")
        watermark = max(
            (ts for ts in (batch_max_time, previous_watermark) if ts is not None),
            default=None,
        )
        watched = self.watch_list.find(
            batch_aggregates.select(*self.keys).union(
                self._fallen_due(previous_watermark, watermark)
            )
        )
        with cached(self._changes(watched, merged, watermark)) as changes:
            self.watch_list.upsert(changes, label, clock=watermark)

    def _fallen_due(
        self, previous_watermark: int | None, watermark: int | None
    ) -> DataFrame:
        """Return waiting keys that are due between the two watermarks. Files containing only alerts are skipped."""
        is_newly_due = epoch_micros(col("due_at")).between(
            lit(previous_watermark), lit(watermark)
        )
        return (
            self.watch_list.versions.read()
            .filter((col("state") == _WAITING) & is_newly_due)
            .select(*self.keys)
        )

    def _changes(
        self, watched: DataFrame, changed: DataFrame, watermark: int | None
    ) -> DataFrame:
        due_at = col("times.due_at")
        booked_at = col("times.booked_at")
        state = (
            when(booked_at <= due_at, None)
            .when(epoch_micros(due_at) >= lit(watermark), _WAITING)
            .when(booked_at.isNull(), "UNBOOKED")
            .otherwise("BOOKED_LATE")
        )
        return (
            self._watched_and_changed(watched, changed)
            .filter(
                ~state.eqNullSafe(col("old_state")) | (col("times") != col("old_times"))
            )
            .select(
                "reference_no",
                "times.*",
                state.alias("state"),
                state.isNull().alias(REMOVED),
            )
        )

    def _watched_and_changed(self, watched: DataFrame, changed: DataFrame) -> DataFrame:
        """Full outer join watch list rows to changed keys that have a request, with current timestamps in ``times``."""
        requested_at = col("first_requested_at")
        new_times = struct(
            requested_at.alias("requested_at"),
            (requested_at + lit(self._deadline)).alias("due_at"),
            col("first_booked_at").alias("booked_at"),
        ).alias("new_times")
        old_times = struct("requested_at", "due_at", "booked_at").alias("old_times")
        updates = (
            entries.filter_usable_keys(changed)
            .filter(requested_at.isNotNull())
            .select("reference_no", new_times)
        )
        existing = watched.select(
            "reference_no", old_times, col("state").alias("old_state")
        )
        return existing.join(updates, "reference_no", "full").withColumn(
            "times", coalesce("new_times", "old_times")
        )
