"""Append-only live tables: the downstream extract and the deduplicated request feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, sha2, unhex

from tieout.functions.dates import truncate_to_day
from tieout.operators.joins import lookup_join
from tieout.plans import extracts
from tieout.scope import Scope
from tieout.session import run_concurrently
from tieout.sources.clustered import MERGE_EVERY
from tieout.sources.schemas import (
    BYTES,
    DAY,
    DOWNSTREAM_ROW_SCHEMA,
    HISTORY_TABLES,
    LOGGED_REQUEST_SCHEMA,
    REQUEST_SCHEMA,
    schema_of,
)
from tieout.sources.store import StoredTable, bind_folder_to_scope
from tieout.sources.tables import Tables
from tieout.streaming.feeds import StreamSources
from tieout.streaming.live import MicroBatchHandler, LiveTable, cached
from tieout.streaming.lookups import PostingLookup


def _rebalance_by_request_date(df: DataFrame) -> DataFrame:
    """Rebalance by request date to write few files per date. Unlike repartitioning, this splits skewed dates."""
    # Opening a file per date dominates the cost of a small micro-batch, so avoid coalescing to a single task. The
    # setting only affects the stream's cloned session.
    df.sparkSession.conf.set(
        "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
    )
    return df.withColumn("request_date", truncate_to_day(col("request_datetime"))).hint(
        "rebalance", "request_date"
    )


class LiveExtract(LiveTable):
    """The downstream extract, partitioned by request date. Requests with invalid JSON are quarantined."""

    follows = HISTORY_TABLES

    def __init__(self, spark: SparkSession, location: str, scope: Scope):
        super().__init__(spark, bind_folder_to_scope(spark, location, scope))
        self._scope = scope
        schema = schema_of(DOWNSTREAM_ROW_SCHEMA, request_date=DAY)
        self.rows = StoredTable(
            spark, f"{location}/rows", schema, ["request_date"], MERGE_EVERY
        )
        self.quarantine = StoredTable(
            spark,
            f"{location}/quarantine",
            LOGGED_REQUEST_SCHEMA,
            merge_every=MERGE_EVERY,
        )

    def read(self) -> DataFrame:
        return self.rows.read().select(*DOWNSTREAM_ROW_SCHEMA.names)

    def _intake(self, sources: StreamSources) -> MicroBatchHandler:
        posting_lookup = PostingLookup(sources, self.location, self._scope)

        def process_batch(batch_tables: Tables, label: str) -> None:
            requests = extracts.filter_period_requests(
                extracts.union_request_logs(batch_tables), self._scope
            )
            with cached(extracts.parse_requests_for_quarantine(requests)) as parsed:
                postings = extracts.get_request_postings(
                    posting_lookup.tables_for(parsed), self._scope, parsed
                )
                run_concurrently(
                    self.spark,
                    lambda: self.rows.append(
                        _rebalance_by_request_date(postings), label
                    ),
                    lambda: self.quarantine.append(
                        parsed.filter(extracts.has_invalid_payload()), label
                    ),
                )

        return process_batch


class DistinctRequests(LiveTable):
    """Requests deduplicated across all request logs, however late a duplicate arrives.

    Duplicates share a request date, so each micro-batch is checked only against the stored partitions for its own
    dates. This avoids streaming state, which would have to retain every request indefinitely.
    """

    follows = HISTORY_TABLES
    _IDENTITY = ("event_id", "request_datetime", "response_datetime", "payload_digest")

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = schema_of(REQUEST_SCHEMA, payload_digest=BYTES, request_date=DAY)
        self.rows = StoredTable(
            spark, f"{location}/rows", schema, ["request_date"], MERGE_EVERY
        )
        self.quarantine = StoredTable(
            spark,
            f"{location}/quarantine",
            LOGGED_REQUEST_SCHEMA,
            merge_every=MERGE_EVERY,
        )

    def read(self) -> DataFrame:
        return self.rows.read().select(*REQUEST_SCHEMA.names)

    def _intake(self, sources: StreamSources) -> MicroBatchHandler:
        return self._deliver

    def _deliver(self, batch_tables: Tables, label: str) -> None:
        requests = extracts.union_request_logs(batch_tables)
        has_required_keys = (
            col("event_id").isNotNull() & col("request_datetime").isNotNull()
        )
        run_concurrently(
            self.spark,
            lambda: self.rows.append(
                _rebalance_by_request_date(
                    self._unseen(requests.filter(has_required_keys))
                ),
                label,
            ),
            lambda: self.quarantine.append(requests.filter(~has_required_keys), label),
        )

    def _unseen(self, requests: DataFrame) -> DataFrame:
        dates = requests.agg(
            collect_set(truncate_to_day(col("request_datetime")))
        ).first()[0]
        existing_keys = (
            self.rows.read()
            .filter(col("request_date").isin(dates))
            .select(*self._IDENTITY)
        )
        digest = unhex(sha2("request_data", 256))
        incoming = (
            requests.select(*REQUEST_SCHEMA.names)
            .distinct()
            .withColumn("payload_digest", digest)
        )
        return lookup_join(incoming, existing_keys, self._IDENTITY, "left_anti")
