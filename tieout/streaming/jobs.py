"""Streaming jobs that update a live table from the files available in an inbox and return its contents.

Each job takes a Spark session, the static table directory and the inbox. When rerun with the same ``output_dir``,
a job processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.scope import DEFAULT_SCOPE, Scope
from tieout.sources.scratch import resolve_output_folder
from tieout.streaming.feeds import StreamSources, Inbox
from tieout.streaming.monitors import HourlyTotals, OverdueRequests, ReferenceStatus
from tieout.streaming.requests import DistinctRequests, LiveExtract


def stream_downstream_extract(
    spark: SparkSession,
    data_dir: str,
    inbox: Inbox,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the downstream extract with newly logged requests."""
    table = LiveExtract(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/live_extract",
        scope.all_dates(),
    )
    return table.catch_up(StreamSources(spark, data_dir, inbox))


def stream_request_dedup(
    spark: SparkSession, data_dir: str, inbox: Inbox, output_dir: str | None = None
) -> DataFrame:
    """Merge the two request logs into one deduplicated table."""
    table = DistinctRequests(
        spark, f"{resolve_output_folder(spark, output_dir)}/distinct_requests"
    )
    return table.catch_up(StreamSources(spark, data_dir, inbox))


def stream_reference_status(
    spark: SparkSession,
    data_dir: str,
    inbox: Inbox,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the status of every key affected by new journals or requests."""
    table = ReferenceStatus(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/reference_status",
        scope.all_dates(),
    )
    return table.catch_up(StreamSources(spark, data_dir, inbox))


def stream_overdue_requests(
    spark: SparkSession,
    data_dir: str,
    inbox: Inbox,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
) -> DataFrame:
    """Raise, update and clear alerts for requests that the ledger has not booked within 24 hours."""
    table = OverdueRequests(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/overdue_requests",
        scope.all_dates(),
    )
    return table.catch_up(StreamSources(spark, data_dir, inbox))


def stream_hourly_totals(
    spark: SparkSession,
    data_dir: str,
    inbox: Inbox,
    scope: Scope = DEFAULT_SCOPE,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the hourly debit and credit totals per branch for the ledger and the downstream system."""
    table = HourlyTotals(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/hourly_totals",
        scope.all_dates(),
    )
    return table.catch_up(StreamSources(spark, data_dir, inbox))
