"""Audits of the request logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    inline,
    lit,
    sha2,
    size,
    unhex,
    when,
)

from tieout.functions.payloads import OBJECT, typed_members
from tieout.operators.columns import with_computed_once
from tieout.plans.extracts import with_payload_members
from tieout.sources.schemas import HISTORY_TABLES


def _deduplicate_members(members: Column) -> Column:
    """Deduplicate members by name, keeping the last. Most payloads have no duplicates and skip the search."""
    names = members["member_name"]

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(names, index + 2, size(members)), member["member_name"]
        )

    return when(size(array_distinct(names)) == size(members), members).otherwise(
        F.filter(members, is_last_occurrence)
    )


def profile_payload_members(requests: DataFrame) -> DataFrame:
    """Return the request count and first and last seen times per log, top-level payload member and value type."""
    object_payloads = with_payload_members(requests, members=()).filter(
        col("payload_state") == OBJECT
    )
    parsed = with_computed_once(
        object_payloads, "members", typed_members(col("request_data"))
    )
    members = parsed.select(
        "history", "request_datetime", inline(_deduplicate_members(col("members")))
    )
    return members.groupBy("history", "member_name", "value_type").agg(
        count("*").alias("requests"),
        F.min("request_datetime").alias("first_seen"),
        F.max("request_datetime").alias("last_seen"),
    )


def find_duplicate_events(requests: DataFrame, postings: DataFrame) -> DataFrame:
    """Find events logged more than once and count the extra rows they add to the downstream extract."""
    history_by_count_col = dict(
        zip(("first_log_rows", "second_log_rows"), HISTORY_TABLES)
    )
    # Group by a hash of the payload, since the full payload would dominate the shuffle size.
    versions = (
        requests.dropna(subset="event_id")
        .groupBy(
            "event_id",
            "request_datetime",
            "response_datetime",
            unhex(sha2("request_data", 256)),
        )
        .agg(
            *(
                count_if(col("history") == history).alias(name)
                for name, history in history_by_count_col.items()
            )
        )
        .select("event_id", *history_by_count_col, lit(1).alias("versions"))
    )
    posting_events = postings.select("event_id", lit(1).alias("postings"))
    event_counts = (
        versions.unionByName(posting_events, allowMissingColumns=True)
        .groupBy("event_id")
        .agg(
            *(F.sum(name).alias(name) for name in history_by_count_col),
            *(count(name).alias(name) for name in ("versions", "postings")),
        )
    )
    duplicate_count = col("first_log_rows") + col("second_log_rows") - 1
    return event_counts.filter(duplicate_count > 0).withColumn(
        "surplus_rows", col("postings") * duplicate_count
    )
