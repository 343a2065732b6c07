"""Compare key presence between the ledger and the downstream system.

A key is matched if it occurs at least once on both sides, regardless of amounts, branches and row counts.
The sides are unioned and grouped rather than joined, so a comparison needs only one shuffle, and map-side
aggregation reduces a hot key to a single row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tieout.plans.entries import is_ledger_entry
from tieout.terms import DOWNSTREAM_ONLY, GL_ONLY, MATCHED

MISMATCH_COLUMNS = ("reference_no", "status")


def match_status(in_gl: Column, in_downstream: Column) -> Column:
    """Return a key's match status from its presence on each side, or null if it is on neither."""
    return (
        when(in_gl & in_downstream, MATCHED)
        .when(in_gl, GL_ONLY)
        .when(in_downstream, DOWNSTREAM_ONLY)
    )


def side_count_aggregates() -> list[Column]:
    """Return the ``gl_rows`` and ``downstream_rows`` aggregate expressions over entries."""
    return [
        F.sum(when(is_ledger_entry(), col("row_count")).otherwise(0)).alias("gl_rows"),
        F.sum(when(is_ledger_entry(), 0).otherwise(col("row_count"))).alias(
            "downstream_rows"
        ),
    ]


def with_status(counts_df: DataFrame) -> DataFrame:
    """Add a ``status`` column derived from ``gl_rows`` and ``downstream_rows``."""
    return counts_df.withColumn(
        "status", match_status(col("gl_rows") > 0, col("downstream_rows") > 0)
    )


def aggregate_key_presence(
    entries_df: DataFrame, *extra_aggs: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key, including null, with per-side row counts, any extra aggregates and the match status."""
    return with_status(
        entries_df.groupBy("reference_no", *per).agg(
            *side_count_aggregates(), *extra_aggs
        )
    )


def aggregate_key_timelines(entries_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Extend ``aggregate_key_presence`` with each key's earliest timestamp on each side."""
    return aggregate_key_presence(
        entries_df,
        F.min(when(is_ledger_entry(), col("posted_at"))).alias("first_booked_at"),
        F.min(when(~is_ledger_entry(), col("posted_at"))).alias("first_requested_at"),
        *extra_aggs,
    )


def filter_unmatched(df: DataFrame) -> DataFrame:
    """Return the rows whose status is a mismatch."""
    return df.filter(col("status") != MATCHED)


def find_mismatched_keys(
    entries_df: DataFrame, per: Sequence[str] = (), null_keys_match: bool = True
) -> DataFrame:
    """Return the keys present on only one side, with their status.

    By default, null keys on one side match null keys on the other, which can hide missing records. With
    ``null_keys_match=False``, each side that has null keys is reported instead.
    """
    if not null_keys_match:
        null_key_side = when(col("reference_no").isNull(), col("side"))
        presence_df = aggregate_key_presence(
            entries_df.withColumn("keyless_side", null_key_side),
            per=[*per, "keyless_side"],
        )
    else:
        presence_df = aggregate_key_presence(entries_df, per=per)
    return filter_unmatched(presence_df).select(*per, *MISMATCH_COLUMNS)
