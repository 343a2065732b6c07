"""Break down reconciliation mismatches by branch, user and customer account."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    size,
    sort_array,
    try_divide,
    when,
)

from tieout.functions.amounts import total
from tieout.functions.text import is_valid_key
from tieout.operators.joins import mark_presence, anti_join
from tieout.plans.entries import is_ledger_entry, net_amount, filter_usable_keys
from tieout.sources.scratch import checkpoint
from tieout.terms import DOWNSTREAM_ONLY, GL_ONLY, MATCHED

_STATUS_COUNTS = {
    "matched_keys": MATCHED,
    "downstream_only": DOWNSTREAM_ONLY,
    "gl_only": GL_ONLY,
}


def compute_match_rates(report_rows: DataFrame) -> DataFrame:
    """Compute key counts by status and the match rate per branch. Always includes a bank-wide total row."""
    counts = (
        count_if(col("status") == status).alias(name)
        for name, status in _STATUS_COUNTS.items()
    )
    branch_counts = checkpoint(
        report_rows.groupBy(lit("BRANCH").alias("scope"), "branch_code").agg(*counts)
    )
    total_counts = branch_counts.agg(
        lit("TOTAL").alias("scope"),
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _STATUS_COUNTS),
    )
    match_rate = try_divide(
        "matched_keys", col("matched_keys") + col("downstream_only") + col("gl_only")
    )
    return branch_counts.unionByName(total_counts, allowMissingColumns=True).withColumn(
        "match_rate", match_rate
    )


def find_branch_mismatches(entries: DataFrame) -> DataFrame:
    """Find usable keys that the two sides attribute to different sets of branches.

    ``collect_set`` deduplicates, so each set is bounded by the number of branches regardless of a key's row count.
    """

    def collect_branches(side_filter: Column) -> Column:
        return sort_array(collect_set(when(side_filter, col("branch_code"))))

    branches_by_key = (
        filter_usable_keys(entries)
        .groupBy("reference_no")
        .agg(
            collect_branches(is_ledger_entry()).alias("gl_branches"),
            collect_branches(~is_ledger_entry()).alias("downstream_branches"),
        )
    )
    gl = col("gl_branches")
    downstream = col("downstream_branches")
    mismatches = branches_by_key.filter(
        (size(gl) > 0) & (size(downstream) > 0) & (gl != downstream)
    )
    return mismatches.withColumn("overlap", arrays_overlap(gl, downstream))


def compute_user_break_rates(
    ledger_entries: DataFrame, downstream_entries: DataFrame
) -> DataFrame:
    """Compute each user's break rate and journal counts: total, without a usable key, and missing downstream."""
    has_usable_key = is_valid_key(col("reference_no"))
    journals = (
        mark_presence(ledger_entries, downstream_entries, ["reference_no"], "posted")
        .groupBy("userid_create", "document_id")
        .agg(
            bool_or(~has_usable_key).alias("keyless"),
            bool_or(has_usable_key & ~col("posted")).alias("unmatched"),
        )
    )
    return journals.groupBy("userid_create").agg(
        count("*").alias("journals"),
        count_if("keyless").alias("keyless_journals"),
        count_if("unmatched").alias("unmatched_journals"),
        (count_if("unmatched") / count("*")).alias("break_rate"),
    )


def summarize_unbooked_by_account(
    ledger_entries: DataFrame, downstream_entries: DataFrame
) -> DataFrame:
    """Aggregate postings whose usable key is missing from the ledger by customer account."""
    unbooked_postings = anti_join(
        filter_usable_keys(downstream_entries), ledger_entries, ["reference_no"]
    )
    return unbooked_postings.groupBy("account_id").agg(
        count_distinct("reference_no").alias("breaks"),
        count("*").alias("row_count"),
        total(net_amount()).alias("net_amount"),
        F.min("posted_at").alias("first_requested_at"),
        F.max("posted_at").alias("last_requested_at"),
    )
