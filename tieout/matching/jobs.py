"""Break matching jobs. Each takes a Spark session and the directory containing the source tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tieout.controls.jobs import break_worklist
from tieout.matching import (
    amounts,
    evidence,
    explanations,
    forwarding,
    netting,
    references,
)
from tieout.matching.amounts import DEFAULT_TOLERANCE
from tieout.plans.comparison import find_mismatched_keys
from tieout.plans.entries import build_entries, build_line_entries, filter_usable_keys
from tieout.scope import DEFAULT_SCOPE, Scope
from tieout.sources.scratch import write_scratch_table
from tieout.sources.tables import ParquetTables


def _materialize_breaks(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    """Materialize the period's breaks, because every rule reads them several times."""
    return write_scratch_table(break_worklist(spark, data_dir, scope))


def forwarded_reference_matches(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Pair breaks across the two systems through their forwarded references."""
    entries = filter_usable_keys(build_entries(ParquetTables(spark, data_dir), scope))
    entries = write_scratch_table(
        entries.select("side", "reference_no", "forward_key", "row_count")
    )
    return references.match_forwarded_references(find_mismatched_keys(entries), entries)


def loose_key_matches(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Group breaks whose keys differ only in case, punctuation, spacing or leading zeros."""
    return references.group_by_loose_key(_materialize_breaks(spark, data_dir, scope))


def mistyped_reference_pairs(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find breaks on opposite sides whose keys differ by a single typo."""
    return references.find_mistyped_pairs(_materialize_breaks(spark, data_dir, scope))


def amount_time_matches(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    tolerance: timedelta = DEFAULT_TOLERANCE,
) -> DataFrame:
    """For each ledger break, suggest the nearest downstream break with the same branch and amount."""
    return amounts.find_nearest_candidates(
        _materialize_breaks(spark, data_dir, scope), tolerance
    )


def one_to_one_break_matching(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    tolerance: timedelta = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Match breaks one-to-one on branch and amount, closest in time first."""
    return amounts.match_one_to_one(
        _materialize_breaks(spark, data_dir, scope), tolerance
    )


def split_booking_matches(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    tolerance: timedelta = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Find downstream payments that the ledger booked in two parts under other references."""
    return amounts.find_split_bookings(
        _materialize_breaks(spark, data_dir, scope), tolerance
    )


def many_to_many_netting(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    tolerance: timedelta = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Group breaks from both sides into disjoint sets that net to zero."""
    breaks = evidence.find_breaks_with_evidence(
        build_line_entries(ParquetTables(spark, data_dir), scope)
    )
    return netting.find_netting_sets(
        breaks, tolerance, evidence=evidence.EXTRACT_EVIDENCE_COLUMNS
    )


def merchant_settlements(
    spark: SparkSession, data_dir: str, tolerance: timedelta = DEFAULT_TOLERANCE
) -> DataFrame:
    """Group merchants' individual payments and bulk settlement totals into sets that net to zero."""
    breaks = evidence.find_clearing_breaks(
        ParquetTables(spark, data_dir)["clearing_entries"]
    )
    return netting.find_netting_sets(
        breaks, tolerance, evidence=evidence.CLEARING_EVIDENCE_COLUMNS
    )


def break_explanations(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    tolerance: timedelta = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Label each break with its most likely cause, or as unexplained if no rule applies."""
    entries = build_entries(ParquetTables(spark, data_dir), scope.all_dates())
    history = write_scratch_table(entries.drop("document_id", "raw_reference", "gross"))
    explained = explanations.explain_breaks(history, scope, tolerance)
    return explained.select("reference_no", "status", "net_amount", "explanation")


def reversal_pairs(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find ledger entries that reverse the entry they forward to, over all dates."""
    return forwarding.find_reversals(
        build_entries(ParquetTables(spark, data_dir), scope.all_dates())
    )


def reference_families(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Group references connected by forwarding, over all dates, and reconcile each group."""
    return forwarding.reconcile_reference_families(
        build_entries(ParquetTables(spark, data_dir), scope.all_dates())
    )


def forward_chain_ends(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Follow each key's forwarded references to their end, over all dates, and flag chains that enter a cycle."""
    return forwarding.resolve_forward_chains(
        build_entries(ParquetTables(spark, data_dir), scope.all_dates())
    )
