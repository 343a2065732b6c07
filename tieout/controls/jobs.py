"""Jobs that produce control reports. Each takes a SparkSession and the source table directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.controls import accountability, amounts, breaks, timing
from tieout.operators.sampling import stratified_sample
from tieout.plans.entries import (
    build_entries,
    journal_entries,
    build_line_entries,
    build_posting_entries,
    filter_usable_keys,
)
from tieout.plans.reports import period_report_rows
from tieout.scope import DEFAULT_SCOPE, Scope
from tieout.sources.scratch import write_scratch_table
from tieout.sources.tables import ParquetTables

DEFAULT_CLOSING_DATE = date(2024, 10, 1)


def break_worklist(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List each unmatched usable key with its branch, timestamp and net amount."""
    return breaks.find_breaks(build_entries(ParquetTables(spark, data_dir), scope))


def unmatched_row_detail(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List every ledger line and posting with a mismatched key."""
    return breaks.get_mismatched_rows(
        build_line_entries(ParquetTables(spark, data_dir), scope)
    )


def largest_breaks(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE, count: int = 10
) -> DataFrame:
    """Rank each branch's largest breaks and show their share of its exposure."""
    return breaks.get_top_breaks_per_branch(
        write_scratch_table(break_worklist(spark, data_dir, scope)), count
    )


def cutoff_differences(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find timing differences: breaks whose key appears on the other side outside the period."""
    all_entries = build_entries(ParquetTables(spark, data_dir), scope.all_dates())
    return breaks.find_timing_differences(
        breaks.find_breaks_with_history(all_entries, scope)
    )


def open_break_aging(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    closing_date: date = DEFAULT_CLOSING_DATE,
) -> DataFrame:
    """Build an aging report of keys still unmatched at the closing date, by branch and side."""
    return breaks.age_open_breaks(
        build_entries(ParquetTables(spark, data_dir), scope.all_dates()), closing_date
    )


def amount_reconciliation(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Check that matched keys also agree in their debit and credit totals."""
    return amounts.compare_totals(build_entries(ParquetTables(spark, data_dir), scope))


def line_level_reconciliation(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Match ledger lines to postings by key and signed amount, and report the unmatched counts."""
    return amounts.find_unmatched_lines(
        build_line_entries(ParquetTables(spark, data_dir), scope)
    )


def daily_control_totals(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compare the two systems' daily net amounts and track the running difference."""
    return amounts.compute_daily_totals(
        build_entries(ParquetTables(spark, data_dir), scope), scope.required_period()
    )


def reconciliation_statement(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Itemize the total net difference between the two systems for sign-off."""
    return amounts.build_reconciliation_statement(
        build_entries(ParquetTables(spark, data_dir), scope)
    )


def affected_accounts(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """List the customer accounts with postings missing from the ledger."""
    tables = ParquetTables(spark, data_dir)
    return accountability.summarize_unbooked_by_account(
        journal_entries(tables, scope), build_posting_entries(tables, scope)
    )


def branch_scorecard(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Compute the match rate per branch and bank-wide."""
    return accountability.compute_match_rates(
        period_report_rows(ParquetTables(spark, data_dir), scope, described=())
    )


def branch_disagreements(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Find matched keys that the two systems attribute to different branches."""
    return accountability.find_branch_mismatches(
        build_entries(ParquetTables(spark, data_dir), scope)
    )


def operator_break_rates(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Show which users create journals that lack a reference or a downstream record."""
    tables = ParquetTables(spark, data_dir)
    return accountability.compute_user_break_rates(
        journal_entries(tables, scope), build_posting_entries(tables, scope)
    )


def booking_lag_profile(
    spark: SparkSession, data_dir: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Measure the lag from request to ledger booking for every day in the source data."""
    return timing.compute_lag_quantiles(
        build_entries(ParquetTables(spark, data_dir), scope.all_dates())
    )


def outage_windows(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    slot_minutes: int = 15,
) -> DataFrame:
    """Find the time windows in which most requests are missing from the ledger."""
    return timing.detect_outages(
        build_entries(ParquetTables(spark, data_dir), scope.all_dates()), slot_minutes
    )


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = DEFAULT_SCOPE,
    one_in: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of usable keys, stratified by branch and status, for manual audit."""
    keys = filter_usable_keys(
        period_report_rows(ParquetTables(spark, data_dir), scope, described=())
    )
    strata = ["branch_code", "status"]
    return stratified_sample(
        write_scratch_table(keys.select("reference_no", *strata)),
        strata,
        "reference_no",
        one_in,
        seed,
    )
