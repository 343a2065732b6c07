"""Normalize both extracts into entries with a common schema, so that comparisons are simple aggregations.

An entry has a ``side``, a ``document_id`` (journal number or event id), ``posted_at`` (booking or request time),
``occurred_at`` (transaction time), ``raw_reference``, its normalized key ``reference_no``, the normalized forwarded
reference ``forward_key``, the padded ``branch_code``, and the ``row_count``, ``debit``, ``credit`` and ``gross``
amount of the extract rows it represents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, nullif, regexp_extract, when

from tieout.functions.amounts import zero_if_null
from tieout.functions.text import padded_branch, reference_key
from tieout.operators.joins import lookup_join
from tieout.plans.extracts import (
    HEADER_ALIASES,
    filter_period_journals,
    downstream_rows,
    ledger_rows,
    prefilter_period_lines,
)
from tieout.scope import Scope
from tieout.session import built_once, build_concurrently
from tieout.sources.schemas import HISTORY_TABLES
from tieout.sources.tables import Tables
from tieout.terms import DOWNSTREAM, GL

ENTRY_COLUMNS = (
    "side",
    "document_id",
    "posted_at",
    "occurred_at",
    "raw_reference",
    "reference_no",
    "forward_key",
    "branch_code",
    "row_count",
    "debit",
    "credit",
    "gross",
)

# Matches the customer account number in a ledger line's description.
_DESCRIPTION_ACCOUNT_PATTERN = r"(?i)\ba/c\s*(\d+)"


def is_ledger_entry() -> Column:
    """Return whether an entry comes from the ledger."""
    return col("side") == GL


def net_amount() -> Column:
    """Return an entry's credit minus its debit."""
    return col("credit") - col("debit")


def customer_account() -> Column:
    """Return a posting's account id, or the account parsed from a ledger line's description, as a string."""
    parsed_account = nullif(
        regexp_extract("description", _DESCRIPTION_ACCOUNT_PATTERN, 1), lit("")
    )
    return when(is_ledger_entry(), parsed_account).otherwise(
        col("account_id").cast("string")
    )


def in_period(scope: Scope) -> Column:
    """Return whether an entry falls in the scope's period, using the boundary rule for its side."""
    posted_at = col("posted_at")
    return when(is_ledger_entry(), scope.covers_booking(posted_at)).otherwise(
        scope.covers_request(posted_at)
    )


def filter_usable_keys(df: DataFrame) -> DataFrame:
    """Drop rows whose key is null or empty."""
    return df.filter(col("reference_no") != "")


@built_once
def _row_measures() -> dict[str, Column]:
    debit = zero_if_null(col("amount_debit"))
    credit = zero_if_null(col("amount_credit"))
    return {
        "row_count": lit(1).cast("long"),
        "debit": debit,
        "credit": credit,
        "gross": F.abs(debit) + F.abs(credit),
    }


def _cleaned(side: str, reference_col: str, forwarded_col: str) -> dict[str, Column]:
    return {
        "side": lit(side),
        "raw_reference": col(reference_col),
        "reference_no": reference_key(col(reference_col)),
        "forward_key": reference_key(col(forwarded_col)),
        "branch_code": padded_branch(col("branch_code")),
    }


@built_once
def _header_columns() -> dict[str, Column]:
    return {
        **_cleaned(GL, "reference_no", "reference_no_fwd"),
        "document_id": col("journal_no"),
        "posted_at": col("journaldate"),
        "occurred_at": coalesce("transaction_date", "journaldate"),
    }


@built_once
def _request_columns() -> dict[str, Column]:
    return {
        **_cleaned(DOWNSTREAM, "nomor_referensi", "nomor_referensi_fwd"),
        "document_id": col("event_id"),
        "posted_at": col("request_datetime"),
        "occurred_at": col("request_datetime"),
        "description": col("keterangan"),
    }


def build_ledger_entries(ledger_df: DataFrame) -> DataFrame:
    """Build one entry per ledger extract row, preserving the extract's other columns."""
    return ledger_df.withColumns({**_header_columns(), **_row_measures()})


def build_downstream_entries(downstream_df: DataFrame) -> DataFrame:
    """Build one entry per downstream extract row, preserving the extract's other columns."""
    return downstream_df.withColumns({**_request_columns(), **_row_measures()})


def aggregate_journal_totals(lines_df: DataFrame) -> DataFrame:
    """Sum the lines of each journal. Map-side aggregation reduces a bulk journal to one row per task."""
    sum_aggs = (F.sum(measure).alias(name) for name, measure in _row_measures().items())
    journal_no = col("fl_journal")
    return (
        lines_df.filter(journal_no.isNotNull())
        .groupBy(journal_no.alias("journal_no"))
        .agg(*sum_aggs)
    )


def build_header_entries(headers_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Build one entry per journal header that has lines, with the totals of those lines."""
    return lookup_join(
        headers_df.withColumnsRenamed(HEADER_ALIASES), totals_df, ["journal_no"]
    ).withColumns(_header_columns())


def journal_entries(tables: Tables, scope: Scope) -> DataFrame:
    """Build the scope's ledger entries, one per journal header."""
    return build_header_entries(
        filter_period_journals(tables, scope),
        aggregate_journal_totals(prefilter_period_lines(tables, scope)),
    )


def build_posting_entries(
    tables: Tables, scope: Scope, histories: Sequence[str] = HISTORY_TABLES
) -> DataFrame:
    """Build the scope's downstream entries, one per extract row."""
    return build_downstream_entries(downstream_rows(tables, scope, histories))


def union_entries(
    ledger_df: DataFrame, downstream_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union the entries of both sides, keeping any ``extra_cols``, which must exist in both."""
    return ledger_df.select(*ENTRY_COLUMNS, *extra_cols).unionByName(
        downstream_df.select(*ENTRY_COLUMNS, *extra_cols)
    )


def build_entries(tables: Tables, scope: Scope) -> DataFrame:
    """Build entries for both sides, for callers that need keys, counts and totals but not individual ledger lines."""
    return union_entries(
        *build_concurrently(
            lambda: journal_entries(tables, scope),
            lambda: build_posting_entries(tables, scope),
        )
    )


def build_line_entries(tables: Tables, scope: Scope) -> DataFrame:
    """Build one entry per extract row for both sides, keeping all columns from both extracts."""
    ledger_df = build_ledger_entries(ledger_rows(tables, scope))
    return ledger_df.unionByName(
        build_posting_entries(tables, scope), allowMissingColumns=True
    )
