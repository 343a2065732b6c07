"""Build the two extracts: ledger lines joined to headers, and downstream postings joined to accounts and requests.

No cleaning or deduplication happens here. Strings are compared exactly, null join keys never match, and duplicate
source rows fan out. Every join reads both inputs directly from a shuffle, so adaptive query execution (AQE) can
split a skewed key, such as a bulk journal or a pooled account, across many tasks.

Lines and postings have no date column. When these tables are large, they are prefiltered by the period's ids during
the scan, so that a one-month extract does not shuffle the full history.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tieout.functions.amounts import CREDIT, DEBIT, amount_in_direction
from tieout.functions.payloads import INVALID, unpack_payload
from tieout.operators.columns import copy_columns
from tieout.operators.joins import join_as_text, lookup_join
from tieout.operators.membership import should_use_bloom_filter, prefilter_by_known_ids
from tieout.scope import Scope
from tieout.session import built_once
from tieout.sources.schemas import (
    DOWNSTREAM_ROW_SCHEMA,
    HISTORY_TABLES,
    LEDGER_EXTRACT_SCHEMA,
    REQUEST_SCHEMA,
)
from tieout.sources.tables import Tables

# JSON payload fields for the reference, the forwarded reference and the description.
PAYLOAD_MEMBERS = ("nomor_referensi", "nomor_referensi_fwd", "keterangan")

# Header columns that are renamed in the ledger extract.
HEADER_ALIASES = {
    "journal_date": "journaldate",
    "serial_no": "nomorseri",
    "description": "jurnaldescription",
}

# The downstream extract duplicates its reference columns under the ledger's column names.
REFERENCE_COPIES = {
    "reference_no": "nomor_referensi",
    "reference_no_fwd": "nomor_referensi_fwd",
}


def filter_period_journals(tables: Tables, scope: Scope) -> DataFrame:
    """Return the journal headers booked in the period."""
    return tables["journal"].filter(scope.covers_booking(col("journal_date")))


def filter_account_lines(tables: Tables, scope: Scope) -> DataFrame:
    """Return the journal lines on the reconciled account."""
    return tables["journalitem"].filter(col("fl_account") == scope.account)


def prefilter_period_lines(tables: Tables, scope: Scope) -> DataFrame:
    """Return the account's lines, Bloom-filtered by the period's journals if large. Out-of-period lines may remain."""
    lines_df = filter_account_lines(tables, scope)
    if scope.period and should_use_bloom_filter(tables["journalitem"]):
        return prefilter_by_known_ids(
            lines_df, "fl_journal", filter_period_journals(tables, scope), "journal_no"
        )
    return lines_df


def join_lines(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Join journal headers to their lines, keeping the two descriptions in separate columns."""
    return headers_df.withColumnsRenamed(HEADER_ALIASES).join(
        lines_df, col("journal_no") == col("fl_journal")
    )


def ledger_rows(tables: Tables, scope: Scope) -> DataFrame:
    """Build the ledger extract: the account's lines whose journal was booked in the period."""
    return join_lines(
        filter_period_journals(tables, scope), prefilter_period_lines(tables, scope)
    ).select(*LEDGER_EXTRACT_SCHEMA.names)


def journals_on_account(tables: Tables, scope: Scope) -> DataFrame:
    """Return the ledger extract's header columns, with one row per header regardless of its line count."""
    journal_ids_df = (
        prefilter_period_lines(tables, scope)
        .select(col("fl_journal").alias("journal_no"))
        .dropna()
        .distinct()
    )
    return lookup_join(
        filter_period_journals(tables, scope).withColumnsRenamed(HEADER_ALIASES),
        journal_ids_df,
        ["journal_no"],
    )


def union_request_logs(
    tables: Tables, histories: Sequence[str] = HISTORY_TABLES
) -> DataFrame:
    """Union the request logs, keeping duplicates and recording each row's source table in ``history``."""
    log_dfs = (
        tables[name].select(*REQUEST_SCHEMA.names, lit(name).alias("history"))
        for name in histories
    )
    return reduce(DataFrame.unionByName, log_dfs)


def filter_period_requests(requests_df: DataFrame, scope: Scope) -> DataFrame:
    """Return the requests made in the period."""
    return requests_df.filter(scope.covers_request(col("request_datetime")))


@built_once
def _parse_request_data(members: tuple[str, ...]) -> Column:
    return unpack_payload(col("request_data"), members)


def with_payload_members(
    requests_df: DataFrame, members: Sequence[str] = PAYLOAD_MEMBERS
) -> DataFrame:
    """Parse ``request_data``, adding ``payload_state`` and one string column per field in ``members``."""
    return requests_df.select("*", _parse_request_data(tuple(members)))


def has_invalid_payload() -> Column:
    """Return whether a parsed request has an invalid payload and must be excluded from the extract."""
    return col("payload_state") == INVALID


def parse_requests_for_quarantine(requests_df: DataFrame) -> DataFrame:
    """Parse requests, keeping the raw payload only where it is invalid.

    This makes the result small enough to materialize for both the extract and the quarantine table.
    """
    invalid_payload = when(has_invalid_payload(), col("request_data"))
    return with_payload_members(requests_df).withColumn("request_data", invalid_payload)


def filter_product_accounts(tables: Tables, scope: Scope) -> DataFrame:
    """Return the downstream accounts for the reconciled products."""
    return tables["account_created"].filter(col("product_id").isin(*scope.products))


def join_accounts(postings_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Join postings to their accounts to add the branch and product."""
    return postings_df.join(accounts_df, "account_id")


def with_debit_and_credit(postings_df: DataFrame) -> DataFrame:
    """Split each posting's amount by direction into debit and credit columns, matching the ledger schema."""
    amount = col("amount")
    direction = col("jenis_mutasi")
    return postings_df.withColumns(
        {
            "amount_debit": amount_in_direction(amount, direction, DEBIT),
            "amount_credit": amount_in_direction(amount, direction, CREDIT),
        }
    )


def join_requests(postings_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Join postings to parsed requests on ``event_id``, excluding invalid payloads and keeping the columns of both."""
    return with_debit_and_credit(
        join_as_text(parsed_df.filter(~has_invalid_payload()), postings_df, "event_id")
    )


def prefilter_period_postings(
    tables: Tables, scope: Scope, requests_df: DataFrame
) -> DataFrame:
    """Return the postings, Bloom-filtered by the period's event ids if large. Out-of-period postings may remain."""
    postings_df = tables["gl_posting"]
    if scope.period and should_use_bloom_filter(postings_df):
        return prefilter_by_known_ids(postings_df, "event_id", requests_df, "event_id")
    return postings_df


def get_request_postings(
    tables: Tables, scope: Scope, parsed_df: DataFrame, raw_df: DataFrame | None = None
) -> DataFrame:
    """Return the given requests' postings on accounts of the reconciled products.

    The requests are joined first, so only their postings are shuffled by account rather than the full history.
    Unless ``parsed_df`` is materialized, also pass the unparsed requests as ``raw_df``, so that their ids can be read
    without their payloads.
    """
    postings_df = prefilter_period_postings(
        tables, scope, parsed_df if raw_df is None else raw_df
    )
    return join_accounts(
        join_requests(postings_df, parsed_df), filter_product_accounts(tables, scope)
    )


def downstream_rows(
    tables: Tables,
    scope: Scope,
    histories: Sequence[str] = HISTORY_TABLES,
    extra_members: Sequence[str] = (),
) -> DataFrame:
    """Build the downstream extract: the products' postings whose request was made in the period.

    Payloads are parsed before the join, so the raw JSON is never shuffled.
    """
    requests_df = filter_period_requests(union_request_logs(tables, histories), scope)
    parsed_df = with_payload_members(requests_df, (*PAYLOAD_MEMBERS, *extra_members))
    return get_request_postings(tables, scope, parsed_df, requests_df).select(
        *DOWNSTREAM_ROW_SCHEMA.names, *extra_members
    )


def with_reference_copies(downstream_df: DataFrame) -> DataFrame:
    """Add the copies of both reference columns that consumers of a staged downstream extract expect."""
    return copy_columns(downstream_df, REFERENCE_COPIES)
