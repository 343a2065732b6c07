"""Completeness checks that detect silent data loss between the source tables and the extracts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tieout.functions.amounts import total
from tieout.operators.joins import lookup_join
from tieout.plans.extracts import (
    has_invalid_payload,
    union_request_logs,
    with_payload_members,
)
from tieout.scope import Scope
from tieout.sources.tables import Tables
from tieout.terms import DOWNSTREAM, GL

EXTRACTED = "EXTRACTED"


def _find_orphans(
    children: DataFrame, child_kind: str, parents: DataFrame, parent_kind: str | None
) -> DataFrame:
    """Find unmatched ids between two single-column DataFrames in one shuffle. Null ids are always orphans."""
    ids = children.toDF("id").withColumn("is_child", lit(True))
    ids = ids.unionByName(parents.toDF("id").withColumn("is_child", lit(False)))
    id_counts = ids.groupBy("id").agg(
        count_if("is_child").alias("children"),
        count_if(~col("is_child")).alias("parents"),
    )

    def build_finding(kind: str | None, count_col: str, other_count_col: str) -> Column:
        is_orphan = (col(count_col) > 0) & (
            col("id").isNull() | (col(other_count_col) == 0)
        )
        return struct(
            when(is_orphan, lit(kind).cast("string")).alias("kind"),
            col("id").cast("string").alias("orphan_id"),
            col(count_col).alias("row_count"),
        )

    findings = array(
        build_finding(child_kind, "children", "parents"),
        build_finding(parent_kind, "parents", "children"),
    )
    return id_counts.select(inline(findings)).dropna(subset="kind")


def find_orphaned_records(tables: Tables) -> DataFrame:
    """Return the join keys that have no match in the related table, with a row count for each."""
    postings = tables["gl_posting"]
    journal_orphans = _find_orphans(
        tables["journalitem"].select("fl_journal"),
        "LINE_WITHOUT_JOURNAL",
        tables["journal"].select("journal_no"),
        "JOURNAL_WITHOUT_LINE",
    )
    account_orphans = _find_orphans(
        postings.select("account_id"),
        "POSTING_WITHOUT_ACCOUNT",
        tables["account_created"].select("account_id"),
        None,
    )
    event_orphans = _find_orphans(
        postings.select("event_id"),
        "POSTING_WITHOUT_REQUEST",
        union_request_logs(tables).select("event_id"),
        "REQUEST_WITHOUT_POSTING",
    )
    return journal_orphans.unionByName(account_orphans).unionByName(event_orphans)


def _count_by_outcome(
    df: DataFrame, side: str, outcome: Column, fan_out: Column
) -> DataFrame:
    extract_rows = when(outcome == EXTRACTED, col("source_rows") * fan_out).otherwise(0)
    return df.groupBy(lit(side).alias("side"), outcome.alias("fate")).agg(
        F.sum("source_rows").alias("source_rows"),
        F.sum(extract_rows).alias("extract_rows"),
    )


def count_line_outcomes(tables: Tables, scope: Scope) -> DataFrame:
    """Count ledger lines by outcome: extracted, or dropped for a given reason."""
    on_account = col("fl_account").eqNullSafe(scope.account)
    lines = tables["journalitem"].groupBy(
        on_account.alias("on_account"),
        when(on_account, col("fl_journal")).alias("journal_no"),
    )
    headers = tables["journal"].dropna(subset="journal_no").groupBy("journal_no")
    joined = lines.agg(count("*").alias("source_rows")).join(
        headers.agg(
            count_if(scope.covers_booking(col("journal_date"))).alias("headers")
        ),
        "journal_no",
        "left",
    )
    outcome = (
        when(~col("on_account"), "OTHER_ACCOUNT")
        .when(col("headers").isNull(), "NO_JOURNAL")
        .when(col("headers") == 0, "OUT_OF_PERIOD")
        .otherwise(EXTRACTED)
    )
    return _count_by_outcome(joined, GL, outcome, col("headers"))


def count_posting_outcomes(tables: Tables, scope: Scope) -> DataFrame:
    """Count downstream postings by outcome: extracted, or dropped for a given reason."""
    accounts = (
        tables["account_created"]
        .dropna(subset="account_id")
        .groupBy("account_id")
        .agg(count_if(col("product_id").isin(*scope.products)).alias("accounts"))
    )
    in_period = scope.covers_request(col("request_datetime"))
    requests = union_request_logs(tables).withColumn(
        "request_data", when(in_period, col("request_data"))
    )
    events = (
        with_payload_members(requests.dropna(subset="event_id"), members=())
        .groupBy("event_id")
        .agg(
            count_if(in_period).alias("requests"),
            count_if(in_period & ~has_invalid_payload()).alias("readable"),
        )
    )
    postings = tables["gl_posting"].withColumn("source_rows", lit(1))
    joined = lookup_join(
        lookup_join(postings, accounts, ["account_id"], "left"),
        events,
        ["event_id"],
        "left",
    )
    outcome = (
        when(col("accounts").isNull(), "NO_ACCOUNT")
        .when(col("accounts") == 0, "OTHER_PRODUCT")
        .when(col("requests").isNull(), "NO_REQUEST")
        .when(col("requests") == 0, "OUT_OF_PERIOD")
        .when(col("readable") == 0, "INVALID_JSON")
        .otherwise(EXTRACTED)
    )
    return _count_by_outcome(
        joined, DOWNSTREAM, outcome, col("accounts") * col("readable")
    )


def find_unbalanced_journals(tables: Tables, account: str) -> DataFrame:
    """Return the journals whose total debits and credits differ, across all accounts and dates."""
    journal_totals = (
        tables["journalitem"]
        .dropna(subset="fl_journal")
        .groupBy(col("fl_journal").alias("journal_no"))
        .agg(
            count("*").alias("line_count"),
            total(col("amount_debit")).alias("total_debit"),
            total(col("amount_credit")).alias("total_credit"),
            (total(col("amount_debit")) - total(col("amount_credit"))).alias(
                "difference"
            ),
            bool_or(col("fl_account").eqNullSafe(account)).alias("on_control_account"),
        )
    )
    booking_dates = (
        tables["journal"]
        .groupBy("journal_no")
        .agg(F.min("journal_date").alias("journal_date"))
    )
    return booking_dates.join(
        journal_totals.filter(col("difference") != 0), "journal_no", "right"
    )
