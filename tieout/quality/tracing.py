"""Trace reconciliation breaks to the source tables and infer product-to-account mappings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tieout.controls.breaks import find_breaks
from tieout.functions.text import reference_key
from tieout.operators.joins import lookup_join
from tieout.plans import entries, extracts
from tieout.scope import Scope
from tieout.sources.scratch import write_scratch_table
from tieout.sources.tables import Tables
from tieout.terms import DOWNSTREAM_ONLY, GL_ONLY

# Reasons an extract can drop a source record, in the order they are checked.
DROP_REASONS = ("NO_DETAIL", "NO_ACCOUNT", "OUT_OF_SCOPE", "UNDATED", "OUT_OF_PERIOD")
ABSENT = "ABSENT"

_NO_DETAIL, _NO_ACCOUNT, _OUT_OF_SCOPE, _UNDATED, _OUT_OF_PERIOD = range(
    len(DROP_REASONS)
)


def _with_drop_reason(
    records: DataFrame,
    details: DataFrame,
    in_scope: Column,
    fallback_reason: Column | int,
) -> DataFrame:
    """Add ``stop``, the drop reason index for the furthest stage reached by any of the document's lines or postings."""
    max_stage = F.max(when(in_scope, _UNDATED).otherwise(fallback_reason)).alias(
        "reach"
    )
    documents = (
        details.dropna(subset="document_id").groupBy("document_id").agg(max_stage)
    )
    is_dated = (col("reach") == _UNDATED) & col("posted_at").isNotNull()
    drop_reason = when(is_dated, _OUT_OF_PERIOD).otherwise(
        coalesce("reach", lit(_NO_DETAIL))
    )
    return lookup_join(records, documents, ["document_id"], "left").select(
        "reference_no", "document_id", drop_reason.alias("stop")
    )


def trace_breaks(tables: Tables, scope: Scope) -> DataFrame:
    """For each break, find the furthest extract stage reached by records with the same key in the other system.

    ``ABSENT`` means the other system has no such record; any other ``finding`` means the record exists but
    the extract dropped it. ``document_id`` is the lowest journal or event id that reached that stage.
    """
    breaks = write_scratch_table(
        find_breaks(entries.build_entries(tables, scope)).select(
            "reference_no", "status"
        )
    )

    def filter_to_break_keys(
        df: DataFrame,
        reference_col: str,
        document_col: str,
        timestamp_col: str,
        status: str,
    ) -> DataFrame:
        keyed = df.select(
            reference_key(col(reference_col)), document_col, timestamp_col
        )
        break_keys = breaks.filter(col("status") == status)
        return keyed.toDF("reference_no", "document_id", "posted_at").join(
            break_keys, "reference_no", "left_semi"
        )

    headers = filter_to_break_keys(
        tables["journal"], "reference_no", "journal_no", "journal_date", DOWNSTREAM_ONLY
    )
    lines = tables["journalitem"].withColumnRenamed("fl_journal", "document_id")
    valid_requests = extracts.with_payload_members(
        extracts.union_request_logs(tables)
    ).filter(~extracts.has_invalid_payload())
    requests = write_scratch_table(
        filter_to_break_keys(
            valid_requests, "nomor_referensi", "event_id", "request_datetime", GL_ONLY
        )
    )
    postings = tables["gl_posting"].withColumnRenamed("event_id", "document_id")
    postings = postings.join(requests, "document_id", "left_semi")
    postings = postings.join(
        tables["account_created"].withColumn("has_account", lit(True)),
        "account_id",
        "left",
    )
    fallback_reason = when(col("has_account"), _OUT_OF_SCOPE).otherwise(_NO_ACCOUNT)
    records = _with_drop_reason(
        headers, lines, col("fl_account") == scope.account, _OUT_OF_SCOPE
    ).unionByName(
        _with_drop_reason(
            requests, postings, col("product_id").isin(*scope.products), fallback_reason
        )
    )

    furthest_record = F.min(
        struct(-col("stop"), isnull("document_id"), "document_id", "stop")
    ).alias("furthest")
    source_matches = records.groupBy("reference_no").agg(
        furthest_record, count("*").alias("source_records")
    )
    return breaks.join(source_matches, "reference_no", "left").select(
        "reference_no",
        "status",
        coalesce(get(lit(list(DROP_REASONS)), "furthest.stop"), lit(ABSENT)).alias(
            "finding"
        ),
        zeroifnull("source_records").alias("source_records"),
        "furthest.document_id",
    )


def _distinct_movements(side_entries: DataFrame, group_col: str) -> DataFrame:
    """Return the distinct pairs of usable key and non-zero signed amount for each account or product."""
    movements = entries.filter_usable_keys(side_entries).select(
        group_col, "reference_no", entries.net_amount().alias("signed")
    )
    return write_scratch_table(
        movements.filter(col(group_col).isNotNull() & (col("signed") != 0)).distinct()
    )


def match_products_to_accounts(tables: Tables, scope: Scope) -> DataFrame:
    """Return the product-account pairs that share a movement in the period, ignoring the scope's account and products.

    A movement is a distinct pair of key and signed amount. ``likeliest`` flags the account that shares the most
    movements with each product, with ties broken by the lowest account code.
    """
    lines = extracts.join_lines(
        extracts.filter_period_journals(tables, scope), tables["journalitem"]
    )
    requests = extracts.with_payload_members(
        extracts.filter_period_requests(extracts.union_request_logs(tables), scope)
    )
    postings = extracts.join_accounts(
        extracts.join_requests(tables["gl_posting"], requests),
        tables["account_created"],
    )
    ledger_movements = _distinct_movements(
        entries.build_ledger_entries(lines), "fl_account"
    )
    downstream_movements = _distinct_movements(
        entries.build_downstream_entries(postings), "product_id"
    )

    def count_movements(
        movements: DataFrame, prefix: str, *group_cols: str
    ) -> DataFrame:
        return movements.groupBy(*group_cols).agg(
            count("*").alias(f"{prefix}_movements")
        )

    shared_movements = downstream_movements.join(
        ledger_movements, ["reference_no", "signed"]
    )
    pairs = write_scratch_table(
        count_movements(shared_movements, "shared", "product_id", "fl_account")
    )
    best_account = F.min(struct(-col("shared_movements"), "fl_account"))[
        "fl_account"
    ].alias("best")
    products = count_movements(downstream_movements, "product", "product_id").join(
        pairs.groupBy("product_id").agg(best_account), "product_id"
    )
    pair_stats = lookup_join(
        lookup_join(pairs, products, ["product_id"]),
        count_movements(ledger_movements, "account", "fl_account"),
        ["fl_account"],
    )
    return pair_stats.withColumn("likeliest", col("fl_account") == col("best")).drop(
        "best"
    )
