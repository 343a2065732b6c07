"""Audits of the reference numbers used as reconciliation keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, concat, concat_ws, count_if, lit, when

from tieout.functions.amounts import total
from tieout.plans.entries import is_ledger_entry, filter_usable_keys


def summarize_quality_by_branch(entries: DataFrame) -> DataFrame:
    """Aggregate row counts and gross amounts by side, branch and reference quality."""
    raw_reference = col("raw_reference")
    key = col("reference_no")
    quality = (
        when(raw_reference.isNull(), "NULL")
        .when(key.isNull(), "MISSING_WORD")
        .when(key == "", "BLANK")
        .when(key != raw_reference, "PADDED")
        .otherwise("CLEAN")
    )
    return entries.groupBy("side", "branch_code", quality.alias("quality")).agg(
        F.sum("row_count").alias("row_count"), total(col("gross")).alias("gross_amount")
    )


def find_reused_keys(line_entries: DataFrame) -> DataFrame:
    """Find usable keys shared by multiple journals or events, and flag those with duplicate movements.

    Grouping sets aggregate each key's rows by document and by movement in one pass. A movement is a duplicate when
    its minimum and maximum document ids differ, which avoids comparing documents pairwise.
    """
    ledger_movement = concat_ws("/", "debit", "credit")
    downstream_movement = concat(
        "account_id", lit("/"), "amount", lit("/"), "jenis_mutasi"
    )
    movements = filter_usable_keys(line_entries).select(
        "reference_no",
        "side",
        "document_id",
        col("document_id").alias("document"),
        when(is_ledger_entry(), ledger_movement)
        .otherwise(downstream_movement)
        .alias("movement"),
    )
    key_cols = ["reference_no", "side"]
    groups = movements.groupingSets(
        [[*key_cols, "document"], [*key_cols, "movement"]],
        *key_cols,
        "document",
        "movement",
    ).agg((F.min("document_id") != F.max("document_id")).alias("shared"))
    is_document = col("document").isNotNull()
    is_duplicate = col("movement").isNotNull() & col("shared")
    key_stats = groups.groupBy("reference_no").agg(
        count_if(is_document & is_ledger_entry()).alias("journals"),
        count_if(is_document & ~is_ledger_entry()).alias("events"),
        bool_or(is_duplicate & ~is_ledger_entry()).alias("double_posted"),
        bool_or(is_duplicate & is_ledger_entry()).alias("double_booked"),
    )
    return key_stats.filter((col("journals") > 1) | (col("events") > 1))
