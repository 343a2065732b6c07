"""Enrich breaks with evidence columns that may link them to the same settlement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, nullif, when

from tieout.controls.breaks import find_breaks
from tieout.functions.amounts import zero_if_null
from tieout.functions.text import padded_branch, reference_key
from tieout.operators.joins import lookup_join
from tieout.plans.entries import customer_account
from tieout.sources.scratch import write_scratch_table

EXTRACT_EVIDENCE_COLUMNS = ("account", "forward_key", "wording")
CLEARING_EVIDENCE_COLUMNS = ("merchant", "forward_key", "wording")


def _min_non_empty(text: Column) -> Column:
    return F.min(nullif(text, lit("")))


def find_breaks_with_evidence(line_entries: DataFrame) -> DataFrame:
    """Return breaks with their minimum customer ``account``, ``forward_key`` and ``wording`` (branch + description)."""
    wording = concat(
        "branch_code", lit(" "), nullif(reference_key(col("description")), lit(""))
    )
    return find_breaks(
        line_entries,
        account=F.min(customer_account()),
        forward_key=_min_non_empty(col("forward_key")),
        wording=F.min(wording),
    )


def find_clearing_breaks(clearing_entries: DataFrame) -> DataFrame:
    """Deduplicate the entries of merchants that settle in bulk and return their breaks.

    A merchant is identified by its mandate number (``forward_key``) or its recurring description (``wording``). For a
    break without a mandate, ``merchant`` is inferred from its wording if that wording maps to exactly one mandate.
    """
    entries = (
        clearing_entries.drop("entry_id")
        .distinct()
        .withColumns(
            {
                "reference_no": reference_key(col("reference_no")),
                "branch_code": padded_branch(col("branch_code")),
                "occurred_at": col("posted_at"),
                "row_count": lit(1),
                "debit": zero_if_null(col("amount_debit")),
                "credit": zero_if_null(col("amount_credit")),
            }
        )
    )
    breaks = find_breaks(
        entries,
        forward_key=_min_non_empty(reference_key(col("reference_no_fwd"))),
        wording=_min_non_empty(reference_key(col("description"))),
    )
    breaks = write_scratch_table(breaks)
    unique_mandate = when(
        F.min("forward_key") == F.max("forward_key"), F.min("forward_key")
    ).alias("mandate")
    mandates = breaks.dropna(subset="wording").groupBy("wording").agg(unique_mandate)
    return lookup_join(breaks, mandates, ["wording"], "left").withColumn(
        "merchant", coalesce("forward_key", "mandate")
    )
