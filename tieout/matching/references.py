"""Match breaks by forwarded, normalized or mistyped references."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_list, sort_array, when

from tieout.controls.breaks import is_ledger_break
from tieout.functions.amounts import total
from tieout.functions.text import is_valid_key, loose_key
from tieout.operators.edits import join_one_edit_apart
from tieout.operators.joins import lookup_join


def match_forwarded_references(breaks: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the breaks that share their own key or a forwarded reference with a break on the opposite side.

    Each link is aggregated to its minimum and maximum break key per side. That is enough to pick the smallest partner
    key and detect ambiguity, and it avoids a join explosion when thousands of breaks forward to the same placeholder.
    """
    forward_links = entries.filter(is_valid_key(col("forward_key"))).select(
        "reference_no", col("forward_key").alias("link")
    )
    self_links = breaks.select(
        "reference_no", "status", col("reference_no").alias("link")
    )
    links = self_links.unionByName(
        lookup_join(forward_links.distinct(), self_links.drop("link"), ["reference_no"])
    )

    key_bounds = links.groupBy("link", is_ledger_break().alias("from_ledger")).agg(
        F.min("reference_no").alias("least"), F.max("reference_no").alias("greatest")
    )
    partners = lookup_join(
        links.withColumn("from_ledger", ~is_ledger_break()),
        key_bounds,
        ["link", "from_ledger"],
    )
    return partners.groupBy("reference_no", "status").agg(
        F.min("least").alias("partner_reference"),
        (F.min("least") != F.max("greatest")).alias("ambiguous"),
    )


def match_loose_keys(breaks: DataFrame) -> DataFrame:
    """Add ``loose_key`` and keep the breaks that share it with a break on the opposite side."""
    normalized = breaks.withColumn("loose_key", loose_key(col("reference_no"))).filter(
        col("loose_key") != ""
    )
    key_flags = normalized.groupBy("loose_key").agg(
        (bool_or(is_ledger_break()) & bool_or(~is_ledger_break())).alias("shared")
    )
    return lookup_join(
        normalized, key_flags.filter("shared"), ["loose_key"], "left_semi"
    )


def group_by_loose_key(breaks: DataFrame) -> DataFrame:
    """Collect the reference variants of each shared loose key. Lists are built only for keys in the result."""

    def collect_references(side_filter: Column) -> Column:
        return sort_array(collect_list(when(side_filter, col("reference_no"))))

    amount = col("net_amount")
    return (
        match_loose_keys(breaks)
        .groupBy("loose_key")
        .agg(
            collect_references(is_ledger_break()).alias("gl_references"),
            collect_references(~is_ledger_break()).alias("downstream_references"),
            total(when(is_ledger_break(), amount).otherwise(-amount)).alias(
                "net_difference"
            ),
        )
    )


def find_mistyped_pairs(breaks: DataFrame) -> DataFrame:
    """Find all pairs of ledger and downstream breaks whose keys differ by a single typo."""
    columns = ["reference_no", "net_amount"]
    ledger_breaks = (
        breaks.filter(is_ledger_break())
        .select(*columns)
        .toDF("gl_reference", "gl_amount")
    )
    downstream_breaks = (
        breaks.filter(~is_ledger_break())
        .select(*columns)
        .toDF("downstream_reference", "downstream_amount")
    )
    return join_one_edit_apart(
        ledger_breaks, downstream_breaks, "gl_reference", "downstream_reference"
    ).select(
        "gl_reference",
        "downstream_reference",
        "edit_kind",
        (col("gl_amount") == col("downstream_amount")).alias("same_amount"),
    )
