"""Find reversals, reference families and chains in the graph of forwarded references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tieout.functions.amounts import total
from tieout.functions.text import is_valid_key
from tieout.operators.graph import find_chain_ends, connected_components
from tieout.plans.comparison import aggregate_key_timelines, side_count_aggregates
from tieout.plans.entries import is_ledger_entry, net_amount, filter_usable_keys
from tieout.sources.scratch import write_scratch_table


def _build_forwarding_edges(entries: DataFrame) -> DataFrame:
    """Build edges from usable keys (``source``) to their valid forwarded references (``target``), except self-loops."""
    key = col("reference_no")
    forward_key = col("forward_key")
    forwarding_entries = filter_usable_keys(entries).filter(
        is_valid_key(forward_key) & (forward_key != key)
    )
    return forwarding_entries.select(key.alias("source"), forward_key.alias("target"))


def find_reversals(entries: DataFrame) -> DataFrame:
    """Find ledger keys that reverse the key they forward to, and flag whether each of the two exists downstream."""
    key_timelines = aggregate_key_timelines(
        filter_usable_keys(entries), total(net_amount(), is_ledger_entry()).alias("net")
    )
    summary = struct(
        "net", "first_booked_at", (col("downstream_rows") > 0).alias("posted")
    )
    ledger_keys = write_scratch_table(
        key_timelines.filter(col("net") != 0).select(
            "reference_no", summary.alias("facts")
        )
    )
    pairs = (
        _build_forwarding_edges(entries.filter(is_ledger_entry()))
        .distinct()
        .join(ledger_keys.toDF("target", "original"), "target")
        .join(ledger_keys.toDF("source", "reversal"), "source")
    )
    nets_to_zero = col("reversal.net") + col("original.net") == 0
    return pairs.filter(
        nets_to_zero
        & (col("reversal.first_booked_at") >= col("original.first_booked_at"))
    ).select(
        col("source").alias("reversal_reference"),
        col("target").alias("original_reference"),
        col("original.net").alias("original_net"),
        col("reversal.posted").alias("reversal_downstream"),
        col("original.posted").alias("original_downstream"),
    )


def reconcile_reference_families(entries: DataFrame) -> DataFrame:
    """Group references into the connected components of the forwarding graph and reconcile each component."""
    net_difference = total(
        when(is_ledger_entry(), net_amount()).otherwise(-net_amount())
    ).alias("net_difference")
    edge_totals = write_scratch_table(
        filter_usable_keys(entries)
        .groupBy("reference_no", "forward_key")
        .agg(*side_count_aggregates(), net_difference)
    )
    metric_columns = ("gl_rows", "downstream_rows", "net_difference")
    key_totals = edge_totals.groupBy(col("reference_no").alias("node")).agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
    members = connected_components(_build_forwarding_edges(edge_totals)).join(
        key_totals, "node", "left"
    )
    return (
        members.groupBy("leader")
        .agg(
            F.min("node").alias("family_id"),
            count("*").alias("members"),
            *(F.sum(name).alias(name) for name in metric_columns),
        )
        .drop("leader")
    )


def resolve_forward_chains(entries: DataFrame) -> DataFrame:
    """Follow each key's smallest forwarded reference to the end of its chain, flagging chains that enter a cycle."""
    edges = (
        _build_forwarding_edges(entries)
        .groupBy(col("source").alias("node"))
        .agg(F.min("target").alias("next"))
    )
    return find_chain_ends(write_scratch_table(edges)).select(
        col("node").alias("reference_no"),
        col("next").alias("next_reference"),
        col("end").alias("end_reference"),
        "hops",
        col("end").isNull().alias("loops"),
    )
