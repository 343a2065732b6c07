"""Reconcile amounts between the two systems, since matching references do not imply matching amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tieout.functions.amounts import TOTAL_TYPE, zero_if_null, total
from tieout.functions.dates import truncate_to_day, explode_date_range
from tieout.functions.text import is_valid_key
from tieout.plans.comparison import aggregate_key_presence, side_count_aggregates
from tieout.plans.entries import is_ledger_entry, net_amount, filter_usable_keys
from tieout.scope import Period
from tieout.terms import DOWNSTREAM, GL, MATCHED


def compare_totals(entries: DataFrame) -> DataFrame:
    """Compare both sides' debit and credit totals for every matched usable key and assign a verdict."""
    totals = {
        f"{prefix}_{direction}": total(col(direction), side_filter)
        for prefix, side_filter in (
            ("gl", is_ledger_entry()),
            ("downstream", ~is_ledger_entry()),
        )
        for direction in ("debit", "credit")
    }
    key_totals = aggregate_key_presence(
        filter_usable_keys(entries),
        *(expr.alias(name) for name, expr in totals.items()),
    )
    gl_debit, gl_credit, downstream_debit, downstream_credit = map(col, totals)
    difference = (gl_credit - gl_debit) - (downstream_credit - downstream_debit)
    verdict = (
        when((gl_debit == downstream_debit) & (gl_credit == downstream_credit), "EQUAL")
        .when(difference == 0, "NET_EQUAL")
        .when(
            (gl_debit == downstream_credit) & (gl_credit == downstream_debit), "SWAPPED"
        )
        .otherwise("DIFFERENT")
    )
    matched_keys = key_totals.filter(col("status") == MATCHED)
    return matched_keys.select(
        "reference_no",
        *totals,
        difference.alias("net_difference"),
        verdict.alias("verdict"),
    )


def find_unmatched_lines(line_entries: DataFrame) -> DataFrame:
    """Count the lines left after one-to-one matching on key and signed amount, using row counts instead of pairing."""
    signed_amount = net_amount().cast(TOTAL_TYPE).alias("signed_amount")
    line_counts = (
        filter_usable_keys(line_entries)
        .groupBy("reference_no", signed_amount)
        .agg(*side_count_aggregates())
    )
    surplus = col("gl_rows") - col("downstream_rows")
    return line_counts.filter(surplus != 0).withColumns(
        {
            "surplus_rows": F.abs(surplus),
            "surplus_side": when(surplus > 0, GL).otherwise(DOWNSTREAM),
        }
    )


def compute_daily_totals(entries: DataFrame, period: Period) -> DataFrame:
    """Compute row counts, net amounts and the running difference for every day of the period, end date inclusive."""
    daily_totals = entries.groupBy(
        truncate_to_day(col("posted_at")).alias("business_date")
    ).agg(
        *side_count_aggregates(),
        total(net_amount(), is_ledger_entry()).alias("gl_net"),
        total(net_amount(), ~is_ledger_entry()).alias("downstream_net"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    running_window = Window.orderBy("business_date")
    return (
        entries.sparkSession.range(1)
        .select(explode_date_range(period.start, period.end).alias("business_date"))
        .join(daily_totals, "business_date", "left")
        .fillna(0, ["gl_rows", "downstream_rows"])
        .withColumns(
            {name: zero_if_null(col(name)) for name in ("gl_net", "downstream_net")}
        )
        .withColumn("difference", col("gl_net") - col("downstream_net"))
        .withColumn("running_difference", F.sum("difference").over(running_window))
    )


def build_reconciliation_statement(entries: DataFrame) -> DataFrame:
    """Break down the net difference between the two systems by match category.

    Every row belongs to exactly one statement item, so the item differences sum to the total difference.
    """
    side_filters = {"gl_net": is_ledger_entry(), "downstream_net": ~is_ledger_entry()}
    key_totals = aggregate_key_presence(
        entries,
        *(
            total(net_amount(), condition).alias(name)
            for name, condition in side_filters.items()
        ),
    )
    difference = col("gl_net") - col("downstream_net")
    item = (
        when(~is_valid_key(col("reference_no")), "NO_USABLE_KEY")
        .when(col("status") != MATCHED, col("status"))
        .when(difference == 0, "MATCHED_EQUAL")
        .otherwise("MATCHED_DIFFERENT")
    )
    return key_totals.groupBy(item.alias("item")).agg(
        count("*").alias("keys"),
        *(
            F.sum(name).alias(name)
            for name in ("gl_rows", "downstream_rows", *side_filters)
        ),
        F.sum(difference).alias("difference"),
    )
