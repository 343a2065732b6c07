"""Match breaks by branch and amount within a time tolerance."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    least,
    when,
)

from tieout.controls.breaks import is_ledger_break
from tieout.functions.dates import to_micros, epoch_micros, floor_div
from tieout.operators.joins import lookup_join
from tieout.operators.pairing import pair_closest_first
from tieout.operators.proximity import (
    with_cell,
    explode_to_nearby_cells,
    find_two_smallest_labels,
    find_nearest_on_opposite_side,
    find_nearest_points,
)
from tieout.operators.sums import two_part_sums
from tieout.sources.scratch import write_scratch_table

DEFAULT_TOLERANCE = timedelta(minutes=10)

AMOUNT_JOIN_KEYS = ("branch_code", "net_amount")

_DIRECTION_JOIN_KEYS = ("branch_code", "is_credit")


def timeline_columns() -> list[Column]:
    """Return the columns that map a break to the input schema of the proximity and pairing operators."""
    return [
        *map(col, AMOUNT_JOIN_KEYS),
        epoch_micros(col("occurred_at")).alias("at"),
        is_ledger_break().alias("is_left"),
        col("reference_no").alias("label"),
    ]


def to_timeline(breaks: DataFrame) -> DataFrame:
    """Select the ``timeline_columns`` of breaks with a non-null branch and a non-zero amount."""
    return breaks.filter(
        col("branch_code").isNotNull() & (col("net_amount") != 0)
    ).select(*timeline_columns())


def find_nearest_candidates(breaks: DataFrame, tolerance: timedelta) -> DataFrame:
    """For each ledger break, find the downstream break with the same branch and amount that is nearest in time."""
    timeline = to_timeline(breaks)
    neighbors = find_nearest_points(
        timeline.filter("is_left"),
        timeline.filter(~col("is_left")),
        AMOUNT_JOIN_KEYS,
        to_micros(tolerance),
    )
    nearest = least("behind", "ahead")
    return neighbors.select(
        col("label").alias("gl_reference"),
        nearest["label"].alias("downstream_reference"),
        "net_amount",
        (col("at") - nearest["at"]).alias("gap_microseconds"),
        col("points").alias("candidates"),
    )


def find_keys_with_candidate(breaks: DataFrame, tolerance: timedelta) -> DataFrame:
    """Return the break keys, on either side, with a counterpart of the same branch and amount within ``tolerance``."""
    matches = find_nearest_on_opposite_side(
        to_timeline(breaks), AMOUNT_JOIN_KEYS, to_micros(tolerance)
    )
    return matches.select(col("label").alias("reference_no"))


def match_one_to_one(breaks: DataFrame, tolerance: timedelta) -> DataFrame:
    """Pair breaks by branch and amount, closest in time first, using each break at most once."""
    return pair_closest_first(
        to_timeline(breaks), AMOUNT_JOIN_KEYS, to_micros(tolerance)
    ).select(
        col("left").alias("gl_reference"),
        col("right").alias("downstream_reference"),
        "net_amount",
        col("gap").alias("gap_microseconds"),
    )


def find_split_bookings(breaks: DataFrame, tolerance: timedelta) -> DataFrame:
    """Match downstream breaks to the lowest-keyed pair of same-branch, same-sign ledger breaks that sum to them."""
    timeline = to_timeline(breaks)
    radius = to_micros(tolerance)
    return find_splits_on_timeline(
        timeline, find_split_amounts(timeline, radius), radius
    )


def _split_by_side(timeline: DataFrame) -> tuple[DataFrame, DataFrame]:
    timeline = timeline.withColumns(
        {"is_credit": col("net_amount") > 0, "amount": F.abs("net_amount")}
    )
    return timeline.filter("is_left"), timeline.filter(~col("is_left"))


def find_split_amounts(timeline: DataFrame, radius: int) -> DataFrame:
    """For each downstream ``total`` and time, return each ``amount`` of two nearby ledger breaks that sum to it.

    ``timeline`` must have the ``to_timeline`` schema. The search runs on distinct amounts.
    """
    parts, payments = _split_by_side(timeline)
    payments = with_cell(payments, radius)
    cell_keys = [*_DIRECTION_JOIN_KEYS, "cell"]
    sums = two_part_sums(payments, explode_to_nearby_cells(parts, radius), cell_keys)
    split_amounts = (
        payments.select(*cell_keys, col("amount").alias("total"), "at")
        .distinct()
        .join(sums, [*cell_keys, "total"])
    )
    return write_scratch_table(
        split_amounts.withColumn(
            "amount", explode(array_distinct(array("smaller", "larger")))
        )
    )


def find_splits_on_timeline(
    timeline: DataFrame, split_amounts: DataFrame, radius: int
) -> DataFrame:
    """Find split bookings in ``timeline``, given the output of ``find_split_amounts`` for it or a superset of it.

    Pair counts are derived from the number of breaks of each amount within ``radius``, without enumerating the pairs.
    """
    parts, payments = _split_by_side(timeline)
    payments = payments.withColumnRenamed("amount", "total")
    payment_keys = [*_DIRECTION_JOIN_KEYS, "total", "at"]
    candidates = find_two_smallest_labels(
        split_amounts, parts, [*_DIRECTION_JOIN_KEYS, "amount"], radius
    )

    # Each sum now has one row per amount in range: two for unequal parts, or one for an even split (needs two breaks).
    is_even_split = col("smaller") == col("larger")
    max_count = F.max("points")
    min_count = F.min("points")
    pair_count = when(is_even_split, floor_div(max_count * (max_count - 1), 2)).when(
        count("*") == 2, max_count * min_count
    )
    min_label = col("least_labels")[0]
    pair = when(is_even_split, F.min("least_labels")).otherwise(
        array(F.min(min_label), F.max(min_label))
    )
    payment_splits = (
        candidates.groupBy(*payment_keys, "smaller", "larger")
        .agg(pair_count.alias("ways"), pair.alias("pair"))
        .filter(col("ways") > 0)
        .groupBy(*payment_keys)
        .agg(F.min("pair").alias("pair"), F.sum("ways").alias("splits"))
    )
    return lookup_join(payments, payment_splits, payment_keys).select(
        col("label").alias("downstream_reference"),
        "net_amount",
        col("pair")[0].alias("first_gl_reference"),
        col("pair")[1].alias("second_gl_reference"),
        "splits",
    )
