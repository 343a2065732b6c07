"""Greedy one-to-one matching by distance in one dimension.

The result is equivalent to sorting all left-right pairs within a radius by distance, left label and right label, and
accepting each pair whose items are both unmatched. The pairs are never enumerated: the best remaining pair is always
between adjacent positions, and items at the same position are always matched in label order.

No pair spans a gap wider than the radius, so each key is first split into segments at those gaps. A segment with a
single item on one side needs only an aggregation. A many-to-many segment of up to ``block_rows`` items is solved as one
block. Larger segments are reduced iteratively, accepting only guaranteed matches, until the remainder fits in a block.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Sequence
from functools import reduce
from heapq import heappop, heappush
from itertools import count, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    signum,
    struct,
    when,
)

from tieout.functions.dates import floor_div
from tieout.operators.blocks import BLOCK_ROWS, solve_blocks
from tieout.operators.joins import lookup_join
from tieout.operators.ordering import number_rows
from tieout.operators.proximity import find_nearest_on_opposite_side
from tieout.operators.running import sessionize
from tieout.sources.schemas import INTEGER, TEXT, schema_of
from tieout.sources.scratch import write_scratch_table_with_metrics, write_scratch_table

_PAIR_SCHEMA = schema_of(left=TEXT, right=TEXT, gap=INTEGER)
_ITEM_COLUMNS = ("at", "is_left", "label")

# A block item: position, side, label, and whether it is a placeholder for items outside the block.
Record = tuple[int, bool, str, bool]


class _UnmatchedStack(NamedTuple):
    """Unmatched items on one side at one position, in ascending label order."""

    at: int
    is_left: bool
    labels: deque[str]


class _UncertainItems:
    """Items whose match status is unknown because it depends on data outside the block."""

    def __init__(self, records: list[Record]):
        self._by_side: dict[bool, list[tuple[int, str]]] = {True: [], False: []}
        for position, is_left, label, is_outside in records:
            if is_outside:
                self._by_side[is_left].append((position, label))

    def could_take(self, stack: _UnmatchedStack, partner: _UnmatchedStack) -> bool:
        """Return whether an uncertain item ranks ahead of ``partner`` as a match for ``stack``."""
        candidates = self._by_side[partner.is_left]
        index = bisect_left(candidates, (stack.at,))
        for position, _ in candidates[max(index - 1, 0) : index + 1]:
            _, min_label = candidates[bisect_left(candidates, (position,))]
            if (abs(position - stack.at), min_label) < (
                abs(partner.at - stack.at),
                partner.labels[0],
            ):
                return True
        return False

    def absorb(self, stack: _UnmatchedStack) -> None:
        """Mark all items in the stack as uncertain and clear it."""
        insort(self._by_side[stack.is_left], (stack.at, stack.labels[0]))
        stack.labels.clear()


def pair_block(records: list[Record], radius: int) -> Iterator[tuple[str, str, int]]:
    """Yield the guaranteed matches among sorted records as (left label, right label, gap).

    If an uncertain item could take precedence over a pair, the pair is skipped and its items become uncertain too.
    """
    uncertain_items = _UncertainItems(records)
    local_groups = groupby(
        (record for record in records if not record[-1]), itemgetter(0, 1)
    )
    stacks = [
        _UnmatchedStack(*key, deque(label for _, _, label, _ in group))
        for key, group in local_groups
    ]
    prev_index = {}
    next_index = {}
    candidate_heap = []

    def build_candidate(first: int, second: int) -> tuple | None:
        right, left = sorted((stacks[first], stacks[second]), key=attrgetter("is_left"))
        distance = abs(left.at - right.at)
        if (
            left.is_left == right.is_left
            or distance > radius
            or not (left.labels and right.labels)
        ):
            return None
        return (
            distance,
            left.labels[0],
            right.labels[0],
            left.at - right.at,
            first,
            second,
        )

    def link_stacks(first: int, second: int) -> None:
        next_index[first], prev_index[second] = second, first
        if (
            first >= 0
            and second < len(stacks)
            and (candidate := build_candidate(first, second))
        ):
            heappush(candidate_heap, candidate)

    for index in range(len(stacks) + 1):
        link_stacks(index - 1, index)
    while candidate_heap:
        _, left_label, right_label, gap, first, second = candidate = heappop(
            candidate_heap
        )
        if candidate != build_candidate(first, second):
            continue
        stack_a, stack_b = stacks[first], stacks[second]
        if uncertain_items.could_take(stack_a, stack_b) or uncertain_items.could_take(
            stack_b, stack_a
        ):
            uncertain_items.absorb(stack_a)
            uncertain_items.absorb(stack_b)
        else:
            stack_a.labels.popleft()
            stack_b.labels.popleft()
            yield left_label, right_label, gap
        remaining = [index for index in (first, second) if stacks[index].labels]
        for neighbours in pairwise([prev_index[first], *remaining, next_index[second]]):
            link_stacks(*neighbours)


def _solve_pairing_blocks(
    df: DataFrame, block_keys: Sequence[str], radius: int
) -> DataFrame:
    return solve_blocks(
        df, block_keys, [*_ITEM_COLUMNS, "outside"], pair_block, _PAIR_SCHEMA, radius
    ).drop("block")


def _find_nearest_outside_block(
    blocks: DataFrame, keys: Sequence[str], direction: int
) -> DataFrame:
    """For each block, find the nearest left and right items in later (``direction`` 1) or earlier (-1) blocks."""
    item = struct((col("at") * direction).alias("order"), *_ITEM_COLUMNS)
    boundaries = blocks.groupBy(*keys, "block").agg(
        F.min(when(col("is_left"), item)).alias("left"),
        F.min(when(~col("is_left"), item)).alias("right"),
    )
    window = (
        Window.partitionBy(*keys)
        .orderBy(col("block") * -direction)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    nearest_df = boundaries.withColumn(
        "nearest", array(F.min("left").over(window), F.min("right").over(window))
    )
    return nearest_df.select(
        *keys, "block", inline(array_compact("nearest")), lit(True).alias("outside")
    )


def _pair_in_blocks(
    items: DataFrame, keys: Sequence[str], radius: int, block_rows: int, offset: int
) -> DataFrame:
    """Split large keys into consecutive blocks and return the matches that no item outside their block can affect.

    The number of items per position is capped so that a block always spans several positions. The first item over
    the cap is a placeholder for the rest, which are deferred to a later iteration.
    """
    max_per_position = block_rows // 4
    ranked_df = number_rows(items, ["label"], [*keys, "at", "is_left"], "rank").filter(
        col("rank") <= max_per_position + 1
    )
    numbered_df = number_rows(
        ranked_df.withColumn("outside", col("rank") > max_per_position),
        _ITEM_COLUMNS,
        keys,
        "place",
    )
    blocks = numbered_df.withColumn(
        "block", floor_div(col("place") + offset, block_rows)
    )
    placeholders = _find_nearest_outside_block(blocks, keys, 1).unionByName(
        _find_nearest_outside_block(blocks, keys, -1)
    )
    return _solve_pairing_blocks(
        blocks.unionByName(placeholders, allowMissingColumns=True),
        [*keys, "block"],
        radius,
    )


def _pair_queues(items: DataFrame, keys: Sequence[str], radius: int) -> DataFrame:
    """Match mutually nearest queues of items by rank, regardless of queue length.

    Items are grouped into queues by their nearest opposite-side position. Two items with the same rank (``turn``) are
    a guaranteed match if they are closer to each other than either is to an opposite-side item in the other direction.
    """
    prev_distance, next_distance = (
        coalesce(col(f"{direction}.distance"), lit(radius + 1))
        for direction in ("behind", "ahead")
    )
    target = when(prev_distance < next_distance, col("behind.at")).otherwise(
        col("ahead.at")
    )
    queued_df = items.filter(
        (prev_distance != next_distance) | (next_distance == 0)
    ).select(
        *keys,
        *_ITEM_COLUMNS,
        target.alias("target"),
        signum(target - col("at")).cast("int").alias("direction"),
        greatest(prev_distance, next_distance, lit(1)).alias("limit"),
    )
    queue_keys = [*keys, "is_left", "target", "direction"]
    ranked_df = number_rows(
        queued_df, [F.abs(col("target") - col("at")), "label"], queue_keys, "turn"
    )
    queue_heads = ranked_df.filter(col("turn") == 1).select(
        *queue_keys, col("at").alias("front")
    )

    def get_side_value(is_left: bool, col_name: str) -> Column:
        return F.max(when(col("is_left") == is_left, col(col_name)))

    bounds = [least("front", "target"), greatest("front", "target")]
    pair_groups = lookup_join(ranked_df, queue_heads, queue_keys).groupBy(
        *keys, *bounds, "turn"
    )
    candidates = pair_groups.agg(
        get_side_value(True, "label").alias("left"),
        get_side_value(False, "label").alias("right"),
        (get_side_value(True, "at") - get_side_value(False, "at")).alias("gap"),
        F.min("limit").alias("limit"),
    )
    return candidates.filter(F.abs("gap") < col("limit")).select(
        *keys, *_PAIR_SCHEMA.names
    )


def _find_two_sided_segments(
    items: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Return items in two-sided segments, with the segment ``size`` and a side's only item (``lone``), if any."""
    segmented_df = sessionize(items.select(*keys, *_ITEM_COLUMNS), keys, radius)
    segment_keys = [*keys, "stretch"]

    def get_singleton(side_filter: Column) -> Column:
        return when(
            count_if(side_filter) == 1, F.min(when(side_filter, struct(*_ITEM_COLUMNS)))
        )

    is_left = col("is_left")
    size = when(bool_or(is_left) & bool_or(~is_left), F.count("*")).alias("size")
    segment_stats = segmented_df.groupBy(*segment_keys).agg(
        size, coalesce(get_singleton(is_left), get_singleton(~is_left)).alias("lone")
    )
    return lookup_join(segmented_df, segment_stats.dropna(subset="size"), segment_keys)


def _pair_singletons(
    segmented_df: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Match each item that is the only one on its side of a segment to the nearest opposite-side item."""
    singleton = col("lone")
    distance = F.abs(col("at") - col("lone.at"))
    candidates = segmented_df.filter(
        (col("is_left") != singleton.is_left) & (distance <= radius)
    )
    nearest_df = candidates.groupBy(*keys, "lone").agg(
        min_by(struct(*_ITEM_COLUMNS), struct(distance, "label")).alias("other")
    )
    left, right = (
        when(singleton.is_left == side, singleton).otherwise(col("other"))
        for side in (True, False)
    )
    return nearest_df.select(*keys, left.label, right.label, left.at - right.at).toDF(
        *keys, *_PAIR_SCHEMA.names
    )


def _get_unmatched_items(
    items: DataFrame, pairs: DataFrame, keys: Sequence[str]
) -> DataFrame:
    matched_labels = pairs.select(explode(array("left", "right")).alias("label"))
    return write_scratch_table(
        items.join(matched_labels, "label", "left_anti").select(*keys, *_ITEM_COLUMNS)
    )


def pair_closest_first(
    items: DataFrame, keys: Sequence[str], radius: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Match items (``at``, ``is_left``, unique ``label``) within each key, returning ``left``, ``right`` and ``gap``.

    Block boundaries shift on alternate iterations, so the best remaining pair is matched within two iterations.
    """
    if block_rows < 8:
        raise ValueError("block_rows must be at least 8")
    matched_dfs = []
    for iteration in count():
        is_many_to_many = col("lone").isNull()
        fits_in_block = col("size") <= block_rows
        segmented_df = _find_two_sided_segments(items, keys, radius)
        segmented_df, metrics = write_scratch_table_with_metrics(
            segmented_df, too_large=count_if(is_many_to_many & ~fits_in_block)
        )
        small_segments = segmented_df.filter(
            is_many_to_many & fits_in_block
        ).withColumn("outside", lit(False))
        matched_dfs += [
            _pair_singletons(segmented_df, keys, radius),
            _solve_pairing_blocks(small_segments, [*keys, "stretch"], radius).drop(
                "stretch"
            ),
        ]
        if not metrics["too_large"]:
            return reduce(DataFrame.unionByName, matched_dfs)

        items = segmented_df.filter(is_many_to_many & ~fits_in_block).select(
            *keys, *_ITEM_COLUMNS
        )
        matched_dfs.append(
            write_scratch_table(
                _pair_in_blocks(
                    items, keys, radius, block_rows, iteration % 2 * block_rows // 2
                )
            )
        )
        items = write_scratch_table(
            find_nearest_on_opposite_side(
                _get_unmatched_items(items, matched_dfs[-1], keys), keys, radius
            )
        )
        matched_dfs.append(write_scratch_table(_pair_queues(items, keys, radius)))
        items = _get_unmatched_items(items, matched_dfs[-1], keys)
