"""Running aggregates and sessionization without a window over an entire group."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    greatest,
    lag,
    least,
    struct,
    zeroifnull,
)

from tieout.functions.dates import floor_div
from tieout.operators.blocks import BLOCK_ROWS, dispatch_by_key_size
from tieout.operators.joins import lookup_join

# Merge the aggregate of the preceding blocks with that of the preceding rows in the current block. Either may be null.
_COMBINERS = {
    F.max: greatest,
    F.min: least,
    F.sum: lambda acc, x: zeroifnull(acc) + zeroifnull(x),
}


def add_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    place: Column,
    width: int,
    **aggregates: tuple[Callable, Column],
) -> DataFrame:
    """Add a running ``F.sum``, ``F.min`` or ``F.max`` over all rows with the same key and a smaller ``place``.

    ``place`` must be an integer that is unique within each key. It is bucketed into blocks of ``width``. One window
    runs within each block and another over the block totals, so ``width`` does not affect the result.
    """
    bucketed_df = rows.withColumns({"_place": place, "_block": floor_div(place, width)})
    block_keys = [*keys, "_block"]
    block_totals = bucketed_df.groupBy(*block_keys).agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    block_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggs = struct(
        *(
            agg_fn(name).over(block_window).alias(name)
            for name, (agg_fn, _) in aggregates.items()
        )
    )
    row_window = (
        Window.partitionBy(*block_keys)
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_aggs = (
        _COMBINERS[agg_fn](col("_carried")[name], agg_fn(value).over(row_window)).alias(
            name
        )
        for name, (agg_fn, value) in aggregates.items()
    )
    prefix_df = block_totals.select(*block_keys, prefix_aggs.alias("_carried"))
    return lookup_join(
        bucketed_df, prefix_df if keys else broadcast(prefix_df), block_keys
    ).select(*rows.columns, *running_aggs)


def _sessionize_by_rows(items: DataFrame, keys: Sequence[str], pause: int) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("at")
    gaps = items.withColumn("_gap", col("at") - lag("at").over(window))
    return gaps.withColumn("stretch", count_if(col("_gap") > pause).over(window)).drop(
        "_gap"
    )


def _sessionize_by_buckets(
    items: DataFrame, keys: Sequence[str], pause: int
) -> DataFrame:
    """Sessionize using only each bucket's first and last positions, as no gap within a bucket can exceed ``pause``."""
    bucketed_df = items.withColumn("_cell", floor_div(col("at"), pause + 1))
    bucket_bounds = bucketed_df.groupBy(*keys, "_cell").agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    window = Window.partitionBy(*keys).orderBy("_cell")
    gaps = bucket_bounds.withColumn("gap", col("first") - lag("last").over(window))
    sessions = gaps.select(
        *keys, "_cell", count_if(col("gap") > pause).over(window).alias("stretch")
    )
    return lookup_join(bucketed_df, sessions, [*keys, "_cell"]).drop("_cell")


def sessionize(
    items: DataFrame, keys: Sequence[str], pause: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add a per-key session ID (``stretch``) that increments when consecutive ``at`` values are over ``pause`` apart.

    Keys with more than ``block_rows`` items are split across tasks, which does not affect the result.
    """
    small_key_fn, large_key_fn = (
        partial(fn, keys=keys, pause=pause)
        for fn in (_sessionize_by_rows, _sessionize_by_buckets)
    )
    return dispatch_by_key_size(items, keys, small_key_fn, large_key_fn, block_rows)
