"""Deduplication and row numbering without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from tieout.operators.joins import lookup_join
from tieout.sources.scratch import checkpoint

MAX_BROADCAST_OFFSETS = 100_000

# ``monotonically_increasing_id`` stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ascending ``order``, then by the remaining columns, nulls first.

    Partial aggregation lets each task reduce a skewed key to one row before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    sort_cols = [expr.alias(f"_place_{index}") for index, expr in enumerate(order)]
    first_rows = rows.groupBy(*keys).agg(
        F.min(struct(*sort_cols, *value_cols)).alias("_first")
    )
    return first_rows.select(*keys, "_first.*").select(*rows.columns)


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    name: str = "row_no",
    max_broadcast: int = MAX_BROADCAST_OFFSETS,
) -> DataFrame:
    """Number the rows 1..n in ``order`` within each group, and return them sorted by group and number.

    ``row_number`` would sort each group in a single task. Range partitioning instead spreads even a single group or
    tied leading value across all partitions. The range bounds are sampled, so the sorted result is checkpointed.
    Row numbers in each partition are then offset by the group's row count in the preceding partitions.
    """
    sorted_df = checkpoint(
        rows.orderBy(*within, *order).withColumn(
            "_serial", monotonically_increasing_id()
        )
    )
    sorted_df = sorted_df.withColumn("_part", shiftright("_serial", _ROW_BITS))
    segment_keys = ["_part", *within]

    segment_stats = sorted_df.groupBy(*segment_keys).agg(
        count("*").alias("_rows"), F.max("_serial").alias("_last")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*within).orderBy("_part"))
    offsets = segment_stats.select(
        *segment_keys, (running_count - col("_last")).alias("_offset")
    )

    arrow_offsets = offsets.limit(max_broadcast + 1).toArrow()
    if arrow_offsets.num_rows <= max_broadcast:
        joined_df = lookup_join(
            sorted_df,
            broadcast(rows.sparkSession.createDataFrame(arrow_offsets, offsets.schema)),
            segment_keys,
        )
    else:
        joined_df = lookup_join(sorted_df, offsets, segment_keys).orderBy("_serial")
    return joined_df.select(
        (col("_serial") + col("_offset")).alias(name), *rows.columns
    )
