"""One-dimensional radius and nearest-neighbour searches without a pairwise join.

``probes`` are the query rows and ``points`` are the rows searched. Both have key columns and an integer position
``at``; points also have a ``label``. Positions are bucketed into cells of width ``2 * radius``, and each point is
replicated to the two cells in its range. Rows at the same position are aggregated before the shuffle, so a task sees
only the distinct positions of one key in one cell. All window frames are expanding, which keeps the cost linear even
when every row is near every other.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    asc_nulls_first,
    bool_or,
    coalesce,
    count,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    explode,
    isnotnull,
    isnull,
    last,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tieout.functions.dates import floor_div
from tieout.operators.blocks import BLOCK_ROWS, dispatch_by_key_size
from tieout.operators.joins import lookup_join
from tieout.operators.running import add_preceding_aggregates
from tieout.sources.scratch import write_scratch_table


def with_cell(probes: DataFrame, radius: int) -> DataFrame:
    """Add the ``cell`` that contains each probe."""
    if radius < 1:
        raise ValueError("the radius must be positive")
    return probes.withColumn("cell", floor_div(F.col("at"), 2 * radius))


def explode_to_nearby_cells(points: DataFrame, radius: int) -> DataFrame:
    """Replicate each point to both ``cell`` values that may contain probes within the radius."""
    first_cell = floor_div(F.col("at") - radius, 2 * radius)
    return points.withColumn("cell", explode(array(first_cell, first_cell + 1)))


def _aggregate_positions(
    probes: DataFrame, points: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Compute the point count (``weight``), minimum ``label`` and probe flag (``asked``) per key, cell and position."""
    probe_cells = with_cell(probes.select(*keys, "at"), radius)
    point_cells = explode_to_nearby_cells(points.select(*keys, "at", "label"), radius)
    return (
        point_cells.unionByName(probe_cells, allowMissingColumns=True)
        .groupBy("at", "cell", *keys)
        .agg(
            count("label").alias("weight"),
            F.min("label").alias("label"),
            bool_or(isnull("label")).alias("asked"),
        )
    )


def _build_sweep_windows(keys: Sequence[str]) -> tuple[WindowSpec, WindowSpec]:
    cell_window = Window.partitionBy("cell", *keys)
    return cell_window.orderBy(asc("at")), cell_window.orderBy(desc("at"))


def _cumulative_weight(window: WindowSpec, offset: int) -> Column:
    return coalesce(
        F.sum("weight").over(window.rangeBetween(Window.unboundedPreceding, offset)),
        lit(0),
    )


def _count_points_within(window: WindowSpec, radius: int) -> Column:
    return (
        _cumulative_weight(window, radius) - _cumulative_weight(window, -radius - 1)
    ).alias("points")


def _join_probe_results(
    probes: DataFrame, results: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return lookup_join(
        probes,
        results.filter(F.col("asked") & (F.col("points") > 0)).drop("asked"),
        ["at", *keys],
    )


def find_nearest_points(
    probes: DataFrame, points: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Return probes that have points within the radius, with their count (``points``) and the nearest ones.

    ``behind`` and ``ahead`` hold the nearest preceding and following points as (``distance``, ``label``, ``at``)
    structs, or null if none is in range. Ties go to the smallest label; a point at distance 0 appears in both.
    """

    def get_last_point(window: WindowSpec) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last(
            when(F.col("weight") > 0, struct("label", "at")), ignorenulls=True
        ).over(running_window)

    def add_distance(point_col: str) -> Column:
        distance = F.abs(F.col(f"{point_col}.at") - F.col("at"))
        return when(
            distance <= radius,
            struct(distance.alias("distance"), f"{point_col}.label", f"{point_col}.at"),
        )

    asc_window, desc_window = _build_sweep_windows(keys)
    results = _aggregate_positions(probes, points, keys, radius).select(
        *keys,
        "at",
        "asked",
        _count_points_within(asc_window, radius),
        get_last_point(asc_window).alias("behind"),
        get_last_point(desc_window).alias("ahead"),
    )
    return _join_probe_results(
        probes,
        results.withColumns({col: add_distance(col) for col in ("behind", "ahead")}),
        keys,
    )


def _nearest_by_window(stacked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Scan each key once per direction. At the same position, points sort before probes, smallest label last."""
    point = when(isnotnull("_label"), struct(F.col("_label").alias("label"), "at"))
    window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sort_orders = (asc_nulls_first("at"), desc_nulls_first("at"))
    nearest_points = (
        last(point, ignorenulls=True).over(
            window.orderBy(order, desc_nulls_last("_label"))
        )
        for order in sort_orders
    )
    results = stacked.withColumn("point", array(*nearest_points)).filter("_asks")
    return results.withColumn("point", explode("point")).dropna(subset="point")


def _nearest_by_buckets(
    stacked: DataFrame, keys: Sequence[str], cell_width: int
) -> DataFrame:
    """Find the nearest points by aggregating per position and propagating each cell's boundary points across cells."""
    positions = write_scratch_table(
        stacked.groupBy(*keys, "at").agg(F.min("_label").alias("label"))
    )
    directed_df = positions.withColumn("way", explode(lit([1, -1])))
    sort_key = F.col("at") * F.col("way")
    current_point = when(
        F.col("label").isNotNull(), struct(sort_key.alias("place"), "label")
    )
    preceding_df = add_preceding_aggregates(
        directed_df, [*keys, "way"], sort_key, cell_width, passed=(F.max, current_point)
    )
    nearest_df = preceding_df.withColumn(
        "passed", coalesce(current_point, "passed")
    ).dropna(subset="passed")
    point = struct("passed.label", (F.col("passed.place") * F.col("way")).alias("at"))
    return lookup_join(
        stacked.filter("_asks"),
        nearest_df.select(*keys, "at", point.alias("point")),
        [*keys, "at"],
    )


def find_nearest_unbounded(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    cell_width: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per probe and direction with the nearest ``point`` as a (``label``, ``at``) struct.

    Ties go to the smallest label. Each key is shuffled once, unless it exceeds ``block_rows`` rows and is split into
    cells of ``cell_width``. Both parameters only limit the window partition size and do not affect the result.
    """
    tagged_points = points.select(
        *keys, "at", F.col("label").alias("_label"), lit(False).alias("_asks")
    )
    stacked = probes.withColumn("_asks", lit(True)).unionByName(
        tagged_points, allowMissingColumns=True
    )
    small_key_fn = partial(_nearest_by_window, keys=keys)
    large_key_fn = partial(_nearest_by_buckets, keys=keys, cell_width=cell_width)
    return dispatch_by_key_size(
        stacked, keys, small_key_fn, large_key_fn, block_rows
    ).select(*probes.columns, "point")


def find_nearest_on_opposite_side(
    items: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Run ``find_nearest_points`` for every item against the items with the opposite ``is_left`` value."""
    probes = items.withColumn("sought", ~F.col("is_left"))
    points = items.withColumn("sought", F.col("is_left"))
    return find_nearest_points(probes, points, [*keys, "sought"], radius).drop("sought")


def find_two_smallest_labels(
    probes: DataFrame, points: DataFrame, keys: Sequence[str], radius: int
) -> DataFrame:
    """Return probes with points in range, adding their count (``points``) and two smallest labels (``least_labels``).

    A probe's range always includes the midpoint of its cell, so a forward-expanding frame covers the points at or
    after the midpoint and a backward-expanding frame covers those before it.
    """
    rank = row_number().over(Window.partitionBy("at", *keys).orderBy("label"))
    second_labels = (
        points.select(*keys, "at", "label", rank.alias("rank"))
        .filter(F.col("rank") == 2)
        .drop("rank")
    )
    positions = _aggregate_positions(probes, points, keys, radius).unionByName(
        explode_to_nearby_cells(second_labels, radius), allowMissingColumns=True
    )

    asc_window, desc_window = _build_sweep_windows(keys)
    in_upper_half = F.col("at") >= (2 * F.col("cell") + 1) * radius
    candidate_labels = []
    for non_min_col, window, in_half in (
        ("beaten_late", asc_window, in_upper_half),
        ("beaten_early", desc_window, ~in_upper_half),
    ):
        label = when(in_half, F.col("label"))
        running_min = F.min(label).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        # max(label, running_min) yields every label but the smallest once, so its minimum is the second smallest.
        positions = positions.withColumn(
            non_min_col,
            when(label > running_min, label).when(label <= running_min, running_min),
        )
        radius_window = window.rangeBetween(Window.unboundedPreceding, radius)
        candidate_labels += [
            F.min(label).over(radius_window),
            F.min(non_min_col).over(radius_window),
        ]

    smallest_labels = F.slice(sort_array(array_compact(array(*candidate_labels))), 1, 2)
    results = positions.select(
        *keys,
        "at",
        "asked",
        _count_points_within(asc_window, radius),
        smallest_labels.alias("least_labels"),
    )
    return _join_probe_results(probes, results, keys)
