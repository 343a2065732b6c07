"""Prune candidate pairs among documents that are similar but not near-duplicates, such as pages built from one template.

These pages collide in many LSH buckets because most of their shingles come from the template. Two steps reduce the
number of comparisons. First, bands are recomputed from the residual (non-template) shingles, where similarity is much
lower. Second, documents that still share a bucket are prefiltered with parity bitmaps, in which the template cancels
out, so text is shuffled only for the remaining candidates.

A ``crowd`` is a group of such documents, and a ``pool`` is a set of candidate nodes to search for matches. Every match
involves at least one probe node, flagged by ``seeks``; the other members need not be compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lit,
    max_by,
    percentile_approx,
    pmod,
    sequence,
    size,
    try_divide,
    when,
    xxhash64,
)

from tieout.llm.arrays import run_start_mask, sizes_to_offsets, mix64
from tieout.llm.minhash import MIN_SIMILARITY_PERCENT, SimilarityConfig
from tieout.llm.texts import make_list_array
from tieout.operators.joins import lookup_join

TILE_COLUMNS = ("pool", "low", "high")
PARITY_BITS = 2048

# Per-member overhead on top of its text, so that a slice is bounded in member count as well as in bytes.
MEMBER_BYTES = 1024

# Band sizing excludes this fraction of a crowd: the members with the least non-template text. They stay in their pools.
_PLAINEST_SHARE = 0.01
_MAX_RESIDUAL_BANDS = 256
_SETS_PER_BATCH = 512
_MEMBER_COLUMNS = ("crowd", "pool", "node", "component", "seeks")

_Materializer = Callable[[DataFrame], DataFrame]


def slice_count(weight: Column, slice_bytes: int) -> Column:
    return coalesce(ceil(F.sum(weight) / slice_bytes), lit(0))


def build_pool_tiles(pooled: DataFrame, slice_bytes: int) -> DataFrame:
    """Slice each pool by ``weight``, probes first, and assign members to tiles: slice pairs with at least one probe slice."""
    is_probe = col("seeks")
    node_hash = xxhash64("node")
    slice_counts = pooled.groupBy("pool").agg(
        slice_count(when(is_probe, col("weight")), slice_bytes).alias("outer"),
        slice_count(when(~is_probe, col("weight")), slice_bytes).alias("inner"),
    )
    slice_id = when(is_probe, pmod(node_hash, "outer")).otherwise(
        col("outer") + pmod(node_hash, "inner")
    )
    n_paired_slices = col("outer") + when(is_probe, col("inner")).otherwise(0)
    assignments = lookup_join(
        pooled, slice_counts.filter("outer > 0"), ["pool"]
    ).select(
        "pool",
        "node",
        "component",
        slice_id.alias("own"),
        explode(sequence(lit(0), n_paired_slices - 1)).alias("other"),
    )
    return assignments.selectExpr(
        "pool",
        "least(own, other) AS low",
        "greatest(own, other) AS high",
        "node",
        "component",
        "if(own = other, node, own) AS side",
    )


def _compute_residual_shingles(
    members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Compute each member's residual by removing the template: the shingles found in over half of its crowd.

    Matching sets differ in a bounded fraction of their shingles, and removing the template adds no differences. The
    residual similarity of a matching pair is therefore at least the smaller of their ``rest_percent`` values.
    A template is at most twice the mean set size.
    """
    member_sets = members.join(sets, "node")
    crowd_sizes = members.groupBy("crowd").agg(count("*").alias("members"))
    shingle_counts = (
        member_sets.select("crowd", explode("shingles").alias("shingle"))
        .groupBy("crowd", "shingle")
        .count()
    )
    template_shingles = lookup_join(
        shingle_counts.filter("count > 1"), crowd_sizes, ["crowd"]
    ).filter("2 * count > members")
    with_template = lookup_join(
        member_sets,
        template_shingles.groupBy("crowd").agg(
            collect_list("shingle").alias("template")
        ),
        ["crowd"],
    )
    scaled_residual_size = size("rest") * (100.0 + percent)
    slack = size("shingles") * (100.0 - percent)
    similarity_bound = floor(
        try_divide(100 * (scaled_residual_size - slack), scaled_residual_size + slack)
    ).alias("rest_percent")
    residuals = with_template.withColumn("rest", array_except("shingles", "template"))
    return residuals.select(*members.columns, "rest", similarity_bound)


@cache
def _residual_similarity(percent: int) -> SimilarityConfig:
    return SimilarityConfig(percent, max_bands=_MAX_RESIDUAL_BANDS)


def _compute_residual_bands(rests: pa.Array, percents: pa.Array) -> pa.Array:
    thresholds = percents.to_numpy()
    order = np.argsort(thresholds, kind="stable")
    bands = []
    for rows in np.split(
        order,
        np.flatnonzero(
            run_start_mask(thresholds[order], np.arange(len(order)) // _SETS_PER_BATCH)
        )[1:],
    ):
        sets = [rests[row].values.to_numpy().view(np.uint64) for row in rows]
        bands.append(_residual_similarity(int(thresholds[rows[0]])).band_keys(sets))
    return pa.concat_arrays(bands).take(np.argsort(order))


def _count_candidate_pairs(pooled: DataFrame, output_col: str) -> DataFrame:
    per_pool = pooled.groupBy("crowd", "pool").agg(
        (count_if("seeks") * count("*").cast("double")).alias(output_col)
    )
    return per_pool.groupBy("crowd").agg(F.sum(output_col).alias(output_col))


def banded_again(
    pooled: DataFrame, sets: DataFrame, likeness: SimilarityConfig, store: _Materializer
) -> DataFrame:
    """Replace the pools of each ``crowd`` with LSH buckets of residual shingles, if that yields fewer candidate pairs.

    The new bands keep the original false negative rate. Members whose residual is too small become probes in their
    original pools.
    """
    residuals = store(
        _compute_residual_shingles(
            pooled.select("crowd", "node", "component", "rank").distinct(),
            sets,
            likeness.percent,
        )
    )
    threshold = greatest(
        percentile_approx("rest_percent", _PLAINEST_SHARE), lit(MIN_SIMILARITY_PERCENT)
    ).alias("level")
    eligible = lookup_join(
        residuals, store(residuals.groupBy("crowd").agg(threshold)), ["crowd"]
    ).filter("rest_percent >= level")

    bands = arrow_udf(_compute_residual_bands, "array<long>").asNondeterministic()(
        "rest", "level"
    )
    signatures = store(eligible.withColumn("bands", bands).drop("rest"))
    band_entries = signatures.withColumn("band", explode("bands")).withColumn(
        "pool", xxhash64("crowd", "band")
    )
    main_components = band_entries.groupBy("pool").agg(
        max_by("component", "rank").alias("main"),
        (F.min("component") != F.max("component")).alias("is_open"),
    )
    buckets = lookup_join(
        band_entries, main_components.filter("is_open"), ["pool"]
    ).withColumn("seeks", expr("component != main"))

    with_threshold = pooled.join(
        signatures.select("crowd", "node", "level"), ["crowd", "node"], "left"
    )
    fallback_pools = with_threshold.withColumn("seeks", isnull("level"))
    new_pools = store(
        buckets.select(*_MEMBER_COLUMNS).unionByName(
            fallback_pools.select(*_MEMBER_COLUMNS)
        )
    )
    improved_crowds = store(
        _count_candidate_pairs(new_pools, "new")
        .join(_count_candidate_pairs(pooled, "old"), "crowd")
        .filter("new < old")
        .select("crowd")
    )
    return new_pools.join(improved_crowds, "crowd", "semi").unionByName(
        pooled.select(*_MEMBER_COLUMNS).join(improved_crowds, "crowd", "anti")
    )


def _build_parity_bitmaps(shingles: pa.Array) -> pa.Array:
    """XOR each full shingle set into a parity bitmap. Hamming distance is a lower bound on symmetric difference size."""
    bit_indices = (
        pc.list_parent_indices(shingles).to_numpy() * PARITY_BITS
        + shingles.flatten().to_numpy() % PARITY_BITS
    )
    words = np.zeros(len(shingles) * PARITY_BITS // 64, np.int64)
    np.bitwise_xor.at(words, bit_indices >> 6, 1 << (bit_indices & 63))
    return make_list_array(words, np.arange(len(shingles) + 1) * (PARITY_BITS // 64))


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no tile spans multiple batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        last_tile_start = np.flatnonzero(
            run_start_mask(*(rows[name].to_numpy() for name in TILE_COLUMNS))
        )[-1]
        carryover = [rows[last_tile_start:]]
        if last_tile_start:
            yield rows[:last_tile_start]
    yield from carryover


def _build_candidate_pools(tiles: pa.RecordBatch, percent: int) -> pa.RecordBatch:
    """Build new pools from the connected components of the pairs in each tile that pass the bitmap filter.

    A pool's ID is a hash of its members, so the same members get the same ID in every tile.
    """
    nodes, components, sides, sizes = (
        tiles[name].to_numpy() for name in ("node", "component", "side", "n_shingles")
    )
    bitmaps = (
        tiles["parity"].flatten().to_numpy().view(np.uint64).reshape(len(nodes), -1)
    )
    tile_ids = (
        np.cumsum(run_start_mask(*(tiles[name].to_numpy() for name in TILE_COLUMNS)))
        - 1
    )
    tile_offsets = sizes_to_offsets(np.bincount(tile_ids))

    # Vectorise across all tiles: compare row i with row i + 1, then with row i + 2, and so on.
    groups, pending = np.arange(len(nodes)), np.arange(len(nodes))
    for shift in range(1, np.diff(tile_offsets).max()):
        pending = pending[pending + shift < tile_offsets[tile_ids[pending] + 1]]
        mismatch_masks = [
            labels[pending] != labels[pending + shift]
            for labels in (components, sides, groups)
        ]
        left_rows = pending[np.all(mismatch_masks, axis=0)]
        hamming_distances = np.bitwise_count(
            bitmaps[left_rows] ^ bitmaps[left_rows + shift]
        ).sum(axis=1, dtype=np.int64)
        for row in left_rows[
            (100 + percent) * hamming_distances
            <= (100 - percent) * (sizes[left_rows] + sizes[left_rows + shift])
        ]:
            tile_groups = groups[
                tile_offsets[tile_ids[row]] : tile_offsets[tile_ids[row] + 1]
            ]
            tile_groups[tile_groups == groups[row + shift]] = groups[row]

    pool_ids = np.zeros(len(nodes), np.uint64)
    np.add.at(pool_ids, groups, mix64(nodes.view(np.uint64) + 1))
    has_candidates = np.bincount(groups)[groups] > 1
    return pa.record_batch(
        {
            "pool": pool_ids[groups].view(np.int64),
            "node": nodes,
            "component": components,
        }
    ).filter(has_candidates)


def screened(
    pooled: DataFrame, sets: DataFrame, likeness: SimilarityConfig, slice_bytes: int
) -> DataFrame:
    """Shrink candidate pools with a parity bitmap filter. The filter reads no text and has no false negatives."""

    def filter_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_candidate_pools(tiles, likeness.percent)
            for tiles in _rebatch_by_tile(batches)
        )

    parity = arrow_udf(_build_parity_bitmaps, "array<long>")("shingles").alias("parity")
    bitmaps = sets.select(
        "node", size("shingles").cast("long").alias("n_shingles"), parity
    )
    tile_members = build_pool_tiles(
        pooled.withColumn("weight", lit(MEMBER_BYTES)), slice_bytes
    ).join(bitmaps, "node")
    sorted_members = tile_members.repartition(*TILE_COLUMNS).sortWithinPartitions(
        *TILE_COLUMNS
    )
    return sorted_members.mapInArrow(
        filter_partition, "pool long, node long, component long"
    ).distinct()
