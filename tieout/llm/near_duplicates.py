"""Cluster near-duplicate documents without materializing all pairs in an LSH bucket.

1. Documents with identical shingle sets are deduplicated into one node, so exact copies add no further work.
2. Nodes that share a MinHash band with another node are candidates. Only their texts are read again.
3. Each candidate is compared with its hub, the best-connected member of its buckets, in a tile of bounded size. A task
   prefilters a tile with odd sketches, verifies matches on the full sets and returns only a spanning forest. This
   resolves most buckets, however large, in time linear in their size.
4. Where a bucket still spans several components, each member is also compared with the leader of its smallest such
   bucket. This finds clusters within a larger group, such as versions of one page among many with the same template.
5. Members with too many shingles unique to their own component cannot reach the threshold and are pruned.
6. The remaining groups, such as pages sharing a template, are re-banded and prefiltered by ``crowds`` without their
   texts. Members that pass are compared in bounded tiles. This comparison is exact, and nothing is capped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from tieout.functions.dates import floor_div
from tieout.llm.crowds import (
    MEMBER_BYTES,
    TILE_COLUMNS,
    banded_again,
    build_pool_tiles,
    screened,
    slice_count,
)
from tieout.llm.frames import document_key, map_texts
from tieout.llm.minhash import SIGNATURE_SCHEMA, SimilarityConfig
from tieout.operators.graph import connected_components
from tieout.operators.joins import lookup_join
from tieout.sources.scratch import write_scratch_table, workspace

SLICE_BYTES = 1 << 21

_Store = Callable[[DataFrame], DataFrame]


def _deduplicate_shingle_sets(signatures: DataFrame) -> DataFrame:
    """Return one numbered ``node`` per distinct shingle set, with its smallest document key."""
    first = min_by(struct("key", "n_shingles", "sketch", "bands"), "key")
    shingle_sets = (
        signatures.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(first.alias("first"))
    )
    return shingle_sets.select(
        monotonically_increasing_id().alias("node"), "digest", "first.*"
    )


def _find_shared_buckets(shingle_sets: DataFrame) -> DataFrame:
    """Return the members of every LSH bucket that has more than one node, with the bucket's ``size``."""
    entries = shingle_sets.select("node", explode("bands").alias("bucket"))
    return lookup_join(
        entries,
        entries.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1"),
        ["bucket"],
    )


def _build_candidates(
    docs: DataFrame, shingle_sets: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Return each node in a shared bucket with its text and ``hub``, the node of highest ``rank`` in its buckets.

    Nodes are ranked by total bucket size, so the hub of a cluster of edited copies is the one closest to the original.
    """
    ranks = buckets.groupBy("node").agg(
        struct(F.sum("size").alias("mates"), col("node")).alias("rank")
    )
    leaders = (
        buckets.join(ranks, "node").groupBy("bucket").agg(F.max("rank").alias("leader"))
    )
    hubs = (
        lookup_join(buckets, leaders, ["bucket"])
        .groupBy("node")
        .agg(F.max("leader")["node"].alias("hub"))
    )
    candidate_nodes = (
        shingle_sets.select("node", "key", "n_shingles", "sketch")
        .join(ranks, "node")
        .join(hubs, "node")
    )
    candidates = (
        docs.select(document_key(), "text")
        .join(candidate_nodes, "key")
        .drop("key")
        .dropDuplicates(["node"])
    )
    return candidates.withColumn(
        "weight", octet_length("text").cast("long") + MEMBER_BYTES
    )


def _assign_hub_slices(candidates: DataFrame, slice_bytes: int) -> DataFrame:
    """Hash-partition the nodes assigned to each hub into slices of about ``slice_bytes``."""
    slice_counts = candidates.groupBy("hub").agg(
        slice_count(col("weight"), slice_bytes).alias("slices")
    )
    slice_id = pmod(xxhash64("node"), "slices").alias("slice")
    return lookup_join(candidates, slice_counts, ["hub"]).select(
        "node", "n_shingles", "rank", "weight", "hub", slice_id
    )


def _build_hub_tiles(hub_slices: DataFrame) -> DataFrame:
    """Build one tile per slice, including its hub. No edges are assumed, so all members of a tile are compared."""
    tile_members = hub_slices.select(
        "hub", "slice", explode(array("node", "hub")).alias("node")
    ).distinct()
    return tile_members.selectExpr(
        "hub AS pool",
        "slice AS low",
        "slice AS high",
        "node",
        "node AS component",
        "node AS side",
    )


def _find_unresolved_buckets(buckets: DataFrame, hub_slices: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple tiles and multiple components, with the bucket's ``leader``.

    Buckets are pooled by their leader's component, so a cluster is processed once rather than once per band.
    """
    members = buckets.join(hub_slices, "node")
    tile_key = xxhash64("hub", "slice")
    bucket_status = members.groupBy("bucket").agg(
        F.max("rank")["node"].alias("leader"),
        max_by("component", "rank").alias("pool"),
        (
            (F.min("component") != F.max("component"))
            & (F.min(tile_key) != F.max(tile_key))
        ).alias("is_open"),
    )
    return lookup_join(members, bucket_status.filter("is_open"), ["bucket"])


def _is_outside_pool_component() -> Column:
    return col("component") != col("pool")


def _assign_secondary_hubs(members: DataFrame) -> DataFrame:
    """Assign a new ``hub`` to each node outside its pool's component.

    The new hub is the leader of the node's smallest unresolved bucket, whose members are the most similar to it.
    """
    eligible = members.filter(
        _is_outside_pool_component() & (col("leader") != col("hub"))
    )
    nearest_leader = min_by("leader", struct("size", "bucket"))
    return eligible.groupBy("node", "n_shingles", "rank", "weight").agg(
        nearest_leader.alias("hub")
    )


def _explode_pooled_shingles(
    pool_members: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    texts = candidates.select("node", "text").join(
        pool_members.select("node", "component").distinct(), "node"
    )
    shingle = explode(map_texts(likeness.shingle_lists, "array<long>"))
    return texts.select("node", "component", shingle.alias("shingle"))


def _find_cross_component_shingles(shingles: DataFrame) -> DataFrame:
    """Return the shingles that occur in multiple components. Only these can contribute to a new edge."""
    flagged = shingles.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("bridges")
    )
    return flagged.filter("bridges").select("shingle")


def _filter_linkable_members(
    pool_members: DataFrame,
    shingles: DataFrame,
    shared_shingles: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Prune members that provably cannot form a new edge within their pool.

    A member's cross-component shingles bound its overlap, and therefore its ``reach``: the size of the largest set it
    could match. Members inside the pool's component only need to be compared with those outside it.
    """
    counts = (
        shingles.join(shared_shingles, "shingle", "left_semi")
        .groupBy("node")
        .agg(count("*").alias("shareable"))
    )
    size = col("n_shingles")
    reach = col("reach")
    max_overlap = col("shareable")
    max_match_size = (
        floor_div((100 + likeness.percent) * max_overlap, likeness.percent) - size
    )
    eligible = (
        pool_members.join(counts, "node")
        .withColumn("reach", max_match_size)
        .filter(reach >= max_overlap)
    )

    def aggregate_bounds(condition: Column) -> Column:
        return struct(
            F.min(when(condition, size)).alias("size"),
            F.max(when(condition, reach)).alias("reach"),
        )

    pool_bounds = eligible.groupBy("pool").agg(
        aggregate_bounds(lit(True)).alias("all"),
        aggregate_bounds(_is_outside_pool_component()).alias("outsiders"),
    )
    match_bounds = when(_is_outside_pool_component(), col("all")).otherwise(
        col("outsiders")
    )
    return lookup_join(eligible, pool_bounds, ["pool"]).filter(
        (match_bounds["size"] <= reach) & (size <= match_bounds["reach"])
    )


def _assign_pool_groups(pool_members: DataFrame, hub_slices: DataFrame) -> DataFrame:
    """Set each pool's group key, ``crowd``, to its hub's hub, which nearly all pools from one template share."""
    hubs = hub_slices.selectExpr("node AS pool", "hub").join(
        hub_slices.selectExpr("node AS hub", "hub AS crowd"), "hub"
    )
    return pool_members.join(hubs, "pool").select(
        "crowd",
        "pool",
        "node",
        "component",
        "rank",
        _is_outside_pool_component().alias("seeks"),
    )


def _build_residual_tiles(
    pool_members: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityConfig,
    slice_bytes: int,
    store: _Store,
) -> DataFrame:
    """Re-band and prefilter the remaining pool members, then build tiles for those that may still match."""
    texts = candidates.join(pool_members, "node", "left_semi")
    shingle_sets = store(
        texts.select(
            "node", map_texts(likeness.shingle_lists, "array<long>").alias("shingles")
        )
    )
    prefiltered = screened(
        store(banded_again(pool_members, shingle_sets, likeness, store)),
        shingle_sets,
        likeness,
        slice_bytes,
    )
    members = store(
        prefiltered.join(candidates.select("node", "rank", "weight"), "node")
    )
    main_components = members.groupBy("pool").agg(
        max_by("component", "rank").alias("main")
    )
    return build_pool_tiles(
        lookup_join(members, main_components, ["pool"]).withColumn(
            "seeks", expr("component != main")
        ),
        slice_bytes,
    )


def _link_tiles(
    tiles: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the spanning forest edges of every tile. Each task streams its tiles, holding one in memory at a time."""
    columns = [*TILE_COLUMNS, "node", "component", "side", "sketch", "text"]

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*(column.to_pylist() for column in batch.columns))
        )
        for _, members in groupby(records, itemgetter(0, 1, 2)):
            *_, nodes, components, sides, sketches, texts = zip(*members)
            edges = likeness.spanning_links(
                pa.array(texts), sketches, np.array(components), np.array(sides)
            )
            if edge_rows := [
                {"source": nodes[source], "target": nodes[target]}
                for source, target in edges
            ]:
                yield pa.RecordBatch.from_pylist(edge_rows)

    tile_rows = tiles.join(candidates.select("node", "sketch", "text"), "node").select(
        *columns
    )
    return (
        tile_rows.repartition(*TILE_COLUMNS)
        .sortWithinPartitions(*TILE_COLUMNS, "node")
        .mapInArrow(find_partition_edges, "source long, target long")
    )


def _with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    joined = nodes.join(connected_components(edges), "node", "left")
    return joined.select(*nodes.columns, coalesce("leader", "node").alias("component"))


def _find_similarity_edges(
    buckets: DataFrame,
    candidates: DataFrame,
    likeness: SimilarityConfig,
    slice_bytes: int,
    store: _Store,
) -> DataFrame:
    """Return enough edges to connect all matches in the buckets, using two hub passes and a residual pass."""
    hub_slices = store(_assign_hub_slices(candidates, slice_bytes))

    def compute_edges(tiles: DataFrame) -> DataFrame:
        return store(_link_tiles(tiles, candidates, likeness))

    def find_unresolved(known_edges: DataFrame) -> DataFrame:
        return _find_unresolved_buckets(
            buckets, store(_with_components(hub_slices, known_edges))
        )

    edges = compute_edges(_build_hub_tiles(hub_slices))
    secondary_slices = _assign_hub_slices(
        store(_assign_secondary_hubs(find_unresolved(edges))), slice_bytes
    )
    edges = edges.unionByName(compute_edges(_build_hub_tiles(secondary_slices)))

    pool_members = store(
        find_unresolved(edges)
        .select("pool", "node", "component", "n_shingles", "rank")
        .distinct()
    )
    shingles = _explode_pooled_shingles(pool_members, candidates, likeness)
    linkable = store(
        _assign_pool_groups(
            _filter_linkable_members(
                pool_members,
                shingles,
                store(_find_cross_component_shingles(shingles)),
                likeness,
            ),
            hub_slices,
        )
    )
    if linkable.isEmpty():
        return edges
    return edges.unionByName(
        compute_edges(
            _build_residual_tiles(linkable, candidates, likeness, slice_bytes, store)
        )
    )


def _compute_clusters(
    docs: DataFrame, likeness: SimilarityConfig, slice_bytes: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles``, ``component_id`` and ``kept``, written to shared scratch storage."""
    with workspace(docs.sparkSession) as store:
        signatures = docs.select(
            document_key(), inline(array(map_texts(likeness.sign, SIGNATURE_SCHEMA)))
        )
        signatures = store(
            signatures.withColumn(
                "digest", when(col("key.doc_id").isNotNull(), col("digest"))
            )
        )
        shingle_sets = store(_deduplicate_shingle_sets(signatures))
        buckets = store(_find_shared_buckets(shingle_sets))
        edges = _find_similarity_edges(
            buckets,
            store(_build_candidates(docs, shingle_sets, buckets)),
            likeness,
            slice_bytes,
            store,
        )

        components = store(
            _with_components(shingle_sets.select("node", "digest", "key.doc_id"), edges)
        )
        min_doc_ids = components.groupBy("component").agg(
            F.min("doc_id").alias("smallest")
        )
        rows = signatures.join(
            lookup_join(components, min_doc_ids, ["component"]).select(
                "digest", "smallest"
            ),
            "digest",
            "left",
        )
        component_id = coalesce("smallest", "key.doc_id")
        is_canonical = component_id.eqNullSafe(col("key.doc_id"))
        return write_scratch_table(
            rows.select(
                "key",
                "n_shingles",
                component_id.alias("component_id"),
                is_canonical.alias("kept"),
            )
        )


def cluster_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the row's connected component, and the row is kept if that is its own id.
    Rows with no words or a null id match nothing and are kept. Duplicate rows get identical results, and different
    texts that share an id are evaluated separately. ``slice_bytes`` limits how much text a task holds in memory and
    does not affect the result.
    """
    return _compute_clusters(docs, likeness, slice_bytes).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """The rows that ``near_duplicate_classes`` keeps, with all their columns, and a repeated row only once."""
    duplicates = _compute_clusters(docs, likeness, SLICE_BYTES).filter("NOT kept")
    unique_rows = docs.select(document_key(), struct("*").alias("row")).dropDuplicates(
        ["key"]
    )
    return unique_rows.join(duplicates, "key", "left_anti").select("row.*")
