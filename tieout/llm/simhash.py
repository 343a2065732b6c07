"""Cluster near-duplicate documents with SimHash (Charikar 2002) and an anchor-point join (Afrati et al. 2012).

The anchors form a covering code: the 64-bit words whose set-bit positions XOR to zero. This is the Hamming code with
one free bit, so every fingerprint has a home (nearest) anchor at most one bit away. Each fingerprint is indexed under
its home anchor and probes every anchor within the covering radius plus the distance threshold, which includes the home
anchor of every match. An anchor indexes at most 64 fingerprints in any corpus, so work is linear with no hot keys.

Each fingerprint probes hundreds of anchors. A linear map assigns anchors to shards, so a fingerprint is shuffled once
per shard rather than once per anchor, and the shard's task derives the anchors to probe. Fingerprints for the same
shard are batched into payloads, so each replica costs little more than its eight bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, combinations, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, shiftright

from tieout.llm.arrays import (
    run_start_mask,
    find_sorted,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)
from tieout.llm.frames import map_texts
from tieout.llm.texts import TextBatch
from tieout.operators.graph import connected_components
from tieout.operators.joins import lookup_join
from tieout.sources.scratch import write_scratch_table, workspace

BITS = 64
COVERING_RADIUS = 1
MAX_DISTANCE = 3
SHARD_FINGERPRINTS = 1 << 19

_SEED = 42
_MIN_SHARD_BITS = 8
_SHINGLE_BATCH_SIZE = 1 << 15
_PROBE_BATCH_SIZE = 1 << 18
_FINGERPRINTS_PER_PAYLOAD = 64


def _compute_simhashes(strings: pa.Array, shingle_words: int) -> pa.Array:
    words = TextBatch.of(TextBatch.of(strings).lowered().words().joined()).words()
    widths = np.minimum(words.counts(), shingle_words)
    counts = np.where(widths > 0, words.counts() - widths + 1, 0)
    text_idx = np.repeat(np.arange(len(counts)), counts)
    shingle_starts = concat_ranges(words.offsets[:-1], counts)
    bit_counts = np.zeros((len(counts), BITS), np.int64)
    for start in range(0, len(text_idx), _SHINGLE_BATCH_SIZE):
        chunk = slice(start, start + _SHINGLE_BATCH_SIZE)
        shingles = words.stretches(shingle_starts[chunk], widths[text_idx[chunk]])
        hashes = b"".join([xxhash.xxh64_digest(shingle, _SEED) for shingle in shingles])
        # Use a 16-bit counter per bit, packed into uint64 so that each addition updates four counters.
        counters = (
            np.unpackbits(np.frombuffer(hashes, np.uint8))
            .astype(np.uint16)
            .reshape(-1, BITS)
            .view(np.uint64)
        )
        text_starts = np.flatnonzero(run_start_mask(text_idx[chunk]))
        bit_counts[text_idx[chunk][text_starts]] += np.add.reduceat(
            counters, text_starts
        ).view(np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > counts[:, None]).view(">i8").astype(np.int64)
    )


def simhash(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the signed 64-bit SimHash of the full text. A bit is set if over half the shingle hashes have it set.

    ASCII letters are lowercased, shingle words are joined by one space, and repeated shingles count every time. A text
    with fewer than ``shingle_words`` words is a single shingle. Null texts and texts without words hash to zero.
    """
    return map_texts(
        lambda strings: _compute_simhashes(strings, shingle_words), "long", text
    )


class _LinearMap:
    """A GF(2) linear map on 64-bit words that XORs together the images of their set bits."""

    def __init__(self, basis_images: np.ndarray):
        has_bit = np.arange(256)[:, None] >> np.arange(8) & 1
        self._by_byte = np.bitwise_xor.reduce(
            has_bit * basis_images.reshape(8, 1, 8), axis=2
        )

    def __call__(self, words: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduce(
            self._by_byte[
                np.arange(8), words.astype("<u8").view(np.uint8).reshape(-1, 8)
            ],
            1,
        )


def _find_spanning_edges(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the graph to one edge from each non-root node to its root, the smallest node in its component."""
    nodes, edges = np.unique([sources, targets], return_inverse=True)
    roots = np.arange(len(nodes))
    while (edges := roots[edges][:, roots[edges[0]] != roots[edges[1]]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


class AnchorIndex:
    """An anchor index for finding all fingerprints within Hamming ``distance``, in ``2 ** shard_bits`` shards."""

    def __init__(self, distance: int, shard_bits: int = _MIN_SHARD_BITS):
        if not 0 <= distance <= MAX_DISTANCE:
            raise ValueError(
                f"the distance is 0 to {MAX_DISTANCE} bits, not {distance}"
            )
        self.distance = distance
        self.syndrome = _LinearMap(np.arange(BITS))
        # Each shard bit is the parity of several scattered bits, which avoids skew even among similar fingerprints.
        self.shard = _LinearMap(
            1 << np.argsort(mix64(np.arange(BITS, dtype=np.uint64))) % shard_bits
        )

        # A flip mask turns a fingerprint into an anchor if and only if both have the same syndrome.
        bit_sets = (
            bits
            for count in range(COVERING_RADIUS + distance + 1)
            for bits in combinations(range(BITS), count)
        )
        flip_masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
        )
        routes = self.syndrome(flip_masks) << 32 | self.shard(flip_masks)
        self._flips = flip_masks[np.argsort(routes, kind="stable")]
        self._routes, self._flip_counts = np.unique(routes, return_counts=True)
        self._first_flips = sizes_to_offsets(self._flip_counts)
        self._first_routes = np.searchsorted(self._routes, np.arange(BITS + 1) << 32)

    def home(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the nearest anchor for each fingerprint."""
        syndromes = self.syndrome(fingerprints).astype(np.uint64)
        return fingerprints ^ (syndromes > 0).astype(np.uint64) << syndromes

    def trips(self, fingerprints: np.ndarray) -> pa.RecordBatch:
        """Return one row per fingerprint and ``shard`` it probes. ``is_guest`` is false only for its home shard."""
        syndromes = self.syndrome(fingerprints)
        counts = np.diff(self._first_routes)[syndromes]
        shard_masks = (
            self._routes[concat_ranges(self._first_routes[syndromes], counts)]
            & 0xFFFFFFFF
        )
        shards = np.repeat(self.shard(fingerprints), counts) ^ shard_masks
        home_shards = np.repeat(self.shard(self.home(fingerprints)), counts)
        replicas = np.repeat(fingerprints, counts).view(np.int64)
        return pa.record_batch(
            {
                "shard": shards,
                "is_guest": shards != home_shards,
                "fingerprint": replicas,
            }
        )

    def visits(
        self, fingerprints: np.ndarray, shard: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each fingerprint routed to ``shard`` with the anchors it probes there, in batches of bounded size."""
        route_idx = np.searchsorted(
            self._routes,
            self.syndrome(fingerprints) << 32 | self.shard(fingerprints) ^ shard,
        )
        counts = self._flip_counts[route_idx]
        for start, end in pairwise(
            [
                *np.flatnonzero(run_start_mask(np.cumsum(counts) // _PROBE_BATCH_SIZE)),
                len(fingerprints),
            ]
        ):
            probes = np.repeat(fingerprints[start:end], counts[start:end])
            yield probes, probes ^ self._flips[
                concat_ranges(
                    self._first_flips[route_idx[start:end]], counts[start:end]
                )
            ]

    def links(
        self, shard: int, build_side: np.ndarray, probe_batches: Iterable[np.ndarray]
    ) -> Iterator[tuple]:
        """Join the build side with itself and the probe batches on anchor, and yield spanning edges for the matches."""
        build_side = build_side[np.argsort(self.home(build_side))]
        home_anchors, starts, sizes = np.unique(
            self.home(build_side), return_index=True, return_counts=True
        )
        for probes, anchors in (
            pairs
            for batch in chain([build_side], probe_batches)
            for pairs in self.visits(batch, shard)
        ):
            anchor_idx, found = find_sorted(home_anchors, anchors)
            anchor_idx = anchor_idx[found]
            left = np.repeat(probes[found], sizes[anchor_idx])
            right = build_side[concat_ranges(starts[anchor_idx], sizes[anchor_idx])]
            is_match = (left < right) & (
                np.bitwise_count(left ^ right) <= self.distance
            )
            if is_match.any():
                yield _find_spanning_edges(left[is_match], right[is_match])


def pack_payloads(assignments: pa.RecordBatch) -> pa.RecordBatch:
    """Pack shard assignments into short ``fingerprints`` lists by ``address``, which sorts a shard's build side first."""
    shards, is_probe_only, fingerprints = (
        column.to_numpy(zero_copy_only=False) for column in assignments.columns
    )
    addresses = shards * 2 + is_probe_only
    order = np.argsort(
        addresses.astype(np.min_scalar_type(addresses.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(
        run_start_mask(
            addresses[order], np.arange(len(order)) // _FINGERPRINTS_PER_PAYLOAD
        )
    )
    payloads = pa.ListArray.from_arrays(
        np.append(starts, len(order)), fingerprints[order]
    )
    return pa.record_batch(
        {"address": addresses[order[starts]], "fingerprints": payloads}
    )


def _unpack_payloads(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Unpack payloads sorted by address into (shard, probe-only flag, fingerprints) tuples."""
    for batch in batches:
        addresses = batch["address"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(addresses)), len(addresses)]
        ):
            yield *divmod(addresses[start], 2), batch["fingerprints"][
                start:end
            ].flatten().to_numpy().view(np.uint64)


def find_similar_fingerprint_edges(
    fingerprints_df: DataFrame, index: AnchorIndex
) -> DataFrame:
    """Return enough ``source``-``target`` edges to connect distinct ``fingerprint`` values within the threshold.

    A task holds one shard's build side in memory, at eight bytes per fingerprint, and streams the probe side.
    """

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_payloads(index.trips(batch["fingerprint"].to_numpy().view(np.uint64)))
            for batch in batches
        )

    def join_within_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, chunks in groupby(_unpack_payloads(batches), itemgetter(0)):
            build_batches = [np.zeros(0, np.uint64)]
            probe_batches = []
            for _, is_probe_only, fingerprints in chunks:
                if is_probe_only:
                    probe_batches = chain([fingerprints], map(itemgetter(2), chunks))
                    break
                build_batches.append(fingerprints)
            for sources, targets in index.links(
                shard, np.concatenate(build_batches), probe_batches
            ):
                yield pa.record_batch(
                    {"source": sources.view(np.int64), "target": targets.view(np.int64)}
                )

    payloads_df = fingerprints_df.select("fingerprint").mapInArrow(
        route_to_shards, "address long, fingerprints array<long>"
    )
    shuffled_df = payloads_df.repartition(
        shiftright("address", 1)
    ).sortWithinPartitions("address")
    return shuffled_df.mapInArrow(
        join_within_shards, "source long, target long"
    ).distinct()


def cluster_fingerprints(
    hashed_df: DataFrame, distance: int = 2, shard_size: int = SHARD_FINGERPRINTS
) -> DataFrame:
    """Assign ``component_id`` and ``kept`` to rows of ``doc_id`` and ``fingerprint``. The input is read twice.

    ``shard_size`` is the target number of build-side fingerprints per shard and does not affect the result.
    """
    with workspace(hashed_df.sparkSession) as materialize:
        fingerprints_df = materialize(
            hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        index = AnchorIndex(
            distance,
            max(_MIN_SHARD_BITS, (fingerprints_df.count() // shard_size).bit_length()),
        )
        components_df = connected_components(
            materialize(find_similar_fingerprint_edges(fingerprints_df, index))
        ).toDF("fingerprint", "leader")
        joined_df = fingerprints_df.join(components_df, "fingerprint", "left")
        clustered_df = materialize(
            joined_df.withColumn("leader", coalesce("leader", "fingerprint"))
        )
        min_ids_df = clustered_df.groupBy("leader").agg(
            F.min("first_id").alias("component_id")
        )
        lookup_df = write_scratch_table(
            lookup_join(clustered_df, min_ids_df, ["leader"]).select(
                "fingerprint", "component_id"
            )
        )
    result_df = lookup_join(
        hashed_df.select("doc_id", "fingerprint"), lookup_df, ["fingerprint"]
    )
    return result_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def cluster_by_simhash(
    docs: DataFrame, distance: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint``, ``component_id`` and ``kept`` for each row.

    Fingerprints match if at most ``distance`` bits differ. ``component_id`` is the smallest id in a connected
    component, and rows with that id are kept. Fingerprints are deduplicated before comparison, so copies and duplicate
    rows add no comparisons and land in the same cluster. Texts without words have fingerprint zero and match like any
    other. A row with a null id can connect others but never supplies the component id, and different texts sharing an
    id are treated independently. Other columns are ignored, and empty input gives an empty result.
    """
    hashed_df = write_scratch_table(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    return cluster_fingerprints(hashed_df, distance)
