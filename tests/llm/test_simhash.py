import random
import re
from collections import Counter
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit

from tests.llm.plain import documents, prose, get_word_ngrams, tokenize_words
from tests.support import to_multiset, create_df
from tieout.llm.simhash import (
    AnchorIndex,
    find_similar_fingerprint_edges,
    cluster_fingerprints,
    pack_payloads,
    cluster_by_simhash,
)


def compute_expected_simhash(text):
    words = tokenize_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = get_word_ngrams(words, min(3, len(words))) if words else []
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def compute_expected_clusters(rows, max_distance):
    """Return (id, unsigned fingerprint, minimum id in its cluster) for each row, using all-pairs Hamming distance."""
    fingerprints = np.array([value for _, value in rows], np.uint64)
    labels = np.arange(len(rows))
    for value in fingerprints:
        neighbour_labels = labels[
            np.bitwise_count(fingerprints ^ value) <= max_distance
        ]
        labels[np.isin(labels, neighbour_labels)] = neighbour_labels[0]
    min_id_by_label = {}
    for doc_id, label in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    return [(*row, min_id_by_label.get(label)) for row, label in zip(rows, labels)]


def flip_bits(value, bits):
    return reduce(xor, (1 << bit for bit in bits), value)


@pytest.mark.parametrize("value", [0, 1, 2**64 - 1, 0x9E3779B97F4A7C15])
def test_fingerprint_probes_exactly_the_anchors_within_covering_radius_plus_threshold(
    value,
):
    def is_anchor(word):
        return not reduce(xor, (bit for bit in range(64) if word >> bit & 1), 0)

    index = AnchorIndex(2)
    fingerprints = np.array([value], np.uint64)
    probed_anchors = []
    for shard in index.trips(fingerprints)["shard"].to_pylist():
        for _, anchors in index.visits(fingerprints, shard):
            assert set(index.shard(anchors)) == {shard}
            probed_anchors += anchors.tolist()
    hamming_ball = (
        flip_bits(value, bits)
        for count in range(4)
        for bits in combinations(range(64), count)
    )
    assert sorted(probed_anchors) == sorted(filter(is_anchor, hamming_ball))
    (nearest_anchor,) = index.home(fingerprints).tolist()
    assert is_anchor(nearest_anchor) and (nearest_anchor ^ value).bit_count() <= 1


@pytest.mark.parametrize(("distance", "shard_size"), [(0, 1000), (2, 1), (3, 1000)])
def test_clusters_match_brute_force(spark, configure, distance, shard_size):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    rng, values = random.Random(distance), []
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))]:
        for _ in range(25):
            values.append(
                value := flip_bits(
                    value, rng.sample(range(64), rng.randint(0, distance + 1))
                )
            )
    rows = [
        *zip(rng.sample(range(-5000, 5000), len(values)), values),
        (None, values[0]),
        (None, 0x0F0F0F0F),
    ]
    fingerprints_df = create_df(
        spark,
        "doc_id long, fingerprint long",
        [(doc_id, to_signed_int64(value)) for doc_id, value in rows],
    )
    expected = [
        (n, to_signed_int64(value), min_id, n == min_id)
        for n, value, min_id in compute_expected_clusters(rows, distance)
    ]
    assert to_multiset(
        cluster_fingerprints(fingerprints_df, distance, shard_size)
    ) == to_multiset(expected)


@pytest.mark.parametrize("shard_bits", [8, 17])
def test_payloads_pack_all_shard_assignments_into_few_bounded_rows(shard_bits):
    assignments = AnchorIndex(2, shard_bits).trips(
        np.random.default_rng(0).integers(0, 2**64, 10_000, np.uint64)
    )
    routing_keys, payloads = pack_payloads(assignments).columns
    sizes = payloads.value_lengths().to_numpy()
    unpacked = np.array(
        [
            *divmod(np.repeat(routing_keys.to_numpy(), sizes), 2),
            payloads.flatten().to_numpy(),
        ]
    )
    expected = np.array(
        [column.to_numpy(zero_copy_only=False) for column in assignments.columns]
    )
    assert np.array_equal(
        unpacked[:, np.lexsort(unpacked)], expected[:, np.lexsort(expected)]
    )
    assert sizes.max() <= 64 and len(sizes) < len(assignments) / 15


def test_dense_cluster_avoids_shard_skew_and_does_not_emit_all_pairs(spark):
    cluster = [flip_bits(0x1234567, bits) for bits in combinations(range(64), 2)]
    shard_sizes = Counter(
        AnchorIndex(2).trips(np.array(cluster, np.uint64))["shard"].to_pylist()
    )
    assert max(shard_sizes.values()) < shard_sizes.total() / 50
    edges_df = find_similar_fingerprint_edges(
        create_df(
            spark, "fingerprint long", [(to_signed_int64(value),) for value in cluster]
        ),
        AnchorIndex(2),
    )
    # Each fingerprint has 124 neighbours within the distance threshold.
    assert len(cluster) - 1 <= edges_df.count() < len(cluster) * 124 / 2 / 4


def test_edge_case_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "É é",
        "a b",
        "a\x0bb c",
        "a b c d",
        "a b\x00",
        "la " * 70_000,
    ]
    texts += [prose(1, 70_000), prose(1, 70_000) + " more", "x" * 500_000]
    rows = [*enumerate(texts), (3, "one"), (3, "another text"), (None, "a b")]
    docs = documents(spark, rows).withColumns(
        dict.fromkeys(("fingerprint", "component_id", "leader"), lit("x"))
    )
    expected = compute_expected_clusters(
        [(doc_id, compute_expected_simhash(text)) for doc_id, text in rows], 2
    )
    assert to_multiset(cluster_by_simhash(docs).drop("kept")) == to_multiset(
        (n, to_signed_int64(value), min_id) for n, value, min_id in expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_simhash(documents(spark, [])).collect() == []
