import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.plain import compute_expected_components, documents, prose, get_shingles
from tests.support import to_multiset
from tieout.llm import near_duplicates
from tieout.llm.minhash import SimilarityConfig
from tieout.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def make_sequential_text(start, n_shingles):
    """Return a text with ``n_shingles`` shingles numbered from ``start``. Texts share shingles where their ranges overlap."""
    return " ".join(f"w{n}" for n in range(start, start + n_shingles + 4))


def test_odd_sketches_estimate_high_similarities():
    config = SimilarityConfig(85)
    for n_shared in (170, 180, 190):
        texts = [
            make_sequential_text(1000 * pair, size)
            for pair in range(100)
            for size in (200, n_shared)
        ]
        bitmaps = np.frombuffer(
            b"".join(config.sign(pa.array(texts)).field("sketch").to_pylist()), np.uint8
        )
        left, right = bitmaps.reshape(100, 2, -1).swapaxes(0, 1)
        estimates = config.estimate(np.bitwise_count(left ^ right).sum(axis=1))
        assert (
            abs(estimates.mean() - n_shared / 200) < 0.01
            and estimates.min() > config.least_estimate
        )


def test_tile_returns_spanning_forest_instead_of_all_pairs():
    config = SimilarityConfig(85)
    texts = pa.array([f"{prose(0, 200)} {n}" for n in range(300)])
    sketches = config.sign(texts).field("sketch").to_pylist()
    assert (
        len(
            list(config.spanning_links(texts, sketches, np.arange(300), np.arange(300)))
        )
        == 299
    )


@pytest.mark.parametrize(("percent", "slice_bytes"), [(85, 20_000), (80, 1 << 21)])
def test_clusters_match_brute_force(spark, percent, slice_bytes):
    variants = [apply_random_edits(prose(1, 150), 1 + n % 5, n) for n in range(300)]
    chain = [make_sequential_text(5 * n, 100) for n in range(40)]
    threshold_cases = [
        make_sequential_text(9000, 100),
        make_sequential_text(9000, 85),
        make_sequential_text(8000, 100),
        make_sequential_text(8000, 84),
    ]
    shared_prefix_texts = [f"{prose(2, 100)} {prose(n, 12)}" for n in range(10, 130)]
    short_texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "É",
        "é",
        "a b",
        "a\tb",
        "a b a b a b a",
        "a b a b a b",
    ]
    texts = [
        *variants,
        *chain,
        *threshold_cases,
        *shared_prefix_texts,
        *short_texts,
        *[prose(3, 30)] * 200,
    ]
    rows = dict(zip(random.Random(0).sample(range(-50, 5000), len(texts)), texts))
    expected = [
        (n, len(get_shingles(rows[n])), min_id, n == min_id)
        for n, min_id in compute_expected_components(rows, percent).items()
    ]
    assert to_multiset(
        cluster_near_duplicates(
            documents(spark, rows.items()), SimilarityConfig(percent), slice_bytes
        )
    ) == to_multiset(expected)


@pytest.fixture
def seated(monkeypatch):
    """Record the number of texts shuffled to tiles in each pass."""
    counts = []

    def count_tile_rows(tiles_df, *args, original=near_duplicates._link_tiles):
        counts.append(tiles_df.count())
        return original(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_link_tiles", count_tile_rows)
    return counts


def test_clusters_pages_sharing_a_template_without_pairwise_comparison(spark, seated):
    # A page with up to 17 unique words shares at least 85% of its shingles with the bare template (page 0).
    pages = [
        (
            n,
            make_sequential_text(0, 100)
            + "".join(f" own{n}x{word}" for word in range(n % 30)),
        )
        for n in range(3000)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, pages), SimilarityConfig(85), slice_bytes=20_000
    )
    assert to_multiset(clusters_df.select("doc_id", "component_id")) == to_multiset(
        (n, n if n % 30 > 17 else 0) for n in range(3000)
    )
    assert sum(seated) < 1.5 * len(pages)


def test_versions_of_a_templated_page_are_compared_only_with_each_other(spark, seated):
    def make_page_version(n):
        return (
            make_sequential_text(0, 100)
            + "".join(f" page{n // 3}x{word}" for word in range(14))
            + f" version{n}"
        )

    pages = [(n, make_page_version(n)) for n in range(1500)]
    clusters_df = cluster_near_duplicates(
        documents(spark, pages), SimilarityConfig(85), slice_bytes=40_000
    )
    assert to_multiset(clusters_df.select("doc_id", "component_id")) == to_multiset(
        (n, n - n % 3) for n in range(1500)
    )
    assert sum(seated) < 3 * len(pages)


def test_large_clusters_just_below_threshold_are_not_cross_compared(spark, seated):
    copies = [
        (n, f"{make_sequential_text(10 * (n % 2), 100)} copy{n}") for n in range(1500)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, copies), SimilarityConfig(85), slice_bytes=40_000
    )
    assert to_multiset(clusters_df.select("doc_id", "component_id")) == to_multiset(
        (n, n % 2) for n in range(1500)
    )
    assert sum(seated) < 3 * len(copies)


def generate_templated_pages(n_pages):
    """Generate 12 fields (30 possible values each) per 300-word page. Every 40th page copies the previous one and resamples 1 to 6 fields."""
    rng, pages = random.Random(0), []
    for n in range(n_pages):
        fields = [rng.randrange(30) for _ in range(12)]
        pages.append(
            fields
            if n % 40 != 1
            else fields[: 1 + n // 40 % 6] + pages[-1][1 + n // 40 % 6 :]
        )
    return np.array(pages)


def filled_text(fields):
    return " ".join(
        f"f{pos}v{fields[pos // 25]}" if pos % 25 == 12 else f"w{pos}"
        for pos in range(300)
    )


def compute_components_by_fields(pages, percent):
    """Compute connected components by comparing all page pairs. Each differing field changes 5 of a page's 296 shingles."""
    labels = np.arange(len(pages))
    for fields in pages:
        n_changed = 5 * (pages != fields).sum(axis=1)
        neighbour_labels = labels[
            100 * (296 - n_changed) >= percent * (296 + n_changed)
        ]
        labels[np.isin(labels, neighbour_labels)] = neighbour_labels.min()
    return list(enumerate(labels.tolist()))


@pytest.mark.parametrize(("count", "percent"), [(2000, 80), (8000, 85)])
def test_templated_pages_have_bounded_comparisons_and_shuffle_volume(
    spark, monkeypatch, seated, count, percent
):
    def count_candidate_pairs(pooled_df, *args, original=near_duplicates.screened):
        pair_counts.append(
            sum(
                size**2 / 2
                for _, size in pooled_df.filter("seeks")
                .groupBy("pool")
                .count()
                .collect()
            )
        )
        return original(pooled_df, *args)

    monkeypatch.setattr(near_duplicates, "screened", count_candidate_pairs)
    pages = generate_templated_pages(count)
    pair_counts = []
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(map(filled_text, pages))), SimilarityConfig(percent)
    )
    assert to_multiset(clusters_df.select("doc_id", "component_id")) == to_multiset(
        compute_components_by_fields(pages, percent)
    )
    assert sum(seated) < 3 * count and seated[-1] < count / 20
    assert 0 < sum(pair_counts) < {80: 0.2, 85: 0.03}[percent] * count**2 / 2


def test_rebanding_preserves_matches_for_truncated_extended_and_sparsely_filled_pages(
    spark, monkeypatch
):
    def count_pools(pooled_df, *args, original=near_duplicates.banded_again):
        before_and_after = pooled_df, original(pooled_df, *args)
        pool_counts.extend(
            df.select("pool").distinct().count() for df in before_and_after
        )
        return before_and_after[1]

    rng, texts, pool_counts = random.Random(3), [], []
    for n in range(1800):
        n_filled = rng.choice([5, 6] if n % 150 else [0, 1, 2])
        words = [
            (
                f"f{pos}v{rng.randrange(40)}"
                if pos in range(6, 12 * n_filled, 12)
                else f"w{pos}"
            )
            for pos in range(130)
        ]
        if n % 6 == 1:
            suffix = [f"t{rng.randrange(9)}" for _ in range(rng.randrange(10, 26))]
            words = rng.choice(texts).split()
            words = rng.choice([words + suffix, words[: -len(suffix)]])
        texts.append(" ".join(words))
    monkeypatch.setattr(near_duplicates, "banded_again", count_pools)
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(85), slice_bytes=30_000
    )
    assert to_multiset(clusters_df.select("doc_id", "component_id")) == to_multiset(
        compute_expected_components(dict(enumerate(texts)), 85).items()
    )
    assert pool_counts[0] < pool_counts[1]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text, other_text = prose(1, 100), prose(2, 100)
    expected_rows = [(1, text), (2, other_text), (None, text), (4, None), (5, None)]
    duplicate_rows = [(1, text), (2, text + " more"), (3, other_text)]
    assert to_multiset(
        drop_near_duplicates(documents(spark, duplicate_rows + expected_rows))
    ) == to_multiset(expected_rows)
