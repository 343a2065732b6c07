from collections import Counter

import numpy as np
import pytest

from tests.llm.plain import DOCUMENT_SCHEMA, prose, tokenize_words
from tests.support import to_multiset, create_df
from tieout.llm.mixing import (
    Mixture,
    MixtureConfig,
    count_earlier_points_below,
    van_der_corput,
)

SOURCES = ["a", "a", "a", "a", "B", "é", None]
ROWS = [
    *((n, prose(n, 1 + n % 40), "en", SOURCES[n % 7], None) for n in range(300)),
    *[(300, "a  repeated\trow", "en", "B", 15)] * 3,
    (300, "another text under that id", "en", "B", 26),
    (None, "no id", None, "a", 5),
    (301, None, None, "wordless", None),
    (302, " \n", None, "wordless", 2),
]
WEIGHTS = {"B": 5, "a": 2, "wordless": 1, "é": 5, None: 2}


def compute_expected_sizes():
    return {
        source: sum(len(tokenize_words(row[1])) for row in ROWS if row[3] == source)
        for source in WEIGHTS
    }


def compute_expected_targets():
    """Bisect for weighted targets that sum to 150% of the corpus size, capping each source at twice its size."""
    sizes = compute_expected_sizes()
    low = 0
    high = 1e9
    for _ in range(100):
        scale = (low + high) / 2
        targets = {
            source: min(scale * weight, 2 * sizes[source])
            for source, weight in WEIGHTS.items()
        }
        low, high = (
            (scale, high)
            if sum(targets.values()) < 1.5 * sum(sizes.values())
            else (low, scale)
        )
    return targets


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    # Splitting 1,665 words 5:2:1 exceeds the first source's cap; redistributing the excess then exceeds the second's.
    assert MixtureConfig().targets("abc", np.array([10, 250, 850])).tolist() == [
        20,
        500,
        1145,
    ]
    assert MixtureConfig({"a": 1, "c": 3}, share=1).targets(
        "abc", np.array([100, 100, 200])
    ).tolist() == [100, 0, 300]
    assert MixtureConfig(share=9).targets("ab", np.array([1, 2])).tolist() == [2, 4]


def test_van_der_corput_ranks_match_brute_force():
    points = van_der_corput(np.arange(64), 6)
    assert points[:6].tolist() == [0, 32, 16, 48, 8, 40]
    for limit in range(65):
        assert count_earlier_points_below(points, limit, 6).tolist() == [
            (points[:step] < limit).sum() for step in range(64)
        ]


def test_usage_is_deterministic_and_meets_source_targets(spark):
    docs = create_df(spark, DOCUMENT_SCHEMA, ROWS)
    usage = Mixture(docs).usage().collect()
    sampled_counts = Counter()
    assert to_multiset(usage) == to_multiset(Mixture(docs.repartition(5)).usage())
    assert to_multiset((row.doc_id, row.size) for row in usage) == to_multiset(
        (row[0], len(tokenize_words(row[1]))) for row in ROWS
    )
    for row in usage:
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[row.source] += row.taken
    sizes, targets = (
        {row.source: row[name] for row in usage} for name in ("source_size", "target")
    )
    assert sizes == compute_expected_sizes() and targets == pytest.approx(
        compute_expected_targets()
    )
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )


def test_source_proportions_hold_throughout_schedule(spark):
    segments = (
        Mixture(create_df(spark, DOCUMENT_SCHEMA, ROWS), MixtureConfig(block_words=8))
        .schedule()
        .orderBy("slot", "place")
        .collect()
    )
    slot_sizes, source_by_slot = Counter(), {}
    for segment in segments:
        assert (
            segment.place == slot_sizes[segment.slot]
            and source_by_slot.setdefault(segment.slot, segment.source)
            == segment.source
        )
        slot_sizes[segment.slot] += segment.n_words
    assert (
        list(slot_sizes) == list(range(len(slot_sizes)))
        and sum(size != 8 for size in slot_sizes.values()) <= 4
    )
    for source in set(source_by_slot.values()):
        running_counts = np.cumsum(
            [slot_source == source for slot_source in source_by_slot.values()]
        )
        assert (
            np.abs(
                running_counts
                - running_counts[-1]
                * np.arange(1, len(running_counts) + 1)
                / len(running_counts)
            ).max()
            < 4
        )


def test_schedule_matches_sequential_reference(spark):
    quotas = {
        source: round(target) for source, target in compute_expected_targets().items()
    }
    block_sources = [
        source for source, quota in quotas.items() for _ in range(0, quota, 8)
    ]
    bits = len(block_sources).bit_length()
    points = (int(f"{step:0{bits}b}"[::-1], 2) for step in range(2**bits))
    expected = [block_sources[point] for point in points if point < len(block_sources)]

    segments = (
        Mixture(create_df(spark, DOCUMENT_SCHEMA, ROWS), MixtureConfig(block_words=8))
        .schedule()
        .collect()
    )
    assert sorted({(segment.slot, segment.source) for segment in segments}) == list(
        enumerate(expected)
    )
    read_counts = Counter(
        (s.source, s.epoch, s.doc_id, s.first_word + offset)
        for s in segments
        for offset in range(s.n_words)
    )
    for source, quota in quotas.items():
        available = Counter(
            (n, offset)
            for n, text, _, doc_source, _ in ROWS
            if doc_source == source
            for offset in range(len(tokenize_words(text)))
        )
        first_epoch, second_epoch = (
            Counter({k[2:]: n for k, n in read_counts.items() if k[:2] == (source, e)})
            for e in (0, 1)
        )
        assert first_epoch <= available and second_epoch <= available
        assert (first_epoch.total(), second_epoch.total()) == (
            min(quota, available.total()),
            max(quota - available.total(), 0),
        )


def test_mixed_documents_match_planned_word_counts(spark):
    mixture = Mixture(create_df(spark, DOCUMENT_SCHEMA, ROWS))
    planned_counts = Counter()
    actual_counts = Counter()
    for row in mixture.usage().collect():
        planned_counts[row.doc_id] += row.taken
    for row in mixture.documents().collect():
        assert row.n_chars == len(row.text) and any(
            n == row.doc_id and t.startswith(row.text) for n, t, *_ in ROWS
        )
        actual_counts[row.doc_id] += len(tokenize_words(row.text))
    assert actual_counts == planned_counts


def test_duplicate_rows_are_distributed_across_schedule(spark):
    rows = [(None, "again", "en", "a", 5)] * 300 + [
        (n, "once", "en", "a", 4) for n in range(600)
    ]
    schedule_df = Mixture(
        create_df(spark, DOCUMENT_SCHEMA, rows).repartition(7),
        MixtureConfig(share=1, block_words=10),
    ).schedule()
    slots = [segment.slot for segment in schedule_df.filter("doc_id IS NULL").collect()]
    assert len(slots) == 300 and len(set(slots)) > 80


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="sources"):
        Mixture(create_df(spark, DOCUMENT_SCHEMA, ROWS), MixtureConfig(max_sources=4))
