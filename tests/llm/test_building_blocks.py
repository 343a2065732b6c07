"""Test the array, text and conditional random field (CRF) primitives against naive reference implementations."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.plain import tokenize_words
from tieout.llm.arrays import sizes_to_offsets, rolling_hashes, window_minima
from tieout.llm.crf import decode, forward_backward, viterbi
from tieout.llm.frames import bounded_sample, read_table, with_shuffled_offsets
from tieout.llm.texts import TextBatch, iter_chunk_slices

TEXTS = st.lists(
    st.none() | st.text("aaaaaabé\x00\u00a0😀 \t\n\x0b", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_split_join_and_hash_match_string_semantics(texts):
    words = TextBatch.of(pa.array(["skipped", *texts], pa.string())[1:]).words()
    assert words.joined().to_pylist() == [
        " ".join(tokenize_words(text)) for text in texts
    ]
    all_words = [word for text in texts for word in tokenize_words(text)]
    assert (
        len(set(all_words))
        == len(set(words.hashes()))
        == len(set(zip(all_words, words.hashes(), strict=True)))
    )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 50))
def test_chunks_cover_each_text_exactly_once(texts, size):
    assert [
        text
        for chunk in iter_chunk_slices(pa.array(texts, pa.string()), size)
        for text in texts[chunk]
    ] == texts


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=30), st.integers(1, 6))
def test_rolling_hashes_are_equal_iff_windows_are_equal(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = rolling_hashes(np.array(values, np.uint64), width)
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=30), st.integers(1, 9))
def test_window_minima_selects_rightmost_on_ties(values, width):
    minima, positions = window_minima(np.array(values, np.uint64) << 8, width)
    starts = range(len(values) - width + 1)
    expected = [
        min((values[i], -i) for i in range(start, start + width)) for start in starts
    ]
    assert list(zip(minima, -positions)) == expected


@pytest.mark.parametrize("seed", range(25))
def test_crf_inference_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    offsets = sizes_to_offsets(rng.integers(0, 6, 5))
    scores = rng.normal(0, 1 + seed % 5, (offsets[-1], 3))
    transitions = rng.normal(0, 1, (3, 3))
    best_labels = []
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        weights = {
            path: np.exp(
                sum(scores[idx] for idx in enumerate(path, start))
                + sum(transitions[pair] for pair in pairwise(path))
            )
            for path in product(range(3), repeat=end - start)
        }
        best_labels += max(weights, key=weights.get)
        for path, probability in zip(
            weights, np.array([*weights.values()]) / sum(weights.values())
        ):
            marginals[range(start, end), path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    assert (
        viterbi(scores, transitions, offsets).tolist()
        == decode(scores, transitions, offsets).tolist()
        == best_labels
    )
    assert all(
        map(
            np.allclose,
            forward_backward(scores, transitions, offsets),
            (marginals, transition_counts),
        )
    )


def test_offsets_are_contiguous_per_group_regardless_of_slice_count(spark):
    df = spark.range(500).selectExpr(
        "id AS row_no", "id % 2 AS g", "id % 7 + 1 AS size", "xxhash64(id % 50) AS draw"
    )
    rows = (
        with_shuffled_offsets(df, ["g"], col("size"), col("g") * 20 + 1)
        .orderBy("offset")
        .collect()
    )
    for group in (0, 1):
        offsets, sizes = zip(
            *((row.offset, row.size) for row in rows if row.g == group)
        )
        assert (
            list(offsets) == sizes_to_offsets(sizes)[:-1].tolist() and len(sizes) == 250
        )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    expected, actual = (
        bounded_sample(spark.range(0, 9000, 1, n_partitions), 40, "id").collect()
        for n_partitions in (1, 7)
    )
    assert expected == actual and len(expected) == 40


def test_read_table_never_silently_skips_data_files(spark, tmp_path):
    def write_and_read(name, *folders):
        for doc_id, folder in enumerate(folders):
            (tmp_path / f"{name}.parquet" / folder).mkdir(parents=True, exist_ok=True)
            pq.write_table(
                pa.table({"doc_id": [doc_id]}),
                tmp_path / f"{name}.parquet" / folder / "part.parquet",
            )
        return sorted(read_table(spark, str(tmp_path), name).collect())

    assert write_and_read("nested", "", "late", "late/08", "_temporary") == [
        (0,),
        (1,),
        (2,),
    ]
    assert write_and_read("partitioned", "source=web", "source=books/late") == [
        (0, "web"),
        (1, "books"),
    ]
    with pytest.raises(
        ValueError,
        match=r"stray\.parquet/part\.parquet lies outside the partition folders",
    ):
        write_and_read("stray", "source=web", "")
    with pytest.raises(
        ValueError, match=r"late/part\.parquet lies outside the partition folders"
    ):
        write_and_read("mixed", "source=web", "late")
