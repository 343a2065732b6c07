"""Tests for the rule-based and compression-based quality filters. Low-quality samples are deliberately corrupted text."""

import math
from collections import Counter

import numpy as np
import pytest
import zstandard

from tests.llm.plain import documents, compute_text_metrics, prose
from tests.support import create_df
from tieout.llm.compression import (
    calibrate,
    score_quality,
    train_compression_classifier,
)
from tieout.llm.frames import read_table
from tieout.llm.quality_rules import apply_quality_rules, learn_log_ratios


def junk(seed, count):
    return prose(seed, count).upper().replace(" ", "### ")


def test_text_metrics_match_reference(spark, sample_docs):
    edge_cases = [
        None,
        "",
        " \n \n",
        "a\na\n a\n\n\na\r\na",
        "x " * 6,
        "x " * 5,
        "<é😀> #\u00a0|",
        "1 2 3 4 5 6 1 2 3 4 5",
    ]
    docs = documents(spark, enumerate(edge_cases)).unionByName(
        sample_docs.select("doc_id", "text")
    )
    for row in apply_quality_rules(docs, np.zeros(8)).collect():
        assert row[2:7] == compute_text_metrics(row.text)


def test_base_rules_fail_just_past_thresholds(spark):
    def make_text(n_distinct, n_repeats):
        return " ".join([*["x"] * n_repeats, *map(str, range(n_distinct))])

    docs = documents(
        spark,
        enumerate(
            [make_text(9, 0), make_text(10, 0), make_text(24, 6), make_text(23, 6)]
        ),
    )
    results = apply_quality_rules(docs, np.zeros(8)).orderBy("doc_id").collect()
    assert [(row.base_failed, row.kept) for row in results] == [
        (True, False),
        *[(False, True)] * 2,
        (True, False),
    ]


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def get_ngrams(text):
        return [*text.split(), *zip(["", *text.split()], text.split())]

    texts = ["a b a c", "a b b", "d d d a", "d c"]
    target_counts, raw_counts = (
        Counter(ngram for text in corpus for ngram in get_ngrams(text))
        for corpus in (texts[:2], texts)
    )
    target_fraction = target_counts.total() / raw_counts.total()
    docs = documents(spark, enumerate(texts))
    expected = [
        np.mean(
            [
                math.log((target_counts[g] + 1) / (target_fraction * raw_counts[g] + 1))
                for g in get_ngrams(text)
            ]
        )
        for text in texts
    ]
    ratios = learn_log_ratios(
        docs,
        create_df(spark, "doc_id long", [(0,), (1,), (1,), (None,), (9,)]),
        smoothing=1,
    )
    assert [
        row.log_ratio for row in apply_quality_rules(docs, ratios).collect()
    ] == pytest.approx(expected)


def test_calibration_pools_adjacent_violators():
    knots, probabilities = calibrate(
        np.array([1.0, 2, 3, 3, 4]), np.array([False, True, False, True, True])
    )
    assert np.interp([0, 2, 3, 9], knots, probabilities) == pytest.approx(
        [0.25, 1.85 / 3, 1.85 / 3, 0.8]
    )


def train_and_score(spark, n_docs, n_words):
    """Train on ``n_docs`` texts of ``n_words`` words, then score a good text, a bad text and a bad text with a good prefix."""
    docs = documents(
        spark, [(n, (junk, prose)[n % 2](n, n_words)) for n in range(n_docs)]
    )
    labels = create_df(
        spark,
        "doc_id long, label int",
        [*((n, n % 2) for n in range(n_docs)), (None, 1), (3, None)],
    )
    held_out_texts = [
        prose(100, 300),
        junk(101, 300),
        f"{prose(102, 500)} {junk(103, 5000)}",
    ]
    return score_quality(
        documents(spark, enumerate(held_out_texts)),
        train_compression_classifier(docs, labels),
    ).collect()


def test_classifier_scores_entire_text(spark):
    assert [row.predicted for row in train_and_score(spark, 90, 400)] == [1, 0, 0]


@pytest.mark.parametrize("words", [1, 400])
def test_compression_metrics_match_zstd_with_trained_dictionaries(spark, words):
    docs = documents(spark, [(n, (junk, prose)[n % 2](n, words)) for n in range(90)])
    labels = create_df(spark, "doc_id long, label int", [(n, n % 2) for n in range(90)])
    classifier = train_compression_classifier(docs, labels)
    dictionaries = [
        zstandard.ZstdCompressionDict(content) for content in classifier.dictionaries
    ]
    assert all(dictionary.dict_id() for dictionary in dictionaries)

    def get_compressed_size(data, dictionary):
        compress = zstandard.ZstdCompressor(
            level=3, dict_data=dictionary, write_dict_id=False
        ).compress
        return sum(
            len(compress(data[offset : offset + 1024])) - len(compress(b""))
            for offset in range(0, len(data), 1024)
        )

    texts = [prose(100, 900), junk(101, 300), "é" * 1500, "k"]
    for row in score_quality(documents(spark, enumerate(texts)), classifier).collect():
        good_ratio, bad_ratio = (
            get_compressed_size(row.text.encode(), dictionary) / len(row.text.encode())
            for dictionary in dictionaries
        )
        assert (row.advantage, row.density) == pytest.approx(
            (bad_ratio - good_ratio, max(good_ratio, bad_ratio))
        )


def test_rejects_blank_and_repetitive_texts(spark, sample_dir, sample_docs):
    labels = read_table(spark, sample_dir, "labels").withColumnRenamed(
        "quality", "label"
    )
    word = sample_docs.first().text.split()[0]
    degenerate_docs = documents(
        spark, enumerate([None, "", " " * 500, f"{word} " * 80, f"{word} " * 9000])
    )
    scored_df = score_quality(
        degenerate_docs, train_compression_classifier(sample_docs, labels)
    )
    assert [row.predicted for row in scored_df.collect()] == [0] * 5


def test_ranks_good_above_bad_with_limited_training_data(spark):
    good_score, *bad_scores = (row.score for row in train_and_score(spark, 90, 8))
    assert good_score > max(bad_scores)


@pytest.mark.parametrize(
    "labelled", [[], [(n, 1) for n in range(9)]], ids=["no labels", "one class"]
)
def test_classifier_with_fewer_than_two_classes_accepts_all_texts(spark, labelled):
    docs = documents(
        spark, enumerate([None, "", "x" * 100_000, *(prose(n, 9) for n in range(6))])
    )
    classifier = train_compression_classifier(
        docs, create_df(spark, "doc_id long, label int", labelled)
    )
    assert all(
        0.5 <= row.score < 1 for row in score_quality(docs, classifier).collect()
    )
