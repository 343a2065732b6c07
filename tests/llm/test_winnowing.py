import random

import numpy as np
from pyspark.sql.functions import col, length, when

from tests.llm.plain import documents, prose
from tests.support import create_df
from tieout.llm.arrays import rolling_hashes
from tieout.llm.winnowing import (
    GRAM_SIZE,
    WINDOW_SIZE,
    fingerprint,
    fingerprint_documents,
    find_matching_positions,
    jaccard_similarity,
)


def naive_winnow(text, gram_size, window_size):
    gram_size = min(gram_size, len(text))
    ngrams = [
        text[start : start + gram_size]
        for start in range(len(text) - gram_size + 1)
        if text
    ]
    hashes = [
        int(
            rolling_hashes(np.array([ord(c) + 1 for c in ngram], np.uint64), gram_size)[
                0
            ]
        )
        >> 8
        for ngram in ngrams
    ]
    window_size = min(window_size, len(hashes))
    starts = range(len(hashes) - window_size + 1) if text else ()
    positions = sorted(
        {
            min(range(start, start + window_size), key=lambda pos: (hashes[pos], -pos))
            for start in starts
        }
    )
    return [hashes[pos] for pos in positions], positions


def fingerprint_pairs(spark, pairs):
    pairs_df = create_df(spark, "one string, other string", pairs)
    return pairs_df.withColumns({"a": fingerprint("one"), "b": fingerprint("other")})


def test_fingerprints_match_naive_winnowing(spark):
    texts = [None, "", "é", "abcdef", "a" * 40, "ab" * 30, "😀\x00" * 9, prose(1, 80)]
    for row in fingerprint_documents(
        documents(spark, enumerate(texts)), gram=4, window=6
    ).collect():
        assert tuple(row.fingerprint) == naive_winnow(row.text or "", 4, 6)


def test_finds_every_shared_passage_at_guarantee_threshold(spark):
    rng = random.Random(0)
    passages = [prose(n, 40)[: GRAM_SIZE + WINDOW_SIZE - 1] for n in range(200)]
    pairs = [
        [
            f"{rng.getrandbits(200)}{delimiter}{text}{delimiter}{rng.getrandbits(99)}"
            for delimiter in "#%"
        ]
        for text in passages
    ]
    for row in (
        fingerprint_pairs(spark, pairs)
        .withColumn("found", find_matching_positions(col("a"), col("b")))
        .collect()
    ):
        assert row.found and all(
            row.one[left_pos:][:GRAM_SIZE] == row.other[right_pos:][:GRAM_SIZE]
            for left_pos, right_pos in row.found
        )


def test_finds_shared_passage_in_very_long_texts(spark):
    rng, passage = random.Random(0), prose(1, 40)
    left_prefix, right_prefix = (
        rng.randbytes(size).hex() for size in (1_000_000, 1_500_000)
    )
    pairs_df = fingerprint_pairs(
        spark, [(f"{left_prefix}#{passage}", f"{right_prefix}%{passage}")]
    )
    null_fingerprint = when(length("one") == 0, col("b"))
    matches, null_matches = pairs_df.select(
        find_matching_positions(col("a"), col("b")),
        find_matching_positions(col("a"), null_fingerprint),
    ).first()
    assert {right_pos - left_pos for left_pos, right_pos in matches} == {
        len(right_prefix) - len(left_prefix)
    } and null_matches == []


def test_jaccard_similarity_approximates_text_overlap(spark):
    text = prose(1, 3000)
    other_text = prose(2, 3000, "zor wük ach pf ung ei")
    pairs = [
        (text, text),
        (text + other_text, text),
        (text, other_text),
        (None, ""),
        (text, None),
    ]
    similarities = [
        row[0]
        for row in fingerprint_pairs(spark, pairs)
        .select(jaccard_similarity(col("a"), col("b")))
        .collect()
    ]
    assert np.allclose(
        similarities, [1, len(text) / len(text + other_text), 0, 1, 0], atol=0.03
    )
