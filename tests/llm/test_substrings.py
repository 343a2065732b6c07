import random
from collections import Counter
from statistics import mean

import pytest

from tests.llm.plain import documents, prose, remove_repeated_ngrams
from tests.support import to_multiset
from tieout.llm import substrings
from tieout.llm.substrings import WindowConfig, remove_repeated_passages


def test_keeps_only_first_occurrence_of_passage(spark):
    long_passage = "a b c d e f g h i j k l m"
    short_passage = "n o p q r s t u v w x y"
    rows = [
        (2, f"Start {long_passage.replace(' ', '\n\t')} then {short_passage}"),
        (1, f"{long_passage} {short_passage} {long_passage}"),
    ]
    deduplicated_df = remove_repeated_passages(documents(spark, rows)).drop("text")
    assert to_multiset(deduplicated_df) == to_multiset(
        [(1, 38, 0, rows[1][1]), (2, 27, 13, f"Start then {short_passage}")]
    )


@pytest.mark.parametrize(
    "windows",
    [
        WindowConfig(),
        WindowConfig(13, 4, 2000, 30),
        WindowConfig(5, 2, 500, 200),
        WindowConfig(words=1),
        WindowConfig(13, 4, 900, 200, 5),
    ],
    ids=["default", "crowded buckets", "short windows", "single words", "three legs"],
)
def test_passage_removal_matches_brute_force(spark, windows):
    rng = random.Random(0)
    passage = prose(0, 60).split()
    texts = [
        *(
            f"{prose(n, n % 30)} {' '.join(passage[n % 9 : 60 - n % 40])} {prose(-n - 999, n % 7)}"
            for n in range(150)
        ),
        *(" ".join(rng.choices("xy", k=80)) for _ in range(30)),
        *[prose(7, 40)] * 100,
        *["same " * 300, "same " * 13, "same " * 12, "Same " * 13, "", None],
    ]
    rows = list(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))
    rows += [
        rows[0],
        (rows[0][0], texts[1]),
        (None, texts[2]),
        (5, prose(555, 20)),
        (5, prose(555, 21)),
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows).repartition(5), windows
    ).drop("text")
    assert to_multiset(deduplicated_df) == to_multiset(
        remove_repeated_ngrams(rows, windows.words)
    )


def collect_shuffle_rounds(spark, rows, config):
    texts_df = documents(spark, rows).selectExpr("doc_id", "0 AS content", "text")
    return [
        round_df.collect()
        for round_df in substrings._shuffle_to_buckets(
            texts_df, config, substrings._collect_window_stats(texts_df, config)
        )
    ]


def collect_shuffled_rows(spark, rows, config):
    return [
        payload
        for round_rows in collect_shuffle_rounds(spark, rows, config)
        for payload in round_rows
    ]


def test_three_hop_shuffle_sends_a_third_of_the_windows_per_round(spark):
    rounds = collect_shuffle_rounds(
        spark,
        [(n, prose(n, 412)) for n in range(216)],
        WindowConfig(13, 4, 2000, 401, fan_out=6),
    )
    sizes = [
        sum(
            runs["size"].sum()
            for runs, _ in substrings._unpack_payloads(round_rows, 1000)
        )
        for round_rows in rounds
    ]
    assert (
        len(sizes) == 3 and sum(sizes) == 216 * 400 and max(sizes) < 0.36 * sum(sizes)
    )


def test_globally_frequent_but_locally_rare_phrase_does_not_skew_buckets(spark):
    # Each block holds three documents, each containing the shared phrase once within otherwise unique text.
    rows = [
        (n, f"{prose(n, 12)} {prose(0, 11)} {prose(n + 10_000, 12)}")
        for n in range(1, 3001)
    ]
    config = WindowConfig(block_bytes=650, bucket_windows=2000)
    bucket_sizes = Counter()
    for payload in collect_shuffled_rows(spark, rows, config):
        bucket_sizes[payload.stop] += sum(
            runs["size"].sum() for runs, _ in substrings._unpack_payloads([payload], 1)
        )
    assert (
        len(bucket_sizes) > 30
        and max(bucket_sizes.values()) < 1.5 * config.bucket_windows
    )
    assert to_multiset(
        remove_repeated_passages(documents(spark, rows), config).drop("text")
    ) == to_multiset(remove_repeated_ngrams(rows, 13))


def test_payload_size_does_not_shrink_as_bucket_count_grows(spark):
    def get_mean_payload_bytes(n_docs):
        payloads = collect_shuffled_rows(
            spark,
            [(n, prose(n, 412)) for n in range(n_docs)],
            WindowConfig(13, 4, 2000, 401, fan_out=6),
        )
        return mean(len(payload.words) for payload in payloads)

    assert get_mean_payload_bytes(216) > 0.9 * get_mean_payload_bytes(6)
