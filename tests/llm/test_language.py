import math
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.plain import documents, prose
from tests.support import to_multiset, create_df
from tieout.llm.language import (
    identify_languages,
    filter_identified_languages,
    train_language_model,
)

SYLLABLES = {"kl": "ka lo mi ne su ta ri vé", "zw": "zor wük ach pf ung ka ei"}
LABELLED = [
    (lang, prose(n, 60, syllables) + ". 12 OK!")
    for lang, syllables in SYLLABLES.items()
    for n in range(8)
]


def table(spark, rows):
    return create_df(spark, "lang string, text string", rows)


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        table(spark, [*LABELLED, (None, "unlabelled"), ("xx", None), ("yy", "123")]),
        order=3,
    )


def get_byte_transitions(text, order):
    data = b" " * order + re.sub(
        rb"[^a-z\x80-\xff]+", b" ", text.lower().encode()
    ).lstrip(b" ")
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def compute_expected_bits(training_texts, text, order):
    counts, bits = defaultdict(Counter), 0.0
    for context, byte in (
        pair
        for example in training_texts
        for pair in get_byte_transitions(example, order)
    ):
        for start in range(order + 1):
            counts[context[start:]][byte] += 1
    for context, byte in get_byte_transitions(text, order):
        excluded = set()
        for byte_counts in filter(
            None, (counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2(byte_counts.get(byte, len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= byte_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference_ppm_coder(model):
    texts = [prose(99, 30), "", "k", "!! Zor-KA 7 qxy 日本", "lo "]
    training_sets = (
        [text for label, text in LABELLED if label == lang] for lang in SYLLABLES
    )
    expected = [
        [compute_expected_bits(training_texts, text, 3) for text in texts]
        for training_texts in training_sets
    ]
    assert list(model.trees) == list(SYLLABLES) and np.allclose(
        model.code_lengths(pa.array(texts))[0], expected
    )


def test_large_training_set_retains_singleton_contexts(spark):
    training_texts = [*(prose(n, 2000) for n in range(120)), "a quixotic jay"]
    texts = [prose(999, 40), "quixotic", "quick jazz"]
    assert sum(map(len, training_texts)) > 1_000_000
    actual, _ = train_language_model(
        table(spark, [("kl", text) for text in training_texts])
    ).code_lengths(pa.array(texts))
    assert np.allclose(
        actual, [[compute_expected_bits(training_texts, text, 4) for text in texts]]
    )


def test_byte_probabilities_sum_to_one_per_context(model):
    for context in (b" ka", b"kal", b"qqq", b"zzo"):
        bits = model.trees["kl"].code_lengths(
            int.from_bytes(context) * 256 + np.arange(256), 3
        )
        assert np.exp2(-bits).sum() == pytest.approx(1)


def test_sampling_caps_each_language_and_keeps_all_rare_language_texts(spark):
    majority_rows = [
        ("xx", "".join(letters)) for letters in product("abcdefgh", repeat=3)
    ]
    trees = train_language_model(
        table(spark, [*majority_rows, ("yy", "one"), ("yy", "two")]), max_texts=20
    ).trees
    assert {language: tree.bytes_seen for language, tree in trees.items()} == {
        "xx": 60,
        "yy": 6,
    }


def test_exceeding_max_nodes_raises_instead_of_pruning(spark):
    with pytest.raises(ValueError, match="max_nodes"):
        train_language_model(table(spark, LABELLED), order=3, max_nodes=800)


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mixed_text = prose(1, 500) + " " + prose(2, 5000, SYLLABLES["zw"])
    texts = {
        "zw": [mixed_text],
        "kl": [prose(3, 9).upper()],
        "und": [None, "", "12 -- 34 €", "😀"],
    }
    rows = identify_languages(
        table(spark, [(lang, t) for lang in texts for t in texts[lang]]), model
    ).collect()
    assert all(
        row.lang_pred == row.lang and round(row.score, 2) == (row.lang != "und")
        for row in rows
    )


def test_filter_keeps_only_known_languages(spark, model):
    docs = documents(
        spark, [(1, prose(5, 20)), (2, "これは日本語です"), (3, "404"), (4, None)]
    )
    assert to_multiset(
        filter_identified_languages(docs, model).select("doc_id", "lang")
    ) == to_multiset([(1, "kl")])
    untrained = train_language_model(table(spark, []))
    assert to_multiset(
        filter_identified_languages(docs, untrained).select("doc_id", "lang")
    ) == to_multiset([(1, "und"), (2, "und")])


def test_ties_are_broken_by_language_name(spark):
    tied_docs = table(spark, [("b", "same text"), ("a", "same text")])
    assert to_multiset(
        identify_languages(tied_docs, train_language_model(tied_docs)).select(
            "lang_pred", "score"
        )
    ) == {("a", 0.5): 2}
