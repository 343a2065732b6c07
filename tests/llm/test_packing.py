from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.plain import documents, prose
from tests.support import to_multiset, create_df
from tieout.llm.packing import optimal_boundaries, pack_batches
from tieout.llm.tokenizing import Vocabulary, tokenize_documents

SEQUENCE_SCHEMA = "doc_id long, piece long, n_tokens long"


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 30), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    def count_padded_tokens(boundaries):
        return sum(
            count * min(b for b in boundaries if b >= length)
            for length, count in histogram.items()
        )

    lengths = sorted(histogram)
    actual = optimal_boundaries(
        np.array(lengths), np.array([histogram[n] for n in lengths]), n_buckets
    )
    candidates = (
        (*inner, lengths[-1])
        for count in range(n_buckets)
        for inner in combinations(lengths[:-1], count)
    )
    assert len(actual) <= n_buckets and count_padded_tokens(actual) == min(
        map(count_padded_tokens, candidates)
    )


def test_batches_are_full_within_budget_and_deterministic(spark):
    rows = (
        [(n, 0, 7 if n % 3 else 1 + n % 50) for n in range(600)]
        + [(None, 0, 9)] * 2
        + [(1, 1, 0), (2, 1, None)]
    )
    packed, repacked = (
        pack_batches(
            create_df(spark, SEQUENCE_SCHEMA, rows).repartition(n), 4, 100
        ).collect()
        for n in (1, 5)
    )
    assert to_multiset(packed) == to_multiset(repacked) and to_multiset(
        row[:3] for row in packed
    ) == to_multiset(rows)
    batches = defaultdict(list)
    for row in packed:
        batches[row.batch_id].append(row)
    assert {row.n_tokens for row in batches.pop(None)} == {0, None} and sorted(
        batches
    ) == list(range(len(batches)))
    partial_batch_buckets = []
    for batch in batches.values():
        (length,) = {row.bucket_length for row in batch}
        assert sorted(row.batch_row for row in batch) == list(range(len(batch)))
        assert max(row.n_tokens for row in batch) <= length <= 100 // len(batch)
        partial_batch_buckets += [length] * (len(batch) < 100 // length)
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))


def test_duplicate_rows_are_distributed_across_batches(spark):
    packed_df = pack_batches(
        create_df(spark, SEQUENCE_SCHEMA, [(n, 0, 10) for n in range(200)] * 2),
        token_budget=100,
    )
    assert packed_df.select("doc_id", "batch_id").distinct().count() > 380


def test_packing_with_null_ids_is_independent_of_input_order(spark):
    rows = [(None, 0, 1, n.to_bytes(2)) for n in range(200)]
    forward, backward = (
        pack_batches(
            create_df(spark, f"{SEQUENCE_SCHEMA}, token_ids binary", input_rows),
            token_budget=10,
        ).collect()
        for input_rows in (rows, rows[::-1])
    )
    assert to_multiset(forward) == to_multiset(backward)


def test_rejects_sequence_exceeding_token_budget(spark):
    with pytest.raises(ValueError, match="does not fit"):
        pack_batches(create_df(spark, SEQUENCE_SCHEMA, [(1, 0, 101)]), token_budget=100)


def test_token_chunks_decode_to_original_texts(spark):
    texts = {
        1: prose(1, 20_000),
        2: " " * 1_100_000 + "x",
        3: "<|endoftext|> 😀\x00",
        4: "",
        5: None,
    }
    vocabulary = Vocabulary()
    tokens = defaultdict(list)
    for row in (
        tokenize_documents(documents(spark, texts.items()), vocabulary, 512)
        .orderBy("piece")
        .collect()
    ):
        ids = np.frombuffer(row.token_ids, vocabulary.dtype).tolist()
        assert len(ids) == row.n_tokens <= 512
        tokens[row.doc_id] += ids
    encoding = vocabulary.encoding()
    assert {n: encoding.decode(ids) for n, ids in tokens.items()} == {
        n: text or "" for n, text in texts.items()
    }
    assert tokens[1] == encoding.encode_ordinary(texts[1])
