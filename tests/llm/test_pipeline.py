import runpy

import numpy as np

import corpus_pipeline
from tests.llm.plain import DOCUMENT_SCHEMA, prose, tokenize_words
from tests.support import create_df
from tieout.llm.mixing import Mixture
from tieout.llm.tokenizing import Vocabulary
from tieout.sources.scratch import write_scratch_table


def test_output_batches_reflect_every_pipeline_stage(spark, tmp_path):
    clean_texts = {n: prose(n, 100) for n in range(40)}
    # The password is a fake test value.
    texts = {
        **clean_texts,
        0: f"password=Made4Up9 {clean_texts[0]}",
        50: "12 34 !!",
        51: clean_texts[1],
        52: f"{clean_texts[2]} ka",
    }
    rows = [
        (n, text, "kl", "large" if n % 4 else "favoured", len(text))
        for n, text in texts.items()
    ]
    create_df(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    vocabulary = Vocabulary()
    decode = vocabulary.encoding().decode
    decoded = [
        (row.doc_id, decode(np.frombuffer(row.token_ids, vocabulary.dtype).tolist()))
        for row in packed
    ]
    assert {doc_id for doc_id, _ in decoded} == set(clean_texts) and all(
        row.batch_id is not None for row in packed
    )
    assert [text for doc_id, text in decoded if doc_id == 0] == [
        f"password=[SECRET] {clean_texts[0]}"
    ] * 2
    assert abs(sum(len(tokenize_words(text)) for _, text in decoded) - 1.5 * 4001) <= 1


def test_batch_order_follows_mixture_schedule(spark):
    rows = [
        (n, prose(n, (40, 400)[n % 2] + n % 5), "kl", f"source {n % 3}", None)
        for n in range(900)
    ]
    docs = create_df(spark, DOCUMENT_SCHEMA, rows)
    first_segments_df = (
        Mixture(docs).schedule().filter("first_word = 0").orderBy("slot", "place")
    )
    mixed_df = corpus_pipeline.mix(spark, docs, "")
    encode = Vocabulary().encoding().encode_ordinary
    batch_starts = {}
    scheduled = [(row.doc_id, len(encode(row.text))) for row in mixed_df.collect()]
    assert [doc_id for doc_id, _ in scheduled] == [
        row.doc_id for row in first_segments_df.collect()
    ]

    packed = (
        corpus_pipeline.pack(spark, write_scratch_table(mixed_df), "")
        .orderBy("batch_id", "batch_row")
        .collect()
    )
    bucket_by_sequence = {(row.doc_id, row.n_tokens): row.bucket for row in packed}
    for bucket in set(bucket_by_sequence.values()):
        bucket_rows = [row for row in packed if row.bucket == bucket]
        positions = [
            pos
            for pos, sequence in enumerate(scheduled)
            if bucket_by_sequence[sequence] == bucket
        ]
        assert [(row.doc_id, row.n_tokens) for row in bucket_rows] == [
            scheduled[pos] for pos in positions
        ]
        batch_starts |= {
            row.batch_id: pos
            for row, pos in zip(bucket_rows, positions)
            if row.batch_row == 0
        }
    assert sorted(batch_starts, key=batch_starts.get) == list(
        range(len(batch_starts))
    ) and len(batch_starts) > len(set(bucket_by_sequence.values()))
