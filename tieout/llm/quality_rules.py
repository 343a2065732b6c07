"""Score document quality with heuristic rules and the n-gram likelihood ratio of trusted text to the whole corpus.

Unigrams and bigrams are hashed into buckets, giving one multinomial for the trusted documents and one for all
documents (Xie et al., 2023). A document's score is the mean log ratio of the two over its n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tieout.llm.arrays import (
    interval_mask,
    offsets_to_segment_ids,
    concat_ranges,
    duplicate_mask,
    rolling_hashes,
    mix64,
    segment_sums,
)
from tieout.llm.frames import bounded_sample, map_texts, with_fields
from tieout.llm.texts import (
    WHITE_SPACE,
    Spans,
    TextBatch,
    iter_chunk_slices,
    make_struct_array,
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_STARTS_WORD_CHARACTER = bytes(
    byte not in WHITE_SPACE and byte >> 6 != 0b10 for byte in range(256)
)
_IS_SYMBOL = bytes(byte in b"#*$%&|<>" for byte in range(256))
_METRICS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_ratio double"


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Spans) -> np.ndarray:
    """Count the words in each text that are covered by a window occurring more than once in that text."""
    window_starts = concat_ranges(
        words.offsets[:-1], np.maximum(words.counts() - REPEAT_WINDOW + 1, 0)
    )
    window_hashes = rolling_hashes(words.hashes(), REPEAT_WINDOW)[window_starts]
    repeat_starts = window_starts[
        duplicate_mask(
            window_hashes
            + offsets_to_segment_ids(words.offsets)[window_starts].astype(np.uint64)
        )
    ]
    return segment_sums(
        interval_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words.starts)),
        words.offsets,
    )


def _hash_ngrams_to_buckets(
    texts: TextBatch, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of each token and of the bigram ending at it (one column per token), and the text offsets."""
    tokens = texts.tokens()
    hashes = tokens.hashes()
    previous_hashes = np.append(np.uint64(0), hashes)
    previous_hashes[tokens.offsets] = 0
    ngram_hashes = np.stack([hashes, mix64(3 * previous_hashes[:-1] + hashes)])
    return ((ngram_hashes >> 32) * n_buckets >> 32).astype(np.int64), tokens.offsets


def learn_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    n_buckets: int = 1 << 16,
    max_trusted: int = 200_000,
    smoothing: float = 5.0,
) -> np.ndarray:
    """Return the log ratio of each n-gram bucket's relative frequency in trusted documents to that in all documents.

    ``trusted`` lists ``doc_id``s. A deterministic sample of at most ``max_trusted`` is broadcast, so one pass over
    the corpus computes both counts without shuffling any text. ``smoothing`` is added to each bucket's observed and
    expected trusted counts, which shrinks rare buckets towards 0. Without trusted text, every log ratio is 0.
    """
    sampled_ids = bounded_sample(
        trusted.select("doc_id").dropna().distinct(), max_trusted, "doc_id"
    )
    trusted_flags = broadcast(sampled_ids.withColumn("is_trusted", lit(True)))
    flagged_docs = (
        docs.select("doc_id", "text")
        .join(trusted_flags, "doc_id", "left")
        .drop("doc_id")
        .fillna({"is_trusted": False})
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, n_buckets), np.int64)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"])
        ):
            buckets, offsets = _hash_ngrams_to_buckets(
                TextBatch.of(chunk["text"]), n_buckets
            )
            is_trusted = np.repeat(
                chunk["is_trusted"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            raw += np.bincount(buckets.ravel(), minlength=n_buckets)
            target += np.bincount(
                buckets.compress(is_trusted, axis=1).ravel(), minlength=n_buckets
            )
        nonempty_buckets = np.flatnonzero(raw)
        yield pa.record_batch(
            {
                "bucket": nonempty_buckets,
                "raw": raw[nonempty_buckets],
                "target": target[nonempty_buckets],
            }
        )

    totals = (
        flagged_docs.mapInArrow(count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .sum("raw", "target")
    )
    nonempty_buckets, raw, target = (
        column.to_numpy() for column in totals.toArrow().columns
    )
    log_ratios = np.zeros(n_buckets)
    log_ratios[nonempty_buckets] = np.log(
        (target + smoothing) / (raw * (target.sum() / max(raw.sum(), 1)) + smoothing)
    )
    return log_ratios


def apply_quality_rules(
    docs: DataFrame, log_ratios: np.ndarray, threshold: float = -0.2
) -> DataFrame:
    """Compute quality metrics and a ``kept`` flag from each full text, deterministically and without a shuffle.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of ``#*$%&|<>``), ``n_dup_lines``
    (non-blank lines that duplicate an earlier one), ``n_repeat_words`` (words in repeated five-word windows),
    ``log_ratio`` and ``base_failed`` (under 10 words, or over 20% repeated words). A row is kept unless it fails those
    rules or its log ratio is below ``threshold``. The default is negative because scores vary around 0 even in a clean
    corpus. Null or empty texts get 0 for every metric and fail. Each row is evaluated independently.
    """

    def compute_metrics(strings: pa.Array) -> pa.Array:
        texts = TextBatch.of(strings)
        words = texts.words()
        buckets, offsets = _hash_ngrams_to_buckets(texts, len(log_ratios))
        bounds = pairwise(texts.offsets.tolist())
        return make_struct_array(
            n_words=words.counts(),
            word_chars=segment_sums(
                texts.classified(_STARTS_WORD_CHARACTER), texts.offsets
            ),
            n_symbols=segment_sums(texts.classified(_IS_SYMBOL), texts.offsets),
            n_dup_lines=np.array(
                [
                    _count_duplicate_lines(texts.data[start:end])
                    for start, end in bounds
                ],
                np.int64,
            ),
            n_repeat_words=_count_repeated_words(words),
            log_ratio=segment_sums(log_ratios[buckets].mean(axis=0), offsets, float)
            / np.maximum(np.diff(offsets), 1),
        )

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored_docs = with_fields(docs, map_texts(compute_metrics, _METRICS_SCHEMA))
    return scored_docs.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (col("log_ratio") >= threshold),
        }
    )
