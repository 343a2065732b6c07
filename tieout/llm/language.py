"""Identify languages using prediction by partial matching (PPM; Cleary and Witten 1984, with Moffat's escape method C).

Each language has a context tree holding next-byte counts. A byte is encoded in the longest context in which it was
observed. Each longer context adds an escape cost, and its bytes are excluded from the shorter ones. Counts are not
updated during scoring, and the predicted language is the one whose tree encodes the text in the fewest bits.

Texts are lowercased and each run of non-letter ASCII characters is collapsed to one space, so that capitalisation,
numbers and markup are not learned as language features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from tieout.llm.arrays import (
    run_start_mask,
    find_sorted,
    sizes_to_offsets,
    segment_sums,
)
from tieout.llm.frames import map_texts, with_fields
from tieout.llm.texts import TextBatch, iter_chunk_slices, make_struct_array
from tieout.sources.scratch import workspace

UNDETERMINED = "und"
MAX_ORDER = 6

_CHUNK_BYTES = 1 << 21
_SPACE = ord(" ")
_SPACE_PADDING = int.from_bytes(b" " * 7)
_LETTER_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else _SPACE for byte in range(256)
)


def _byte_mask(size: int | np.ndarray) -> int | np.ndarray:
    return (1 << 8 * size) - 1


def _encode_node(ngrams: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Encode the last ``size`` bytes as a node ID with a leading 1 bit. Dropping its last byte gives its context."""
    return ngrams & _byte_mask(size) | 1 << 8 * size


def _extract_ngrams(strings: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return packed n-grams of ``order + 1`` normalised bytes, left-padded with spaces, and per-text offsets."""
    texts = TextBatch.of(pc.utf8_lower(strings))
    data = texts.classified(_LETTER_TABLE)
    follows_letter = np.append(False, data != _SPACE)
    follows_letter[texts.offsets] = False
    keep_mask = (data != _SPACE) | follows_letter[:-1]
    sizes = segment_sums(keep_mask, texts.offsets)
    offsets = sizes_to_offsets(sizes)
    ngrams = np.ndarray(
        offsets[-1], ">i8", bytes(7) + data[keep_mask].tobytes(), strides=(1,)
    ) & _byte_mask(order + 1)
    for length in range(1, order + 1):
        indices = offsets[:-1][sizes >= length] + length - 1
        ngrams[indices] = ngrams[indices] & _byte_mask(
            length
        ) | _SPACE_PADDING & _byte_mask(order + 1) & ~_byte_mask(length)
    return ngrams, offsets


class ContextTree:
    """A static PPM model for one language, with precomputed code lengths for each context's bytes and escape."""

    def __init__(self, nodes: np.ndarray, counts: np.ndarray):
        """``nodes`` must be sorted and include the suffix of every node."""
        is_context_start = run_start_mask(nodes >> 8)
        context_idx = np.cumsum(is_context_start) - 1
        distinct_counts = np.bincount(context_idx)
        context_totals = np.bincount(context_idx, counts) + distinct_counts

        # A context's bytes are a subset of its suffix's, so exclusion reduces the suffix's total by a fixed amount.
        context_lengths = (np.frexp(nodes)[1].astype(np.int64) - 1) // 8 - 1
        suffix_idx = np.searchsorted(nodes, _encode_node(nodes, context_lengths))
        excluded_counts = np.bincount(
            context_idx, np.where(context_lengths > 0, counts[suffix_idx], 0)
        )
        remaining_mass = (
            1
            - excluded_counts
            / context_totals[context_idx[suffix_idx[is_context_start]]]
        )

        self.nodes = nodes
        self.node_bits = np.log2(context_totals[context_idx] / counts)
        self.contexts = nodes[is_context_start] >> 8
        self.escape_bits = np.log2(context_totals / distinct_counts * remaining_mass)
        self.novel_bits = np.log2(256 - distinct_counts[0])
        self.bytes_seen = context_totals[0] - distinct_counts[0]

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the exact code length, in bits, of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for size in range(order + 1, 0, -1):
            node_ids = _encode_node(ngrams[pending], size)
            indices, node_found = find_sorted(self.nodes, node_ids)
            bits[pending[node_found]] += self.node_bits[indices[node_found]]
            pending = pending[~node_found]
            indices, context_found = find_sorted(
                self.contexts, node_ids[~node_found] >> 8
            )
            bits[pending[context_found]] += self.escape_bits[indices[context_found]]
        bits[pending] += self.novel_bits
        return bits


class LanguageModel(NamedTuple):
    trees: dict[str, ContextTree]
    order: int

    def code_lengths(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return code lengths in bits by language (row) and text (column), and each text's normalised byte length."""
        ngrams, offsets = _extract_ngrams(strings, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        inverse_idx = encoded.indices.to_numpy().astype(np.int64)
        sort_idx = np.argsort(unique_ngrams)
        ngram_bits = np.empty(len(unique_ngrams))
        text_bits = []
        for tree in self.trees.values():
            ngram_bits[sort_idx] = tree.code_lengths(
                unique_ngrams[sort_idx], self.order
            )
            text_bits.append(segment_sums(ngram_bits[inverse_idx], offsets, float))
        return np.array(text_bits), np.diff(offsets)

    def predict(self, strings: pa.Array) -> pa.Array:
        if not self.trees:
            n_texts = len(strings)
            return make_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, n_texts),
                score=np.zeros(n_texts),
                bits_per_byte=pa.nulls(n_texts, pa.float64()),
            )
        bits, sizes = self.code_lengths(strings)
        bits_with_priors = bits - np.log2(
            [[tree.bytes_seen] for tree in self.trees.values()]
        )
        best_idx = bits_with_priors.argmin(axis=0)
        has_letter = (
            pc.match_substring_regex(strings, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        return make_struct_array(
            lang_pred=pc.if_else(
                has_letter, pa.array(list(self.trees)).take(best_idx), UNDETERMINED
            ),
            score=has_letter
            / np.exp2(bits_with_priors.min(axis=0) - bits_with_priors).sum(axis=0),
            bits_per_byte=pa.array(
                bits[best_idx, np.arange(len(best_idx))] / np.maximum(sizes, 1),
                mask=~has_letter,
            ),
        )


def _count_ngrams(labelled_df: DataFrame, order: int) -> DataFrame:
    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                strings = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in iter_chunk_slices(strings, 2 * _CHUNK_BYTES):
                    ngrams, counts = np.unique(
                        _extract_ngrams(strings[chunk], order)[0], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(language, len(ngrams)),
                            "gram": ngrams,
                            "count": counts,
                        }
                    )

    partial_counts_df = labelled_df.mapInArrow(
        count_partition_ngrams, "lang string, gram long, count long"
    )
    return partial_counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _sample_per_language(
    labelled_df: DataFrame,
    max_texts: int,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Sample the rows of up to ``max_texts`` distinct texts per language by hash. Only the hashes are ranked."""
    text_hash = xxhash64("text")
    is_sampled = pmod(text_hash, "one_in") == 0
    rates_df = materialize(
        labelled_df.groupBy("lang").agg(
            expr(f"greatest(count(*) div {2 * max_texts}, 1)").alias("one_in")
        )
    )
    sampled_df = (
        labelled_df.join(rates_df, "lang")
        .filter(is_sampled)
        .select("lang", "one_in", text_hash.alias("draw"))
        .distinct()
    )
    ranked_df = sampled_df.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    cutoffs_df = materialize(
        ranked_df.filter(col("rank") <= max_texts)
        .groupBy("lang", "one_in")
        .agg(F.max("draw").alias("cut"))
    )
    return (
        labelled_df.join(cutoffs_df, "lang")
        .filter(is_sampled & (text_hash <= col("cut")))
        .select("lang", "text")
    )


def train_language_model(
    labelled_df: DataFrame,
    order: int = 4,
    max_texts: int = 10_000,
    max_nodes: int = 4_000_000,
) -> LanguageModel:
    """Train a PPM model with contexts of up to ``order`` bytes on the full ``text`` of rows with a non-null ``lang``.

    Each language is trained on a deterministic sample of at most ``max_texts`` distinct texts, so rare languages are
    not downsampled. Duplicate rows are each counted, and no nodes are pruned. The model is shipped to every task, so
    ``ValueError`` is raised if it has more than ``max_nodes`` nodes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order is 0 to {MAX_ORDER}, not {order}")
    with workspace(labelled_df.sparkSession) as materialize:
        ngrams_df = _count_ngrams(
            _sample_per_language(
                labelled_df.select("lang", "text").dropna(), max_texts, materialize
            ),
            order,
        )
        suffixes = array(
            *(
                col("gram").bitwiseAND(_byte_mask(size)) + (1 << 8 * size)
                for size in range(1, order + 2)
            )
        )
        by_node = ngrams_df.withColumn("node", explode(suffixes)).groupBy(
            "lang", "node"
        )
        counts_df = materialize(by_node.agg(F.sum("count").alias("n")))
        if (n_nodes := counts_df.count()) > max_nodes:
            raise ValueError(
                f"the model has {n_nodes} nodes; lower max_texts or the order, or raise max_nodes"
            )
        nodes = counts_df.toArrow().sort_by("node")

    trees = {}
    for language in sorted(nodes["lang"].unique().to_pylist()):
        language_nodes = nodes.filter(pc.equal(nodes["lang"], language))
        trees[language] = ContextTree(
            language_nodes["node"].to_numpy(), language_nodes["n"].to_numpy()
        )
    return LanguageModel(trees, order)


def _prediction_column(model: LanguageModel) -> Column:
    return map_texts(
        model.predict,
        "lang_pred string, score double, bits_per_byte double",
        chunk_bytes=_CHUNK_BYTES,
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its posterior probability ``score`` and ``bits_per_byte``, based only on the full text.

    The result is ``und``, 0 and null if the text is null or has no letters, or if the model is empty. Ties are broken
    by language name. Rows are scored independently, without a shuffle.
    """
    return with_fields(docs_df, _prediction_column(model))


def filter_identified_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Keep rows whose language is identified with high confidence, and set ``lang`` to the prediction.

    A row is dropped if its text is null, has no letters, scores below ``min_score``, or exceeds ``max_bits_per_byte``
    even in the best-matching language, as with an unknown script. An empty model keeps every text that contains a
    letter and labels it ``und``.
    """
    scored_df = with_fields(
        docs_df.select("text", struct("*").alias("row")), _prediction_column(model)
    )
    is_confident = (col("score") >= min_score) & (
        col("bits_per_byte") <= max_bits_per_byte
    )
    filtered_df = scored_df.filter(
        is_confident if model.trees else col("text").rlike(r"\p{L}")
    )
    return filtered_df.select(
        col("row").withField("lang", col("lang_pred")).alias("row")
    ).select("row.*")
