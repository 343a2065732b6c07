"""Tokenize documents with byte-pair encoding (BPE)."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from tieout.llm.arrays import sizes_to_offsets, concat_ranges
from tieout.llm.texts import iter_chunk_slices
from tieout.sources.schemas import BYTES, INTEGER, schema_of

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# The pre-tokenization regex that byte-level BPE applies before merging.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The tokenizer overflows on very long runs. Splitting before a space that follows a word does not change the tokens;
# only a run of 50,000 characters without such a boundary is split at the hard limit.
_MAX_SEGMENT_CHARS = 50_000
_SEGMENT_PATTERN = re.compile(
    rf".{{1,{_MAX_SEGMENT_CHARS}}}(?:\Z|(?<=\S)(?= ))|.{{1,{_MAX_SEGMENT_CHARS}}}",
    re.DOTALL,
)


class Vocabulary:
    """BPE merge ranks loaded from a ``.tiktoken`` file, by default from the ``TOKENIZER_DIR`` directory.

    The file is read on the driver, and the ranks are serialized with the tasks.
    """

    def __init__(self, path: str | None = None):
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        self.ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, filter(None, lines))
        }
        self.dtype = np.dtype("<u2" if max(self.ranks.values()) < 0xFFFF else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def _encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    segments = (
        [text] if len(text) <= _MAX_SEGMENT_CHARS else _SEGMENT_PATTERN.findall(text)
    )
    return np.concatenate(
        [
            encoding.encode_to_numpy(segment, disallowed_special=())
            for segment in segments
        ]
    )


def tokenize_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 2048,
    carried: Sequence[Column | str] = (),
) -> DataFrame:
    """Tokenize each full text and split it into pieces of at most ``max_length`` tokens.

    Returns ``doc_id``, the ``carried`` passthrough columns, ``piece`` (zero-based), ``n_tokens`` and ``token_ids``, the
    raw bytes of a ``vocabulary.dtype`` array. A null or empty text produces one empty piece, and duplicate rows produce
    duplicate pieces. A run of over 50,000 characters without a space is tokenized in segments. No text is lost, but no
    token crosses a segment boundary.
    """
    texts_df = docs.select(docs["doc_id"].cast("long"), *carried, "text")
    passthrough_schema = texts_df.drop("text").schema

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = vocabulary.encoding()
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"], 1 << 22)
        ):
            tokens = [
                _encode(encoding, text or "") for text in chunk["text"].to_pylist()
            ]
            token_counts = np.array([len(ids) for ids in tokens])
            piece_counts = np.maximum(-(-token_counts // max_length), 1)
            text_idx, piece_idx = np.repeat(
                np.arange(len(piece_counts)), piece_counts
            ), concat_ranges(0, piece_counts)
            sizes = np.minimum(
                token_counts[text_idx] - piece_idx * max_length, max_length
            )
            byte_offsets = (sizes_to_offsets(sizes) * vocabulary.dtype.itemsize).astype(
                np.int32
            )
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(np.concatenate(tokens).astype(vocabulary.dtype)),
            ]
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name].take(text_idx)
                        for name in passthrough_schema.names
                    },
                    "piece": piece_idx,
                    "n_tokens": sizes,
                    "token_ids": pa.Array.from_buffers(
                        pa.binary(), len(sizes), buffers
                    ),
                }
            )

    return texts_df.mapInArrow(
        tokenize_batches,
        schema_of(passthrough_schema, piece=INTEGER, n_tokens=INTEGER, token_ids=BYTES),
    )
