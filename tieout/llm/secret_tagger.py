"""A conditional random field (CRF) that detects secrets by BIO-tagging tokens (begin, inside, outside).

Features cover each token's shape, the shape of its enclosing value, the words around that value, its context (quoted,
in a URL or in encoded content), and the kind of file the text is. A value is a run of tokens without whitespace or
quotes. Other delimiters depend on the context: ``@`` ends a value in a URL, but not in a password.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tieout.llm.arrays import (
    find_sorted,
    sizes_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from tieout.llm.crf import LabelledSequences, CRFModel, decode, fit_crf
from tieout.llm.texts import WHITE_SPACE, Spans, TextBatch

_LABELS = _OUTSIDE, _BEGIN, _INSIDE = range(3)
_LOWER, _UPPER, _DIGIT, _NOT_HEX, _FOREIGN, _SYMBOL, _SEPARATOR, _ASSIGNS = (
    1 << bit for bit in range(8)
)
_CASES = _LOWER | _UPPER | _DIGIT
_SHAPE = _SEPARATOR - 1

_CONTEXTS = _BARE, _QUOTED, _IN_URL, _ENCODED = range(4)

# Keywords that tend to precede a secret, and keywords that indicate encoded or hashed content.
_CUE_WORDS = "apikey auth authorization bearer credentials key pass passphrase passwd password pwd secret token".split()
_ENCODINGS = "base64 sha1 sha256 sha384 sha512".split()
_MAX_CUE_DISTANCE = 4

_LENGTH_CLASS = np.searchsorted(
    [2, 4, 6, 8, 12, 16, 20, 24, 32], np.arange(33), side="right"
)
_N_LENGTH_CLASSES = int(_LENGTH_CLASS[-1]) + 1
_N_RATIO_LEVELS = 4


def _classify_byte(byte: int) -> int:
    character = chr(byte)
    if byte > 0x7F:
        return _FOREIGN
    if character.isalpha():
        return (_LOWER if character.islower() else _UPPER) | (
            _NOT_HEX if character.lower() > "f" else 0
        )
    if character.isdigit():
        return _DIGIT
    if byte in WHITE_SPACE:
        return 0
    return (
        _SYMBOL
        | _SEPARATOR * (character in "\"'`()[]{}<>,;:=@&?|")
        | _ASSIGNS * (character in ":=")
    )


_BYTE_FLAGS = bytes(map(_classify_byte, range(256)))


def _bucketize_ratio(
    count: np.ndarray, total: np.ndarray, thresholds: tuple[float, float, float]
) -> np.ndarray:
    """Return the number of thresholds that ``count / total`` exceeds."""
    return sum((count > threshold * total).astype(np.int8) for threshold in thresholds)


def _extract_shape_features(
    flags: np.ndarray, sizes: np.ndarray, class_changes: np.ndarray
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield length crossed with character classes, then with the class change rate, which is high in random text."""
    length_bins = _LENGTH_CLASS.take(sizes, mode="clip")
    yield length_bins * (_SHAPE + 1) + (flags & _SHAPE), _N_LENGTH_CLASSES * (
        _SHAPE + 1
    )
    yield length_bins * _N_RATIO_LEVELS + _bucketize_ratio(
        class_changes - 1, sizes, (0, 0.2, 0.4)
    ), _N_LENGTH_CLASSES * _N_RATIO_LEVELS


def _shift_within_text(
    values: np.ndarray, distance: int, offsets: np.ndarray
) -> np.ndarray:
    """Return the value ``distance`` tokens away from each token, or 0 if that crosses a text boundary."""
    shifted = np.roll(values, -distance)
    for step in range(abs(distance)):
        boundary = offsets[:-1] + step if distance < 0 else offsets[1:] - 1 - step
        shifted[boundary[np.diff(offsets) > step]] = 0
    return shifted


def _hash_lowercase_tokens(tokens: Spans) -> np.ndarray:
    return tokens._replace(data=tokens.data.lower()).hashes()


def _hash_words(words: Sequence[str]) -> np.ndarray:
    return TextBatch.of(pa.array(words)).words().hashes()


def _detect_value_contexts(
    tokens: Spans, flags: np.ndarray, hashes: np.ndarray, is_adjacent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each token starts a value, and the context of its whitespace- or quote-delimited segment."""
    first_bytes = np.frombuffer(tokens.data, np.uint8)[tokens.starts]

    def starts_with_any(characters: bytes) -> np.ndarray:
        return np.isin(np.arange(256), list(characters))[first_bytes]

    is_quote = starts_with_any(b"\"'`")
    is_segment_start = ~is_adjacent | is_quote | np.roll(is_quote, 1)
    segment_starts = np.flatnonzero(is_segment_start)

    def segment_any(mask: np.ndarray) -> np.ndarray:
        return np.logical_or.reduceat(mask, segment_starts)

    is_encoded = segment_any(np.isin(hashes, _hash_words(_ENCODINGS)))
    is_url = segment_any(
        (hashes == _hash_words(["//"])) & np.roll(starts_with_any(b":"), 1)
        | (hashes == _hash_words(["www"]))
    )
    is_quoted = segment_any(is_adjacent & np.roll(is_quote, 1)) & segment_any(
        np.roll(is_adjacent & is_quote, -1)
    )
    contexts = np.select(
        [is_url, is_encoded, is_quoted], [_IN_URL, _ENCODED, _QUOTED], _BARE
    )[np.cumsum(is_segment_start) - 1]

    is_assignment = flags & _ASSIGNS != 0
    may_be_content = np.where(
        contexts == _QUOTED,
        ~is_assignment & ~is_quote,
        (contexts == _BARE) & starts_with_any(b"@&?|"),
    )
    precedes_key = (
        starts_with_any(b"&?,;")
        & _shift_within_text(is_assignment, 2, tokens.offsets)
        & np.roll(is_adjacent, -1)
    )
    is_delimiter = (flags & _SEPARATOR != 0) & (~may_be_content | precedes_key)
    return is_segment_start | is_delimiter | np.roll(is_delimiter, 1), contexts


class Lexicon(NamedTuple):
    """Sorted hashes of the words that have their own weights, with a mask marking the cue words."""

    hashes: np.ndarray
    is_cue: np.ndarray

    @classmethod
    def of(cls, tokens: Spans, max_words: int) -> Lexicon:
        cue_hashes = _hash_words(_CUE_WORDS)
        hashes, counts = np.unique(_hash_lowercase_tokens(tokens), return_counts=True)
        vocab_hashes = np.union1d(
            hashes[np.argsort(-counts, kind="stable")[:max_words]], cue_hashes
        )
        return cls(vocab_hashes, np.isin(vocab_hashes, cue_hashes))

    def features(
        self, texts: TextBatch, tokens: Spans
    ) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the per-token values and the cardinality of each categorical feature."""
        byte_flags = texts.classified(_BYTE_FLAGS)
        offsets = tokens.offsets
        sizes = tokens.ends - tokens.starts
        flags = np.bitwise_or.reduceat(byte_flags, tokens.starts)
        is_class_change = (byte_flags & _CASES != np.roll(byte_flags, 1) & _CASES) & (
            byte_flags & _CASES != 0
        )
        is_class_change[tokens.starts] = False
        class_changes = np.add.reduceat(is_class_change, tokens.starts, dtype=np.int32)
        yield from _extract_shape_features(flags, sizes, class_changes)

        hashes = _hash_lowercase_tokens(tokens)
        is_adjacent = (
            _shift_within_text(tokens.ends + 1, -1, offsets) == tokens.starts + 1
        )
        is_value_start, contexts = _detect_value_contexts(
            tokens, flags, hashes, is_adjacent
        )
        first_tokens = np.flatnonzero(is_value_start)
        value_ids = np.cumsum(is_value_start) - 1
        last_tokens = np.append(first_tokens, len(is_value_start))[1:] - 1
        value_flags = np.bitwise_or.reduceat(flags, first_tokens)
        value_sizes = tokens.ends[last_tokens] - tokens.starts[first_tokens]
        yield 8 * is_value_start + 4 * np.roll(is_value_start, -1) + 2 * is_adjacent + (
            flags & _SYMBOL != 0
        ), 16

        vocab_idx, in_vocab = find_sorted(self.hashes, hashes)
        word_ids = np.where(in_vocab, vocab_idx + 2, 1)
        n_words = len(self.hashes) + 2
        yield 2 * word_ids + np.roll(is_value_start, -1), 2 * n_words
        yield 2 * _shift_within_text(word_ids, 1, offsets)[last_tokens][value_ids] + (
            contexts == _IN_URL
        ), 2 * n_words
        for distance in (-1, -2, -3):
            yield _shift_within_text(word_ids, distance, offsets)[first_tokens][
                value_ids
            ], n_words

        is_cue = in_vocab & self.is_cue[vocab_idx]
        follows_cue = np.any(
            [
                _shift_within_text(is_cue, -lag, offsets)
                for lag in range(1, _MAX_CUE_DISTANCE + 1)
            ],
            axis=0,
        )[first_tokens]
        for shape, cardinality in _extract_shape_features(
            value_flags, value_sizes, np.add.reduceat(class_changes, first_tokens)
        ):
            yield shape[value_ids], cardinality
            yield (2 * shape + follows_cue)[value_ids], 2 * cardinality
            yield shape[value_ids] * len(_CONTEXTS) + contexts, cardinality * len(
                _CONTEXTS
            )
        yield 2 * contexts + follows_cue[value_ids], 2 * len(_CONTEXTS)

        token_counts = tokens.counts()
        symbol_bins = _bucketize_ratio(
            segment_sums(flags & _SYMBOL != 0, offsets), token_counts, (0.1, 0.25, 0.4)
        )
        assignment_bins = _bucketize_ratio(
            segment_sums(flags & _ASSIGNS != 0, offsets), token_counts, (0, 0.02, 0.1)
        )
        yield np.repeat(
            symbol_bins.astype(np.int64) * _N_RATIO_LEVELS + assignment_bins,
            token_counts,
        ), _N_RATIO_LEVELS**2


class SecretTagger(NamedTuple):
    lexicon: Lexicon
    field: CRFModel

    @classmethod
    def fit(
        cls, examples: list[tuple[str, int, int]], max_words: int, epochs: int = 3
    ) -> SecretTagger:
        """Train on texts labelled with their secret's byte span. The ``max_words`` most frequent tokens get weights."""
        strings, starts, ends = zip(*examples)
        texts = TextBatch.of(pa.array(strings))
        tokens = texts.tokens()
        text_idx = offsets_to_segment_ids(tokens.offsets)
        positions = tokens.starts - texts.offsets[text_idx]
        starts = np.array(starts)[text_idx]
        ends = np.array(ends)[text_idx]
        labels = np.select(
            [(positions < starts) | (positions >= ends), positions == starts],
            [_OUTSIDE, _BEGIN],
            _INSIDE,
        )

        lexicon = Lexicon.of(tokens, max_words)
        values, cardinalities = zip(*lexicon.features(texts, tokens))
        features = (
            np.column_stack(values) + sizes_to_offsets(cardinalities)[:-1]
        ).ravel()
        sequences = LabelledSequences(
            features,
            len(cardinalities) * np.arange(len(labels) + 1),
            labels,
            tokens.offsets,
        )
        return cls(
            lexicon, fit_crf(sequences, sum(cardinalities), len(_LABELS), epochs)
        )

    def spans(self, texts: TextBatch) -> Iterator[tuple[int, int, int]]:
        """Return the detected secrets in order as (text index, start, end), with offsets in code points."""
        tokens = texts.tokens()
        weights = self.field.weights.astype(np.float32)
        scores = np.zeros((len(tokens.starts), len(_LABELS)), np.float32)
        for values, cardinality in self.lexicon.features(texts, tokens):
            scores += weights.take(values, axis=0)
            weights = weights[cardinality:]
        labels = decode(scores, self.field.transitions, tokens.offsets)

        is_continuation = (labels == _INSIDE) & (
            _shift_within_text(labels, -1, tokens.offsets) != _OUTSIDE
        )
        first_tokens, last_tokens = (
            np.flatnonzero((labels != _OUTSIDE) & ~mask)
            for mask in (is_continuation, np.roll(is_continuation, -1))
        )
        text_idx = np.searchsorted(tokens.offsets, first_tokens, side="right") - 1
        continuation_bytes = np.flatnonzero(
            np.frombuffer(texts.data, np.uint8) >> 6 == 0b10
        )
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (
                texts.offsets[text_idx],
                tokens.starts[first_tokens],
                tokens.ends[last_tokens],
            )
        )
        return zip(
            text_idx.tolist(),
            (starts - text_starts).tolist(),
            (ends - text_starts).tolist(),
        )
