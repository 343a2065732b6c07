"""Detect and redact secrets using three regex rules and a trained tagger."""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, length, lit, pmod, substring

from tieout.llm.frames import bounded_sample, map_texts, with_text
from tieout.llm.secret_examples import generate_secret_examples
from tieout.llm.secret_tagger import SecretTagger
from tieout.llm.texts import TextBatch

TAGGED = "tagged"
REDACTED = "[SECRET]"


class _Rule(NamedTuple):
    """A regex rule. Each leftmost, non-overlapping match needs at least ``min_length`` characters in ``secret``."""

    pattern: str
    min_length: int


RULES = {
    "assign": _Rule(
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": _Rule(r"(?P<secret>AKIA[A-Z0-9]{16,})", 20),
    "hex": _Rule(r"(?P<secret>[0-9a-f]{24,})", 24),
}
_SECRET_KINDS = [*RULES, TAGGED]


def train_secret_tagger(
    docs: DataFrame,
    max_excerpts: int = 2_000,
    excerpt_chars: int = 300,
    n_examples: int = 8_000,
    max_words: int = 400,
) -> SecretTagger:
    """Train the tagger on ``n_examples`` examples of synthetic secrets and hard negatives inserted into corpus text.

    An excerpt of ``excerpt_chars`` characters is taken at a pseudo-random offset from each of at most ``max_excerpts``
    deterministically sampled documents, so the tagger learns what non-secret words look like in this corpus. The
    ``max_words`` most frequent tokens get their own weights, and the rest are represented by word shape. If the corpus
    is empty, the tagger is trained on plain English words.
    """
    start = pmod(F.hash("text"), greatest(length("text") - excerpt_chars, lit(1))) + 1
    excerpts = docs.select(
        "doc_id", substring("text", start, excerpt_chars).alias("excerpt")
    )
    sample = [
        excerpt
        for _, excerpt in bounded_sample(excerpts, max_excerpts, "doc_id").collect()
        if excerpt
    ]
    return SecretTagger.fit(
        list(generate_secret_examples(sample, n_examples)), max_words
    )


def _find_secret_spans(
    strings: pa.Array, tagger: SecretTagger, with_names: bool = False
) -> dict[int, list[tuple[int, int, int]]]:
    """Map the row index of each text that contains secrets to its sorted (start, kind index, end) spans."""
    spans_by_row: dict[int, list[tuple[int, int, int]]] = {}
    for kind, rule in enumerate(RULES.values()):
        # Prefilter with Arrow's linear-time regex engine, so spans are extracted only from the few texts that match.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(strings, rule.pattern)
        ).to_pylist():
            for match in re.finditer(rule.pattern, strings[row].as_py(), re.ASCII):
                if len(match["secret"]) >= rule.min_length:
                    start, end = match.span() if with_names else match.span("secret")
                    spans_by_row.setdefault(row, []).append((start, kind, end))
    for row, start, end in tagger.spans(TextBatch.of(strings)):
        spans_by_row.setdefault(row, []).append((start, len(RULES), end))

    for row, spans in spans_by_row.items():
        spans_by_row[row], max_end = [], 0
        for start, kind, end in sorted(spans):
            if kind < len(RULES) or end > max_end:
                spans_by_row[row].append((start, kind, end))
                max_end = max(max_end, end)
    return spans_by_row


def find_secrets(
    docs: DataFrame, tagger: SecretTagger, with_names: bool = False
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and exclusive ``end`` (in code points) of each secret in the full text.

    The kinds are ``assign`` (a value assigned to a password, token or key), ``access`` (an access key id), ``hex`` (a
    long hexadecimal string) and ``tagged`` (additional secrets found by the tagger). Spans are sorted by start, then
    by kind in that order, and may overlap. When the tagger's labels tie, the token is treated as non-secret. Null or
    empty texts have no secrets. Rows are scanned independently without a shuffle, so duplicates get identical results.

    ``with_names`` extends an ``assign`` span to the whole assignment, from the name to the end of the value.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})

    def scan(strings: pa.Array) -> pa.Array:
        spans_by_row = _find_secret_spans(strings, tagger, with_names)
        rows = (
            [
                (_SECRET_KINDS[kind], start, end)
                for start, kind, end in spans_by_row.get(row, ())
            ]
            for row in range(len(strings))
        )
        return pa.array(rows, pa.list_(span_type))

    return docs.withColumn(
        "secrets",
        map_texts(scan, "array<struct<kind: string, start: long, end: long>>"),
    )


def redact_secrets(
    docs: DataFrame, tagger: SecretTagger, marker: str = REDACTED
) -> DataFrame:
    """Replace each secret with ``marker``, merging overlapping spans. No rows are dropped, and null texts stay null."""

    def redact(strings: pa.Array) -> pa.Array:
        texts = strings.to_pylist()
        for row, spans in _find_secret_spans(strings, tagger).items():
            clean_segments, max_end = [], 0
            for start, _, end in spans:
                if start >= max_end:
                    clean_segments.append(texts[row][max_end:start])
                max_end = max(max_end, end)
            texts[row] = marker.join([*clean_segments, texts[row][max_end:]])
        return pa.array(texts, pa.string())

    return with_text(docs, map_texts(redact, "string"))
