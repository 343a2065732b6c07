"""Fuzzy join on strings with a Damerau-Levenshtein distance of one.

Each string is hashed once per edit that could be applied or reverted, and the tables are joined on these signatures.
Only matching strings share a signature, so the join is no larger than its result, however similar the strings are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    greatest,
    inline,
    left,
    length,
    lit,
    overlay,
    reverse,
    sequence,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

# Edits are applied to segments of this length to avoid copying a long string once per character.
_SEGMENT_CHARS = 64

# Signature type tags. Substitution signatures use the position of the replaced character instead.
_MEANT_TEXT, _TYPED_TEXT = 0, -1


def _delete_char(text: Column, position: Column) -> Column:
    return overlay(text, lit(""), position, lit(1))


def _swap_adjacent_chars(text: Column, position: Column) -> Column:
    return overlay(text, reverse(substring(text, position, 2)), position, lit(2))


def _explode_positions(
    df: DataFrame, text_col: str, widths: Sequence[int]
) -> DataFrame:
    """Explode to one row per segment (``stretch``) and ``position`` from 0, with a hash of the surrounding text."""
    text, offset = col(text_col), col("skipped")

    def extract_segment(width: int) -> Column:
        context_hash = xxhash64(left(text, offset), substr(text, offset + width + 1))
        return struct(
            substring(text, offset + 1, width).alias("stretch"),
            context_hash.alias("context"),
        )

    return (
        df.select(
            text,
            explode(sequence(lit(0), length(text), lit(_SEGMENT_CHARS))).alias(
                "skipped"
            ),
        )
        .select(
            xxhash64(text).alias("hash"),
            offset,
            inline(array_distinct(array(*map(extract_segment, widths)))),
        )
        .withColumn("position", explode(sequence(lit(0), length("stretch"))))
    )


def _build_edit_signatures(df: DataFrame, text_col: str, is_typed: bool) -> DataFrame:
    """Build one narrow row per signature. Position 0 hashes the unedited segment; other positions hash its edits."""
    segment = col("stretch")
    position = col("position")
    own_tag, other_tag = (
        (_TYPED_TEXT, _MEANT_TEXT) if is_typed else (_MEANT_TEXT, _TYPED_TEXT)
    )

    def build_signature(tag: Column | int, text: Column) -> Column:
        return xxhash64("context", lit(tag), text)

    # Deleting any character in a run of repeats gives the same string, so only delete the last one.
    is_run_end = substring(segment, position, 1) != substring(segment, position + 1, 1)
    shortened = _delete_char(segment, position)
    edit_signatures = [
        build_signature(position, shortened),
        when(is_run_end, build_signature(other_tag, shortened)),
    ]
    if is_typed:
        edit_signatures.append(
            build_signature(other_tag, _swap_adjacent_chars(segment, position))
        )
    signatures = when(
        position == 0, array(build_signature(own_tag, segment))
    ).otherwise(array(*edit_signatures))

    # Segments overlap by one character to catch transpositions. A typed segment may be one character shorter or longer.
    widths = (
        range(_SEGMENT_CHARS, _SEGMENT_CHARS + 3) if is_typed else [_SEGMENT_CHARS + 1]
    )
    return _explode_positions(df, text_col, widths).select(
        explode(signatures).alias("signature"),
        col("hash").alias(f"_{text_col}_hash"),
        (col("skipped") + position).alias(f"_{text_col}_position"),
    )


def join_one_edit_apart(
    typed_df: DataFrame, intended_df: DataFrame, typed_col: str, intended_col: str
) -> DataFrame:
    """Join two tables of distinct strings where a single edit turns the intended string into the typed one.

    ``edit_kind`` is ``INSERT``, ``DELETE``, ``REPLACE`` or ``SWAP`` (adjacent transposition). It is derived from the
    original strings, which also filters out hash collisions.
    """
    typed_text = col(typed_col)
    intended_text = col(intended_col)
    # Force a sort-merge join: the planner underestimates the size of the exploded signatures and could broadcast them.
    candidates = (
        _build_edit_signatures(typed_df, typed_col, is_typed=True)
        .join(
            _build_edit_signatures(intended_df, intended_col, is_typed=False).hint(
                "merge"
            ),
            "signature",
        )
        .join(typed_df, xxhash64(typed_text) == col(f"_{typed_col}_hash"))
        .join(intended_df, xxhash64(intended_text) == col(f"_{intended_col}_hash"))
    )
    position = greatest(f"_{typed_col}_position", f"_{intended_col}_position")
    edit_kind = (
        when(_delete_char(typed_text, position) == intended_text, "INSERT")
        .when(_delete_char(intended_text, position) == typed_text, "DELETE")
        .when(
            _delete_char(typed_text, position) == _delete_char(intended_text, position),
            "REPLACE",
        )
        .when(_swap_adjacent_chars(typed_text, position) == intended_text, "SWAP")
    )
    pairs = (
        candidates.filter(typed_text != intended_text)
        .withColumn("edit_kind", edit_kind)
        .dropna(subset="edit_kind")
    )
    return pairs.select(*typed_df.columns, *intended_df.columns, "edit_kind").distinct()
