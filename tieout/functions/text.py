"""Normalization of reference numbers and branch codes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    length,
    lit,
    lower,
    lpad,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    substring,
    upper,
    when,
)

# Tokens that represent null in exported files; these are the default NA values in pandas.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Leading or trailing Unicode whitespace and separators U+001C to U+001F. The lookbehind ensures that a long
# interior run is tried once rather than from each of its characters.
_WHITESPACE_PATTERN = r"[\s\x1c-\x1f]"
_PADDING_PATTERN = rf"(?U)\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"

BRANCH_WIDTH = 3


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` only removes spaces.

    Nearly all values start and end with visible ASCII, and checking for that is much cheaper than running the regex.
    """
    is_trimmed = text.between("!", "~") & substring(text, -1, 1).between("!", "~")
    return when(is_trimmed, text).otherwise(regexp_replace(text, _PADDING_PATTERN, ""))


def null_if_missing(text: Column, missing_words: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace null tokens with null. Matching is exact, so a padded ``NA`` is preserved."""
    return when(~text.isin(*missing_words), text)


def reference_key(
    reference: Column, missing_words: Sequence[str] = NULL_TOKENS
) -> Column:
    """The key under which a reference is compared. Case, leading zeros and inner spaces stay significant."""
    return when(~reference.isin(*missing_words), strip(reference))


def is_valid_key(key: Column) -> Column:
    """Check whether a key is non-null and non-empty, and can therefore identify a transaction."""
    return key.isNotNull() & (key != "")


def loose_key(key: Column) -> Column:
    """A key reduced to its upper-cased ASCII letters and digits, without leading zeros."""
    return ltrim(upper(regexp_replace(key, "[^A-Za-z0-9]+", "")), lit("0"))


def zero_pad(code: Column, width: int) -> Column:
    """Left-pad with zeros after any sign. Unlike ``lpad``, this never truncates a longer code."""
    sign = substring(code, 1, 1)
    return (
        when(length(code) >= width, code)
        .when(
            sign.isin("+", "-"),
            concat(sign, lpad(substring(code, 2, width), width - 1, "0")),
        )
        .otherwise(lpad(code, width, "0"))
    )


def padded_branch(code: Column, missing_words: Sequence[str] = NULL_TOKENS) -> Column:
    """Zero-pad a branch code to the report format, so that ``7`` and ``007`` identify the same branch."""
    return when(~code.isin(*missing_words), zero_pad(code, BRANCH_WIDTH))


def words(text: Column) -> Column:
    """Split free text into distinct lowercase alphanumeric tokens. Return an empty array for missing text."""
    tokens = regexp_extract_all(lower(null_if_missing(text)), lit(r"[\p{L}\p{N}]+"), 0)
    return coalesce(array_distinct(tokens), array())
