"""Strict parsing of JSON request payloads.

``from_json`` stops after the first value, so on its own it accepts ``{"a": 1} and then junk``. Each payload's hash
is therefore appended as a sentinel, and the payload is valid only if the parser reaches that sentinel.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    rtrim,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

NULL_PAYLOAD = "NULL"
INVALID = "INVALID"
NOT_OBJECT = "NOT_OBJECT"
OBJECT = "OBJECT"

_SENTINEL_FIELD = "_end_mark"
_CORRUPT_RECORD_COLUMN = "_parser_fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_WHITESPACE_PATTERN = r"[ \t\n\r]*+"
_STRING_LITERAL = r'"((?:[^"\\]++|\\.)*+)"'
_NUMBER_LITERAL = r"(-?\d[\d.eE+-]*+)"
_DOUBLE_OR_NESTED = r'\A(?:-?\d++\.\d++(?:E-?\d++)?\z|"-?Infinity"\z|[\[{])'
_REWRITTEN_LITERAL = r'"([^"|]++)\|"|(")\|((?:[^"\\]++|\\.)*+")'


def _hash(payload: Column) -> Column:
    return xxhash64(payload).cast("string")


def _parse_object_with_sentinel(payload: Column, members: Sequence[str]) -> Column:
    """Parse a payload that ends in a closing brace, appending its hash as a final sentinel member."""
    trimmed = when(payload.endswith("}"), payload).otherwise(
        regexp_replace(payload, rf"}}{_WHITESPACE_PATTERN}\z", "}")
    )
    # Drop the closing brace by byte offset to avoid counting the payload's characters.
    unclosed = substring(trimmed.cast("binary"), 1, octet_length(trimmed) - 1).cast(
        "string"
    )
    with_sentinel = concat(
        unclosed, lit(f',"{_SENTINEL_FIELD}":"'), _hash(payload), lit('"}')
    )
    schema = ", ".join(
        f"`{name}` string"
        for name in (*members, _SENTINEL_FIELD, _CORRUPT_RECORD_COLUMN)
    )
    return from_json(
        when(trimmed.endswith("}"), with_sentinel), schema, _STRICT_JSON_OPTIONS
    )


def _is_single_json_value(payload: Column) -> Column:
    """Check whether a payload is exactly one JSON value: the hash must then come second in ``[payload, hash]``."""
    sentinel = _hash(payload)
    values = from_json(
        concat(lit("["), payload, lit(","), sentinel, lit("]")),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return get(values, 1).eqNullSafe(sentinel)


def _may_be_rounded(value: Column) -> Column:
    """Check whether a value may contain a number parsed as a double. Cheap comparisons rule out nearly all values."""
    has_json_prefix = (value < ":") | value.startswith("[") | value.startswith("{")
    return (
        has_json_prefix
        & (value.contains(".") | value.contains('Infinity"'))
        & value.rlike(_DOUBLE_OR_NESTED)
    )


def _parse_preserving_numbers(payload: Column, members: Sequence[str]) -> Column:
    """Parse an object's members, preserving numeric literals exactly.

    Every string ``"text"`` is first rewritten as ``"|text"`` and every number as ``"number|"``.
    """

    def restore_literals(value: Column) -> Column:
        return (
            when(value.startswith("|"), substr(value, lit(2)))
            .when(value.endswith("|"), rtrim(value, lit("|")))
            .otherwise(regexp_replace(value, _REWRITTEN_LITERAL, "$1$2$3"))
        )

    rewritten = regexp_replace(
        payload, f"{_STRING_LITERAL}|{_NUMBER_LITERAL}", '"$2|$1"'
    )
    parsed = from_json(
        rewritten,
        ", ".join(f"`|{name}` string" for name in members),
        _STRICT_JSON_OPTIONS,
    )
    return _evaluate_once(
        parsed,
        lambda obj: _build_payload_struct(
            lit(OBJECT), {name: restore_literals(obj[f"|{name}"]) for name in members}
        ),
    )[0]


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)`` as a single-element array, evaluating ``expr`` once however often ``func`` uses it."""
    return transform(array(expr), func)


def _build_payload_struct(state: Column, values: Mapping[str, Column]) -> Column:
    return struct(
        state.alias("payload_state"),
        *(value.alias(name) for name, value in values.items()),
    )


def unpack_payload(payload: Column, members: Sequence[str]) -> Column:
    """Expand a payload into ``payload_state`` and one string column per requested top-level member.

    Duplicate keys resolve to their last value. As a generator expression, this is evaluated once per row however many
    filters use its columns, and a typical payload is parsed only once. The parser rounds decimals to doubles, so if
    any requested member may contain one at any depth, all members are reparsed in one extra pass that preserves
    precision. A payload that is not a non-empty object is parsed a second time to determine its state.
    """

    def build_result(parsed: Column) -> Column:
        is_fully_parsed = parsed[_CORRUPT_RECORD_COLUMN].isNull() & (
            parsed[_SENTINEL_FIELD] == _hash(payload)
        )
        state = (
            when(payload.isNull(), NULL_PAYLOAD)
            .when(~_is_single_json_value(payload), INVALID)
            .when(payload.rlike(rf"\A{_WHITESPACE_PATTERN}\{{"), OBJECT)
            .otherwise(NOT_OBJECT)
        )
        values = {name: parsed[name] for name in members}
        result = _build_payload_struct(lit(OBJECT), values)
        if members:
            needs_reparse = reduce(or_, map(_may_be_rounded, values.values()))
            result = when(
                needs_reparse, _parse_preserving_numbers(payload, members)
            ).otherwise(result)
        return when(is_fully_parsed, result).otherwise(
            _build_payload_struct(
                state, dict.fromkeys(members, lit(None).cast("string"))
            )
        )

    return inline(
        _evaluate_once(_parse_object_with_sentinel(payload, members), build_result)
    )


def typed_members(payload: Column) -> Column:
    """Return the ``member_name`` and ``value_type`` of each top-level member of a valid JSON object, in order.

    Values are parsed as strings, so string literals are first prefixed with ``s`` to distinguish ``"7"`` from ``7``.
    """
    members = from_json(
        regexp_replace(payload, _STRING_LITERAL, '"s$1"'),
        "map<string,string>",
        _STRICT_JSON_OPTIONS,
    )

    def describe_member(member: Column) -> Column:
        first_char = substring(member["value"], 1, 1)
        value_type = (
            when(first_char.isNull(), "null")
            .when(first_char == "s", "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        return struct(
            substr(member["key"], lit(2)).alias("member_name"),
            value_type.alias("value_type"),
        )

    return transform(map_entries(members), describe_member)
