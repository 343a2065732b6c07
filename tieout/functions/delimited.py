"""Split delimited text into records and fields. The field separator may itself be a column.

``from_csv`` requires the same separator and schema for all rows, and does not report a record's field count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_string,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    upper,
    when,
)

from tieout.functions.text import strip

BYTE_ORDER_MARK = "\ufeff"

# An unclosed quote extends to the end of the record. Possessive quantifiers avoid stack overflows on long fields.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_QUOTED_FIELD_PATTERN = f'{_OPEN_QUOTE_PATTERN}"?+'
# These separators need no escaping, so records without quotes can be split without compiling a regex.
_PLAIN_SEPARATORS = (";", ",", "\t")


def split_fields(record: Column, separator: Column) -> Column:
    """Split a record into fields, preserving quotes. A trailing separator produces a final empty field."""
    sep_pattern = when(separator.isin(*_PLAIN_SEPARATORS), separator).otherwise(
        format_string(r"\Q%s\E", separator)
    )
    field_pattern = concat(
        lit("(?s)"),
        sep_pattern,
        lit(f"((?:{_QUOTED_FIELD_PATTERN})?+.*?)(?="),
        sep_pattern,
        lit(r"|\z)"),
    )
    quote_aware_split = regexp_extract_all(concat(separator, record), field_pattern, 1)
    return when(record.contains('"'), quote_aware_split).otherwise(
        split(record, sep_pattern)
    )


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes."""
    inner = regexp_replace(field, r'\A"((?:[^"]++|"")*+)"?', "$1")
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def parse_header_names(header: Column, separator: Column) -> Column:
    """Parse a header into stripped, uppercase column names, ignoring a leading byte-order mark."""
    fields = split_fields(
        regexp_replace(header, rf"\A{BYTE_ORDER_MARK}", ""), separator
    )
    return transform(fields, lambda field: upper(strip(unquote(field))))


def _field_patterns(separator: str) -> tuple[str, str]:
    """Return regexes for the separator and a complete field. A quote that does not start a field is a literal."""
    first, *rest = (rf"\x{{{ord(character):x}}}" for character in separator)
    sep_pattern = first + "".join(rest)
    return (
        sep_pattern,
        rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!"))(?:[^{first}\r]++|(?!{sep_pattern}){first})*+',
    )


def ends_inside_quotes(
    line: Column, separator: str, starts_inside: bool = False
) -> Column:
    """Check whether a line ends inside a quoted field.

    Set ``starts_inside`` if the line continues a quoted field rather than starting a new record.
    """
    sep_pattern, field_pattern = _field_patterns(separator)
    text = concat(lit('"'), line) if starts_inside else line
    has_open_quote = text.rlike(
        rf"\A(?:{field_pattern}(?:{sep_pattern}|\r))*+{_OPEN_QUOTE_PATTERN}\z"
    )
    return when(line.contains('"'), has_open_quote).otherwise(starts_inside)


def is_blank(line: Column, separator: str) -> Column:
    """Check whether a line contains only whitespace. Separator characters do not count as whitespace."""
    return (
        ltrim(line, lit("".join(char for char in " \t\r" if char not in separator)))
        == ""
    )


def split_records(text: Column, separator: str) -> Column:
    """Split text into non-blank records at unquoted carriage returns. All line feeds must be inside quotes."""
    sep_pattern, field_pattern = _field_patterns(separator)
    records = regexp_extract_all(
        text,
        lit(
            rf"(?:{field_pattern}{sep_pattern})*+(?:{field_pattern}|{_OPEN_QUOTE_PATTERN})"
        ),
        0,
    )
    return F.filter(records, lambda record: ~is_blank(record, separator))


def has_stray_quote(field: Column) -> Column:
    """Check whether a multiline field continues past its closing quote, a sign that the quote opens another field."""
    return field.contains("\n") & ~field.rlike(rf'\A{_OPEN_QUOTE_PATTERN}"\z')
