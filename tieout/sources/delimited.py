"""Read and write spreadsheet-compatible delimited files that round-trip without data loss."""

from __future__ import annotations

import urllib.parse
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    map_from_arrays,
    nullif,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tieout.functions.delimited import BYTE_ORDER_MARK, unquote
from tieout.operators.columns import check_file_columns, clean_name
from tieout.sources.files import STRICT_READ_OPTIONS
from tieout.sources.records import MAX_RECORD_LINES, Records, read_records
from tieout.sources.sections import with_header_ids, detect_repeated_headers

EXTRACT_SEPARATOR = ";"
REPORT_SEPARATOR = ","

# Keeps each file within the spreadsheet row limit.
RECORDS_PER_FILE = 1_000_000

MAX_HEADERS = 1_000

# Spark's defaults would trim values, escape quotes with a backslash and truncate timestamps to milliseconds.
_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": RECORDS_PER_FILE,
}
_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    **STRICT_READ_OPTIONS,
}

# Sort key that restores the source file order of loaded records; see ``Records``.
FILE_ORDER_COLUMN = "_place_in_files"


def write_delimited(
    rows: DataFrame,
    path: str,
    separator: str,
    byte_order_mark: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    """Write UTF-8 files with headers to a new directory. Nulls and empty strings are written as empty fields."""
    if byte_order_mark:
        first_column = next(name for name in rows.columns if name not in partition_by)
        rows = rows.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    rows.write.options(sep=separator, **_WRITE_OPTIONS).partitionBy(*partition_by).csv(
        path
    )


class DelimitedLoadResult(NamedTuple):
    """Parsed records as string columns and, separately, the raw text of records with more fields than their header."""

    records: DataFrame
    record_count: int
    overlong: DataFrame
    overlong_count: int


def _fill_blank_column_names(names: Sequence[str]) -> list[str]:
    return [
        name if clean_name(name) else f"_c{index}" for index, name in enumerate(names)
    ]


def _distinct_headers(
    records: Records, path: str, required: Sequence[str]
) -> dict[int, list[str]]:
    """Validate the distinct headers and return their column names by header hash, in order of first occurrence."""
    grouped_df = records.headers.groupBy("fields").agg(
        F.min("place").alias("place"), count("*").alias("files")
    )
    headers_df = (
        grouped_df.join(records.files, expr("place.file_no = file_no"))
        .orderBy("place")
        .limit(MAX_HEADERS + 1)
    )
    headers = headers_df.select(
        xxhash64("fields"), transform("fields", unquote), "file_path", "files"
    ).collect()
    if not 0 < len(headers) <= MAX_HEADERS:
        raise ValueError(f"{path} must have from 1 to {MAX_HEADERS} different headers")
    summaries = [
        (_fill_blank_column_names(names), urllib.parse.unquote(first_file), file_count)
        for _, names, first_file, file_count in headers
    ]
    check_file_columns(summaries, required, "the extract")
    return {header_id: names for header_id, names, _, _ in headers}


def load_delimited(
    spark: SparkSession,
    path: str,
    separator: str,
    quoted_line_breaks: bool = True,
    required: Sequence[str] = (),
    later_headers: bool = False,
) -> DelimitedLoadResult:
    """Parse a file or directory tree once, with multiple tasks per file, and add ``FILE_ORDER_COLUMN`` to the records.

    All values are strings, which preserves leading zeros. Empty fields become null, and short records are padded with
    nulls. Each file is parsed with its own header: columns are matched by normalised name, keep their first spelling,
    and are null in files that lack them. Unnamed columns are named by index.

    Raises ``KeyError`` if a file lacks a ``required`` column, and ``ValueError`` for unbalanced quotes or, when
    ``quoted_line_breaks`` is false, for any multiline record. Set ``later_headers`` to allow concatenated files with
    repeated headers; see ``detect_repeated_headers``.
    """
    records = read_records(
        spark, path, separator, MAX_RECORD_LINES if quoted_line_breaks else 1
    )
    headers = _distinct_headers(records, path, required)
    if (
        later_headers
        and (sectioned := detect_repeated_headers(records, headers.values(), separator))
        is not records
    ):
        records, headers = sectioned, _distinct_headers(sectioned, path, required)
    headers = {
        header_id: _fill_blank_column_names(names)
        for header_id, names in headers.items()
    }
    body_df = with_header_ids(records) if len(headers) > 1 else records.body

    def lookup_by_header(values: list[int]) -> Column:
        if len(set(values)) == 1:
            return lit(values[0])
        return map_from_arrays(lit(list(headers)), lit(values))[col("id")]

    def extract_column(name: str) -> Column:
        field = get(
            "fields",
            lookup_by_header(
                [indices.get(clean_name(name), -1) for indices in column_indices]
            ),
        )
        return nullif(unquote(field), lit("")).alias(name)

    column_indices = [
        {clean_name(name): index for index, name in enumerate(names)}
        for names in headers.values()
    ]
    output_names = {}
    for name in (name for names in headers.values() for name in names):
        output_names.setdefault(clean_name(name), name)

    fits_header = col("n_fields") <= lookup_by_header(
        [len(names) for names in headers.values()]
    )
    record_count, overlong_count = body_df.agg(
        count_if(fits_header), count_if(~fits_header)
    ).first()
    valid_df = body_df.filter(fits_header).select(
        *map(extract_column, output_names.values()),
        col("place").alias(FILE_ORDER_COLUMN),
    )
    overlong_df = (
        body_df.filter(~fits_header & lit(overlong_count > 0))
        .join(records.files, "file_no")
        .orderBy("place")
    )
    overlong_text_df = overlong_df.select(
        "file_path", array_join("fields", separator).alias("record_text")
    )
    return DelimitedLoadResult(valid_df, record_count, overlong_text_df, overlong_count)


def read_delimited(
    spark: SparkSession, path: str, separator: str, schema: StructType | None = None
) -> DataFrame:
    """Read a delimited file or directory, failing on any record with too many fields.

    Without a schema, this returns the records of ``load_delimited`` without the file order column. Pass a schema to
    read the output of ``write_delimited``, whose files are small enough for one task each. Columns are then matched by
    position, and every record must conform to the schema.
    """
    if schema:
        return spark.read.options(sep=separator, **_READ_OPTIONS).csv(
            path, schema=schema, mode="FAILFAST"
        )
    result = load_delimited(spark, path, separator)
    if result.overlong_count:
        raise ValueError(
            f"{result.overlong_count} records in {path} have more fields than their header"
        )
    return result.records.drop(FILE_ORDER_COLUMN)
