"""Handling of concatenated delimited files, which have a header at the start of each part.

If parsed as a record, an embedded header would be reported as a missing reference. Worse, if its column order differs,
every subsequent record would be parsed incorrectly. Files are therefore divided into sections, each consisting of a
header and the records up to the next one, and each section is parsed with its own header.
"""

from __future__ import annotations

import urllib.parse
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_size,
    col,
    collect_list,
    count_if,
    greatest,
    lag,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    upper,
    when,
    xxhash64,
)

from tieout.functions.delimited import BYTE_ORDER_MARK, parse_header_names, split_fields
from tieout.operators.columns import clean_name
from tieout.operators.joins import lookup_join
from tieout.sources.records import Records
from tieout.sources.scratch import write_scratch_table_with_metrics

# Capped because a file's header changes are collected into one row. Consecutive identical headers do not count.
MAX_HEADER_CHANGES = 1_000


def _is_header_candidate(text: Column, headers: Iterable[Sequence[str]]) -> Column:
    """Build a cheap prefilter: a record with over half of a header's names must contain one from the longer half."""
    tokens = set()
    for header in headers:
        names = sorted(
            {clean_name(name) for name in header} - {""},
            key=lambda name: (len(name), name),
        )
        tokens.update(name.partition('"')[0] for name in names[len(names) // 2 :])
    return reduce(
        or_, (upper(text).contains(token) for token in sorted(tokens)), lit(False)
    )


def detect_repeated_headers(
    records: Records, first_headers: Iterable[Sequence[str]], separator: str
) -> Records:
    """Reclassify records as headers if their normalized fields match their file's column names, in any order.

    A partial match (more than one and over half of the names) raises ``ValueError`` with the file and line number.
    It indicates a header with different columns, or one concatenated onto the previous record, so subsequent records
    cannot be parsed reliably. ``first_headers`` holds the distinct column name lists from the files' first headers.
    """
    text = array_join("fields", separator)
    names = sort_array(parse_header_names(text, lit(separator)))
    first_headers_df = records.headers.select("file_no", names.alias("first_names"))
    is_candidate = _is_header_candidate(text, first_headers)
    candidates_df = (
        records.body.filter(is_candidate)
        .withColumn("names", names)
        .join(first_headers_df, "file_no")
    )

    expected = array_remove("first_names", "")
    is_similar = array_size(array_intersect("names", expected)) > greatest(
        array_size(expected) / 2, lit(1)
    )
    flags = {"is_header": col("names") == col("first_names"), "is_near": is_similar}
    flagged_df, metrics = write_scratch_table_with_metrics(
        candidates_df.withColumns(flags).drop("names", "first_names"),
        headers=count_if("is_header"),
        doubtful=F.min(when(col("is_near") & ~col("is_header"), col("place"))),
    )
    if position := metrics["doubtful"]:
        error_prefix = f"{_get_file_path(records, position.file_no)} has, on line {position.line_no},"
        raise ValueError(
            f"{error_prefix} a further header that does not name the same columns as its first"
        )
    if not metrics["headers"]:
        return records

    fields = split_fields(
        regexp_replace(text, rf"\A{BYTE_ORDER_MARK}", ""), lit(separator)
    )
    repeated_df = flagged_df.filter("is_header").select(
        "file_no", "place", fields.alias("fields"), array_size(fields)
    )
    body_df = records.body.filter(~is_candidate).union(
        flagged_df.filter("NOT is_header").select(*records.body.columns)
    )
    return Records(records.headers.union(repeated_df), body_df, records.files)


def with_header_ids(
    records: Records, max_changes: int = MAX_HEADER_CHANGES
) -> DataFrame:
    """Return the body with an ``id`` column holding the hash of the closest preceding header in the same file.

    Consecutive headers are deduplicated per split and then per file, so that no window partition has to hold all of
    a file's headers.
    """
    changes_df = records.headers.select(
        "file_no", "place", xxhash64("fields").alias("id")
    )
    for partition_cols in (["file_no", "place.file_block_start"], ["file_no"]):
        previous_id = lag("id").over(
            Window.partitionBy(*partition_cols).orderBy("place")
        )
        changes_df = changes_df.withColumn("before", previous_id).filter(
            "id IS DISTINCT FROM before"
        )
    file_window = Window.partitionBy("file_no").orderBy("place")
    numbered_df, metrics = write_scratch_table_with_metrics(
        changes_df.withColumn("change", row_number().over(file_window) - 1),
        restless=F.min(when(col("change") > max_changes, col("file_no"))),
    )
    if metrics["restless"]:
        raise ValueError(
            f"{_get_file_path(records, metrics['restless'])} changes its header over {max_changes} times"
        )

    sections_df = numbered_df.groupBy("file_no").agg(
        collect_list(struct("place", "id")).alias("sections")
    )
    current_section = array_max(
        F.filter("sections", lambda section: section["place"] < col("place"))
    )
    return (
        lookup_join(records.body, sections_df, ["file_no"])
        .withColumn("id", current_section["id"])
        .drop("sections")
    )


def _get_file_path(records: Records, file_no: int) -> str:
    return urllib.parse.unquote(
        records.files.filter(col("file_no") == file_no).first().file_path
    )
