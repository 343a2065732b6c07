"""Validate, load and compare extracts that historical runs staged as delimited files.

The input is two tables, one with a row per file and one with a row per raw record, so a single job can process
all files even though each has its own delimiter and header.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    nullif,
    size,
    struct,
    try_element_at,
    when,
)

from tieout.functions.delimited import parse_header_names, split_fields, unquote
from tieout.functions.text import null_if_missing
from tieout.operators.columns import with_computed_once
from tieout.plans.entries import is_ledger_entry
from tieout.plans.reports import (
    MISSING_COLUMN_DEFAULTS,
    CLEANERS,
    SOURCE_COLUMNS,
    deduplicate_report_rows,
    number_reports,
)
from tieout.sources.scratch import write_scratch_table
from tieout.terms import DOWNSTREAM, GL

OK = "OK"
COLLIDING_NAMES = "COLLIDING_NAMES"
MISSING_KEY = "MISSING_KEY"
MISSING_FILE = "MISSING_FILE"

LOADED_COLUMNS = (
    "reference_no",
    "reference_no_fwd",
    "branch_code",
    "description",
    "amount_debit",
    "amount_credit",
)
RECORD_COUNT_COLUMNS = (
    "record_count",
    "empty_records",
    "short_records",
    "long_records",
)


def _column_position(column: str) -> Column:
    """Return the column's 1-based position in the file header, or null if it is absent."""
    gl_name, downstream_name = (
        SOURCE_COLUMNS[side].get(column, column.upper()) for side in (GL, DOWNSTREAM)
    )
    source_name = when(is_ledger_entry(), gl_name).otherwise(downstream_name)
    return nullif(array_position("column_names", source_name), lit(0)).cast("int")


def validate_file_headers(files_df: DataFrame) -> DataFrame:
    """Validate each header, adding normalized ``column_names``, the loaded columns' ``positions`` and a ``verdict``."""
    headers_df = files_df.withColumn(
        "column_names", parse_header_names(col("header_text"), col("field_sep"))
    ).drop("header_text")
    positions_df = headers_df.withColumns(
        {
            "width": size("column_names"),
            "positions": struct(
                *(_column_position(name).alias(name) for name in LOADED_COLUMNS)
            ),
        }
    )
    validation_status = (
        when(size(array_distinct("column_names")) < col("width"), COLLIDING_NAMES)
        .when(col("positions.reference_no").isNull(), MISSING_KEY)
        .otherwise(OK)
    )
    return positions_df.withColumn("verdict", validation_status)


def _split_records(headers_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Join records to their file headers and split them into ``fields``, which is null for an empty record."""
    record_text = nullif("record_text", lit(""))
    return with_computed_once(
        records_df.join(headers_df, "file_name"),
        "fields",
        split_fields(record_text, col("field_sep")),
    )


def _extra_field_count() -> Column:
    return array_size("fields") - col("width")


def audit_files(headers_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each file's validation status and record counts: total, empty, too few fields and too many fields."""
    conditions = (
        lit(True),
        col("fields").isNull(),
        _extra_field_count() < 0,
        _extra_field_count() > 0,
    )
    count_exprs = (
        count_if(condition).alias(name)
        for name, condition in zip(RECORD_COUNT_COLUMNS, conditions)
    )
    counts_df = (
        _split_records(headers_df, records_df).groupBy("file_name").agg(*count_exprs)
    )
    return headers_df.join(counts_df, "file_name", "left").select(
        "file_name",
        "batch_id",
        "side",
        "column_names",
        "verdict",
        *(coalesce(name, lit(0)).alias(name) for name in RECORD_COUNT_COLUMNS),
    )


def parse_records(
    headers_df: DataFrame,
    records_df: DataFrame,
    columns: Iterable[str] = LOADED_COLUMNS,
) -> DataFrame:
    """Parse records from valid files into ``columns`` and materialize the result so parsing runs only once.

    Empty records are skipped and short records are padded with nulls. Only records with too many fields keep
    their ``record_text``.
    """
    split_df = _split_records(
        headers_df.filter(col("verdict") == OK), records_df
    ).dropna(subset="fields")
    value_cols = (
        unquote(try_element_at("fields", col("positions")[name])).alias(name)
        for name in columns
    )
    overlong_text = when(_extra_field_count() > 0, col("record_text")).alias(
        "record_text"
    )
    return write_scratch_table(
        split_df.select(
            "file_name",
            "record_no",
            *value_cols,
            "batch_id",
            "side",
            "positions",
            overlong_text,
        )
    )


def load_records(parsed_df: DataFrame) -> DataFrame:
    """Return the loaded columns as strings, excluding records with more fields than their header."""
    value_cols = (null_if_missing(col(name)).alias(name) for name in LOADED_COLUMNS)
    return parsed_df.filter("record_text IS NULL").select(
        "file_name", "record_no", *value_cols, "batch_id", "side"
    )


def filter_overlong_records(parsed_df: DataFrame) -> DataFrame:
    """Return the records that cannot be loaded because they have more fields than their header."""
    return parsed_df.dropna(subset="record_text").select(
        "file_name", "record_no", "record_text"
    )


def find_rejected_batches(headers_df: DataFrame) -> DataFrame:
    """Return the batches where at least one side has no valid file, with each side's validation status."""

    def aggregate_side_status(side: str) -> Column:
        file_status = when(col("side") == side, col("verdict"))
        return when(bool_or(file_status == OK), OK).otherwise(
            coalesce(F.min(file_status), lit(MISSING_FILE))
        )

    batches_df = headers_df.groupBy("batch_id").agg(
        aggregate_side_status(GL).alias("gl_verdict"),
        aggregate_side_status(DOWNSTREAM).alias("downstream_verdict"),
    )
    return batches_df.filter(
        (col("gl_verdict") != OK) | (col("downstream_verdict") != OK)
    )


def compare_files(headers_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Build both reports for every batch that was not rejected."""
    valid_df = parsed_df.filter(
        col("record_text").isNull() & col("side").isin(GL, DOWNSTREAM)
    )
    accepted_df = valid_df.join(
        find_rejected_batches(headers_df), "batch_id", "left_anti"
    )

    def clean_or_default(name: str) -> Column:
        default = lit(MISSING_COLUMN_DEFAULTS.get(name))
        return when(col("positions")[name].isNull(), default).otherwise(
            CLEANERS[name](col(name))
        )

    sort_key = struct("record_no", "file_name")
    sort_cols = {
        "gl_place": when(is_ledger_entry(), sort_key),
        "downstream_place": when(~is_ledger_entry(), sort_key),
    }
    report_rows_df = accepted_df.withColumns(
        {name: clean_or_default(name) for name in CLEANERS} | sort_cols
    )
    return number_reports(
        deduplicate_report_rows(report_rows_df, ["batch_id"]), ["batch_id"]
    )
