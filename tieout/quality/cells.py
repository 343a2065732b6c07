"""Parse the string columns of staged extracts into typed values. Malformed values never fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, isnull, size, when

from tieout.functions.amounts import (
    zero_if_null,
    try_parse_amount,
    try_parse_comma_amount,
)
from tieout.functions.dates import try_parse_time
from tieout.functions.text import null_if_missing, strip
from tieout.session import run_concurrently
from tieout.sources.schemas import MONEY, TABLE_SCHEMAS, TEXT_LIST, TIME, schema_of
from tieout.sources.store import StoredTable

_TYPED_COLUMNS_SCHEMA = schema_of(
    journaldate=TIME, amount_debit=MONEY, amount_credit=MONEY
)
_PARSERS = {
    "journaldate": try_parse_time,
    "amount_debit": try_parse_amount,
    "amount_credit": try_parse_amount,
}


def parse_decimal_comma_amounts(staged_downstream: DataFrame) -> DataFrame:
    """Parse amounts formatted as ``1.234,56``. Unparseable amounts are flagged and default to zero."""
    parsed = staged_downstream.withColumn(
        "parsed", try_parse_comma_amount(col("amount"))
    )
    return parsed.select(
        "batch_id",
        "record_no",
        col("amount").alias("raw_amount"),
        zero_if_null(col("parsed")).alias("amount"),
        col("parsed").isNotNull().alias("readable"),
    )


def _with_typed_columns(staged_ledger: DataFrame) -> DataFrame:
    """Add ``typed_<column>`` for the timestamp and amounts, and list columns that fail to parse in ``bad_cells``."""
    raw_columns = {name: null_if_missing(col(name)) for name in _PARSERS}
    typed = staged_ledger.withColumns(
        {
            f"typed_{name}": parse(strip(raw_columns[name]))
            for name, parse in _PARSERS.items()
        }
    )
    parse_errors = (
        when(column.isNotNull() & isnull(f"typed_{name}"), name)
        for name, column in raw_columns.items()
    )
    return typed.withColumn("bad_cells", array_compact(array(*parse_errors)))


def cast_and_store_ledger(staged_ledger: DataFrame, location: str) -> DataFrame:
    """Write valid typed rows partitioned by batch and quarantine the rest raw. Return typed columns for all rows."""
    spark = staged_ledger.sparkSession
    raw_schema = TABLE_SCHEMAS["staged_ledger"]
    typed_schema = schema_of(
        **{
            field.name: field.dataType
            for field in (*raw_schema, *_TYPED_COLUMNS_SCHEMA)
        }
    )
    table = StoredTable(spark, f"{location}/rows", typed_schema, ["batch_id"])
    quarantine = StoredTable(
        spark, f"{location}/quarantine", schema_of(raw_schema, bad_cells=TEXT_LIST)
    )

    parsed = _with_typed_columns(staged_ledger)
    is_valid = size("bad_cells") == 0
    typed = parsed.withColumns({name: col(f"typed_{name}") for name in _PARSERS})
    run_concurrently(
        spark,
        lambda: table.replace(typed.filter(is_valid)),
        lambda: quarantine.replace(parsed.filter(~is_valid)),
    )
    return typed.select("batch_id", "record_no", *_PARSERS, "bad_cells")
