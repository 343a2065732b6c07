"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import csv
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from json import dumps
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.definitions import with_shared_ctes
from tieout.scope import DEFAULT_SCOPE
from tieout.sources.schemas import TABLE_SCHEMAS

MID_AUGUST = datetime(2024, 8, 15, 12)


def write_table(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])),
        path,
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write every source table as Parquet. Omitted tables are empty and omitted columns are null."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def make_transaction_tables(
    booked: Sequence = (), requested: Sequence = ()
) -> dict[str, list[dict]]:
    """Build source tables with one journal or request per item, given as a reference or (reference, timestamp)."""

    def assign_ids(items: Sequence) -> list[tuple[str, str, datetime]]:
        return [
            (str(n), *(item if isinstance(item, tuple) else (item, MID_AUGUST)))
            for n, item in enumerate(items)
        ]

    journals = assign_ids(booked)
    requests = assign_ids(requested)
    return {
        "journal": [
            {"journal_no": n, "journal_date": ts, "reference_no": key}
            for n, key, ts in journals
        ],
        "journalitem": [
            {
                "fl_journal": n,
                "fl_account": DEFAULT_SCOPE.account,
                "amount_credit": Decimal(5),
            }
            for n, _, _ in journals
        ],
        "account_created": [
            {
                "account_id": 1,
                "branch_code": "7",
                "product_id": DEFAULT_SCOPE.products[0],
            }
        ],
        "gl_posting": [
            {"event_id": n, "account_id": 1, "amount": Decimal(5), "jenis_mutasi": "C"}
            for n, _, _ in requests
        ],
        "event_history_external": [
            {
                "event_id": n,
                "request_datetime": ts,
                "request_data": dumps({"nomor_referensi": key}),
            }
            for n, key, ts in requests
        ],
    }


def create_df(
    spark: SparkSession, schema: str | StructType, rows: Iterable[Sequence]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _to_hashable(value: object) -> object:
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    return round(value, 9) if isinstance(value, float) else value


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection.execute(statement)


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs and return its rows."""
    return run_sql(data_dir, with_shared_ctes(query)).fetchall()


def assert_matches_sql_definition(
    result_df: DataFrame, data_dir: str, definition: str
) -> None:
    cursor = run_sql(data_dir, definition)
    assert result_df.columns == [column[0] for column in cursor.description]
    actual = to_multiset(result_df)
    expected = to_multiset(cursor.fetchall())
    assert (
        actual == expected
    ), f"in {data_dir}: surplus {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


def read_csv_folder(
    folder: str | Path, separator: str = ","
) -> tuple[list[str], list[list[str]]]:
    """Read CSV part files in filename order without Spark and return their header and records."""
    headers, records = set(), []
    for path in sorted(Path(folder).glob("part-*.csv")):
        with path.open(newline="", encoding="utf-8-sig") as file:
            header, *file_records = csv.reader(file, delimiter=separator)
        headers.add(tuple(header))
        records += file_records
    (header,) = headers
    return list(header), records
