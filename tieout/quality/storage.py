"""Detect schema drift by comparing each table's file schemas with its declared schema."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType

from tieout.operators.columns import clean_name
from tieout.session import run_concurrently
from tieout.sources.files import Folder
from tieout.sources.footers import StoredColumns
from tieout.sources.layouts import PARTITION_COLUMN_TYPE, TableSpec
from tieout.sources.schemas import INTEGER, TEXT, schema_of
from tieout.sources.tables import TABLE_SPECS, table_path

COLUMN_FINDING_SCHEMA = schema_of(
    table_name=TEXT,
    column_name=TEXT,
    stored_name=TEXT,
    stored_type=TEXT,
    finding=TEXT,
    stops_reading=BooleanType(),
    files=INTEGER,
    first_file=TEXT,
)


def _iter_column_findings(
    table: TableSpec, stored_columns: StoredColumns
) -> Iterator[tuple]:
    """Yield the declared name, stored name, stored type, finding and fatal flag for each column of a file schema."""
    declared_columns = {
        clean_name(name): (name, declared_type)
        for name, declared_type in table.columns()
    }
    name_counts = Counter(clean_name(name) for name, _ in stored_columns)
    for stored_name, stored_type in set(stored_columns):
        name, declared_type = declared_columns.get(
            clean_name(stored_name), (None, None)
        )
        checks = {
            "UNDECLARED": name is None,
            "REPEATED": name_counts[clean_name(stored_name)] > 1,
            "RETYPED": stored_type not in (declared_type, PARTITION_COLUMN_TYPE),
            "RESPELLED": stored_name != name,
        }
        finding = next(
            (finding for finding, applies in checks.items() if applies), "AS_DECLARED"
        )
        yield name, stored_name, str(stored_type), finding, finding == "REPEATED"
    for name in table.schema.names:
        if not name_counts[clean_name(name)]:
            yield name, None, None, "ABSENT", name in table.required


def _audit_table(spark: SparkSession, table: TableSpec, path: str) -> list[tuple]:
    files_by_finding = defaultdict(list)
    for stored_columns, files in table.survey(spark, path).items():
        for finding in _iter_column_findings(table, stored_columns):
            files_by_finding[finding].append(files)
    return [
        (
            table.name,
            *finding,
            sum(map(len, file_groups)),
            unquote(min(map(min, file_groups))),
        )
        for finding, file_groups in files_by_finding.items()
    ]


def audit_stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per table, column and stored representation, with the file count and the first file.

    The ``finding`` is the first match among ``UNDECLARED``, ``REPEATED`` (names that collide after normalization),
    ``RETYPED``, ``RESPELLED`` and ``AS_DECLARED``, or ``ABSENT`` for a missing column. The audit does not fail on
    schema errors; ``stops_reading`` flags the findings that would fail a read. Only file footers are read.
    """
    existing_paths = {f"{data_dir}/{name}" for name in Folder(spark, data_dir).names()}
    table_locations = (
        (table, table_path(data_dir, name)) for name, table in TABLE_SPECS.items()
    )
    audits = run_concurrently(
        spark,
        *(
            partial(_audit_table, spark, *location)
            for location in table_locations
            if location[1] in existing_paths
        ),
    )
    rows = [
        dict(zip(COLUMN_FINDING_SCHEMA.names, row)) for audit in audits for row in audit
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(COLUMN_FINDING_SCHEMA)),
        COLUMN_FINDING_SCHEMA,
    )
