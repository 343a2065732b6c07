"""Discover the schema of each file in a Parquet table by reading only the footers.

Spark infers the table schema from one file and reads columns missing from other files as null. Schema merging does not
help: it returns the union of all columns without showing which files contain them.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tieout.sources.files import read_footer
from tieout.sources.survey import MAX_DRIVER_FILES, inspect_files

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each column's stored name and Arrow type. Columns stored outside the file have a location marker instead of a type.
StoredColumns = tuple[tuple[str, pa.DataType | str], ...]


def _serialize_footer_schema(footer: pq.FileMetaData) -> bytes:
    """Serialise a file's column names and types.

    Spark's INT96 timestamps are mapped to UTC microseconds, as Arrow would report them as timezone-naive nanoseconds.
    """
    overrides = {
        column.path: pa.timestamp("us", "UTC")
        for column in footer.schema
        if column.physical_type == "INT96"
    }
    columns = [
        (field.name, overrides.get(field.name, field.type))
        for field in footer.schema.to_arrow_schema()
    ]
    return pa.schema(columns).serialize().to_pybytes()


def _deserialize_columns(description: bytes) -> StoredColumns:
    return tuple(
        (field.name, field.type)
        for field in pa.ipc.read_schema(pa.py_buffer(description))
    )


def _read_schema_with_arrow(file_system: FileSystem, path: str) -> bytes:
    return _serialize_footer_schema(pq.read_metadata(path, filesystem=file_system))


def group_files_by_schema(
    spark: SparkSession, files: Sequence[str], direct_files: int = MAX_DRIVER_FILES
) -> dict[StoredColumns, list[str]]:
    """Group file URIs by their stored schema. Raises an error if a file has no readable footer."""
    groups = inspect_files(
        spark,
        files,
        _read_schema_with_arrow,
        lambda uri: _serialize_footer_schema(read_footer(spark, uri)),
        direct_files,
    )
    return {
        _deserialize_columns(schema_bytes): uris
        for schema_bytes, uris in groups.items()
    }
