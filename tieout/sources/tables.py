"""Access to source tables by name. Jobs accept any mapping of names to DataFrames; this module reads Parquet."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tieout.sources.layouts import TableSpec
from tieout.sources.schemas import ID_COLUMNS, REQUIRED_COLUMNS, TABLE_SCHEMAS

Tables = Mapping[str, DataFrame]

TABLE_SPECS = {
    name: TableSpec(name, schema, REQUIRED_COLUMNS[name], ID_COLUMNS)
    for name, schema in TABLE_SCHEMAS.items()
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or folder under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


class ParquetTables(Tables):
    """Tables stored as ``<data_dir>/<name>.parquet``, conformed to their declared schemas.

    Column names are matched ignoring case and surrounding whitespace. A required column missing from any file raises
    ``KeyError``, since reading it as null would turn that file's references into false mismatches. A table's files
    are listed and validated once, on first access, so every use within a job sees the same files.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = data_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = TABLE_SPECS[name].read(
                self._spark, table_path(self._folder, name)
            )
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in TABLE_SCHEMAS

    def __iter__(self) -> Iterator[str]:
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
