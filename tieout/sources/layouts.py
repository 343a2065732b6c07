"""Read a table from Parquet files whose columns differ in spelling, order or type.

All files under a table's directory are included recursively and grouped by layout: the stored names and types of the
declared columns. Each group is validated, read and normalised separately, and the results are unioned. Renaming is a
plain projection, so predicate pushdown and column pruning still apply to every scan.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tieout.functions.conversion import cast_to_declared_type, resolve_scan_field
from tieout.operators.columns import check_file_columns, clean_name
from tieout.session import run_concurrently
from tieout.sources.files import RECURSIVE_READ_OPTIONS, list_input_files, literal_path
from tieout.sources.folder_columns import (
    parse_partition_columns,
    extract_partition_value,
)
from tieout.sources.footers import StoredColumns, group_files_by_schema

log = logging.getLogger(__name__)

# Type marker for a partition column, whose value comes from a directory name such as ``batch_id=7``.
PARTITION_COLUMN_TYPE = "folder name"


class Layout(NamedTuple):
    """The stored columns that map to declared columns, sorted by name, and the files that share exactly that set."""

    columns: StoredColumns
    files: list[str]

    def names(self) -> list[str]:
        return [name for name, _ in self.columns]


def _sort_by_name(columns: Iterable[tuple]) -> StoredColumns:
    return tuple(sorted(columns, key=itemgetter(0)))


def _reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**RECURSIVE_READ_OPTIONS)


def _read_layout(
    spark: SparkSession, layout: Layout, base_path: str | None
) -> DataFrame:
    """Read a layout's files with their stored column names and types, using one scan per partition structure."""
    data_columns = [
        resolve_scan_field(name, dtype)
        for name, dtype in layout.columns
        if dtype != PARTITION_COLUMN_TYPE
    ]
    reader = _reader(spark).schema(StructType([field for field, _ in data_columns]))
    names, groups = layout.names(), defaultdict(list)
    for uri in layout.files:
        groups[
            tuple(
                column
                for column in parse_partition_columns(uri, base_path)
                if column.name in names
            )
        ].append(uri)
    scans = []
    for partition_columns, uris in groups.items():
        values = (
            extract_partition_value(levels_up).alias(name)
            for name, levels_up in sorted(partition_columns)
        )
        scans.append(
            reader.parquet(*map(literal_path, uris)).select(
                *(value for _, value in data_columns), *values
            )
        )
    return reduce(DataFrame.union, scans)


@dataclass(frozen=True)
class TableSpec:
    """A table's declared schema, the columns required in every file, and its identifier columns (``ids``)."""

    name: str
    schema: StructType
    required: Sequence[str]
    ids: Collection[str] = ()

    def columns(self) -> StoredColumns:
        """Return the stored columns of a file that already matches the declared schema."""
        return _sort_by_name(
            (field.name, to_arrow_type(field.dataType)) for field in self.schema
        )

    def survey(self, spark: SparkSession, path: str) -> dict[StoredColumns, list[str]]:
        """Group the files at a path by their full schema, including undeclared columns."""
        return self._survey(
            spark,
            list_input_files(_reader(spark).schema(self.schema).parquet(path)),
            path,
        )

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or directory with the declared column names and types.

        Name matching ignores case and surrounding whitespace, and undeclared columns are dropped. Before any rows are
        read, a missing required column raises ``KeyError`` and a duplicate column raises ``ValueError``. An optional
        column is null for files that lack it, and is omitted if no file has it.
        """
        df = _reader(spark).schema(self.schema).parquet(path)
        layouts = self._layouts(self._survey(spark, list_input_files(df), path))
        if all(layout.columns == self.columns() for layout in layouts):
            return df
        return self._united(spark, layouts, path)

    def read_files(
        self, spark: SparkSession, files: Sequence[str], path: str | None = None
    ) -> DataFrame:
        """Read one or more file URIs as in ``read``. Only directories below ``path`` are parsed as partitions."""
        return self._united(
            spark, self._layouts(self._survey(spark, files, path)), path
        )

    def _survey(
        self, spark: SparkSession, files: Sequence[str], path: str | None
    ) -> dict[StoredColumns, list[str]]:
        groups = defaultdict(list)
        for file_columns, uris in group_files_by_schema(spark, files).items():
            for uri in uris:
                # As in any Spark read, a partition column overrides a data column with the same name.
                partition_columns = [
                    (name, PARTITION_COLUMN_TYPE)
                    for name, _ in parse_partition_columns(uri, path)
                ]
                shadowed = {name.lower() for name, _ in partition_columns}
                groups[
                    (
                        *(
                            column
                            for column in file_columns
                            if column[0].lower() not in shadowed
                        ),
                        *partition_columns,
                    )
                ].append(uri)
        return groups

    def _layouts(
        self, files_by_schema: Mapping[StoredColumns, list[str]]
    ) -> list[Layout]:
        """Group files into validated layouts, ignoring column order and undeclared columns as neither affects reads."""
        declared_names = set(map(clean_name, self.schema.names))
        groups = defaultdict(list)
        for file_columns, uris in files_by_schema.items():
            groups[
                _sort_by_name(
                    column
                    for column in file_columns
                    if clean_name(column[0]) in declared_names
                )
            ] += uris
        layouts = [
            Layout(columns, sorted(groups[columns]))
            for columns in sorted(groups, key=str)
        ]
        summaries = [
            (layout.names(), unquote(layout.files[0]), len(layout.files))
            for layout in layouts
        ]
        check_file_columns(summaries, self.required, f"the table {self.name}")
        return layouts

    def _united(
        self, spark: SparkSession, layouts: Sequence[Layout], path: str | None
    ) -> DataFrame:
        if len(layouts) > 1:
            log.info(
                "the files of the table %s have %d layouts", self.name, len(layouts)
            )
        layout_dfs = run_concurrently(
            spark, *(partial(self._cleaned, spark, layout, path) for layout in layouts)
        )
        df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), layout_dfs
        )
        return df.select(*(name for name in self.schema.names if name in df.columns))

    def _cleaned(
        self, spark: SparkSession, layout: Layout, path: str | None
    ) -> DataFrame:
        if layout.columns == self.columns():
            return (
                _reader(spark)
                .schema(self.schema)
                .parquet(*map(literal_path, layout.files))
            )

        df = _read_layout(spark, layout, path)
        declared_fields = {clean_name(field.name): field for field in self.schema}
        target_fields = [declared_fields[clean_name(name)] for name in df.columns]
        renamed_df = df.toDF(*(field.name for field in target_fields))
        origin = f"files like {unquote(layout.files[0])}"
        field_pairs = zip(renamed_df.schema, target_fields)
        return renamed_df.select(
            *(
                cast_to_declared_type(
                    source.dataType, target, target.name in self.ids, origin
                )
                for source, target in field_pairs
            )
        )
