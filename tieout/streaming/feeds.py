"""File-based streaming sources.

The stream only discovers new files. Each micro-batch's files are then read with their table's declared schema and
validated like any stored table. Spark's built-in streaming scan would read a column as null if it is missing from a
file or its name is padded with whitespace, and that file's references would be reported as missing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tieout.session import run_concurrently
from tieout.sources.clustered import ClusteredTable, clustered_copy
from tieout.sources.files import STRICT_READ_OPTIONS
from tieout.sources.schemas import HISTORY_TABLES
from tieout.sources.tables import TABLE_SPECS, Tables, empty_table, table_path

STREAMED_TABLES = ("journal", *HISTORY_TABLES)

# Spark would otherwise skip a file whose modification time is a week older than the newest it has seen.
_MAX_FILE_AGE = "36500d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Inbox:
    """A landing zone for Parquet files anywhere under ``<folder>/<table>``, with a per-table file limit per trigger."""

    folder: str
    files_per_delivery: int | None = None

    def follow(self, spark: SparkSession, table_names: Sequence[str]) -> DataFrame:
        """Return a streaming DataFrame with the ``table`` and ``uri`` of each file of the given tables."""
        reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        reader = reader.options(
            maxFileAge=_MAX_FILE_AGE, recursiveFileLookup=True, **STRICT_READ_OPTIONS
        )
        if self.files_per_delivery is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_delivery)
        uri = col("_metadata.file_path").alias("uri")
        streams = (
            reader.load(f"{self.folder}/{name}").select(lit(name).alias("table"), uri)
            for name in table_names
        )
        return reduce(DataFrame.unionByName, streams)


def read_micro_batch_tables(files_df: DataFrame, table_names: Sequence[str]) -> Tables:
    """Read one ``Inbox.follow`` micro-batch by table. Raise ``KeyError`` if a file lacks a required column."""
    spark = files_df.sparkSession
    uris = {name: [] for name in table_names}
    for name, uri in files_df.collect():
        uris[name].append(uri)

    def read_table(name: str) -> DataFrame:
        spec = TABLE_SPECS[name]
        return (
            spec.read_files(spark, uris[name]).to(spec.schema)
            if uris[name]
            else empty_table(spark, spec.schema)
        )

    return dict(
        zip(
            table_names,
            run_concurrently(
                spark, *(partial(read_table, name) for name in table_names)
            ),
        )
    )


@dataclass(frozen=True)
class StreamSources:
    """A live table's inputs: journal headers and requests from an inbox, and static tables from ``data_dir``."""

    spark: SparkSession
    data_dir: str
    inbox: Inbox

    def clustered(
        self,
        name: str,
        location: str,
        key: str,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> ClusteredTable:
        """Return an up-to-date copy of a static table under ``location``, transformed and clustered by ``key``."""
        source_path = table_path(self.data_dir, name)
        target_path = f"{location}/lookups/{name}"
        return clustered_copy(
            self.spark, TABLE_SPECS[name], source_path, target_path, key, transform
        )
