"""Utilities for file listings, Parquet footers and small metadata files on any file system Spark can access."""

from __future__ import annotations

import re
import uuid
from contextlib import closing
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Skipped files would cause false mismatches, so fail on corrupt or missing files regardless of the session config.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# By default, Spark also skips files in non-partition subdirectories and files next to partition directories.
RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true", **STRICT_READ_OPTIONS}

# A Parquet file ends with its footer, a four-byte footer length and a four-byte magic number.
_TRAILER_BYTES = 8
_PARQUET_MAGIC = b"PAR1"


def _java_array_to_strings(spark: SparkSession, values: JavaArray) -> list[str]:
    """Convert a Java array to strings in one transfer. A Py4J call per element would be slow for large listings."""
    joined = (
        getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        .genericWrapArray(values)
        .mkString("\0")
    )
    return joined.split("\0") if joined else []


def list_input_files(df: DataFrame) -> list[str]:
    """Return the sorted URIs of a DataFrame's input files."""
    return sorted(_java_array_to_strings(df.sparkSession, df._jdf.inputFiles()))


def literal_path(uri: str) -> str:
    """Decode a URI and escape its glob characters so that Spark's readers match exactly this file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def _resolve_hadoop_path(
    spark: SparkSession, uri: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(uri)
    )
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def read_head(spark: SparkSession, uri: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readNBytes(size))


def read_footer(spark: SparkSession, uri: str) -> pq.FileMetaData:
    """Read a Parquet footer. Raises ``ValueError`` naming the file if it is truncated or not Parquet."""
    file_system, path = _resolve_hadoop_path(spark, uri)
    trailer_start = max(file_system.getFileStatus(path).getLen() - _TRAILER_BYTES, 0)
    with closing(file_system.open(path)) as stream:
        stream.seek(trailer_start)
        trailer = stream.readAllBytes()
        footer_start = trailer_start - int.from_bytes(trailer[:4], "little")
        if trailer[4:] != _PARQUET_MAGIC or footer_start < 0:
            raise ValueError(f"{unquote(uri)} does not end in a Parquet footer")
        stream.seek(footer_start)
        return pq.read_metadata(pa.BufferReader(stream.readAllBytes()))


class Folder:
    """A directory accessed through the session's Hadoop configuration. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the files and subdirectories, excluding hidden ones."""
        if not self._file_system.exists(self._path):
            return []
        statuses = self._file_system.listStatus(self._path)
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        names = (
            path.rpartition("/")[2]
            for path in _java_array_to_strings(self._spark, paths)
        )
        return sorted(name for name in names if not name.startswith("."))

    def discard_on_exit(self) -> None:
        """Delete the directory when the application exits. Use only on directories created by this run."""
        self._file_system.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the directory immediately. Use only on directories created by this run."""
        self._file_system.delete(self._path, True)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file. An existing file is never overwritten."""
        target_path = self._to_path(self._path, name)
        temp_path = self._to_path(self._path, f".{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target_path) or not self._file_system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())
