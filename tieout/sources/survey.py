"""Group a table's files by metadata that can be read from a few bytes, such as the schema or line endings."""

from __future__ import annotations

import logging
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tieout.session import run_concurrently

log = logging.getLogger(__name__)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Up to this many files, inspecting on the driver is faster than launching a job. Spark's file listing works similarly.
MAX_DRIVER_FILES = 16

_FILES_PER_TASK = 256

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_ArrowInspector = Callable[[FileSystem, str], bytes]


def _arrow_file_system(scheme: str, authority: str) -> tuple[FileSystem | None, str]:
    """Return the Arrow file system and its path prefix. The file system is ``None`` if Arrow has no client for it."""
    try:
        file_system, root = FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        )
    except (OSError, pa.ArrowException):
        return None, ""
    return file_system, root.rstrip("/")


def _inspect_batches(
    look: _ArrowInspector, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group each batch's file numbers by inspection result. The result is null for files that Arrow cannot read."""
    get_file_system = cache(_arrow_file_system)

    def inspect_file(uri: str) -> bytes | None:
        scheme, authority, path, *_ = urlsplit(uri)
        file_system, root = get_file_system(scheme, authority)
        try:
            return file_system and look(file_system, root + unquote(path))
        except (OSError, pa.ArrowException):
            return None

    for batch in batches:
        groups = defaultdict(list)
        for file_no, uri in zip(batch["file_no"].to_pylist(), batch["uri"].to_pylist()):
            groups[inspect_file(uri)].append(file_no)
        yield pa.record_batch(
            {
                "finding": pa.array(list(groups), pa.binary()),
                "file_nos": list(groups.values()),
            }
        )


def _inspect_on_executors(
    spark: SparkSession, files: Sequence[str], look: _ArrowInspector
) -> list[bytes | None]:
    num_tasks = max(
        spark.sparkContext.defaultParallelism, len(files) // _FILES_PER_TASK
    )
    files_df = spark.createDataFrame(
        pa.table({"file_no": range(len(files)), "uri": files})
    ).repartition(num_tasks)
    groups_df = files_df.mapInArrow(
        partial(_inspect_batches, look), "finding binary, file_nos array<long>"
    )
    results: list[bytes | None] = [None] * len(files)
    for result, file_nos in groups_df.collect():
        for file_no in file_nos:
            results[file_no] = result and bytes(result)
    return results


def inspect_files(
    spark: SparkSession,
    files: Sequence[str],
    arrow_inspector: _ArrowInspector,
    driver_inspector: Callable[[str], bytes],
    driver_limit: int = MAX_DRIVER_FILES,
) -> dict[bytes, list[str]]:
    """Group file URIs by inspection result. Both inspectors must return the same result for a given file.

    Above ``driver_limit`` files, executors inspect them with Arrow and return each distinct result with its file
    numbers, which is less data than the listing Spark already holds. Files that require the session's Hadoop
    configuration, or that Arrow otherwise fails to read, fall back to inspection on the driver.
    """
    results = (
        _inspect_on_executors(spark, files, arrow_inspector)
        if len(files) > driver_limit
        else [None] * len(files)
    )
    pending = [file_no for file_no, result in enumerate(results) if result is None]
    if len(pending) > driver_limit:
        log.warning(
            "the executors cannot open %d files such as %s through Arrow",
            len(pending),
            files[pending[0]],
        )
    driver_tasks = [partial(driver_inspector, files[file_no]) for file_no in pending]
    for file_no, result in zip(pending, run_concurrently(spark, *driver_tasks)):
        results[file_no] = result

    groups = defaultdict(list)
    for uri, result in zip(files, results):
        groups[result].append(uri)
    return dict(groups)
