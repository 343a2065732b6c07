"""Detect the line ending used to split each delimited file across tasks: LF, or CR for CR-only files.

Detection samples the start of the file. A wrong guess changes no records, but one task reads the file as a single line.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tieout.sources.files import read_head
from tieout.sources.survey import MAX_DRIVER_FILES, inspect_files

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HEAD_BYTES = 1 << 16

# Covers the largest bzip2 block, which must be read in full before it can be decompressed.
_COMPRESSED_HEAD_BYTES = 1 << 20

# File extensions that Spark decompresses, mapped to the Arrow codec with the same framing, if there is one.
_CODECS = {
    "gz": "gzip",
    "gzip": "gzip",
    "deflate": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "zstd": "zstd",
    "lz4": None,
    "snappy": None,
}


def _read_text_head(name: str, read_bytes: Callable[[int], bytes]) -> bytes:
    """Read the start of a file, decompressing it if needed.

    Returns empty bytes if the file cannot be decompressed here. Corrupt files are reported later by the Spark scan.
    """
    suffix = name.rpartition(".")[2].lower()
    if suffix not in _CODECS:
        return read_bytes(_HEAD_BYTES)
    if not _CODECS[suffix]:
        return b""
    compressed = pa.py_buffer(read_bytes(_COMPRESSED_HEAD_BYTES))
    try:
        return pa.input_stream(compressed, _CODECS[suffix]).read(_HEAD_BYTES)
    except OSError:
        return b""


def _detect_line_ending(name: str, read_bytes: Callable[[int], bytes]) -> bytes:
    unquoted = re.sub(rb'"[^"]*"?', b"", _read_text_head(name, read_bytes))
    return b"\r" if b"\r" in unquoted and b"\n" not in unquoted else b"\n"


def _detect_line_ending_with_arrow(file_system: FileSystem, path: str) -> bytes:
    with file_system.open_input_file(path) as file:
        return _detect_line_ending(path, file.read)


def group_files_by_line_ending(
    spark: SparkSession, files: Sequence[str], direct_files: int = MAX_DRIVER_FILES
) -> dict[str, list[str]]:
    """Group file URIs by line ending. Compressed files are classified by their decompressed content."""

    def detect_with_hadoop(uri: str) -> bytes:
        return _detect_line_ending(uri, partial(read_head, spark, uri))

    groups = inspect_files(
        spark, files, _detect_line_ending_with_arrow, detect_with_hadoop, direct_files
    )
    return {line_ending.decode(): uris for line_ending, uris in groups.items()}
