"""Parse Hive-style partition columns, such as ``batch_id=7``, from arbitrarily nested directories.

Spark's partition discovery requires all files at the same depth and stops at the first non-partition parent directory.
This module extracts values from each row's file path instead. Filters on them apply to that path and still prune files.
"""

from __future__ import annotations

from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    instr,
    lit,
    replace,
    substr,
    substring_index,
    try_url_decode,
    when,
)

# The placeholder that writers use for a null partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionColumn(NamedTuple):
    """A partition column's stored name and directory level, where level 1 is the file's parent directory."""

    name: str
    levels_up: int


def parse_partition_columns(uri: str, base_path: str | None) -> list[PartitionColumn]:
    """Return the partition columns encoded in the directories between a table's base path and one of its files."""
    if not base_path:
        return []
    _, base_match, relative_path = unquote(uri).rpartition(
        f"/{base_path.rstrip('/').rpartition('/')[2]}/"
    )
    parents = enumerate(
        reversed(relative_path.split("/")[:-1] if base_match else []), 1
    )
    return [
        PartitionColumn(unquote(name.partition("=")[0]), levels_up)
        for levels_up, name in parents
        if "=" in name
    ]


def _percent_decode(text: Column) -> Column:
    """Decode percent escapes, preserving plus signs. Strings with a malformed escape are returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)


def extract_partition_value(levels_up: int) -> Column:
    """In a scan of files, the value in the name of a folder above each row's. It is text, which keeps leading zeros.

    It was escaped twice: by the writer for the folder's name, and by Spark for the file's URI.
    """
    dir_name = substring_index(
        substring_index("_metadata.file_path", "/", -1 - levels_up), "/", 1
    )
    value = substr(dir_name, instr(dir_name, "=") + 1)
    return when(value.contains("%"), _percent_decode(_percent_decode(value))).when(
        value != _HIVE_DEFAULT_PARTITION, value
    )
