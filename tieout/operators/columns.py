"""Column name normalization and validation for extracts from files or other teams."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode

from tieout.functions.delimited import BYTE_ORDER_MARK

log = logging.getLogger(__name__)


def clean_name(name: str) -> str:
    """Uppercase a column name and strip its byte-order mark and surrounding whitespace."""
    return name.removeprefix(BYTE_ORDER_MARK).strip().upper()


def _format_colliding_names(names: Sequence[str]) -> str:
    return ", ".join(
        sorted(
            name for name, count in Counter(map(clean_name, names)).items() if count > 1
        )
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Strip and uppercase all column names, raising ``ValueError`` if this produces duplicates."""
    names = list(map(clean_name, df.columns))
    if len(set(names)) < len(names):
        raise ValueError(
            f"several columns have the same cleaned name: {_format_colliding_names(names)}"
        )
    return df.toDF(*names)


def check_file_columns(
    headers: Sequence[tuple[Sequence[str], str, int]],
    required: Sequence[str],
    table: str,
) -> None:
    """Validate a table's distinct file headers, each given as (column names, first file, file count).

    Raises ``KeyError`` for missing required columns and ``ValueError`` for names that collide after normalization.
    The message lists a file for each invalid header, so a single run reports all the headers that need fixing.
    """
    missing_errors, collision_errors = [], []
    for names, first_file, file_count in headers:
        location = (
            first_file
            if file_count == 1
            else f"{first_file} and {file_count - 1} more like it"
        )
        normalized_names = set(map(clean_name, names))
        if missing_cols := [
            name for name in required if clean_name(name) not in normalized_names
        ]:
            missing_errors.append(f"the column {', '.join(missing_cols)} in {location}")
        if len(normalized_names) < len(names):
            collision_errors.append(f"{_format_colliding_names(names)} in {location}")
    if missing_errors:
        raise KeyError(f"{table} lacks {'; '.join(missing_errors)}")
    if collision_errors:
        raise ValueError(
            f"several columns of {table} have the same cleaned name: {'; '.join(collision_errors)}"
        )


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether the column exists, ignoring case."""
    return name.upper() in map(str.upper, df.columns)


def require_columns(df: DataFrame, names: Sequence[str], table: str) -> DataFrame:
    """Return ``df`` unchanged, or raise ``KeyError`` listing the columns missing from ``table``."""
    missing_cols = [name for name in names if not has_column(df, name)]
    if missing_cols:
        raise KeyError(
            f"{table} lacks the column {', '.join(missing_cols)}; it has {', '.join(df.columns)}"
        )
    return df


def copy_columns(df: DataFrame, source_by_target: Mapping[str, str]) -> DataFrame:
    """Copy columns using a target-to-source name mapping. Missing source columns are logged and skipped."""
    for target, source in source_by_target.items():
        if has_column(df, source):
            df = df.withColumn(target, col(source))
        else:
            log.warning("cannot fill %s: there is no column %s", target, source)
    return df


def with_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row.

    The optimizer inlines an expression into every filter that uses it, but cannot do so through a generator.
    """
    return df.withColumn(name, explode(array(expr)))
