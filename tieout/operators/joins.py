"""Join helpers that avoid row fan-out and allow skewed keys to be split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution splits a skewed key only if both join inputs come directly from a shuffle. A plain join
    would reuse the partitioning of the aggregation that produced ``lookup_df``, disabling skew handling. A null-safe
    join hashes its keys differently, so skew handling still applies.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def mark_presence(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag whether each row's key exists in ``other_df``, without dropping or duplicating rows."""
    lookup_df = other_df.select(*keys).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, lookup_df, keys, "left").withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def anti_join(df: DataFrame, other_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``."""
    return lookup_join(df, other_df.select(*keys).distinct(), keys, "left_anti")


def join_as_text(left_df: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Inner join on an ID cast to string. A numeric comparison would match ``007`` to ``7`` and fail on ``x7``."""
    string_key = col(key).cast("string")
    return left_df.withColumn(key, string_key).join(
        right_df.withColumn(key, string_key), key
    )
