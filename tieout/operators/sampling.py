"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, shiftright, xxhash64

from tieout.operators.joins import lookup_join

_BUCKET_BITS = 14


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, one_in: int, seed: int
) -> DataFrame:
    """Sample the ``ceil(stratum_size / one_in)`` rows per stratum with the smallest seeded hash of the unique key.

    Hashes are evenly distributed across buckets, whose counts determine each stratum's cutoff. Only buckets up to the
    cutoff are ranked, each independently, so a large stratum is never sorted in one task. ``df`` is read twice.
    """
    key_hash = xxhash64(lit(seed), key)
    hashed_df = df.withColumns(
        {"_lot": key_hash, "_bucket": shiftright(key_hash, 64 - _BUCKET_BITS)}
    )
    bucket_keys = [*strata, "_bucket"]
    stratum_window = Window.partitionBy(*strata)
    bucket_offsets = (
        hashed_df.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            (
                F.sum("count").over(stratum_window.orderBy("_bucket")) - col("count")
            ).alias("_ahead"),
            F.sum("count").over(stratum_window).alias("stratum_size"),
        )
    )
    within_quota = col("_ahead") * one_in < col("stratum_size")
    rank = row_number().over(Window.partitionBy(*bucket_keys).orderBy("_lot", key))
    ranked_df = lookup_join(
        hashed_df, bucket_offsets.filter(within_quota), bucket_keys
    ).withColumn("_ahead", col("_ahead") + rank - 1)
    return ranked_df.filter(within_quota).select(*df.columns, "stratum_size")
