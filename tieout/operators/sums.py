"""Find totals that equal the sum of two parts (a distributed two-sum search)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_and,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
)

from tieout.operators.joins import lookup_join

AMOUNTS_PER_SHARD = 1000

_CENTS_TYPE = "decimal(34,0)"
_PAIRS_PER_BATCH = 1 << 16


def shard_amounts(
    amounts_df: DataFrame, keys: Sequence[str], shard_size: int
) -> DataFrame:
    """Collect each key's ``totals`` and ``parts``, in cents, into arrays so that every sum falls in exactly one shard.

    Keys with many amounts are sharded by the remainder of ``cents``. Each shard is identified by the remainders of two
    parts, which determine the remainder of their total. The modulus is a power of three, so amounts ending in zeros
    are evenly distributed. Shards are small but compute-heavy, so the partition count is set explicitly to keep
    adaptive query execution (AQE) from coalescing them.
    """
    exponent = greatest(ceil(log(3.0, count("*") / shard_size)), lit(0))
    modulus = when(
        bool_or("is_total") & ~bool_and("is_total"), F.pow(lit(3), exponent).cast("int")
    )
    moduli_df = (
        amounts_df.groupBy(*keys).agg(modulus.alias("modulus")).dropna(subset="modulus")
    )

    cents, is_total, modulus, other_remainder = map(
        col, ("cents", "is_total", "modulus", "other")
    )
    remainder = pmod(cents, modulus).cast("int")
    part_remainder = when(
        is_total, pmod(remainder - other_remainder, modulus)
    ).otherwise(remainder)
    num_partitions = int(
        amounts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        lookup_join(amounts_df, moduli_df, keys)
        .withColumn("other", explode(sequence(lit(0), modulus - 1)))
        .withColumn(
            "shard",
            struct(
                least(part_remainder, other_remainder),
                greatest(part_remainder, other_remainder),
            ),
        )
        .repartition(num_partitions, *keys, "shard")
        .groupBy(*keys, "shard")
        .agg(
            collect_set(when(is_total, cents)).alias("totals"),
            sort_array(collect_set(when(~is_total, cents))).alias("parts"),
        )
    )


def _find_pair_sum_indices(totals: str, sorted_parts: str) -> Column:
    """Return each shard's (total, smaller part) index pairs for which the difference is also a part."""

    def to_numpy_arrays(list_array: pa.Array, exceeds_int64: bool) -> list[np.ndarray]:
        values = list_array.flatten()
        cents = (
            np.array([*map(int, values.to_pylist())], object)
            if exceeds_int64
            else values.cast(pa.int64()).to_numpy()
        )
        return np.split(cents, list_array.value_lengths().to_numpy().cumsum())[:-1]

    @arrow_udf("array<struct<total: long, smaller: long>>")
    def find_pairs(batch_totals: pa.Array, batch_parts: pa.Array) -> pa.Array:
        # Fall back to Python integers when int64 would overflow.
        exceeds_int64 = any(
            (pc.max(array.flatten()).as_py() or 0) >= 2**63
            for array in (batch_totals, batch_parts)
        )
        results = []
        for shard_totals, parts in zip(
            to_numpy_arrays(batch_totals, exceeds_int64),
            to_numpy_arrays(batch_parts, exceeds_int64),
        ):
            index_pairs = []
            chunk_size = _PAIRS_PER_BATCH // (len(parts) + 1) + 1
            for offset in range(0, len(shard_totals), chunk_size):
                chunk = shard_totals[offset : offset + chunk_size]
                total_indices, smaller_indices = np.nonzero(
                    parts <= chunk[:, None] // 2
                )
                complements = chunk[total_indices] - parts[smaller_indices]
                is_match = (
                    parts.take(parts.searchsorted(complements), mode="clip")
                    == complements
                )
                index_pairs += zip(
                    (offset + total_indices[is_match]).tolist(),
                    smaller_indices[is_match].tolist(),
                )
            results.append(index_pairs)
        return pa.array(
            results, pa.list_(pa.struct({"total": pa.int64(), "smaller": pa.int64()}))
        )

    return find_pairs(totals, sorted_parts)


def two_part_sums(
    totals: DataFrame,
    parts: DataFrame,
    keys: Sequence[str],
    shard_size: int = AMOUNTS_PER_SHARD,
) -> DataFrame:
    """Find every ``total`` = ``smaller`` + ``larger`` among each key's positive ``amount`` values.

    The two parts may be equal. Amounts are deduplicated first, and only matching sums are materialized as rows.
    """
    cents = (col("amount") * 100).cast(_CENTS_TYPE).alias("cents")
    amounts_df = totals.select(*keys, cents, lit(True).alias("is_total")).union(
        parts.select(*keys, cents, lit(False))
    )
    matches_df = shard_amounts(amounts_df.distinct(), keys, shard_size).select(
        "*", inline(_find_pair_sum_indices("totals", "parts"))
    )
    total = col("totals")[col("total")]
    smaller = col("parts")[col("smaller")]
    sum_columns = {"total": total, "smaller": smaller, "larger": total - smaller}
    amount_type = totals.schema["amount"].dataType
    return matches_df.select(
        *keys,
        *(
            (value / 100).cast(amount_type).alias(name)
            for name, value in sum_columns.items()
        ),
    )
