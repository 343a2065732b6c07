"""Run sequential logic that window functions cannot express, on blocks whose size is bounded by the caller."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_ROWS = 200_000

_ROWS_PER_BATCH = 10_000
_KEY_BUCKETS = 1 << 16


def dispatch_by_key_size(
    df: DataFrame,
    keys: Sequence[str],
    small_key_transform: Callable[[DataFrame], DataFrame],
    skewed_key_transform: Callable[[DataFrame], DataFrame],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Apply ``small_key_transform`` to keys known to fit in a block and ``skewed_key_transform`` to the rest.

    The transforms must be equivalent, and their results are unioned. Splitting a key across tasks takes several
    shuffles, so it only pays off for skewed keys. Rows are counted by hash bucket to keep the aggregation small, so all
    keys in an oversized bucket are treated as skewed. ``df`` is read more than once and should be materialized.
    """
    bucket = xxhash64(*keys).bitwiseAND(_KEY_BUCKETS - 1)
    skewed_buckets = [
        bucket_id
        for bucket_id, _ in df.groupBy(bucket)
        .count()
        .where(col("count") > block_rows)
        .collect()
    ]
    if not skewed_buckets:
        return small_key_transform(df)
    is_skewed = bucket.isin(skewed_buckets)
    return small_key_transform(df.where(~is_skewed)).unionByName(
        skewed_key_transform(df.where(is_skewed))
    )


def solve_blocks(
    df: DataFrame,
    block_keys: Sequence[str],
    columns: Sequence[str],
    solve: Callable[..., Iterable[tuple]],
    result_schema: StructType,
    *args: object,
) -> DataFrame:
    """Call ``solve(records, *args)`` per block, with its ``columns`` as sorted tuples, and return the rows it yields.

    Each task streams through many blocks and holds one in memory at a time. ``applyInArrow`` would incur an Arrow
    transfer per block, which dominates the runtime when most blocks have only two or three rows.
    """
    # Pickle by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(inspect.getmodule(solve))
    schema = StructType([*df.select(*block_keys).schema, *result_schema])
    arrow_schema = to_arrow_schema(schema)
    num_keys = len(block_keys)

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*(column.to_pylist() for column in batch.columns))
        )
        output_rows = (
            (*key, *result)
            for key, block_records in groupby(records, lambda record: record[:num_keys])
            for result in solve([row[num_keys:] for row in block_records], *args)
        )
        while chunk := list(islice(output_rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk)], schema=arrow_schema
            )

    sorted_df = (
        df.select(*block_keys, *columns)
        .repartition(*block_keys)
        .sortWithinPartitions(*block_keys, *columns)
    )
    return sorted_df.mapInArrow(solve_partition, schema)


def solve_as_one_block(
    df: DataFrame, solve: Callable[..., Iterable[tuple]], result_schema: StructType
) -> DataFrame:
    """``solve_blocks`` for what is left of a problem once the caller has counted that it fits in a block."""
    return solve_blocks(
        df.withColumn("_block", lit(0)), ["_block"], df.columns, solve, result_schema
    ).drop("_block")
