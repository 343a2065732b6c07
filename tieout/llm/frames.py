"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tieout.llm.texts import CHUNK_BYTES, iter_chunk_slices
from tieout.sources.files import (
    STRICT_READ_OPTIONS,
    RECURSIVE_READ_OPTIONS,
    list_input_files,
)
from tieout.sources.folder_columns import parse_partition_columns

_RUN_BITS = 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``, inferring its schema and including files at any depth.

    The job fails on an unreadable file, or on a file that Spark would skip because it is outside the table's
    partition directories.
    """
    path = f"{data_dir}/{table_name}.parquet"
    recursive_df = spark.read.options(**RECURSIVE_READ_OPTIONS).parquet(path)
    files = list_input_files(recursive_df)
    unpartitioned_files = [
        uri for uri in files if not parse_partition_columns(uri, path)
    ]
    if unpartitioned_files == files:
        return recursive_df
    if unpartitioned_files:
        raise ValueError(
            f"{unpartitioned_files[0]} lies outside the partition folders of the table {table_name}"
        )
    return spark.read.options(**STRICT_READ_OPTIONS).parquet(path)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, passing it arrays of about ``chunk_bytes`` each."""

    def apply_in_chunks(strings: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(strings[chunk_slice])
                for chunk_slice in iter_chunk_slices(strings, chunk_bytes)
            ]
        )

    return arrow_udf(apply_in_chunks, return_type)(text_col)


def with_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names.

    Passing the struct through ``explode`` prevents the optimiser from recomputing it for a downstream filter.
    """
    field_names = rows.select(struct_col).schema[0].dataType.names
    exploded_df = rows.select(
        struct("*").alias("row"), explode(array(struct_col)).alias("new")
    )
    merged_struct = col("row")
    for name in field_names:
        merged_struct = merged_struct.withField(name, col("new")[name])
    return exploded_df.select(merged_struct.alias("row")).select("row.*")


def with_text(docs_df: DataFrame, text_col: Column) -> DataFrame:
    """Replace ``text``, and recompute ``n_chars`` if that column exists."""
    updated_df = docs_df.withColumn("text", text_col)
    return (
        updated_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs_df.columns
        else updated_df
    )


def document_key(*extra_cols: str) -> Column:
    """Build a join key that distinguishes different texts even when their IDs are equal or null."""
    return struct(
        col("doc_id"), xxhash64("text", isnull("text"), *extra_cols).alias("content")
    ).alias("key")


def storage_order_key(rows: DataFrame) -> Column:
    """Return a sort key for Parquet write order, falling back to the current row order.

    Spark reads a table's files largest first, so scan order differs from write order.
    """
    try:
        rows.select("_metadata.row_index")
    except AnalysisException:
        return monotonically_increasing_id()
    file_name = col("_metadata.file_name")
    return struct(
        length(file_name).alias("name_length"), file_name, "_metadata.row_index"
    )


def bounded_sample(
    rows: DataFrame, max_rows: int, *key_cols: Column | str
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, selected by a hash of ``key_cols``.

    Rows are prefiltered by hash so that the final sort does not receive ``max_rows`` rows from every partition.
    """
    key_hash = xxhash64(*key_cols)
    num_buckets = max(1, rows.count() // (2 * max_rows + 100))
    return (
        rows.filter(pmod(key_hash, lit(num_buckets)) == 0)
        .orderBy(key_hash, *rows.columns)
        .limit(max_rows)
    )


def slices_for(rows: int) -> int:
    """Return the number of slices that balances the window sizes in both stages of ``with_shuffled_offsets``."""
    return math.isqrt(rows) + 1


def _with_sliced_offsets(
    rows: DataFrame,
    group_cols: Sequence[str],
    slice_id: Column,
    order_cols: Sequence[str],
    size: Column,
    output_col: str,
) -> DataFrame:
    """Add an exclusive prefix sum of ``size`` per group, computed per slice and offset by earlier slices' totals."""
    sliced_df = rows.withColumn("slice", slice_id)
    totals_df = sliced_df.groupBy(*group_cols, "slice").agg(F.sum(size).alias("total"))
    slice_offset = F.sum("total").over(
        Window.partitionBy(*group_cols).orderBy("slice")
    ) - col("total")
    joined_df = sliced_df.join(
        totals_df.select(*group_cols, "slice", slice_offset.alias("shift")),
        [*group_cols, "slice"],
    )
    running_window = (
        Window.partitionBy(*group_cols, "slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined_df.select(
        *rows.columns,
        (col("shift") + F.sum(size).over(running_window) - size).alias(output_col),
    )


def with_repeat_numbers(rows: DataFrame) -> DataFrame:
    """Add ``repeat``, a zero-based index among rows that share a non-null ``identity``.

    ``row_no`` must be a materialised ``monotonically_increasing_id``. Windows are partitioned by ranges of it, so the
    duplicates of a heavily skewed key never all land in one window partition.
    """
    return _with_sliced_offsets(
        rows,
        ["identity"],
        shiftright("row_no", _RUN_BITS),
        ["row_no"],
        lit(1),
        "repeat",
    )


def with_shuffled_offsets(
    rows: DataFrame, group_cols: Sequence[str], size: Column, num_slices: Column
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size`` per group, in an order determined by the ``draw`` hash.

    Ties are broken by ``row_no``. Each group is split into ``num_slices`` slices that are summed separately and then
    offset, so no window partition has to hold a whole group.
    """
    return _with_sliced_offsets(
        rows, group_cols, pmod("draw", num_slices), ["draw", "row_no"], size, "offset"
    )
