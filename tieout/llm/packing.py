"""Pack sequences into batches under a token budget, using length buckets that minimize padding."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    struct,
    xxhash64,
)

from tieout.llm.arrays import sizes_to_offsets
from tieout.llm.frames import with_shuffled_offsets, slices_for, with_repeat_numbers
from tieout.operators.ordering import number_rows
from tieout.sources.scratch import write_scratch_table

_PLACEMENT_COLUMNS = ("bucket", "bucket_length", "batch_id", "batch_row")


def _add_bucket(
    costs: np.ndarray, lengths: np.ndarray, prefix_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum cost of each prefix of ``lengths`` with one more bucket, and that bucket's start index.

    ``costs[i]`` is the current minimum cost of the first ``i`` lengths. The optimal start never decreases as the end
    increases, so divide and conquer applies: each solved end splits the search range for the remaining ones.
    """
    new_costs = np.zeros_like(costs)
    starts = np.zeros(len(costs), np.int64)
    stack = [(1, len(lengths), 0, len(lengths) - 1)]
    while stack:
        low, high, min_start, max_start = stack.pop()
        if low <= high:
            end = (low + high) // 2
            start_range = slice(min_start, min(max_start, end - 1) + 1)
            totals = costs[start_range] + lengths[end - 1] * (
                prefix_counts[end] - prefix_counts[start_range]
            )
            best = int(totals.argmin())
            new_costs[end], starts[end] = totals[best], min_start + best
            stack += [
                (low, end - 1, min_start, min_start + best),
                (end + 1, high, min_start + best, max_start),
            ]
    return new_costs, starts


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Return up to ``n_buckets`` ascending boundaries that minimize the cost of padding sequences to the next one.

    ``lengths`` must be distinct and ascending, and ``counts`` holds the number of sequences of each length.
    """
    prefix_counts = sizes_to_offsets(counts)
    costs = np.append(0, lengths) * prefix_counts
    backpointers = [np.zeros(len(prefix_counts), np.int64)]
    for _ in range(min(n_buckets, len(lengths)) - 1):
        costs, starts = _add_bucket(costs, lengths, prefix_counts)
        backpointers.append(starts)
    ends = [len(lengths)]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return lengths[[end - 1 for end in reversed(ends) if end]]


def _plan_buckets(sequences: DataFrame, n_buckets: int, token_budget: int) -> pa.Table:
    """Build a lookup table from each distinct length to its bucket's parameters, with at most ``token_budget`` rows."""
    histogram = (
        sequences.groupBy("n_tokens")
        .count()
        .limit(token_budget + 1)
        .toArrow()
        .sort_by("n_tokens")
    )
    lengths, counts = (column.to_numpy() for column in histogram.columns)
    if len(lengths) and lengths[-1] > token_budget:
        raise ValueError(
            f"a sequence of {lengths[-1]} tokens does not fit a batch of {token_budget}; cut it first"
        )
    boundaries = optimal_boundaries(lengths, counts, n_buckets)
    bucket_sizes = np.diff(
        np.cumsum(counts)[np.searchsorted(lengths, boundaries)], prepend=0
    )
    capacities = token_budget // boundaries
    buckets = {
        "bucket": np.arange(len(boundaries)),
        "bucket_length": boundaries,
        "capacity": capacities,
        "first_batch": sizes_to_offsets(-(-bucket_sizes // capacities))[:-1],
        "slices": pa.array(map(slices_for, bucket_sizes), pa.int64()),
    }
    return (
        pa.table(buckets)
        .take(np.searchsorted(boundaries, lengths))
        .append_column("n_tokens", pa.array(lengths))
    )


def pack_batches(
    sequences: DataFrame, n_buckets: int = 16, token_budget: int = 65_536, seed: int = 0
) -> DataFrame:
    """Assign sequences with ``doc_id``, ``piece`` and ``n_tokens`` columns to batches.

    Adds ``bucket``, ``bucket_length`` (the padded length), ``batch_id`` (consecutive from 0) and ``batch_row``.
    A padded batch has at most ``token_budget`` tokens, and every batch except the last in each bucket is full.
    Sequences are shuffled deterministically by hash, and duplicate rows are shuffled independently. Null ids are
    treated like any other id. If present, ``token_ids`` distinguishes sequences that share an id, so that they are
    also spread across tasks. Sequences of null or zero length are retained with nulls in the added columns.
    A sequence longer than the budget raises ``ValueError``.
    """
    row_no = monotonically_increasing_id().alias("row_no")
    content_columns = {"token_ids"}.intersection(sequences.columns)
    row_hash = xxhash64("doc_id", "piece", "n_tokens", *content_columns).alias(
        "identity"
    )
    stored = write_scratch_table(
        sequences.drop(*_PLACEMENT_COLUMNS).select(
            struct("*").alias("row"), row_no, row_hash
        )
    )
    lengths = stored.select(
        "row_no", "identity", col("row.n_tokens").cast("long").alias("n_tokens")
    )
    lengths = write_scratch_table(with_repeat_numbers(lengths.filter("n_tokens > 0")))
    buckets = sequences.sparkSession.createDataFrame(
        _plan_buckets(lengths, n_buckets, token_budget)
    )

    shuffle_key = xxhash64("identity", "repeat", lit(seed)).alias("draw")
    bucketed = lengths.select("row_no", "n_tokens", shuffle_key).join(
        broadcast(buckets), "n_tokens"
    )
    assignments = with_shuffled_offsets(
        bucketed, ["bucket"], lit(1), col("slices")
    ).withColumns(
        {
            "batch_id": expr("first_batch + offset div capacity"),
            "batch_row": expr("offset % capacity"),
        }
    )
    return stored.join(
        assignments.select("row_no", *_PLACEMENT_COLUMNS), "row_no", "left"
    ).select("row.*", *_PLACEMENT_COLUMNS)


def pack_in_order(
    sequences: DataFrame,
    order_column: str,
    n_buckets: int = 16,
    token_budget: int = 65_536,
) -> DataFrame:
    """Pack already shuffled sequences like ``pack_batches``, ordering by ``order_column`` and then dropping it.

    Each bucket fills its batches in that order, with ties broken by ``doc_id`` and then ``piece``. Batches are
    numbered in the order of their first rows, so any range of batches has about the same source proportions as the
    corresponding range of the input mix.
    """
    row_no = monotonically_increasing_id().alias("row_no")
    sort_key = struct(order_column, "doc_id", "piece").alias("turn")
    row = struct("*").dropFields(order_column, *_PLACEMENT_COLUMNS).alias("row")
    stored = write_scratch_table(sequences.select(row, sort_key, row_no))
    lengths = stored.select(
        "row_no", "turn", col("row.n_tokens").cast("long").alias("n_tokens")
    ).filter("n_tokens > 0")
    buckets = sequences.sparkSession.createDataFrame(
        _plan_buckets(lengths, n_buckets, token_budget)
    )

    ranked = number_rows(
        lengths.join(broadcast(buckets), "n_tokens"),
        ["turn", "row_no"],
        ["bucket"],
        "rank",
    )
    assignments = ranked.withColumns(
        {
            "batch": expr("first_batch + (rank - 1) div capacity"),
            "batch_row": expr("(rank - 1) % capacity"),
        }
    )
    batch_numbers = number_rows(
        assignments.filter("batch_row = 0").select("batch", "turn"),
        ["turn", "batch"],
        name="batch_no",
    )
    numbered = assignments.join(
        batch_numbers.selectExpr("batch", "batch_no - 1 AS batch_id"), "batch"
    )
    return stored.join(
        numbered.select("row_no", *_PLACEMENT_COLUMNS), "row_no", "left"
    ).select("row.*", *_PLACEMENT_COLUMNS)


def collate(packed: DataFrame, pad_token: bytes) -> DataFrame:
    """Return one row per batch, with its ``doc_ids``, ``lengths`` and padded ``token_ids`` matrix.

    ``pad_token`` is the padding id, encoded like the other token ids. Batch size is bounded by the token budget.
    """
    padded = rpad(
        "token_ids", (col("bucket_length") * len(pad_token)).cast("int"), lit(pad_token)
    )
    rows = array_sort(
        collect_list(struct("batch_row", "doc_id", "n_tokens", padded.alias("padded")))
    )
    batches = (
        packed.filter("batch_id IS NOT NULL")
        .groupBy("batch_id", "bucket_length")
        .agg(rows.alias("rows"))
    )
    return batches.select(
        "batch_id",
        "bucket_length",
        col("rows.doc_id").alias("doc_ids"),
        col("rows.n_tokens").alias("lengths"),
        aggregate(
            "rows.padded", lit(b""), lambda matrix, row: concat(matrix, row)
        ).alias("token_ids"),
    )
