"""Mix sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled once per epoch, concatenated into a stream of words and split into fixed-size
blocks. For each slot, the van der Corput sequence selects a source from the cumulative block counts, and the slot's
rank within that source selects a block. Every window of the schedule therefore stays close to the target proportions,
which random sampling achieves only in the long run.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    struct,
    when,
    xxhash64,
)

from tieout.llm.arrays import sizes_to_offsets, mix64
from tieout.llm.frames import (
    document_key,
    map_texts,
    with_shuffled_offsets,
    slices_for,
    with_repeat_numbers,
    with_text,
)
from tieout.llm.texts import TextBatch
from tieout.operators.joins import lookup_join
from tieout.sources.scratch import write_scratch_table

_SHUFFLE_STEPS = 3


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture.

    ``weights`` is either a mapping from source to weight (omitted sources get 0) or a sequence that is cycled over the
    sources in code point order, nulls last. The mixture targets ``share`` times the corpus word count. Each source is
    capped at ``max_epochs`` epochs, and any shortfall is redistributed among the others by weight. The plan has one row
    per source and is broadcast, so inputs with more than ``max_sources`` sources are rejected.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    share: float = 1.5
    max_epochs: int = 2
    block_words: int = 2048
    seed: int = 0
    max_sources: int = 1_000_000

    def targets(self, sources: Sequence[str | None], sizes: np.ndarray) -> np.ndarray:
        """Compute the target word count for each source."""
        if isinstance(self.weights, Mapping):
            weights = np.array(
                [self.weights.get(source, 0) for source in sources], float
            )
        else:
            weights = np.array(list(islice(cycle(self.weights), len(sources))), float)
        is_active = weights > 0
        targets = np.where(is_active, self.max_epochs * sizes, 0.0)
        while is_active.any():
            allocations = (
                weights
                * (self.share * sizes.sum() - targets[~is_active].sum())
                / weights[is_active].sum()
            )
            exceeds_cap = is_active & (allocations > targets)
            if not exceeds_cap.any():
                return np.where(is_active, allocations, targets)
            is_active &= ~exceeds_cap
        return targets


def van_der_corput(indices: np.ndarray, bits: int) -> np.ndarray:
    """Compute base-2 van der Corput points, in units of ``2 ** -bits``, by reversing the bits of each index."""
    points = np.zeros_like(indices)
    for bit in range(bits):
        points |= ((indices >> bit) & 1) << (bits - 1 - bit)
    return points


def count_earlier_points_below(
    points: np.ndarray, limits: np.ndarray | int, bits: int
) -> np.ndarray:
    """For each point, count the earlier points in the sequence that are below its limit.

    Each set bit of a point corresponds to an arithmetic progression of earlier points, so ranking slots needs no sort.
    """
    counts = np.zeros_like(points)
    for bit in range(bits):
        start = points & ((1 << bit) - 1)
        stride = 2 << bit
        counts += ((points >> bit) & 1) * ((limits - start + stride - 1) // stride)
    return counts


def _permute_ranks(
    ranks: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Apply a keyed permutation of ``range(count)`` by cycle walking: repeat a bijection until the value is in range."""
    values = ranks.astype(np.uint64)
    limits = counts.astype(np.uint64)
    bits = np.frexp(counts)[1].astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        value = values[pending]
        key = keys[pending]
        width = bits[pending]
        for _ in range(_SHUFFLE_STEPS):
            key = mix64(key + 1)
            value = (value * (key | 1) + (key >> 32)) & ((1 << width) - 1)
            value ^= value >> (width // 2 + 1)
        values[pending] = value
        pending = pending[value >= limits[pending]]
    return values.astype(np.int64)


def _build_schedule(
    spark: SparkSession, block_counts: np.ndarray, seed: int
) -> DataFrame:
    """Assign a ``source_no`` and ``block`` to every ``slot`` of the schedule.

    Each source is allocated one sequence point per block. Points beyond the total block count are skipped.
    """
    bounds = sizes_to_offsets(block_counts)
    total_blocks = int(bounds[-1])
    bits = total_blocks.bit_length()

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = van_der_corput(batch["id"].to_numpy(), bits)
            points = points[points < total_blocks]
            source_ids = np.searchsorted(bounds, points, side="right") - 1
            n_below_start, n_below_end = (
                count_earlier_points_below(points, bounds[source_ids + side], bits)
                for side in (0, 1)
            )
            blocks = _permute_ranks(
                n_below_end - n_below_start,
                block_counts[source_ids],
                (source_ids + (seed << 32)).astype(np.uint64),
            )
            slots = count_earlier_points_below(points, total_blocks, bits)
            yield pa.record_batch(
                {"slot": slots, "source_no": source_ids, "block": blocks}
            )

    return spark.range(1 << bits).mapInArrow(
        assign_slots, "slot long, source_no long, block long"
    )


def _plan_sources(doc_sizes_df: DataFrame, config: MixtureConfig) -> pa.Table:
    """Return one row per source with its size, target word count and ``quota`` (the target rounded to an integer)."""
    totals_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("documents")
    )
    sources = totals_df.limit(config.max_sources + 1).toArrow().sort_by("source")
    if sources.num_rows > config.max_sources:
        raise ValueError(
            f"the documents have more than {config.max_sources} sources; group them or raise max_sources"
        )
    targets = config.targets(
        sources["source"].to_pylist(), sources["source_size"].to_numpy()
    )
    return pa.table(
        {
            "source": sources["source"],
            "source_no": np.arange(sources.num_rows),
            "source_size": sources["source_size"],
            "target": targets,
            "quota": np.rint(targets).astype(np.int64),
            "slices": pa.array(
                map(slices_for, sources["documents"].to_pylist()), pa.int64()
            ),
        }
    )


def _split_into_blocks(docs_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Concatenate each source's epochs up to its quota and return one row per document segment in each block."""
    doc_epochs_df = docs_df.filter("size > 0 AND quota > 0").withColumn(
        "epoch", explode(expr("sequence(0L, (quota - 1) div source_size)"))
    )
    doc_epochs_df = doc_epochs_df.withColumn(
        "draw", xxhash64("identity", "repeat", "epoch", lit(config.seed))
    )
    offsets_df = with_shuffled_offsets(
        doc_epochs_df, ["source_no", "epoch"], col("size"), col("slices")
    )
    start = col("epoch") * col("source_size") + col("offset")
    spans_df = offsets_df.withColumns(
        {"start": start, "stop": least(start + col("size"), "quota")}
    ).filter("start < stop")

    block_size = config.block_words
    segments_df = spans_df.withColumn(
        "block",
        explode(expr(f"sequence(start div {block_size}, (stop - 1) div {block_size})")),
    )
    segment_start = greatest("start", col("block") * block_size)
    segment_end = least("stop", (col("block") + 1) * block_size)
    return segments_df.withColumns(
        {
            "first_word": segment_start - col("start"),
            "n_words": segment_end - segment_start,
            "place": segment_start % block_size,
        }
    )


def _truncate_to_words(text: Column, word_count: Column) -> Column:
    """Truncate the text after ``word_count`` words, or leave it unchanged where ``word_count`` is null."""

    @arrow_udf("string")
    def truncate_udf(strings: pa.Array, word_counts: pa.Array) -> pa.Array:
        texts = TextBatch.of(strings)
        words = texts.words()
        spans = zip(texts.offsets, words.offsets, word_counts.to_pylist())
        return pa.array(
            [
                (
                    texts.data[start : words.ends[first_word + n_words - 1]]
                    if n_words
                    else None
                )
                for start, first_word, n_words in spans
            ],
            pa.string(),
        )

    return coalesce(truncate_udf(when(word_count.isNotNull(), text), word_count), text)


class Mixture:
    """A deterministic mixture of documents with ``doc_id``, ``source`` and ``text`` columns.

    Each source contributes its target, rounded to whole words, so its last document may be truncated. Null sources and
    IDs are treated as ordinary values. Texts without words are never sampled. Duplicates on ID, source and text are
    counted and shuffled independently, but all take their other columns from one of the duplicates. Empty input
    produces an empty mixture.
    """

    def __init__(self, docs_df: DataFrame, config: MixtureConfig = MixtureConfig()):
        spark = docs_df.sparkSession
        word_count = map_texts(
            lambda strings: pa.array(TextBatch.of(strings).words().counts()), "long"
        ).alias("size")
        row_no = monotonically_increasing_id().alias("row_no")
        doc_sizes_df = write_scratch_table(
            docs_df.select(document_key("source"), "source", word_count).select(
                "*", row_no
            )
        )
        doc_sizes_df = write_scratch_table(
            with_repeat_numbers(doc_sizes_df.withColumn("identity", xxhash64("key")))
        )
        source_plan = _plan_sources(doc_sizes_df, config)

        self._docs = docs_df
        self._sized = lookup_join(
            doc_sizes_df, broadcast(spark.createDataFrame(source_plan)), ["source"]
        )
        block_counts = -(-source_plan["quota"].to_numpy() // config.block_words)
        self._n_slots = int(block_counts.sum())
        slots_df = _build_schedule(spark, block_counts, config.seed)
        self._parts = _split_into_blocks(self._sized, config).join(
            slots_df, ["source_no", "block"]
        )

    def schedule(self) -> DataFrame:
        """Return the training schedule: ``n_words`` from a document's ``first_word``, at offset ``place`` in a ``slot``."""
        return self._parts.select(
            "slot", "place", "source", "key.doc_id", "epoch", "first_word", "n_words"
        )

    def usage(self) -> DataFrame:
        """Return each input row's size, source size and target, sampled word count (``taken``) and first slot."""
        sampled_counts_df = self._parts.groupBy("row_no").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        usage_df = self._sized.join(sampled_counts_df, "row_no", "left").fillna(
            {"taken": 0}
        )
        return usage_df.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch in which it is sampled, with its text truncated to the sampled words.

        Rows are sorted by start position in the schedule. Slots are contiguous, so range partitioning needs no sampling.
        """
        join_keys = ["identity", "content"]
        by_doc_epoch = self._parts.groupBy(
            "row_no", "epoch", "repeat", "size", "identity", "key.content"
        )
        start_position = min_by(struct("slot", "place"), "first_word").alias("begins")
        doc_epochs_df = write_scratch_table(
            by_doc_epoch.agg(F.sum("n_words").alias("taken"), start_position)
        )
        keyed_df = self._docs.select(document_key("source"), struct("*").alias("row"))
        unique_docs_df = keyed_df.select(
            xxhash64("key").alias("identity"), "key.content", "row"
        ).dropDuplicates(join_keys)

        # Only rows with duplicates are shuffled again, in a separate join that can be split to handle skew.
        duplicates_df = doc_epochs_df.filter("repeat > 0")
        duplicate_docs_df = lookup_join(
            duplicates_df,
            unique_docs_df.join(duplicates_df.select(*join_keys).distinct(), join_keys),
            join_keys,
        )
        sampled_df = unique_docs_df.join(
            doc_epochs_df.filter("repeat = 0"), join_keys
        ).unionByName(duplicate_docs_df)

        n_partitions = int(
            sampled_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partition_id = expr(f"int(begins.slot div {self._n_slots // n_partitions + 1})")
        text = _truncate_to_words(col("row.text"), nullif("taken", "size"))
        sorted_df = sampled_df.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("begins")
        truncated_df = sorted_df.select(col("row").withField("text", text).alias("row"))
        return with_text(truncated_df.select("row.*"), col("text"))
