"""Remove passages duplicated from an earlier document, using super-k-mer partitioning as in disk-based k-mer counters.

A window's minimiser is the smallest hash among its short word n-grams. Identical windows have the same minimiser, and
adjacent windows usually do too, so a run of them (a super-k-mer) is shuffled to the minimiser's bucket as one string
without repeating the overlap. Within a bucket, windows are sorted by their bytes, which makes the result exact.

Two measures prevent bucket skew, however repetitive the corpus. Windows with a hot minimiser, even one spread thinly
across blocks, are partitioned by their own hash instead. Super-k-mers are also deduplicated both before and after
the shuffle.

Super-k-mers are shuffled in compressed payloads, which must not get too small. If there are more buckets than a block
can fill payloads for, the shuffle runs in several stages, each to a narrower bucket range, as in a radix sort. Each
stage's shuffle files stay on disk until the last stage is read, so the buckets are processed in as many passes as there
are stages. This costs one scan of the texts per pass and limits disk usage to one copy of the payloads for any corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import compress, count, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    call_function,
    col,
    collect_set,
    inline,
    lit,
    shiftright,
    struct,
)

from tieout.llm.arrays import (
    run_start_mask,
    interval_mask,
    find_sorted,
    concat_ranges,
    duplicate_mask,
    rolling_hashes,
    mix64,
    window_minima,
)
from tieout.llm.texts import Spans, TextBatch, iter_chunk_slices, make_struct_array
from tieout.sources.scratch import write_scratch_table, workspace

# A run of consecutive windows: document id, content hash (for texts sharing an id), first word index and window count.
_LOCATION_FIELDS = [
    ("doc_id", "<i8"),
    ("content", "<i4"),
    ("start", "<i4"),
    ("size", "<i4"),
]
_RUN_DTYPE = np.dtype([*_LOCATION_FIELDS, ("bucket", "<i4")])
_PAYLOAD_SCHEMA = "stop int, runs binary, words binary"

_HOT_KEY_BITMAP_BITS = 1 << 26
_HOT_KEY_SAMPLE_THRESHOLD = 32
_TOTAL_COUNT_KEY = -1
_BUCKETS_PER_TASK = 4
_MAX_TASKS = 200_000

_Payload = tuple[int, bytes, bytes]


@dataclass(frozen=True)
class WindowConfig:
    """Settings for sliding windows of ``words`` words with minimisers of ``minimiser_words`` words.

    A task splits ``block_bytes`` of text into at most ``fan_out`` payloads, and sorts about ``bucket_windows`` windows
    at a time. Only ``words`` affects the result.
    """

    words: int = 13
    minimiser_words: int = 4
    block_bytes: int = 1 << 22
    bucket_windows: int = 300_000
    fan_out: int = 4096

    def minimisers(
        self, words: Spans, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and minimiser of every window."""
        counts = np.maximum(words.counts() - self.words + 1, 0)
        window_starts = concat_ranges(words.offsets[:-1], counts)
        ngram_size = min(self.minimiser_words, self.words)
        min_hashes, _ = window_minima(
            rolling_hashes(hashes, ngram_size), self.words - ngram_size + 1
        )
        return (
            np.repeat(np.arange(len(counts)), counts),
            window_starts,
            min_hashes[window_starts],
        )

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"], self.block_bytes)
        )


class _WindowStats(NamedTuple):
    """The total window count of the corpus and a fixed-size bitmap of hot minimisers.

    Only non-zero bitmap words are stored. False positives are harmless: those windows are partitioned by their own hash.
    """

    total: int
    word_numbers: np.ndarray
    words: np.ndarray

    def is_crowded(self, minimisers: np.ndarray) -> np.ndarray:
        bit_idx = (minimisers % _HOT_KEY_BITMAP_BITS).astype(np.int64)
        positions, is_hot = find_sorted(self.word_numbers, bit_idx >> 6)
        is_hot[is_hot] = self.words[positions[is_hot]] >> (bit_idx[is_hot] & 63) & 1
        return is_hot


def _collect_window_stats(texts_df: DataFrame, windows: WindowConfig) -> _WindowStats:
    """Count all windows and detect hot minimisers, those that would each fill a tenth of a bucket.

    Each block rounds small counts to one sampling unit or to zero, using unbiased hash-based sampling. Few counts are
    shuffled, yet a minimiser's total still accumulates across blocks however rare it is in each.
    """
    hot_threshold = windows.bucket_windows // 10
    sample_unit = max(hot_threshold // _HOT_KEY_SAMPLE_THRESHOLD, 1)

    def sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in windows.blocks(batches):
            words = TextBatch.of(block["text"]).words()
            text_idx, _, minimisers = windows.minimisers(words, words.hashes())
            run_starts = np.flatnonzero(run_start_mask(text_idx, minimisers))
            keys, codes = np.unique(minimisers[run_starts], return_inverse=True)
            totals = np.bincount(
                codes, np.diff(run_starts, append=len(text_idx))
            ).astype(np.int64)
            salt = mix64(
                np.append(keys, block["doc_id"].to_numpy().view(np.uint64))
            ).sum()
            is_sampled = mix64(keys ^ salt) % sample_unit < totals
            yield pa.record_batch(
                {
                    "minimiser": np.append(
                        keys[is_sampled].astype(np.int64), _TOTAL_COUNT_KEY
                    ),
                    "n": np.append(
                        np.maximum(totals[is_sampled], sample_unit), len(text_idx)
                    ),
                }
            )

    counts_df = (
        texts_df.mapInArrow(sample_counts, "minimiser long, n long")
        .groupBy("minimiser")
        .agg(F.sum("n").alias("n"))
    )
    bit_idx = (col("minimiser") % _HOT_KEY_BITMAP_BITS).cast("int")
    by_word = counts_df.filter(col("n") > hot_threshold).groupBy(
        shiftright(bit_idx, 6).alias("number")
    )
    bitmap = by_word.agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit_idx)), F.sum("n")
    ).toArrow()
    word_idx, bitmap_words, sums = (
        column.to_numpy() for column in bitmap.sort_by("number").columns
    )
    return _WindowStats(
        int(sums[word_idx == _TOTAL_COUNT_KEY].sum()), word_idx, bitmap_words
    )


def _extract_super_kmers(
    block: pa.RecordBatch,
    windows: WindowConfig,
    stats: _WindowStats,
    n_buckets: int,
    bucket_range: range,
) -> tuple[np.ndarray, list]:
    """Return the block's runs of windows sharing a minimiser in ``bucket_range``, and their space-joined words."""
    words = TextBatch.of(TextBatch.of(block["text"]).words().joined()).words()
    hashes = words.hashes()
    text_idx, window_starts, minimisers = windows.minimisers(words, hashes)
    is_hot = stats.is_crowded(minimisers)
    minimisers[is_hot] = rolling_hashes(hashes, windows.words)[window_starts[is_hot]]

    run_starts = np.flatnonzero(run_start_mask(text_idx, minimisers))
    runs = np.zeros(len(run_starts), _RUN_DTYPE)
    runs["doc_id"], runs["content"] = (
        block[name].to_numpy()[text_idx[run_starts]] for name in ("doc_id", "content")
    )
    runs["start"] = window_starts[run_starts] - words.offsets[text_idx[run_starts]]
    runs["size"] = np.diff(run_starts, append=len(text_idx))
    runs["bucket"] = mix64(minimisers[run_starts]) % n_buckets
    in_range = (bucket_range.start <= runs["bucket"]) & (
        runs["bucket"] < bucket_range.stop
    )
    return runs[in_range], words.stretches(
        window_starts[run_starts[in_range]], runs["size"][in_range] + windows.words - 1
    )


def _flag_known_duplicates(runs: np.ndarray, strings: list[bytes]) -> np.ndarray:
    """Flag super-k-mers that also occur in an earlier document in this batch, so all their windows are duplicates."""
    codes = pa.array(strings, pa.large_binary()).dictionary_encode().indices.to_numpy()
    min_doc_ids = np.full(len(runs), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, np.ascontiguousarray(runs["doc_id"]))
    return runs["doc_id"] > min_doc_ids[codes]


def _merged(runs: np.ndarray) -> np.ndarray:
    """Merge consecutive runs that are contiguous within a document."""
    is_start = run_start_mask(runs["doc_id"], runs["content"])
    is_start[1:] |= runs["start"][1:] != runs["start"][:-1] + runs["size"][:-1]
    merged = runs[is_start]
    merged["size"] = np.add.reduceat(runs["size"], np.flatnonzero(is_start))
    return merged


def _route_super_kmers(
    block: pa.RecordBatch,
    windows: WindowConfig,
    stats: _WindowStats,
    n_buckets: int,
    bucket_range: range,
) -> tuple[np.ndarray, list]:
    """Route a block's super-k-mers for one pass. Known duplicates omit their words and go to any bucket in the range.

    A window's pass depends only on its minimiser, so block boundaries may differ between passes.
    """
    runs, strings = _extract_super_kmers(block, windows, stats, n_buckets, bucket_range)
    is_duplicate = _flag_known_duplicates(runs, strings)
    duplicates = _merged(runs[is_duplicate])
    duplicates["bucket"] = bucket_range.start + mix64(
        duplicates["doc_id"].astype(np.uint64)
    ) % len(bucket_range)
    return np.append(runs[~is_duplicate], duplicates), [
        *compress(strings, ~is_duplicate),
        *[b""] * len(duplicates),
    ]


def _pack_payloads(
    runs: np.ndarray, strings: list[bytes], range_size: int, salt: int
) -> pa.RecordBatch:
    """Compress one payload per range of ``range_size`` buckets. ``salt`` picks the destination within each range."""
    order = np.argsort(runs["bucket"] // range_size, kind="stable")
    runs, strings = runs[order], np.array(strings, object)[order].tolist()
    destinations = runs["bucket"] // range_size * range_size + salt % range_size

    starts = np.flatnonzero(run_start_mask(destinations))
    slices = [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(runs)])]
    zstd_compress = zstandard.ZstdCompressor(level=1).compress
    run_bytes = runs.view(np.uint8).reshape(-1, _RUN_DTYPE.itemsize)
    return pa.record_batch(
        {
            "stop": destinations[starts],
            "runs": pa.array(
                [zstd_compress(run_bytes[rows].T.tobytes()) for rows in slices],
                pa.binary(),
            ),
            "words": pa.array(
                [zstd_compress(b"\n".join(strings[rows])) for rows in slices],
                pa.binary(),
            ),
        }
    )


def _group_by_destination(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[_Payload]]]:
    payloads = (
        tuple(value.as_py() for value in row)
        for batch in batches
        for row in zip(*batch.columns)
    )
    return groupby(payloads, itemgetter(0))


def _unpack_payloads(
    payloads: Iterable[_Payload], batch_size: int
) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Decompress payloads into batches of about ``batch_size`` super-k-mers."""
    zstd_decompress = zstandard.ZstdDecompressor().decompress
    run_buffers = []
    strings = []
    for _, packed_runs, packed_words in payloads:
        if len(strings) >= batch_size:
            yield np.frombuffer(b"".join(run_buffers), _RUN_DTYPE), strings
            run_buffers, strings = [], []
        run_buffers.append(
            np.frombuffer(zstd_decompress(packed_runs), np.uint8)
            .reshape(_RUN_DTYPE.itemsize, -1)
            .T.tobytes()
        )
        strings += zstd_decompress(packed_words).split(b"\n")
    yield np.frombuffer(b"".join(run_buffers), _RUN_DTYPE), strings


def _shuffle_to_buckets(
    texts_df: DataFrame, windows: WindowConfig, stats: _WindowStats
) -> Iterator[DataFrame]:
    """Yield each pass's super-k-mer payloads, partitioned and sorted by their final ``stop``, which is their bucket."""
    target_buckets = stats.total // windows.bucket_windows + 1
    n_stages = next(
        n_stages
        for n_stages in count(1)
        if max(windows.fan_out, 2) ** n_stages >= target_buckets
    )
    radix = math.ceil(target_buckets ** (1 / n_stages))
    first_range_size = radix ** (n_stages - 1)
    default_partitions = int(
        texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(
        min(default_partitions, target_buckets),
        min(target_buckets // n_stages // _BUCKETS_PER_TASK, _MAX_TASKS),
    )

    def route_blocks(
        bucket_range: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for block in windows.blocks(batches):
            salt = int(mix64(block["doc_id"].to_numpy().view(np.uint64)).sum())
            yield _pack_payloads(
                *_route_super_kmers(
                    block, windows, stats, radix**n_stages, bucket_range
                ),
                first_range_size,
                salt,
            )

    def reroute_payloads(
        range_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for destination, payloads in _group_by_destination(batches):
            yield from (
                _pack_payloads(*chunk, range_size, destination)
                for chunk in _unpack_payloads(payloads, windows.bucket_windows)
            )

    bounds = sorted(
        {
            radix * pass_idx // n_stages * first_range_size
            for pass_idx in range(n_stages + 1)
        }
    )
    for bucket_range in map(range, bounds, bounds[1:]):
        # Routing depends on the block, so sort to make sure a retried task produces the same blocks.
        df = texts_df.sortWithinPartitions("doc_id", "content")
        for stage in (
            partial(route_blocks, bucket_range),
            *(
                partial(reroute_payloads, radix**level)
                for level in reversed(range(n_stages - 1))
            ),
        ):
            df = (
                df.mapInArrow(stage, _PAYLOAD_SCHEMA)
                .repartitionById(n_partitions, "stop")
                .sortWithinPartitions("stop")
            )
        yield df


def _find_duplicate_windows(
    runs: np.ndarray, strings: list[bytes], window_size: int
) -> np.ndarray:
    """Return the windows in these super-k-mers that also occur in a document with a smaller id."""
    words = TextBatch.of(pa.array(strings, pa.large_binary())).words()
    run_idx = np.repeat(np.arange(len(runs)), runs["size"])
    window_starts = concat_ranges(words.offsets[:-1], runs["size"])

    # A unique hash implies a unique window. Rank the rest by their bytes so hash collisions cannot cause false matches.
    candidate_idx = np.flatnonzero(
        duplicate_mask(rolling_hashes(words.hashes(), window_size)[window_starts])
    )
    run_idx = run_idx[candidate_idx]
    window_starts = window_starts[candidate_idx]
    candidates = runs[run_idx]
    candidates["start"] += window_starts - words.offsets[run_idx]
    candidates["size"] = 1
    ranks = pc.rank(
        pa.array(words.stretches(window_starts, window_size), pa.large_binary()),
        tiebreaker="dense",
    ).to_numpy()
    min_doc_ids = np.full(len(candidates) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, ranks, np.ascontiguousarray(candidates["doc_id"]))
    return _merged(candidates[candidates["doc_id"] > min_doc_ids[ranks]])


def _find_bucket_duplicates(
    payloads: Iterable[_Payload], windows: WindowConfig
) -> Iterator[np.ndarray]:
    """Yield the runs of duplicate windows in one bucket's payloads.

    Only the earliest document's copies of a super-k-mer stay in memory, and hot-key handling bounds the distinct count.
    """
    runs, strings = np.zeros(0, _RUN_DTYPE), []
    for batch_runs, batch_strings in _unpack_payloads(payloads, windows.bucket_windows):
        # Duplicate input rows produce identical runs, so deduplicate them.
        runs, unique_idx = np.unique(runs, return_index=True)
        runs, strings = np.append(runs, batch_runs), [
            *(strings[i] for i in unique_idx),
            *batch_strings,
        ]
        is_duplicate = _flag_known_duplicates(runs, strings) | ~np.fromiter(
            map(bool, strings), bool
        )
        yield _merged(runs[is_duplicate])
        runs, strings = runs[~is_duplicate], list(compress(strings, ~is_duplicate))
    yield _find_duplicate_windows(runs, strings, windows.words)


def _document_key_columns() -> list[Column]:
    return [col("doc_id").cast("long"), F.hash("text").alias("content")]


def _find_duplicate_spans(
    docs: DataFrame,
    windows: WindowConfig,
    materialize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the word-index ``spans`` to remove from each affected document. Document length bounds the span count."""
    texts_df = docs.filter("doc_id IS NOT NULL").select(
        *_document_key_columns(), "text"
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, payloads in _group_by_destination(batches):
            for runs in _find_bucket_duplicates(payloads, windows):
                yield pa.record_batch(
                    {
                        name: np.ascontiguousarray(runs[name])
                        for name, _ in _LOCATION_FIELDS
                    }
                )

    pass_dfs = _shuffle_to_buckets(
        texts_df, windows, _collect_window_stats(texts_df.drop("content"), windows)
    )
    *earlier_dfs, last_df = (
        df.mapInArrow(find_duplicates, "doc_id long, content int, start int, size int")
        for df in pass_dfs
    )
    runs_df = reduce(DataFrame.union, map(materialize, earlier_dfs), last_df)
    span = struct(
        "start", (col("start") + col("size") + (windows.words - 1)).alias("end")
    )
    return runs_df.groupBy("doc_id", "content").agg(collect_set(span).alias("spans"))


def _remove_spans(strings: pa.Array, spans: pa.Array) -> pa.Array:
    results = []
    for rows in iter_chunk_slices(strings):
        words, bounds = TextBatch.of(strings[rows]).words(), spans[rows].flatten()
        word_offsets = np.repeat(
            words.offsets[:-1], spans[rows].value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = (
            word_offsets + bounds.field(name).to_numpy() for name in ("start", "end")
        )
        is_removed = interval_mask(starts, ends, len(words.starts))
        n_removed = np.diff(np.searchsorted(np.flatnonzero(is_removed), words.offsets))
        results.append(
            make_struct_array(
                n_words=words.counts(),
                n_removed=n_removed,
                kept_text=words.joined(~is_removed),
            )
        )
    return pa.concat_arrays(results)


def remove_repeated_passages(
    docs: DataFrame, windows: WindowConfig = WindowConfig()
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed`` and ``kept_text``, the remaining words joined by one space. Words are compared
    without normalisation and windows are matched against the original input. Duplicates within a document, or between
    rows sharing an id, are kept. Nothing is removed from null texts or texts shorter than a window, and rows with a
    null id are excluded from matching.
    """
    with workspace(docs.sparkSession) as materialize:
        spans_df = write_scratch_table(
            _find_duplicate_spans(docs, windows, materialize)
        )
    keyed_df = docs.drop("n_words", "n_removed", "kept_text").select(
        *_document_key_columns(), struct("*").alias("row")
    )
    result_col = arrow_udf(
        _remove_spans, "n_words long, n_removed long, kept_text string"
    )("row.text", "spans")
    return keyed_df.join(spans_df, ["doc_id", "content"], "left").select(
        "row.*", inline(array(result_col))
    )
