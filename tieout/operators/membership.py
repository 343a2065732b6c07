"""A distributed Bloom filter stored as a table, so it has no size limit and need not be collected on one machine.

Each key sets several bits in a single 64-bit word, so building the filter is an aggregation and probing it is an
equi-join. The filter uses less than three bytes per key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    left,
    length,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from tieout.operators.joins import lookup_join

MAX_BROADCAST_WORDS = 2_000_000
BLOOM_FILTER_THRESHOLD_KEY = (
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold"
)

_UNKNOWN_SIZE = 1 << 60
_SUFFIX_CHARS = 3

# Together these give a false positive rate of about 0.2%.
_KEYS_PER_WORD = 3
_BITS_PER_KEY = 7


def _bloom_bitmask(key: Column) -> Column:
    """Build the key's bitmask, taking each bit position from a six-bit slice of a single hash."""
    key_hash = xxhash64(lit(1), key)
    shifts = (
        shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_KEY)
    )
    return reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), shift) for shift in shifts),
    )


def _probe_bloom_filter(
    df: DataFrame, key: Column, known_df: DataFrame, num_words: int, broadcast: bool
) -> DataFrame:
    """Build a Bloom filter from the only column of ``known_df`` and flag possible key matches in ``_passes``."""

    def get_word_index(value: Column) -> Column:
        return pmod(xxhash64(value), lit(num_words))

    bloom_df = known_df.groupBy(get_word_index(known_df[0]).alias("_word")).agg(
        bit_or(_bloom_bitmask(known_df[0])).alias("_set")
    )
    if broadcast:
        bloom_df = F.broadcast(bloom_df)
    joined_df = lookup_join(
        df.withColumn("_word", get_word_index(key)), bloom_df, ["_word"], "left"
    )
    return joined_df.withColumn(
        "_passes",
        _bloom_bitmask(key).bitwiseAND(bitwise_not(coalesce("_set", lit(0)))) == 0,
    )


def filter_definitely_absent(
    df: DataFrame,
    known_df: DataFrame,
    key: str,
    capacity: int,
    max_broadcast: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Return rows whose key is definitely absent from ``known_df``, which holds at most ``capacity`` keys.

    False positives omit a few absent rows. ``df`` is not shuffled if the filter is small enough to broadcast.
    """
    num_words = capacity // _KEYS_PER_WORD + 1024
    probed_df = _probe_bloom_filter(
        df, col(key), known_df.select(key), num_words, num_words <= max_broadcast
    )
    return probed_df.filter("NOT _passes").select(*df.columns)


def should_use_bloom_filter(df: DataFrame) -> bool:
    """Return whether ``df`` has a known size estimate that meets Spark's runtime Bloom filter threshold."""
    spark = df.sparkSession
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        parse_bytes(spark.conf.get(BLOOM_FILTER_THRESHOLD_KEY))
        <= size_bytes
        < _UNKNOWN_SIZE
    )


def prefilter_by_known_ids(
    df: DataFrame, key: str, known_df: DataFrame, known_key: str
) -> DataFrame:
    """Keep rows whose ID, as a string, matches one in ``known_df`` ignoring the suffix, plus a few false positives.

    Spark's runtime Bloom filter only handles a few million keys. This one stores ID prefixes, so sequential IDs
    share entries and billions of them fit in its fixed size. Too many non-sequential IDs only raise the false
    positive rate. ``df`` is not shuffled.
    """

    def get_id_prefix(id_col: str) -> Column:
        text = col(id_col).cast("string")
        return left(text, length(text) - _SUFFIX_CHARS)

    probed_df = _probe_bloom_filter(
        df,
        get_id_prefix(key),
        known_df.select(get_id_prefix(known_key)),
        MAX_BROADCAST_WORDS,
        broadcast=True,
    )
    return probed_df.filter("_passes").select(*df.columns)
