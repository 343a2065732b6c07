"""Stored tables clustered by key, so that selective lookups read only a few files.

Each version is sorted by its key and split into part files, whose key ranges are recorded in a manifest. With
sequential ids, such as journal numbers and event ids, one batch's keys fall into few files; hashing would spread them
over all files. A version of n rows has on the order of sqrt(n) files, so both the files and the manifest stay small.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    substring,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tieout.operators.joins import lookup_join
from tieout.sources.files import (
    STRICT_READ_OPTIONS,
    Folder,
    list_input_files,
    literal_path,
)
from tieout.sources.layouts import TableSpec
from tieout.sources.store import KeyedTable, StoredTable

# Versions are compacted in groups of this size, which keeps a table fast to open after any number of appends.
MERGE_EVERY = 8

MIN_PART_ROWS = 4096

_PART_ROWS_PER_ROOT = 16
_KEY_BYTES = 32
_PARTS_FILE = "_parts.json"


class PartFile(NamedTuple):
    """A data file with its row count and the minimum and maximum ``_clustering_position`` of its keys."""

    path: str
    rows: int
    low: str
    high: str


def _clustering_position(key: Column) -> Column:
    """Encode a key's sort position as a short ASCII string. Collisions only cause keys to be read together."""
    return F.hex(
        substring(coalesce(key.cast("string"), lit("")).cast("binary"), 1, _KEY_BYTES)
    )


def _prune_parts(parts: Sequence[PartFile], positions_df: DataFrame) -> list[PartFile]:
    """Return the part files whose key range contains any of the positions.

    The ranges are sent to the executors, and only the matching part indices are collected.
    """
    position_dtype = f"S{2 * _KEY_BYTES}"
    lows, highs = np.array([(part.low, part.high) for part in parts], position_dtype).T

    def find_matching_parts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        has_match = np.zeros(len(lows), bool)
        for batch in batches:
            positions = np.sort(
                batch[0].to_numpy(zero_copy_only=False).astype(position_dtype)
            )
            has_match |= np.searchsorted(positions, lows) < np.searchsorted(
                positions, highs, side="right"
            )
        yield pa.record_batch({"part": np.flatnonzero(has_match)})

    return sorted(
        parts[row.part]
        for row in positions_df.mapInArrow(find_matching_parts, "part long")
        .distinct()
        .collect()
    )


class ClusteredTable(StoredTable):
    """A stored table clustered by ``key``. Null is a valid key, and a hot key can span many part files.

    The optional ``merge`` function reduces rows during compaction. Its input includes the ``version`` column.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        merge_every: int = MERGE_EVERY,
    ):
        super().__init__(spark, location, schema, merge_every=merge_every)
        self._key, self._merge = key, merge
        self._known_parts: dict[str, list[PartFile]] = {}

    def parts(self) -> list[PartFile]:
        """Return the part files of the current versions."""
        self._known_parts = {
            path: self._known_parts.get(path) or self._listed(path)
            for path in self.current_paths()
        }
        return [part for parts in self._known_parts.values() for part in parts]

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read all rows, with their ``version``, from the part files that may contain any of the given keys."""
        parts = self.parts()
        if sum(part.rows for part in parts) > MIN_PART_ROWS:
            parts = _prune_parts(
                parts, keys.select(_clustering_position(col(self._key)))
            )
        return self._scan([part.path for part in parts])

    def _listed(self, path: str) -> list[PartFile]:
        manifest = json.loads(Folder(self.spark, path).read_text(_PARTS_FILE))
        return [PartFile(f"{path}/{name}", *stats) for name, *stats in manifest]

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        return self._merge(versions_df) if self._merge else versions_df

    def _write(
        self, df: DataFrame, label: str, since: int | None, metadata: dict
    ) -> None:
        typed_df = df.to(self.schema)
        position = _clustering_position(col(self._key))
        row_count = typed_df.count()
        rows_per_file = max(MIN_PART_ROWS, _PART_ROWS_PER_ROOT * math.isqrt(row_count))
        with self.new_version(label, since) as staged:
            # Sorting by the string matches the position order and avoids re-encoding the key for every comparison.
            sorted_df = typed_df.orderBy(
                col(self._key).cast("string"), xxhash64(*typed_df.columns)
            )
            sorted_df.write.options(maxRecordsPerFile=rows_per_file).parquet(
                staged.path
            )
            files_df = self._scan([staged.path]).select(
                "_metadata.file_name", position.alias("position")
            )
            manifest = (
                files_df.groupBy("file_name")
                .agg(count("*"), F.min("position"), F.max("position"))
                .collect()
            )
            Folder(self.spark, staged.path).create_text(
                _PARTS_FILE, json.dumps(sorted(manifest))
            )
            staged.facts.update(metadata, rows=row_count)


class ClusteredKeyedTable(KeyedTable):
    """A keyed table for frequent small upserts, clustered by one key column so upserts and lookups avoid full scans.

    It uses tiered compaction instead of periodic full rewrites.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        cluster_by: str,
        merge_every: int = MERGE_EVERY,
    ):
        super().__init__(spark, location, schema, keys, compact_after=None)
        self.versions = ClusteredTable(
            spark, location, self.versions.schema, cluster_by, self._latest, merge_every
        )

    def find(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the given keys. Duplicate lookup keys do not produce duplicate rows."""
        keys = lookup_df.select(*self._keys)
        return self._present(
            self._latest(
                lookup_join(
                    self.versions.read_around(keys), keys, self._keys, "left_semi"
                )
            )
        )


def _get_file_fingerprints(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Return each file's ``uri``, ``modified`` time and fingerprint (``stamp``) without reading its content."""
    files_df = (
        spark.read.format("binaryFile")
        .options(**STRICT_READ_OPTIONS)
        .load([literal_path(uri) for uri in files])
    )
    uri = col("_metadata.file_path")
    modified = unix_micros("modificationTime")
    fingerprint = xxhash64(uri, modified, "length")
    return files_df.select(
        uri.alias("uri"), modified.alias("modified"), fingerprint.alias("stamp")
    )


def clustered_copy(
    spark: SparkSession,
    table: TableSpec,
    path: str,
    location: str,
    key: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> ClusteredTable:
    """Refresh and return a clustered copy of a source table.

    If files have only been added since the last call, they are loaded incrementally, so ``transform`` must be valid for
    any subset of the rows. A modified or deleted file triggers a full rebuild. If nothing changed, no rows are read.
    """
    source_df = table.read(spark, path)
    target = ClusteredTable(
        spark, location, transform(source_df).schema.toNullable(), key
    )
    previous_metadata = target.facts() or {}
    is_known = col("modified") <= lit(previous_metadata.get("newest"))
    summary = (
        _get_file_fingerprints(spark, list_input_files(source_df))
        .agg(
            zeroifnull(bit_xor("stamp")).alias("digest"),
            F.max("modified").alias("newest"),
            bit_xor(when(is_known, col("stamp"))).alias("known_digest"),
            collect_list(when(~is_known, col("uri"))).alias("added"),
        )
        .first()
    )
    if summary.digest != previous_metadata.get("digest"):
        label = f"refresh-{len(target.commits())}"
        metadata = {"digest": summary.digest, "newest": summary.newest}
        if previous_metadata and summary.known_digest == previous_metadata["digest"]:
            target.append(
                transform(table.read_files(spark, summary.added, path)),
                label,
                **metadata,
            )
        else:
            target.replace(transform(source_df), label, **metadata)
    return target
