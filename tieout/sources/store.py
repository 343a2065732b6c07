"""Versioned result tables with atomic commits, built on plain Parquet.

Every write goes to a new ``version=N`` folder and becomes visible only once its commit file exists in ``_commits``.
A job that fails mid-write therefore leaves the previous result intact, and a job may read a table while it writes the
table's next version. Nothing is overwritten or deleted. Concurrent writers to the same folder are not supported.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, struct
from pyspark.sql.types import BooleanType, StructType

from tieout.scope import Scope
from tieout.sources.files import STRICT_READ_OPTIONS, Folder
from tieout.sources.schemas import INTEGER, schema_of
from tieout.sources.tables import empty_table

log = logging.getLogger(__name__)

# Tombstone column that marks a key as deleted in ``KeyedTable.upsert``.
REMOVED = "removed"

_SCOPE_FILE = "_scope.json"


def bind_folder_to_scope(spark: SparkSession, location: str, scope: Scope) -> str:
    """Record a folder's scope on first use, validate it on later uses, and return the folder's path.

    A resumable job skips completed work, so resuming with a different scope would silently mix two results.
    """
    folder = Folder(spark, location)
    requested_scope = scope.describe()
    if _SCOPE_FILE not in folder.names():
        folder.create_text(_SCOPE_FILE, json.dumps(requested_scope))
    elif (stored_scope := json.loads(folder.read_text(_SCOPE_FILE))) != requested_scope:
        raise ValueError(f"{location} was started with another scope: {stored_scope}")
    return location


def read_bound_scope(spark: SparkSession, location: str) -> Scope:
    """Read the scope that a folder is bound to."""
    folder = Folder(spark, location)
    if _SCOPE_FILE not in folder.names():
        raise FileNotFoundError(f"nothing was started in {location}")
    return Scope.from_description(json.loads(folder.read_text(_SCOPE_FILE)))


@dataclass(frozen=True)
class Commit:
    """A committed write. It supersedes versions from ``since`` onward: all if 0, none if equal to ``version``."""

    version: int
    since: int
    label: str

    @property
    def file_name(self) -> str:
        kind = {0: "full", self.version: "part"}.get(self.since, self.since)
        return f"{self.version:08d}.{kind}.{quote(self.label, safe='')}.json"

    @classmethod
    def from_file_name(cls, name: str) -> Commit:
        version, kind, label = name.removesuffix(".json").split(".", 2)
        return cls(
            int(version),
            int({"full": 0, "part": version}.get(kind, kind)),
            unquote(label),
        )


@dataclass(frozen=True)
class PendingVersion:
    """An uncommitted version: its output path and the metadata to record on commit."""

    path: str
    facts: dict = field(default_factory=dict)


class VersionedFolder:
    """A folder of immutable versions, in any file format."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._commits = Folder(spark, f"{location}/_commits")

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [Commit.from_file_name(name) for name in self._commits.names()]

    def is_written(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.commits())

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists, so that callers can make writes idempotent."""
        return any(commit.label == label for commit in self.commits())

    def facts(self) -> dict | None:
        """Return the latest commit's metadata, or ``None`` if there are no commits."""
        commits = self.commits()
        return (
            json.loads(self._commits.read_text(commits[-1].file_name))
            if commits
            else None
        )

    def current_paths(self) -> list[str]:
        """Return the paths in the current snapshot: all committed versions that have not been superseded."""
        active_versions = []
        for commit in self.commits():
            active_versions = [
                *(version for version in active_versions if version < commit.since),
                commit.version,
            ]
        return [self._path(version) for version in active_versions]

    def superseded_paths(self) -> list[str]:
        """Return the paths of superseded and abandoned versions, which a retention policy may delete."""
        latest_version = max((commit.version for commit in self.commits()), default=0)
        active_paths = set(self.current_paths())
        older_paths = (
            self._path(version)
            for version in self._started_versions()
            if version < latest_version
        )
        return [path for path in older_paths if path not in active_paths]

    @contextmanager
    def new_version(
        self, label: str = "write", since: int | None = 0
    ) -> Iterator[PendingVersion]:
        """Yield a pending version to write to, and commit it unless the block raises.

        The commit supersedes versions from ``since`` onward, or none if ``since`` is ``None``.
        """
        version = 1 + max(
            [
                0,
                *self._started_versions(),
                *(commit.version for commit in self.commits()),
            ]
        )
        pending = PendingVersion(self._path(version))
        yield pending
        commit = Commit(version, version if since is None else since, label)
        self._commits.create_text(commit.file_name, json.dumps(pending.facts))
        log.info("committed %s %s", pending.path, pending.facts)

    def _started_versions(self) -> list[int]:
        names = Folder(self.spark, self.location).names()
        return sorted(
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        )

    def _path(self, version: int) -> str:
        return f"{self.location}/version={version}"


class StoredTable(VersionedFolder):
    """A Parquet table with a declared schema. Each write records its row count as ``rows`` in the commit metadata.

    Setting ``merge_every`` to n enables tiered compaction: every n-th append is merged with the previous n - 1, every
    n-th merge with the previous merges, and so on. Read and write amplification then grow only logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        merge_every: int = 0,
    ):
        super().__init__(spark, location)
        self._merge_every = merge_every
        self.schema = schema
        self._partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if nothing has been committed."""
        return self.read_with_versions().select(*self.schema.names)

    def read_with_versions(self) -> DataFrame:
        """Read the current snapshot, including the ``version`` that wrote each row."""
        return self._scan(self.current_paths())

    def read_labelled(self, label: str) -> DataFrame:
        """Read the rows written by the latest commit with this label."""
        paths = [
            self._path(commit.version)
            for commit in self.commits()
            if commit.label == label
        ]
        return self._scan(paths[-1:]).select(*self.schema.names)

    def replace(
        self, rows: DataFrame, label: str = "write", **metadata: object
    ) -> None:
        """Replace the table's contents with ``rows``, even if it is empty."""
        self._write(rows, label, 0, metadata)

    def append(self, rows: DataFrame, label: str, **metadata: object) -> None:
        """Append rows, unless a commit with this label already exists."""
        commits, merge_span = self.commits(), 1
        if any(commit.label == label for commit in commits):
            return
        while (
            self._merge_every > 1
            and (len(commits) + 1) % (merge_span * self._merge_every) == 0
        ):
            merge_span *= self._merge_every
        since = commits[1 - merge_span].version if merge_span > 1 else None
        if since:
            new_df = rows.to(self.schema).withColumn(
                "version", lit(commits[-1].version + 1)
            )
            rows = self._merged(
                new_df.unionByName(
                    self.read_with_versions().filter(col("version") >= since)
                )
            )
        self._write(rows, label, since, metadata)

    def compact(self) -> None:
        """Rewrite the current snapshot as a single version to speed up reads after many small appends."""
        self.replace(self.read().hint("rebalance", *self._partition_by), "compaction")

    def _merged(self, versioned_df: DataFrame) -> DataFrame:
        return versioned_df.drop("version").hint("rebalance", *self._partition_by)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = schema_of(self.schema, version=INTEGER)
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .options(basePath=self.location, **STRICT_READ_OPTIONS)
            .parquet(*paths)
        )

    def _write(
        self, rows: DataFrame, label: str, since: int | None, metadata: dict
    ) -> None:
        observation = Observation()
        typed_df = rows.to(self.schema).observe(
            observation, count(lit(1)).alias("rows")
        )
        with self.new_version(label, since) as pending:
            typed_df.write.parquet(pending.path, partitionBy=self._partition_by)
            pending.facts.update(metadata, **observation.get)


class KeyedTable:
    """A merge-on-read table with one row per key. Null is a valid key value.

    An upsert writes only the changed rows, and reads return the latest row for each key. The table is compacted
    every ``compact_after`` upserts to keep reads fast.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int | None = 16,
    ):
        self.versions = StoredTable(
            spark, location, schema_of(schema, **{REMOVED: BooleanType()})
        )
        self._columns = schema.names
        self._keys = list(keys)
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        df = self.versions.read_with_versions()
        return self._present(
            self._latest(df) if len(self.versions.current_paths()) > 1 else df
        )

    def upsert(self, changes_df: DataFrame, label: str, **metadata: object) -> None:
        """Insert or replace one row per key, unless a commit with this label already exists.

        Rows whose optional ``removed`` column is true are tombstones that delete their key.
        """
        if self.versions.has(label):
            return
        if REMOVED not in changes_df.columns:
            changes_df = changes_df.withColumn(REMOVED, lit(False))
        if (
            self._compact_after is None
            or len(self.versions.current_paths()) < self._compact_after
        ):
            self.versions.append(changes_df, label, **metadata)
        else:
            new_df = changes_df.withColumn(
                "version", lit(self.versions.commits()[-1].version + 1)
            )
            existing_df = self.versions.read_with_versions()
            merged_df = self._latest(
                existing_df.unionByName(new_df.select(*existing_df.columns))
            )
            self.versions.replace(merged_df.filter(~col(REMOVED)), label, **metadata)

    def _present(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.filter(~col(REMOVED)).select(*self._columns)

    def _latest(self, rows: DataFrame) -> DataFrame:
        value_cols = [
            name for name in self.versions.schema.names if name not in self._keys
        ]
        latest_df = rows.groupBy(*self._keys).agg(
            max_by(struct(*value_cols), "version").alias("latest")
        )
        return latest_df.select(*self._keys, "latest.*")
