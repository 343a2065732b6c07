"""Intermediate results, materialized to the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tieout.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tieout-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{_shared_folder(spark)}/tieout/{prefix}-{uuid.uuid4().hex}"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new scratch path."""
    return output_dir or new_scratch_folder(spark, "output")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning and row order."""
    _shared_folder(df.sparkSession)
    return df.checkpoint()


def _write_and_read_back(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = df.sparkSession
    df.write.parquet(path, mode="errorifexists", partitionBy=list(partition_by))
    Folder(spark, path).discard_on_exit()
    return spark.read.schema(df.schema).parquet(path)


def write_scratch_table(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize a DataFrame as a Parquet table that is deleted when the application exits.

    Unlike a checkpoint, this loses the row order, but it allows pruning and gives the planner accurate size statistics.
    """
    return _write_and_read_back(
        df, new_scratch_folder(df.sparkSession, "scratch"), partition_by
    )


def write_scratch_table_with_metrics(
    df: DataFrame, partition_by: Sequence[str] = (), **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write a scratch table and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return write_scratch_table(observed_df, partition_by), observation.get


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``write_scratch_table`` whose tables are deleted when the context exits.

    Within the context, Spark also cleans up each step's shuffle files once the step is written, so a multi-step job
    needs only the disk space of its largest step. Write the final result with ``write_scratch_table``.
    """
    folder = new_scratch_folder(spark, "workspace")
    cleanup_was_disabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "false"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield lambda df: _write_and_read_back(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        if cleanup_was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")
        Folder(spark, folder).discard()
