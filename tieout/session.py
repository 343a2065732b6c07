"""Spark session configuration and helpers for building and submitting jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache, wraps

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    # Let AQE split join partitions skewed by bulk journals, pooled accounts or placeholder references.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Without this, Spark averages shuffle block sizes above 2,000 partitions, which hides skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A batch runs many short queries, so reduce the per-query planning and compilation overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``SETTINGS``. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("tieout").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def built_once(build: Callable) -> Callable:
    """Memoize a function that builds column expressions, per Spark context.

    Building a large expression takes hundreds of JVM calls, which adds up across jobs and deliveries.
    """
    cached_build = cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results. Exceptions propagate to the caller."""
    if len(actions) == 1:
        return [actions[0]()]
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def build_concurrently(*builders: Callable[[], DataFrame]) -> list[DataFrame]:
    """Build independent plans concurrently, since each mostly waits on file listings, footer reads and Spark analysis."""
    return run_concurrently(SparkSession.active(), *builders)
