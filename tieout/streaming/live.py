"""Base class for live tables: query startup, checkpoint recovery and exactly-once micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.sources.tables import Tables
from tieout.streaming.feeds import StreamSources, read_micro_batch_tables

# Receives the new rows of each source table and the micro-batch's commit label, which makes writes idempotent.
MicroBatchHandler = Callable[[Tables, str], None]


@contextmanager
def cached(delivery: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse within the context. Unlike a scratch table, this leaves no files behind."""
    try:
        yield delivery.persist()
    finally:
        delivery.unpersist()


class LiveTable(ABC):
    """A stored table maintained by a streaming query. Restarting at the same location resumes from the checkpoint.

    An unreadable file fails the query before any of its micro-batch is written. Replace the file and restart.
    """

    follows: tuple[str, ...]

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""

    @abstractmethod
    def _intake(self, sources: StreamSources) -> MicroBatchHandler:
        """Run any setup the query needs and return its micro-batch handler."""

    def start(self, sources: StreamSources, **trigger: object) -> StreamingQuery:
        """Start the streaming query with optional trigger settings, such as ``processingTime="1 minute"``."""
        handler = self._intake(sources)

        def process_batch(files_df: DataFrame, batch_id: int) -> None:
            handler(
                read_micro_batch_tables(files_df, self.follows), f"delivery-{batch_id}"
            )

        writer = sources.inbox.follow(
            self.spark, self.follows
        ).writeStream.foreachBatch(process_batch)
        writer = writer.option("checkpointLocation", f"{self.location}/progress")
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, sources: StreamSources) -> DataFrame:
        """Process all available files, stop the query and return the table."""
        query = self.start(sources, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()
