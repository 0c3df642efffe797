"""Base classes for streaming jobs with an output table, a checkpoint and exactly-once writes.

Jobs use neither watermarks nor Spark's state store. All state is kept in their tables, so results
don't depend on file arrival order or micro-batch boundaries.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cinetally.sources.filesystem import join_path
from cinetally.sources.keyed_table import KeyedTable
from cinetally.sources.tables import create_empty_table


class StreamJob(ABC):
    """A streaming query that writes to `<path>/table` and resumes from `<path>/checkpoint`."""

    schema: ClassVar[str]

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._table_path = join_path(path, "table")
        self._checkpoint_path = join_path(path, "checkpoint")

    def start(self, stream_df: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that processes one micro-batch per `interval` until it is stopped."""
        writer = self._writer(stream_df).trigger(processingTime=interval)
        return writer.start(checkpointLocation=self._checkpoint_path)

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        writer = self._writer(stream_df).trigger(availableNow=True)
        writer.start(checkpointLocation=self._checkpoint_path).awaitTermination()

    def read(self) -> DataFrame:
        """Read the output table."""
        return self._spark.read.schema(self.schema).parquet(self._table_path)

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and configure its sink."""

    def _each_batch(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Build a sink that calls `write_batch` with each micro-batch and its 1-based version.

        Adaptive query execution is disabled in the stream's own session. The union rebinds the
        batch to the job's session, so joins can use adaptive broadcasts and skew handling.
        """
        empty_df = create_empty_table(self._spark, stream_df.schema.toDDL())
        return stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: write_batch(
                empty_df.union(batch_df), batch_id + 1
            )
        )


class UpsertJob(StreamJob):
    """A job that upserts each micro-batch into a keyed table.

    Each batch writes its own table version, making retries idempotent. If Spark replays a batch
    after a restart, it is skipped if already committed; an uncommitted attempt was never visible.
    """

    keys: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._table = KeyedTable(spark, self._table_path, self.schema, self.keys)

    def read(self) -> DataFrame:
        return self._table.read()

    def _initial_rows(self) -> DataFrame | None:
        """Return the rows that seed the table before the first batch, if any."""
        return None

    @abstractmethod
    def _reduce(self, batch_df: DataFrame, version: int) -> DataFrame:
        """Reduce a micro-batch to the changes to merge into the table."""

    @abstractmethod
    def _merge(self, changes_df: DataFrame) -> DataFrame:
        """Merge the changes with the stored rows for their keys and return the rows to upsert."""

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        self._table.create(self._initial_rows())
        return self._each_batch(stream_df, self._upsert)

    def _upsert(self, batch_df: DataFrame, version: int) -> None:
        stored_version = self._table.version()
        if version < stored_version:
            raise ValueError(
                f"{self._checkpoint_path} is older than {self._table_path}"
            )
        if version == stored_version:
            return
        changes_df = self._reduce(batch_df, version).persist()
        try:
            self._table.upsert(self._merge(changes_df), version)
        finally:
            changes_df.unpersist()
