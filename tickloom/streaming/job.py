"""Base classes for streaming jobs, with shared checkpoint, trigger and state store setup."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.session import get_expected_parallelism
from tickloom.sources.streams import file_stream, replay_in_order
from tickloom.sources.tables import Table
from tickloom.storage import folders

# Starting seq for rows carried over from earlier batches. It makes them sort first even if a
# slower collector's file contains a seq lower than their original one.
MIN_SEQ = -(2**63)

# Use RocksDB because state that tracks every event must live on disk rather than on the heap.
_DEFAULT_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # With fallocate, every state partition, however small, reserves 4 MB of disk for a manifest.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


class StreamJob(ABC):
    """A streaming query that reads one stream per table in ``inputs`` and writes to ``folder``.

    Rerunning a job with the same folders resumes it from its checkpoint.
    """

    inputs: tuple[Table, ...]
    output_mode = "append"

    def __init__(
        self, spark: SparkSession, folder: str, checkpoint_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = str(folder)
        self.checkpoint_dir = str(checkpoint_dir or folders.child(folder, "checkpoint"))

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the input streams."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the output sink for the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output the job has written so far."""

    def streams_in(
        self, data_dir: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        """Create a file stream for each input table under ``data_dir``."""
        return [
            file_stream(self.spark, table, table.path_in(data_dir), files_per_batch)
            for table in self.inputs
        ]

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if omitted."""
        # A new checkpoint would restart batch ids at 0, reusing ids that count as already written.
        started_marker = folders.child(self.folder, "_started")
        if folders.exists(self.spark, started_marker) and not self._has_checkpoint():
            raise ValueError(
                f"{self.folder} is in use, but {self.checkpoint_dir} is no checkpoint"
            )

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.sink(self.transform(*streams).writeStream)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(**trigger)
        )
        with _stream_settings(self.spark):
            query = writer.start()
        folders.create_marker(self.spark, started_marker)
        return query

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the job's output."""
        self.start(*streams).awaitTermination()
        return self.read()

    def replay(self, df: DataFrame, min_batches: int = 2) -> Iterator[DataFrame]:
        """Replay stored rows with ``replay_in_order``, using the job's ``replay`` folder."""
        return replay_in_order(df, folders.child(self.folder, "replay"), min_batches)

    def drain_in_order(self, df: DataFrame) -> DataFrame:
        """Process the stored rows the job has not seen, in ``seq`` order, and return its output."""
        for stream in self.replay(df):
            self.start(stream).awaitTermination()
        return self.read()

    def batch_figures(self, batch_id: int) -> dict[str, int] | None:
        """Return a completed batch's metrics from the job's own tables, or None if unavailable."""
        return None

    def _has_checkpoint(self) -> bool:
        return folders.exists(
            self.spark, folders.child(self.checkpoint_dir, "metadata")
        )


class ForeachBatchJob(StreamJob):
    """A job that uses ``foreachBatch`` to write to several tables or to update existing rows.

    After a restart, an interrupted batch is passed to ``write_batch`` again with the same id, so
    that method must be idempotent.
    """

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.foreachBatch(self.write_batch)

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming settings to the session so a starting query inherits them."""
    settings = {
        name: spark.conf.get(name, None) or value
        for name, value in _DEFAULT_STREAM_SETTINGS.items()
    }
    # Batches are sized by core count, not total input size, and state partitions never coalesce.
    settings["spark.sql.shuffle.partitions"] = str(get_expected_parallelism(spark))
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
