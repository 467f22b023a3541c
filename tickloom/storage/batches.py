"""Tables written incrementally, one batch id at a time.

Each batch has its own folder, so a retry overwrites any partial output. A commit marker created
after the write makes the batch visible. Together these turn Structured Streaming's at-least-once
batches into exactly-once output on any Hadoop file system. Batch ids must be non-negative, and
concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tickloom.functions import times
from tickloom.operators.dedup import top_n_per_key
from tickloom.storage import folders
from tickloom.storage.tables import create_table_writer

_COMMIT_MARKER_DIR = "_committed"
# Nest commit markers by batch id prefix to keep directory listings bounded as history grows.
_MARKER_LEVELS = (6, 9, 12)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class PartitionSpec:
    """A partition column ``name`` and the string expression ``part`` that computes its value."""

    name: str
    part: Column


def partition_by_hour(time_column: str) -> PartitionSpec:
    return PartitionSpec("hour_key", times.hour_key(time_column))


class BatchLog:
    """A log of batches. Read all for an append-only table, or the latest for a snapshot table."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        file_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._folder = str(folder)
        self._schema = schema
        self._format = file_format

    def committed(
        self, before: int | None = None, after: int | None = None
    ) -> list[int]:
        """Return committed batch ids in ascending order."""
        ids = self._newest_first(before)
        return sorted(
            ids if after is None else takewhile(lambda batch_id: batch_id > after, ids)
        )

    def latest(self, before: int | None = None) -> list[int]:
        """Return a list holding the latest committed batch id, or an empty list if none exists."""
        return list(islice(self._newest_first(before), 1))

    def next_id(self) -> int:
        return max(self.latest(), default=-1) + 1

    def write(
        self, batch_id: int, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write and commit a batch idempotently. An already committed batch is left unchanged."""
        if folders.exists(self._spark, self._marker(batch_id)):
            _consume(df)
            return
        self._store(batch_id, df, partition_by)
        folders.create_marker(self._spark, self._marker(batch_id))

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        schema = f"{self._schema}, batch_id bigint"
        if not batch_ids:
            return create_empty_df(self._spark, schema)
        paths = [self._path(batch_id) for batch_id in batch_ids]
        return self._spark.read.load(paths, self._format, schema, basePath=self._folder)

    def read_all(self) -> DataFrame:
        return self._read_folders([self._folder]).drop("batch_id")

    def read_latest(self, before: int | None = None) -> DataFrame:
        return self.read(self.latest(before)).drop("batch_id")

    def _store(self, batch_id: int, df: DataFrame, partition_by: Sequence[str]) -> None:
        writer = create_table_writer(df, partition_by).option(
            "partitionOverwriteMode", "static"
        )
        writer.save(self._path(batch_id), self._format, mode="overwrite")

    def _read_folders(self, paths: list[str], before: int | None = None) -> DataFrame:
        """Read the batches under ``paths``, up to and including the latest committed batch."""
        latest_ids = self.latest(before)
        schema = f"{self._schema}, batch_id bigint"
        if not (latest_ids and paths):
            return create_empty_df(self._spark, schema)
        df = self._spark.read.load(paths, self._format, schema, basePath=self._folder)
        return df.filter(col("batch_id") <= latest_ids[0])

    def _newest_first(self, before: int | None, *prefixes: str) -> Iterator[int]:
        folder = folders.child(self._folder, _COMMIT_MARKER_DIR, *prefixes)
        for name in folders.names_descending(self._spark, folder):
            if len(name) < _MARKER_LEVELS[-1]:
                yield from self._newest_first(before, *prefixes, name)
            elif before is None or int(name) < before:
                yield int(name)

    def _marker(self, batch_id: int) -> str:
        name = str(batch_id).zfill(_MARKER_LEVELS[-1])
        return folders.child(
            self._folder,
            _COMMIT_MARKER_DIR,
            *(name[:length] for length in _MARKER_LEVELS),
        )

    def _path(self, batch_id: int) -> str:
        return folders.child(self._folder, f"batch_id={batch_id}")


class SnapshotChangelogTable:
    """A table stored as its latest snapshot plus the changelog batches with higher ids."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.snapshots = BatchLog(spark, folders.child(folder, "snapshots"), schema)
        self.changes = BatchLog(spark, folders.child(folder, "changes"), schema)

    def next_id(self) -> int:
        return max(self.snapshots.next_id(), self.changes.next_id())

    def parts(self, before: int | None = None) -> tuple[list[int], list[int]]:
        """Return the latest snapshot id, if any, and the ids of subsequent changelog batches."""
        snapshot_ids = self.snapshots.latest(before)
        return snapshot_ids, self.changes.committed(
            before, after=max(snapshot_ids, default=None)
        )

    def entries(self, parts: tuple[list[int], list[int]] | None = None) -> DataFrame:
        """Read the current snapshot and changelog, or the given ``parts``, with ``batch_id``."""
        snapshot_ids, change_ids = parts or self.parts()
        changes = self.changes.read(change_ids)
        return (
            changes.unionByName(self.snapshots.read(snapshot_ids))
            if snapshot_ids
            else changes
        )


class PartitionedBatchLog(BatchLog):
    """A batch log laid out as ``<name>=<part>/batch_id=<id>`` to allow partition pruning.

    Each batch is staged and then moved into place. Its files appear only once and keep their names
    across retries, so a streaming reader can consume the folder without checking commit markers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        partition_spec: PartitionSpec,
    ) -> None:
        super().__init__(spark, folder, f"{schema}, {partition_spec.name} string")
        self._filing = partition_spec

    def parts(self) -> list[str]:
        prefix = f"{self._filing.name}="
        names = folders.names_descending(self._spark, self._folder)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def parts_of(self, df: DataFrame) -> list[str]:
        return [
            partition
            for (partition,) in df.select(self._filing.part).distinct().collect()
        ]

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        return self.read_parts().filter(col("batch_id").isin(list(batch_ids)))

    def read_parts(
        self, parts: Iterable[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default), including the ``batch_id`` column."""
        if parts is None:
            return self._read_folders([self._folder], before)
        paths = (
            folders.child(self._folder, f"{self._filing.name}={partition}")
            for partition in parts
        )
        return self._read_folders(
            [p for p in paths if folders.exists(self._spark, p)], before
        )

    def _read_folders(self, paths: list[str], before: int | None = None) -> DataFrame:
        return super()._read_folders(paths, before).drop(self._filing.name)

    def _store(self, batch_id: int, df: DataFrame, partition_by: Sequence[str]) -> None:
        staging_path = folders.child(self._folder, "_staged", str(batch_id))
        column = self._filing.name
        staging_marker = folders.child(staging_path, "_complete")
        if folders.exists(self._spark, staging_marker):
            _consume(df)
        else:
            writer = create_table_writer(
                df.withColumn(column, self._filing.part), [column, *partition_by]
            )
            writer.save(
                staging_path,
                self._format,
                mode="overwrite",
                partitionOverwriteMode="static",
            )
            folders.create_marker(self._spark, staging_marker)
        for partition_dir in folders.names_descending(self._spark, staging_path):
            if partition_dir.startswith(f"{column}="):
                target = folders.child(
                    self._folder, partition_dir, f"batch_id={batch_id}"
                )
                folders.move_folder(
                    self._spark, folders.child(staging_path, partition_dir), target
                )


class UpsertTable:
    """A keyed table in which each batch writes only the rows that changed.

    ``changes`` is the change feed for consumers. It is partitioned, for example by hour, and a
    batch reads only the affected partitions, so its cost does not grow with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        partition_spec: PartitionSpec,
    ) -> None:
        changes_path = folders.child(folder, "changes")
        self.changes = PartitionedBatchLog(
            spark, changes_path, f"{schema}, is_withdrawn boolean", partition_spec
        )
        self._keys = list(keys)

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert one row per key. A row with ``is_withdrawn`` set is a tombstone for its key."""
        if "is_withdrawn" not in df.columns:
            df = df.withColumn("is_withdrawn", lit(False))
        self.changes.write(batch_id, df)

    def current(
        self, before: int | None = None, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Return the table state, optionally prior to batch ``before`` or for given partitions."""
        return self._latest(self.changes.read_parts(parts, before))

    def matching(self, df: DataFrame, before: int) -> DataFrame:
        """Return current rows whose keys appear in ``df``. The key must determine the partition."""
        partitions = self.changes.parts_of(df) if self.changes.latest(before) else []
        return self._latest(
            self.changes.read_parts(partitions, before).join(df, self._keys, "semi")
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest = top_n_per_key(versions, self._keys, [desc("batch_id")])
        return latest.filter("NOT is_withdrawn").drop("is_withdrawn", "batch_id")


def _consume(df: DataFrame) -> None:
    """Write to the noop sink, since a stateful stream only commits state for consumed batches."""
    df.write.save(format="noop", mode="append")
