"""The event store: envelopes partitioned by ingestion hour, with appends and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tickloom.functions import times
from tickloom.operators.dedup import top_n_per_key
from tickloom.operators.joins import anti_join_stored
from tickloom.sources.tables import LANDED_EVENTS
from tickloom.storage.batches import SnapshotChangelogTable

# `seq` identifies an envelope's source frame; it is null for rows imported from other sources.
_SCHEMA = f"{LANDED_EVENTS.schema}, seq bigint, hour_key string"


class EventStore:
    """Stores events as the latest snapshot plus subsequent appends. Supports one writer at a time.

    Appends and snapshots are atomic for readers, and stored files are immutable.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._journal = SnapshotChangelogTable(spark, base_dir, _SCHEMA)

    def exists(self) -> bool:
        return self._journal.next_id() > 0

    def read(self) -> DataFrame:
        return self._journal.entries().drop("batch_id")

    def publish(self, events: DataFrame) -> None:
        """Replace the contents with ``events``. Readers see the old data until the write commits."""
        self._journal.snapshots.write(
            self._journal.next_id(), _with_hour_key(events), ["hour_key"]
        )

    def append_new(
        self, envelopes: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """Append the lowest-``seq`` envelope for each new event id and return the appended rows.

        A replayed quote gets a new arrival time, so ids are looked up across all hour partitions.
        Only the store's id column is read. The envelopes are counted first, unless ``like``
        provides a DataFrame of similar size, such as their source frames.
        """
        deduplicated = top_n_per_key(envelopes, ["event_id"], ["seq"])
        size_reference = envelopes if like is None else like
        new_events = anti_join_stored(
            deduplicated, self.read(), ["event_id"], like=size_reference
        )
        batch_id = self._journal.next_id()
        self._journal.changes.write(batch_id, _with_hour_key(new_events), ["hour_key"])
        return self._journal.changes.read([batch_id]).select(*envelopes.columns)

    def compact(self, events: DataFrame | None = None) -> DataFrame:
        """Publish the earliest row for each event id and report the rows removed per hour.

        Compacts ``events`` if given, otherwise the store's current contents.
        """
        source = self.read() if events is None else events
        self.publish(top_n_per_key(source, ["event_id"], ["ingested_at"]))
        counts_before = (
            _with_hour_key(source)
            .groupBy("hour_key")
            .agg(count("*").alias("rows_before"))
        )
        counts_after = (
            self.read()
            .groupBy("hour_key")
            .agg(count("*").alias("kept"), F.min("event_id").alias("min_event_id"))
        )
        return counts_before.join(counts_after, "hour_key", "left").selectExpr(
            "hour_key",
            "rows_before",
            "coalesce(kept, 0) AS rows_after",
            "rows_before - coalesce(kept, 0) AS rows_removed",
            "min_event_id",
        )


def _with_hour_key(events: DataFrame) -> DataFrame:
    return events.withColumn("hour_key", times.hour_key("ingested_at"))
