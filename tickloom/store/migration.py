"""Migrate stored envelopes to another schema version, which changes every event id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tickloom.functions import identity, times
from tickloom.operators.dedup import top_n_per_key
from tickloom.storage.scratch import materialize
from tickloom.storage.tables import run_concurrently, write_table
from tickloom.store.audit import inspect_payloads


def migrate_envelopes(
    events: DataFrame, output_dir: str, target_version: str
) -> DataFrame:
    """Write the migrated ``events``, an ``id_map`` from old to new ids, and the ``unkeyed`` rows.

    New ids are derived from the payload alone, so an event stored under several versions or with
    incorrect ids is deduplicated to its earliest envelope. Returns one row per new id, with the
    number of rows and old ids merged into it.
    """
    identity.validate_schema_version(target_version)
    version = lit(target_version)
    new_id = identity.event_id(col("event_type"), col("dedup_key"), version)
    inspected = materialize(
        inspect_payloads(events).select(
            *events.columns, "dedup_key", new_id.alias("new_id")
        )
    )
    keyed = inspected.filter("new_id IS NOT NULL")
    unkeyed = inspected.filter("new_id IS NULL").select(*events.columns)

    migrated = (
        top_n_per_key(keyed, ["new_id"], ["ingested_at", "event_id", "payload"])
        .withColumns({"event_id": col("new_id"), "schema_version": version})
        .select(*events.columns)
        .withColumn("hour_key", times.hour_key("ingested_at"))
    )
    id_pairs = keyed.groupBy(
        col("event_id").alias("old_id"), "new_id", "event_type", "dedup_key"
    ).agg(count("*").alias("n_rows"), F.min("ingested_at").alias("ingested_at"))

    _, id_map, _ = run_concurrently(
        events.sparkSession,
        lambda: write_table(migrated, output_dir, "events", ["hour_key"]),
        lambda: write_table(id_pairs, output_dir, "id_map"),
        lambda: write_table(unkeyed, output_dir, "unkeyed"),
    )
    return id_map.groupBy(
        col("new_id").alias("event_id"), "event_type", "dedup_key"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_old_ids"),
        F.min("ingested_at").alias("ingested_at"),
    )
