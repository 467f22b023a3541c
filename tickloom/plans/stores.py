"""Plans that build and maintain the event store and the curated tables.

Input tables are never modified. Appends and compaction operate on the store in ``output_dir``,
which is initialized from ``landed_events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.identity import DEFAULT_SCHEMA_VERSION
from tickloom.ingest import validation
from tickloom.ingest.envelopes import EnvelopeSettings, extract_valid_envelopes
from tickloom.plans import inputs
from tickloom.sources.tables import FRAMES, LANDED_EVENTS, QUOTE_TICKS, TRADE_TICKS
from tickloom.storage.scratch import new_scratch_path
from tickloom.store import (
    audit,
    curated,
    hourly_files,
    key_layout,
    migration,
    rebuild,
    reconcile,
)
from tickloom.store.bar_table import HourlyBarLoader
from tickloom.store.event_store import EventStore
from tickloom.store.latest_quotes import LatestQuotes

NEXT_SCHEMA_VERSION = "2.0.0"


def hourly_event_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: EnvelopeSettings = EnvelopeSettings(),
    prefix: str = hourly_files.DEFAULT_PREFIX,
) -> DataFrame:
    """Write hourly JSON files for non-Spark consumers and return a manifest built from them."""
    output_path = output_dir or new_scratch_path(spark, "event-files")
    envelopes = extract_valid_envelopes(inputs.frames(spark, data_dir), settings)
    hourly_files.write_hourly_files(envelopes, output_path, prefix)
    return hourly_files.build_manifest(
        hourly_files.read_hourly_files(spark, output_path, prefix)
    )


def replay_safe_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: EnvelopeSettings = EnvelopeSettings(),
) -> DataFrame:
    """Idempotently append events from the frames to the event store and return the new rows."""
    store = EventStore(spark, output_dir or new_scratch_path(spark, "event-store"))
    if not store.exists():
        store.publish(LANDED_EVENTS.read(spark, data_dir))
    envelopes = extract_valid_envelopes(inputs.frames(spark, data_dir), settings)
    appended = store.append_new(envelopes, like=FRAMES.read(spark, data_dir))
    return appended.select(
        "event_id", "seq", "event_type", "partition_key", "occurred_at", "ingested_at"
    )


def event_store_compact(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the event store by event id and report the rows removed per hour."""
    store = EventStore(spark, output_dir or new_scratch_path(spark, "event-store"))
    return store.compact(
        None if store.exists() else LANDED_EVENTS.read(spark, data_dir)
    )


def partition_key_layout(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the event store for efficient single-key reads and report the key distribution."""
    output_path = output_dir or new_scratch_path(spark, "by-key")
    events = LANDED_EVENTS.read(spark, data_dir)
    return key_layout.compute_key_distribution(
        key_layout.write_by_key(events, output_path)
    )


def envelope_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split stored envelopes into valid and invalid sets and return the violations."""
    output_path = output_dir or new_scratch_path(spark, "checked")
    events = LANDED_EVENTS.read(spark, data_dir)
    invalid_envelopes = audit.check_envelopes(events, output_path)
    return invalid_envelopes.select("event_id", "ingested_at", "violations")


def event_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored envelopes whose id is not derivable from the payload, breaking replay dedup."""
    return audit.audit_event_ids(LANDED_EVENTS.read(spark, data_dir))


def event_store_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild typed trades and quotes from the stored payloads, e.g. to recover a lost table."""
    output_path = output_dir or new_scratch_path(spark, "rebuilt")
    events = LANDED_EVENTS.read(spark, data_dir)
    return rebuild.rebuild_from_events(events, output_path)


def event_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly match and mismatch counts between the event store and the tick tables."""
    events = LANDED_EVENTS.read(spark, data_dir)
    return reconcile.reconcile_events(events, *inputs.read_ticks(spark, data_dir))


def schema_version_migrate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_version: str = NEXT_SCHEMA_VERSION,
) -> DataFrame:
    """Migrate the stored envelopes to the target schema version and return the new event ids."""
    output_path = output_dir or new_scratch_path(spark, "migrated")
    events = LANDED_EVENTS.read(spark, data_dir)
    return migration.migrate_envelopes(events, output_path, target_version)


def trades_curate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_version: str = DEFAULT_SCHEMA_VERSION,
) -> DataFrame:
    """Build the curated trade table: one row per trade, partitioned by trade hour."""
    output_path = output_dir or new_scratch_path(spark, "curated")
    ticks = TRADE_TICKS.read(spark, data_dir)
    return curated.write_trades(ticks, output_path, schema_version).drop("load_id")


def quotes_curate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_version: str = DEFAULT_SCHEMA_VERSION,
) -> DataFrame:
    """Build the curated quote table: one row per update, partitioned by arrival hour."""
    output_path = output_dir or new_scratch_path(spark, "curated")
    return curated.write_quotes(
        QUOTE_TICKS.read(spark, data_dir), output_path, schema_version
    )


def trades_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_version: str = DEFAULT_SCHEMA_VERSION,
) -> DataFrame:
    """Merge the frames' new trades into the trade table (built if missing) and return a summary."""
    output_path = output_dir or new_scratch_path(spark, "curated")
    if not curated.has_trades(spark, output_path):
        curated.write_trades(
            TRADE_TICKS.read(spark, data_dir), output_path, schema_version
        )
    load_id = curated.merge_trades(
        inputs.frames(spark, data_dir), output_path, schema_version
    )
    return curated.summarize_merge(curated.read_trades(spark, output_path), load_id)


def latest_quote_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the latest quote tick per symbol, then upsert the frames' quotes into that table."""
    output_path = output_dir or new_scratch_path(spark, "latest-quotes")
    table = LatestQuotes(spark, output_path)
    table.upsert(QUOTE_TICKS.read(spark, data_dir))
    validated = validation.validate_frames(inputs.frames(spark, data_dir))
    table.upsert(validation.accepted_quotes(validated, "seq", "arrived_at"))
    return table.read()


def bars_incremental_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh stored minute bars in hourly batches, restating bars with late-arriving trades."""
    output_path = output_dir or new_scratch_path(spark, "bars")
    loader = HourlyBarLoader(spark, output_path)
    loader.refresh(TRADE_TICKS.read(spark, data_dir))
    return loader.bars.read().selectExpr(
        "symbol",
        "bar_start",
        "n_trades",
        "volume",
        "high_price",
        "low_price",
        "close_price",
        "n_parts AS n_loads",
    )
