"""Batch ingestion of raw frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from tickloom.functions.identity import DEFAULT_SCHEMA_VERSION
from tickloom.ingest import (
    backfill,
    counters,
    envelopes,
    quarantine,
    routing,
    subscriptions,
    validation,
)
from tickloom.ingest.envelopes import EnvelopeSettings
from tickloom.plans import inputs
from tickloom.sources.tables import COLLECTORS, FRAMES
from tickloom.storage.scratch import new_scratch_path
from tickloom.storage.tables import write_table


def frames_route(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the decoded frames and return each frame's contract or routing failure reason."""
    output_path = output_dir or new_scratch_path(spark, "decoded")
    decoded = routing.route_frames(inputs.frames(spark, data_dir))
    stored = write_table(decoded, output_path, "decoded_frames")
    return stored.select("seq", "stream_name", "stream_type", "route")


def trades_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frames that satisfy the trade contract as typed trades."""
    validated = validation.validate_frames(inputs.frames(spark, data_dir))
    return validation.accepted_trades(validated, "seq")


def quotes_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frames that satisfy the quote contract as typed quotes."""
    validated = validation.validate_frames(inputs.frames(spark, data_dir))
    return validation.accepted_quotes(validated, "seq")


def rejects_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid frames with their rejection reasons for inspection or retry."""
    output_path = output_dir or new_scratch_path(spark, "rejected")
    frames = inputs.frames(spark, data_dir)
    rejects = quarantine.quarantine_rejects(frames, output_path)
    reasons = array_join("reasons", ",").alias("reasons")
    return rejects.select("seq", "run_id", "stream_name", "stream_type", reasons, "raw")


def rejects_redrive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_version: str = DEFAULT_SCHEMA_VERSION,
) -> DataFrame:
    """Quarantine invalid frames, then redrive trades rejected for microsecond timestamps."""
    output_path = output_dir or new_scratch_path(spark, "redrive")
    rejects = quarantine.quarantine_rejects(inputs.frames(spark, data_dir), output_path)
    return quarantine.redrive_microsecond_trades(
        rejects, output_path, schema_version
    ).select(
        "seq",
        "symbol",
        "agg_trade_id",
        "price",
        "quantity",
        "event_time_ms",
        "trade_time_ms",
        "event_id",
    )


def envelopes_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: EnvelopeSettings = EnvelopeSettings(),
) -> DataFrame:
    """Wrap each accepted frame in an envelope with its event ID and ingest lag."""
    output_path = output_dir or new_scratch_path(spark, "rejected")
    frames = inputs.frames(spark, data_dir)
    return envelopes.build_envelopes(frames, output_path, settings)


def ingest_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the trade, quote and reject tables and return hourly control totals."""
    output_path = output_dir or new_scratch_path(spark, "backfill")
    return backfill.backfill(spark, FRAMES.path_in(data_dir), output_path)


def ingest_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-run counters in one pass for reconciliation with the streaming service."""
    validated = validation.validate_frames(inputs.frames(spark, data_dir))
    return counters.compute_run_counters(validated).drop("last_seq")


def heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's cumulative counters at every 100th accepted frame to track progress."""
    return counters.compute_heartbeats(inputs.frames(spark, data_dir))


def subscriptions_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each collector's settings into its ordered stream subscriptions."""
    return subscriptions.expand_subscriptions(COLLECTORS.read(spark, data_dir))


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subscribed and received streams to find missing or unexpected ones."""
    collectors = COLLECTORS.read(spark, data_dir)
    return subscriptions.subscription_coverage(
        collectors, inputs.frames(spark, data_dir)
    )
