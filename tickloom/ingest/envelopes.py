"""A common envelope for all events, with a deterministic ID that makes replays idempotent."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    length,
    lit,
    octet_length,
)

from tickloom.functions import identity, times
from tickloom.ingest import validation
from tickloom.storage.tables import write_table

ENVELOPE_SCHEMA = """event_type string, event_id string, schema_version string, source string,
    partition_key string, occurred_at timestamp, ingested_at timestamp, payload string"""
ENVELOPE_COLUMNS = [column.split()[0] for column in ENVELOPE_SCHEMA.split(",")]

MAX_KEY_LENGTH = 256
LONG_PARTITION_KEY = "long_partition_key"


@dataclass(frozen=True)
class EnvelopeSettings:
    """Metadata that a job adds to every envelope, validated before any data is read."""

    source: str = "market-feed"
    schema_version: str = identity.DEFAULT_SCHEMA_VERSION

    def __post_init__(self) -> None:
        identity.validate_schema_version(self.schema_version)
        if not self.source:
            raise ValueError("the source of the envelopes must not be empty")


def envelope_fields(settings: EnvelopeSettings) -> dict[str, Column]:
    """Build a validated frame's envelope columns. Quotes lack an event time and use arrival time."""
    event_type = col("stream_type")
    version = lit(settings.schema_version)
    key = identity.dedup_key("symbol", validation.venue_id())
    ingested_at = coalesce("arrived_at", current_timestamp())
    return {
        "event_type": event_type,
        "event_id": identity.event_id(event_type, key, version),
        "schema_version": version,
        "source": lit(settings.source),
        "partition_key": col("symbol"),
        "occurred_at": coalesce(times.trade_time(), ingested_at),
        "ingested_at": ingested_at,
        "payload": col("payload"),
    }


def is_valid_key_length(key_col: str = "partition_key") -> Column:
    return length(key_col) <= MAX_KEY_LENGTH


def ingest_lag() -> Column:
    """Return event time minus ingestion time in microseconds; negative for delayed events."""
    return times.micros_between("ingested_at", "occurred_at")


def wrap_events(validated_df: DataFrame, settings: EnvelopeSettings) -> DataFrame:
    """Select ``seq`` and the envelope columns for accepted frames, without checking key length."""
    fields = (column.alias(name) for name, column in envelope_fields(settings).items())
    return validated_df.filter(validation.is_accepted()).select("seq", *fields)


def extract_valid_envelopes(
    frames_df: DataFrame, settings: EnvelopeSettings
) -> DataFrame:
    """Extract valid envelopes from raw frames, without deduplicating."""
    return wrap_events(validation.validate_frames(frames_df), settings).filter(
        is_valid_key_length()
    )


def build_envelopes(
    frames_df: DataFrame, rejected_dir: str, settings: EnvelopeSettings
) -> DataFrame:
    """Build envelopes with ``ingest_lag_ms``, quarantining events with an oversized partition key.

    The quarantine pass validates only frames long enough to hold such a key, which avoids staging.
    """
    long_frames_df = frames_df.filter(_max_upper_length("raw") > MAX_KEY_LENGTH)
    candidates_df = wrap_events(validation.validate_frames(long_frames_df), settings)
    write_table(
        candidates_df.filter(~is_valid_key_length()), rejected_dir, LONG_PARTITION_KEY
    )
    lag_ms = ingest_lag() / times.MILLISECOND
    return extract_valid_envelopes(frames_df, settings).withColumn(
        "ingest_lag_ms", lag_ms
    )


def _max_upper_length(text_col: str) -> Column:
    """Bound the uppercased length: only multibyte characters expand, to at most three characters."""
    return 2 * octet_length(text_col).cast("bigint") - length(text_col)
