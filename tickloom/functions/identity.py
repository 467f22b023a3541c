"""Deterministic deduplication keys and event IDs that are stable across redeliveries."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit, sha2

DEFAULT_SCHEMA_VERSION = "1.0.0"
VERSION_PATTERN = r"[0-9]+\.[0-9]+\.[0-9]+"


def validate_schema_version(schema_version: str) -> None:
    """Reject a malformed schema version before it is hashed into event IDs."""
    if not re.fullmatch(VERSION_PATTERN, schema_version):
        raise ValueError(
            f"{schema_version!r} is not a MAJOR.MINOR.PATCH schema version"
        )


def is_valid_version(version: Column) -> Column:
    return version.rlike(rf"\A{VERSION_PATTERN}\z")


def dedup_key(symbol: Column | str, venue_id: Column | str) -> Column:
    """Build the ``SYMBOL:id`` key that identifies an event within its stream type."""
    id_col = col(venue_id) if isinstance(venue_id, str) else venue_id
    return concat(symbol, lit(":"), id_col.cast("string"))


def event_id(event_type: Column, key: Column, schema_version: Column) -> Column:
    """Return the SHA-256 hex digest of ``type|key|version``, or null if any part is null."""
    separator = lit("|")
    return sha2(concat(event_type, separator, key, separator, schema_version), 256)
