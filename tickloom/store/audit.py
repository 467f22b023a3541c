"""Validate stored envelopes against the envelope contract and verify their event ids."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnull, when

from tickloom.functions import identity, json_values
from tickloom.ingest import plain_layout, routing
from tickloom.ingest.contracts import CONTRACTS, Contract
from tickloom.ingest.envelopes import (
    ENVELOPE_COLUMNS,
    LONG_PARTITION_KEY,
    is_valid_key_length,
)
from tickloom.operators.projection import select_with_pushdown_barrier
from tickloom.storage.tables import run_concurrently, write_table

_EMPTY_OBJECT_PATTERN = r"\A[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*\z"


def inspect_payloads(events: DataFrame) -> DataFrame:
    """Add ``payload_is_object`` and the ``dedup_key`` derived from the payload, if any.

    An id must be reproducible by any writer, so the key is parsed strictly: a string symbol and an
    integer literal, both under their wire keys.
    """
    when_clauses = " ".join(
        f"WHEN '{c.stream_type}' THEN {_dedup_key_sql(c)}" for c in CONTRACTS
    )
    derived_columns = [
        "is_plain OR payload_members IS NOT NULL AS payload_is_object",
        f"CASE event_type {when_clauses} END AS dedup_key",
    ]
    return select_with_pushdown_barrier(
        routing.decode_payloads(events, "event_type"), events.columns, derived_columns
    )


def with_violations(events: DataFrame) -> DataFrame:
    """Add ``violations``, a sorted comma-separated list that is empty for a valid envelope."""
    checks = {f"missing:{name}": isnull(name) for name in ENVELOPE_COLUMNS} | {
        "bad_version": ~identity.is_valid_version(col("schema_version")),
        LONG_PARTITION_KEY: ~is_valid_key_length(),
        "payload_not_object": expr("payload IS NOT NULL AND NOT payload_is_object"),
        "extra_fields": ~col("extras").rlike(_EMPTY_OBJECT_PATTERN),
    }
    violations = concat_ws(",", *(when(checks[name], name) for name in sorted(checks)))
    return inspect_payloads(events).select(
        *events.columns, violations.alias("violations")
    )


def check_envelopes(events: DataFrame, output_dir: str) -> DataFrame:
    """Write ``sound_envelopes`` and ``broken_envelopes``; return the latter, with violations."""
    checked = with_violations(events)
    valid_envelopes = checked.filter("violations = ''").select(*ENVELOPE_COLUMNS)
    _, invalid_envelopes = run_concurrently(
        events.sparkSession,
        lambda: write_table(valid_envelopes, output_dir, "sound_envelopes"),
        lambda: write_table(
            checked.filter("violations != ''"), output_dir, "broken_envelopes"
        ),
    )
    return invalid_envelopes


def audit_event_ids(events: DataFrame) -> DataFrame:
    """Return envelopes whose id is a ``mismatch`` or ``unverifiable``, and so not replay-safe."""
    expected = identity.event_id(
        col("event_type"), col("dedup_key"), col("schema_version")
    )
    return (
        inspect_payloads(events)
        .select("event_id", "ingested_at", expected.alias("expected_id"))
        .filter("NOT expected_id <=> event_id")
        .withColumn(
            "status", expr("if(expected_id IS NULL, 'unverifiable', 'mismatch')")
        )
    )


def _dedup_key_sql(contract: Contract) -> str:
    def field_sql(name: str, strict_parser: Callable[[str], str]) -> str:
        field = contract.field(name)
        plain = plain_layout.extract_value_text("payload", field)
        parsed = strict_parser(
            json_values.get_member("payload_members", f"'{field.wire_key}'")
        )
        return f"if(is_plain, {plain}, string({parsed}))"

    symbol = field_sql("symbol", json_values.as_string)
    return f"concat(upper({symbol}), ':', {field_sql(contract.id_column, json_values.as_integer)})"
