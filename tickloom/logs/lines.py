"""Parse the collectors' JSON log lines into a typed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions import json_values, times
from tickloom.operators.projection import select_with_pushdown_barrier
from tickloom.storage.scratch import materialize
from tickloom.storage.tables import run_concurrently, write_table

# The messages that collectors log.
STARTING = "starting ingestion"
CONNECTED = "websocket connected"
CONNECTION_CLOSED = "connection closed, reconnecting"
CONNECTION_ERROR = "unexpected websocket error"
SHUTDOWN = "shutdown requested"
STOPPED = "stopped by user"
VALIDATION_FAILED = "validation failed"
HEARTBEAT = "heartbeat"
DISCONNECT_MESSAGES = (CONNECTION_CLOSED, CONNECTION_ERROR)

# Placeholder correlation id for lines logged outside a run.
MISSING_RUN_ID = "-"

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_IS_VALID_LINE = "logged_at IS NOT NULL AND message IS NOT NULL"


def _json_field_sql(key: str) -> str:
    return json_values.get_member("record", f"'{key}'")


def _timestamp_sql(value: str) -> str:
    """Build SQL that parses an ISO 8601 timestamp with an explicit UTC offset.

    A plain cast would also accept a bare date, or use the session time zone if there is no offset.
    """
    return f"try_cast(regexp_substr({json_values.as_string(value)}, r'{_ISO_TIMESTAMP_PATTERN}') AS timestamp)"


def _run_id_sql(value: str) -> str:
    return f"nullif({json_values.as_string(value)}, '{MISSING_RUN_ID}')"


# Maps each column to its JSON key and the function that builds its parsing SQL.
_COLUMNS = {
    "logged_at": ("timestamp", _timestamp_sql),
    "log_level": ("level", json_values.as_string),
    "message": ("message", json_values.as_string),
    "correlation_id": ("correlation_id", _run_id_sql),
    "error": ("error", json_values.as_string),
    "processed": ("processed", json_values.as_integer),
    "failed": ("failed", json_values.as_integer),
    "attempt": ("attempt", json_values.as_integer),
    "delay_seconds": ("delay_seconds", json_values.as_double),
}


def parse_valid_lines(service_logs: DataFrame, *columns: str) -> DataFrame:
    """Return lines with a valid timestamp and a message, adding ``columns``. Keeps duplicates."""
    parsed = _parse_logs(
        service_logs, ["line_id", "collector_id"], ["logged_at", "message", *columns]
    )
    return parsed.filter(_IS_VALID_LINE)


def get_distinct_run_lines(service_logs: DataFrame, *columns: str) -> DataFrame:
    """Return the valid lines that belong to a run, deduplicating redelivered lines."""
    lines = parse_valid_lines(service_logs, "correlation_id", *columns)
    return lines.filter("correlation_id IS NOT NULL").distinct()


def load_logs(service_logs: DataFrame, output_dir: str) -> DataFrame:
    """Write and return ``log_lines``, partitioned by day.

    Invalid lines are written unchanged to ``unreadable_lines``. Keys without a dedicated column
    are preserved in the JSON object ``further_keys``.
    """
    typed_keys = tuple(key for key, _ in _COLUMNS.values())
    extra_fields = f"filter(record, member -> member.key NOT IN {typed_keys})"
    extra_fields_json = f"{json_values.to_json_object(extra_fields)} AS further_keys"
    parsed = _parse_logs(
        service_logs, service_logs.columns, list(_COLUMNS), [extra_fields_json]
    )
    lines = materialize(
        parsed.selectExpr(
            "* EXCEPT (log_line)", f"if({_IS_VALID_LINE}, null, log_line) AS log_line"
        ).distinct()
    )
    valid_lines = (
        lines.filter(_IS_VALID_LINE)
        .drop("log_line")
        .withColumn("day", times.utc_date("logged_at"))
    )
    invalid_lines = lines.filter(f"NOT ({_IS_VALID_LINE})").select(
        *service_logs.columns
    )
    log_table, _ = run_concurrently(
        service_logs.sparkSession,
        lambda: write_table(
            valid_lines, output_dir, "log_lines", ["day"], ["correlation_id"]
        ),
        lambda: write_table(invalid_lines, output_dir, "unreadable_lines"),
    )
    return log_table


def _parse_logs(
    service_logs: DataFrame,
    passthrough: Sequence[str],
    columns: Sequence[str],
    extra_exprs: Sequence[str] = (),
) -> DataFrame:
    def build_column_sql(name: str) -> str:
        key, parser = _COLUMNS[name]
        return f"{parser(_json_field_sql(key))} AS {name}"

    record_sql = f"if({json_values.is_valid_json('log_line')}, {json_values.members('log_line')}, null)"
    records = select_with_pushdown_barrier(
        service_logs, passthrough, [f"{record_sql} AS record"]
    )
    return select_with_pushdown_barrier(
        records, passthrough, [*map(build_column_sql, columns), *extra_exprs]
    )
