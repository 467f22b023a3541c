"""UTC time arithmetic on epoch values, independent of the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
)

# Durations in microseconds.
MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Collector clocks drift, so a trade is future-dated only if it is over this far ahead of arrival.
CLOCK_SKEW_TOLERANCE = 60 * SECOND


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast("int")


def period_number(timestamp: Column | str, width: int) -> Column:
    """Return the number of whole ``width``-microsecond periods from the epoch to ``timestamp``."""
    return floor_div(unix_micros(timestamp), width)


def period_start(timestamp: Column | str, width: int | Column) -> Column:
    """Floor ``timestamp`` to the start of its UTC-aligned period of ``width`` microseconds."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(width)))


def add_micros(timestamp: Column | str, micros: int | Column) -> Column:
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def hour_key(timestamp: Column | str) -> Column:
    """Format the UTC hour as a string, e.g. ``2025-01-31T07``."""
    hour = pmod(period_number(timestamp, HOUR), lit(24)).cast("string")
    return concat(utc_date(timestamp).cast("string"), lit("T"), lpad(hour, 2, "0"))


def trade_time() -> Column:
    """Return a trade's event time as a timestamp."""
    return timestamp_millis("trade_time_ms")


def delivery_delay() -> Column:
    """Return trade-to-arrival latency in microseconds; negative if the collector's clock lags."""
    return unix_micros("arrived_at") - col("trade_time_ms") * MILLISECOND


def is_future_dated() -> Column:
    """Check whether trade time exceeds arrival time by more than the clock skew tolerance."""
    return delivery_delay() < -CLOCK_SKEW_TOLERANCE
