"""Collector run summaries, connection outages and throughput, derived from service logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    struct,
    try_divide,
    when,
)

from tickloom.functions import times
from tickloom.logs import lines
from tickloom.operators.ordered import Ordering, agg_sum
from tickloom.sources.connection import ConnectionPolicy
from tickloom.storage.scratch import materialize

_RUN_KEYS = ["correlation_id"]
_LINE_ORDER = ["unix_micros(logged_at)", "line_id"]


def summarize_runs(service_logs: DataFrame) -> DataFrame:
    """Summarize lifetime, progress, failures, disconnects and shutdown status per correlation id.

    ``processed`` is the maximum counter value in the run's heartbeats. If ``clean_stop`` is false,
    the run crashed, is still running, or is missing its final log lines.
    """
    message = col("message")
    sort_key = struct("logged_at", "line_id")
    max_processed = F.max(when(message == lines.HEARTBEAT, col("processed")))
    return (
        lines.get_distinct_run_lines(service_logs, "processed", "error")
        .groupBy(*_RUN_KEYS)
        .agg(
            min_by("collector_id", sort_key).alias("collector_id"),
            F.min("logged_at").alias("started_at"),
            F.max("logged_at").alias("ended_at"),
            count("*").alias("n_lines"),
            coalesce(max_processed, lit(0)).alias("processed"),
            count_if(message == lines.VALIDATION_FAILED).alias("n_invalid"),
            count_if(message.isin(*lines.DISCONNECT_MESSAGES)).alias("n_drops"),
            F.max(message == lines.SHUTDOWN).alias("clean_stop"),
            max_by("error", when(isnotnull("error"), sort_key)).alias("last_error"),
        )
    )


def find_connection_outages(
    service_logs: DataFrame, policy: ConnectionPolicy = ConnectionPolicy()
) -> DataFrame:
    """Return each outage, from a disconnect to the next successful connection, with retry counts.

    ``n_off_policy`` counts the retries whose delay does not match the backoff policy.
    """
    events = materialize(
        lines.get_distinct_run_lines(service_logs, "attempt", "delay_seconds")
        .filter(col("message").isin(lines.CONNECTED, *lines.DISCONNECT_MESSAGES))
        .withColumn("is_drop", col("message") != lines.CONNECTED)
    )
    # An outage's disconnects and the reconnect that ends it share a count of prior connections.
    numbered = Ordering(_RUN_KEYS, _LINE_ORDER, events).scan(
        events, before={"connections": agg_sum("int(NOT is_drop)")}
    )
    is_disconnect = col("is_drop")
    backoff_delay = policy.first_delay_s * F.pow(2, col("attempt").cast("double") - 1)
    matches_policy = isnotnull("attempt") & col("delay_seconds").eqNullSafe(
        least(backoff_delay, lit(policy.longest_delay_s))
    )
    outages = numbered.groupBy(*_RUN_KEYS, coalesce("connections", lit(0))).agg(
        F.min(when(is_disconnect, struct("logged_at", "line_id"))).alias("first"),
        F.max(when(~is_disconnect, col("logged_at"))).alias("up_at"),
        count_if(is_disconnect).alias("n_attempts"),
        count_if(is_disconnect & ~matches_policy).alias("n_off_policy"),
    )
    return outages.filter("n_attempts > 0").select(
        *_RUN_KEYS,
        col("first.line_id").alias("first_line_id"),
        col("first.logged_at").alias("down_at"),
        "up_at",
        (times.micros_between("first.logged_at", "up_at") / times.SECOND).alias(
            "down_s"
        ),
        "n_attempts",
        "n_off_policy",
    )


def heartbeat_throughput(service_logs: DataFrame) -> DataFrame:
    """Compute hourly message and failure rates per collector from cumulative heartbeat counters.

    The delta between consecutive heartbeats of a run is assigned to the hour of the later one.
    Intervals in which a counter decreases are skipped.
    """
    heartbeats = materialize(
        lines.get_distinct_run_lines(service_logs, "processed", "failed")
        .filter(col("message") == lines.HEARTBEAT)
        .dropna(subset=["processed", "failed"])
    )
    intervals = (
        Ordering(_RUN_KEYS, _LINE_ORDER, heartbeats)
        .with_previous(heartbeats, "processed", "failed", "logged_at")
        .filter("processed >= previous_processed AND failed >= previous_failed")
    )
    hour_start = times.period_start("logged_at", times.HOUR).alias("hour_start")
    elapsed = F.sum(times.micros_between("previous_logged_at", "logged_at"))
    return (
        intervals.groupBy("collector_id", hour_start)
        .agg(
            count("*").alias("n_steps"),
            _sum_counter_increases("processed"),
            _sum_counter_increases("failed"),
            (elapsed / times.SECOND).alias("elapsed_s"),
        )
        .withColumn("per_second", try_divide("n_processed", "elapsed_s"))
    )


def _sum_counter_increases(counter: str) -> Column:
    """Sum counter deltas in a wider type, so a corrupt value yields null instead of overflowing."""
    delta_sql = f"CAST({counter} AS decimal(20)) - previous_{counter}"
    return expr(f"try_cast(sum({delta_sql}) AS bigint) AS n_{counter}")
