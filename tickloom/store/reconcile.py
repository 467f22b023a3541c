"""Reconcile the event store against the tick tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, isnull, lit, struct

from tickloom.functions import times
from tickloom.ingest.contracts import QUOTE, TRADE, Contract
from tickloom.operators.dedup import top_n_per_key
from tickloom.store.rebuild import deduplicate_valid_events, validate_events


def reconcile_events(
    events: DataFrame, trade_ticks: DataFrame, quote_ticks: DataFrame
) -> DataFrame:
    """Count events by reconciliation status, per stream type and hour.

    Each event's first tick is compared with its earliest valid envelope. The event is matching or
    differing based on its contract fields, missing if it is only in the ticks, and unknown if it
    is only in the store. It is counted in its arrival hour, falling back to its ingestion hour.
    """
    return _reconcile_stream(events, trade_ticks, TRADE).unionByName(
        _reconcile_stream(events, quote_ticks, QUOTE)
    )


def _reconcile_stream(
    events: DataFrame, ticks: DataFrame, contract: Contract
) -> DataFrame:
    join_keys = contract.key
    value_struct = struct(*(name for name in contract.columns if name not in join_keys))
    validated = validate_events(
        events.filter(col("event_type") == contract.stream_type)
    )
    stored = deduplicate_valid_events(validated, contract).select(
        *join_keys, "ingested_at", value_struct.alias("kept")
    )
    received = top_n_per_key(ticks, join_keys, ["seq"]).select(
        *join_keys, "arrived_at", value_struct.alias("sent")
    )
    hour_start = times.period_start(coalesce("arrived_at", "ingested_at"), times.HOUR)
    status_conditions = {
        "n_matching": expr("sent = kept"),
        "n_differing": expr("sent != kept"),
        "n_missing": isnull("kept"),
        "n_unknown": isnull("sent"),
    }
    return (
        received.join(stored, join_keys, "full")
        .groupBy(
            lit(contract.stream_type).alias("stream_type"),
            hour_start.alias("hour_start"),
        )
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in status_conditions.items()
            )
        )
        .select(
            "stream_type",
            times.hour_key("hour_start").alias("hour_key"),
            *status_conditions,
        )
    )
