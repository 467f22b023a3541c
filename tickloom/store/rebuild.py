"""Rebuild typed tables from stored envelopes, using their payloads as the only source of truth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tickloom.ingest import validation
from tickloom.ingest.contracts import QUOTE, TRADE, Contract
from tickloom.storage.scratch import materialize
from tickloom.storage.tables import run_concurrently, write_table


def rebuild_from_events(events: DataFrame, output_dir: str) -> DataFrame:
    """Write ``trades``, ``quotes`` and ``set_aside`` (rejects); return one row per rebuilt event.

    Payloads are validated against the same contracts as live frames. Each event is deduplicated
    to its earliest valid record.
    """
    validated = materialize(validate_events(events))
    rejects = (
        validated.filter(~validation.is_accepted())
        .withColumn("event_type", col("stream_type"))
        .select(*events.columns, "reasons")
    )
    trades, quotes, _ = run_concurrently(
        events.sparkSession,
        lambda: write_table(
            deduplicate_valid_events(validated, TRADE), output_dir, "trades"
        ),
        lambda: write_table(
            deduplicate_valid_events(validated, QUOTE), output_dir, "quotes"
        ),
        lambda: write_table(rejects, output_dir, "set_aside"),
    )
    rebuilt = _with_event_type_and_venue_id(trades, TRADE).unionByName(
        _with_event_type_and_venue_id(quotes, QUOTE), allowMissingColumns=True
    )
    return rebuilt.select(
        "event_type",
        "symbol",
        "venue_id",
        "ingested_at",
        "price",
        "quantity",
        "bid_price",
        "ask_price",
        "n_copies",
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Validate stored payloads against the contracts, renaming ``event_type`` to ``stream_type``."""
    return validation.validate_payloads(
        events.withColumnRenamed("event_type", "stream_type")
    )


def deduplicate_valid_events(validated: DataFrame, contract: Contract) -> DataFrame:
    """Return the earliest valid record for each event, with its number of valid copies."""
    value_columns = [name for name in contract.columns if name not in contract.key]
    return (
        validated.filter(validation.is_accepted_as(contract))
        .groupBy(*contract.key)
        .agg(
            F.min(struct("ingested_at", "payload", *value_columns)).alias("earliest"),
            count("*").alias("n_copies"),
        )
        .select(*contract.key, "earliest.*", "n_copies")
        .drop("payload")
    )


def _with_event_type_and_venue_id(rebuilt: DataFrame, contract: Contract) -> DataFrame:
    return rebuilt.withColumns(
        {"event_type": lit(contract.stream_type), "venue_id": col(contract.id_column)}
    )
