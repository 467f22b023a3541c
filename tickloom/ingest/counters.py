"""Progress counters and periodic heartbeat snapshots for each collector run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from tickloom.functions import identity
from tickloom.ingest import validation
from tickloom.ingest.contracts import QUOTE, TRADE
from tickloom.operators.ordered import Ordering, agg_sum
from tickloom.storage.scratch import materialize

HEARTBEAT_INTERVAL = 100

COUNTER_SCHEMA = """run_id string, received bigint, processed bigint, failed bigint,
    agg_trades bigint, book_tickers bigint, last_seq bigint, last_symbol string,
    last_dedup_key string"""

# SQL expression for each counter's per-frame increment.
_INCREMENTS = {
    "received": "1",
    "processed": "int(accepted_as IS NOT NULL)",
    "failed": "int(accepted_as IS NULL)",
    "agg_trades": f"int(accepted_as <=> '{TRADE.stream_type}')",
    "book_tickers": f"int(accepted_as <=> '{QUOTE.stream_type}')",
}


def compute_run_counters(
    validated_df: DataFrame, previous_df: DataFrame | None = None
) -> DataFrame:
    """Compute each run's counters and last accepted event, merging in ``previous_df`` if given.

    Uses only sums and maxima, so the result is independent of batch boundaries.
    """
    increments_df = _select_outcomes(validated_df).select(
        "run_id",
        *(F.expr(f"bigint({expr}) AS {name}") for name, expr in _INCREMENTS.items()),
        F.expr("if(accepted_as IS NULL, null, seq) AS last_seq"),
        col("symbol").alias("last_symbol"),
        identity.dedup_key("symbol", "venue_id").alias("last_dedup_key"),
    )
    if previous_df is not None:
        increments_df = increments_df.unionByName(previous_df)
    return increments_df.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in _INCREMENTS),
        F.max("last_seq").alias("last_seq"),
        max_by("last_symbol", "last_seq").alias("last_symbol"),
        max_by("last_dedup_key", "last_seq").alias("last_dedup_key"),
    )


def compute_heartbeats(
    frames_df: DataFrame, interval: int = HEARTBEAT_INTERVAL
) -> DataFrame:
    """Snapshot each run's counters every ``interval`` accepted frames, in ``seq`` order."""
    outcomes_df = materialize(_select_outcomes(validation.validate_frames(frames_df)))
    running_sums = {
        name: agg_sum(expr) for name, expr in _INCREMENTS.items() if name != "received"
    }
    counters_df = Ordering(["run_id"], ["seq"], outcomes_df).scan(
        outcomes_df, through=running_sums
    )
    return counters_df.filter(
        f"accepted_as IS NOT NULL AND processed % {interval} = 0"
    ).select(
        "run_id",
        "processed",
        "seq",
        "failed",
        "agg_trades",
        "book_tickers",
        col("symbol").alias("last_symbol"),
        identity.dedup_key("symbol", "venue_id").alias("last_dedup_key"),
    )


def _select_outcomes(validated_df: DataFrame) -> DataFrame:
    return validated_df.select(
        "run_id",
        "seq",
        when(validation.is_accepted(), col("stream_type")).alias("accepted_as"),
        "symbol",
        validation.venue_id().alias("venue_id"),
    )
