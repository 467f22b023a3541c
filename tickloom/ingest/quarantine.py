"""Quarantine rejected frames and redrive those that can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, forall, lit, when

from tickloom.functions import identity, times
from tickloom.ingest import validation
from tickloom.ingest.contracts import PLAUSIBLE_TIME, TRADE
from tickloom.ingest.validation import ORIGIN_COLUMNS
from tickloom.storage.tables import write_table

_TIME_FIELDS = [field.name for field in TRADE.fields if field.rule == PLAUSIBLE_TIME]


def quarantine_rejects(frames_df: DataFrame, rejected_dir: str) -> DataFrame:
    """Write invalid frames with their rejection reasons and raw text; return the written table."""
    rejects_df = validation.rejected_frames(validation.validate_frames(frames_df))
    return write_table(rejects_df, rejected_dir, "rejects")


def redrive_microsecond_trades(
    rejects_df: DataFrame,
    output_dir: str,
    schema_version: str = identity.DEFAULT_SCHEMA_VERSION,
) -> DataFrame:
    """Reprocess trades that were rejected only because a timestamp was in microseconds.

    Splits the input into ``recovered_trades`` and ``remaining_rejects``, writes both tables and
    returns the recovered trades.
    """
    identity.validate_schema_version(schema_version)
    only_time_errors = forall(
        "reasons", lambda reason: reason.startswith(f"{PLAUSIBLE_TIME.code}:")
    )
    candidates_df = validation.validate_frames(
        rejects_df.filter(only_time_errors).select(*ORIGIN_COLUMNS, "raw")
    )

    rescaled_df = candidates_df.withColumns(
        {
            name: when(expr(PLAUSIBLE_TIME.holds(name)), col(name)).otherwise(
                times.floor_div(col(name), times.MILLISECOND)
            )
            for name in _TIME_FIELDS
        }
    )
    is_valid = " AND ".join(
        field.rule.holds(field.name) for field in TRADE.fields if field.rule
    )
    revalidated_df = rescaled_df.withColumn(
        "reasons", expr(f"if({is_valid}, array(), reasons)")
    )
    trades_df = validation.accepted_trades(revalidated_df, *ORIGIN_COLUMNS).withColumn(
        "event_id",
        identity.event_id(
            lit(TRADE.stream_type), col("dedup_key"), lit(schema_version)
        ),
    )

    recovered_df = write_table(trades_df, output_dir, "recovered_trades")
    write_table(
        rejects_df.join(recovered_df, "seq", "left_anti"),
        output_dir,
        "remaining_rejects",
    )
    return recovered_df
