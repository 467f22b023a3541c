"""Batch ingestion of landed frame files into deduplicated tables, with control totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tickloom.functions import prices, times
from tickloom.ingest import validation
from tickloom.ingest.contracts import QUOTE, TRADE, Contract
from tickloom.ingest.validation import ORIGIN_COLUMNS
from tickloom.operators.dedup import top_n_per_key
from tickloom.operators.projection import repartition_small_scan
from tickloom.sources.tables import FRAMES, QUOTE_TICKS, TRADE_TICKS, Table
from tickloom.storage.scratch import materialize
from tickloom.storage.tables import run_concurrently, write_table

_REJECTED = "rejected"


def backfill(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Write both tick tables and ``rejects`` to ``output_dir``, overwriting any previous run.

    Events are deduplicated by keeping the frame with the lowest ``seq``. Trades are partitioned by
    trade hour and quotes by arrival hour. Returns control totals per arrival hour, computed from
    the written tables.
    """
    frames_df = repartition_small_scan(FRAMES.read_path(spark, input_path), "seq")
    validated_df = _stage_by_outcome(validation.validate_frames(frames_df))

    def write_hourly(events_df: DataFrame, table: Table, time_col: str) -> DataFrame:
        output_df = events_df.withColumn("hour_key", times.hour_key(time_col))
        return write_table(
            output_df, output_dir, table.stored_name, ["hour_key"], ["symbol"]
        )

    trades_df = validation.accepted_trades(
        _deduplicate_accepted_frames(validated_df, TRADE), *ORIGIN_COLUMNS
    )
    quotes_df = validation.accepted_quotes(
        _deduplicate_accepted_frames(validated_df, QUOTE), *ORIGIN_COLUMNS
    )
    rejects_df = validation.rejected_frames(
        validated_df.filter(col("outcome") == _REJECTED)
    )
    written_dfs = run_concurrently(
        spark,
        lambda: write_hourly(trades_df, TRADE_TICKS, "trade_time"),
        lambda: write_hourly(quotes_df, QUOTE_TICKS, "arrived_at"),
        lambda: write_table(rejects_df, output_dir, "rejects"),
    )
    return _compute_control_totals(validated_df, *written_dfs)


def _stage_by_outcome(validated_df: DataFrame) -> DataFrame:
    """Stage frames by outcome, so validation runs once and each output reads only its partition."""
    outcome = when(validation.is_accepted(), col("stream_type")).otherwise(_REJECTED)
    pruned_df = validation.drop_accepted_text(validated_df).drop("route")
    return materialize(pruned_df.withColumn("outcome", outcome), "outcome")


def _deduplicate_accepted_frames(
    validated_df: DataFrame, contract: Contract
) -> DataFrame:
    accepted_df = validated_df.filter(col("outcome") == contract.stream_type)
    return top_n_per_key(accepted_df, contract.key, ["seq"])


def _compute_control_totals(
    validated_df: DataFrame,
    trades_df: DataFrame,
    quotes_df: DataFrame,
    rejects_df: DataFrame,
) -> DataFrame:
    indicator_dfs = [
        validated_df.selectExpr(
            "arrived_at", "1 AS frame", f"outcome != '{_REJECTED}' AS accepted"
        ),
        rejects_df.selectExpr("arrived_at", "1 AS reject"),
        trades_df.selectExpr("arrived_at", "1 AS trade", "notional"),
        quotes_df.selectExpr("arrived_at", "1 AS quote"),
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), indicator_dfs
    )
    hourly_df = union_df.groupBy(
        times.period_start("arrived_at", times.HOUR).alias("hour_key")
    ).agg(
        count("frame").alias("n_frames"),
        count("reject").alias("n_rejected"),
        (count_if("accepted") - count("trade") - count("quote")).alias("n_duplicates"),
        count("trade").alias("n_trades"),
        count("quote").alias("n_quotes"),
        prices.total_notional(coalesce("notional", lit(0))).alias("notional"),
    )
    return hourly_df.withColumn("hour_key", times.hour_key("hour_key"))
