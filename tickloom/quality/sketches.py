"""Approximate aggregations that use bounded-size sketches to avoid shuffling raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    xxhash64,
)

from tickloom.functions import times
from tickloom.ingest.contracts import QUOTE, TRADE, Contract
from tickloom.operators.projection import coalesce_large_scan

# 2^17 registers: a standard error of 0.3 percent in at most 128 KiB.
HLL_LOG_REGISTERS = 17


def build_hourly_event_sketches(
    trade_ticks: DataFrame, quote_ticks: DataFrame
) -> DataFrame:
    """Build a row count and a HyperLogLog sketch of event keys per stream type and arrival hour."""

    def hash_events(ticks: DataFrame, contract: Contract) -> DataFrame:
        return coalesce_large_scan(ticks).select(
            lit(contract.stream_type).alias("stream_type"),
            times.period_start("arrived_at", times.HOUR).alias("hour_start"),
            xxhash64(*contract.key).alias("event"),
        )

    events = hash_events(trade_ticks, TRADE).unionByName(
        hash_events(quote_ticks, QUOTE)
    )
    return events.groupBy("stream_type", "hour_start").agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("event", HLL_LOG_REGISTERS).alias("sketch"),
    )


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Roll up hourly sketches to row and approximate distinct counts by hour, day and ``all``."""
    periods = array(
        times.hour_key("hour_start"),
        times.utc_date("hour_start").cast("string"),
        lit("all"),
    )
    return (
        sketches.withColumn("period_key", explode(periods))
        .groupBy("stream_type", "period_key")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_events"),
        )
    )


def find_frequent_trade_sizes(
    trade_ticks: DataFrame, one_in_n: int = 200, min_rows: int = 5
) -> DataFrame:
    """Return quantities that account for at least ``1 / one_in_n`` of a symbol's rows.

    A frequent-items sketch never underestimates tracked items, so there are no false negatives.
    With 20 counters per potentially frequent size, it overestimates by less than a fifth of the
    threshold.
    """
    top_sizes = expr(f"approx_top_k(quantity, {2 * one_in_n}, {20 * one_in_n})")
    return (
        coalesce_large_scan(trade_ticks)
        .groupBy("symbol")
        .agg(count("*").alias("symbol_rows"), top_sizes.alias("sizes"))
        .selectExpr("symbol", "symbol_rows", "inline(sizes) AS (quantity, approx_rows)")
        .filter(
            f"approx_rows >= {min_rows} AND approx_rows * {one_in_n} >= symbol_rows"
        )
        .select("symbol", "quantity", "symbol_rows", "approx_rows")
    )
