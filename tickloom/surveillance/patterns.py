"""Detect runs of trades that suggest a single participant: order book sweeps and wash trading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, timestamp_millis

from tickloom.functions import prices
from tickloom.market.ticks import trade_id_ordering, deduplicate_trades
from tickloom.operators.joins import join_lookup
from tickloom.operators.runs import find_consecutive_runs

MAX_WASH_PAUSE_MS = 10_000
MIN_WASH_TRADES = 4

_RUN_KEY = ("symbol", "first_id")
_TRADE_COLUMNS = ("trade_time_ms", "price", "quantity", "is_buyer_maker")


def find_taker_sweeps(trade_ticks: DataFrame) -> DataFrame:
    """Return taker orders that filled at multiple price levels.

    An order is inferred from consecutive trade ids on the same side in the same millisecond.
    ``n_levels`` counts the distinct prices, and ``price_move`` is the last price minus the first.
    """

    def continues_run(previous: Column, current: Column) -> Column:
        return (
            (previous["agg_trade_id"] + 1 == current["agg_trade_id"])
            & (previous["trade_time_ms"] == current["trade_time_ms"])
            & (previous["is_buyer_maker"] == current["is_buyer_maker"])
        )

    trades = deduplicate_trades(trade_ticks, *_TRADE_COLUMNS)
    run_trades = find_consecutive_runs(
        trades, trade_id_ordering(trade_ticks), "agg_trade_id", continues_run
    )
    orders = run_trades.groupBy(*_RUN_KEY).agg(
        F.max("agg_trade_id").alias("last_id"),
        timestamp_millis(F.max("trade_time_ms")).alias("trade_time"),
        F.max("is_buyer_maker").alias("is_buyer_maker"),
        count_distinct("price").alias("n_levels"),
        prices.volume().alias("volume"),
        prices.total_notional(prices.notional()).alias("notional"),
        expr("max_by(price, agg_trade_id) - min_by(price, agg_trade_id) AS price_move"),
    )
    return orders.filter("n_levels > 1")


def ping_pong_trades(
    trade_ticks: DataFrame,
    max_gap_ms: int = MAX_WASH_PAUSE_MS,
    min_trades: int = MIN_WASH_TRADES,
) -> DataFrame:
    """Return rapid runs of equal-sized trades that alternate between buying and selling.

    Such runs inflate volume without changing anyone's position. Trades are evaluated in id order,
    and each must occur at most ``max_gap_ms`` after the previous one.
    """
    run_trades = _find_alternating_trades(trade_ticks, max_gap_ms)
    runs = run_trades.groupBy(*_RUN_KEY).agg(
        F.max("agg_trade_id").alias("last_id"),
        count("*").alias("n_trades"),
        F.max("quantity").alias("quantity"),
        timestamp_millis(F.min("trade_time_ms")).alias("started_at"),
        timestamp_millis(F.max("trade_time_ms")).alias("ended_at"),
        prices.total_notional(prices.notional()).alias("notional"),
    )
    return runs.filter(col("n_trades") >= min_trades)


def find_ping_pong_run_members(
    trade_ticks: DataFrame,
    max_gap_ms: int = MAX_WASH_PAUSE_MS,
    min_trades: int = MIN_WASH_TRADES,
) -> DataFrame:
    """Return the individual trades in ping-pong runs, each with the ``first_id`` of its run."""
    run_trades = _find_alternating_trades(trade_ticks, max_gap_ms)
    long_runs = run_trades.groupBy(*_RUN_KEY).count().filter(col("count") >= min_trades)
    return join_lookup(run_trades, long_runs, _RUN_KEY, "left_semi")


def _find_alternating_trades(trade_ticks: DataFrame, max_gap_ms: int) -> DataFrame:
    def continues_run(previous: Column, current: Column) -> Column:
        return (
            (previous["is_buyer_maker"] != current["is_buyer_maker"])
            & (previous["quantity"] == current["quantity"])
            & (current["trade_time_ms"] - previous["trade_time_ms"]).between(
                0, max_gap_ms
            )
        )

    trades = deduplicate_trades(trade_ticks, *_TRADE_COLUMNS)
    return find_consecutive_runs(
        trades, trade_id_ordering(trade_ticks), "agg_trade_id", continues_run
    )
