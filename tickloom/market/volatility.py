"""Volatility metrics: hourly realized volatility from quotes and per-trade EWMA volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, max_by, when

from tickloom.functions import prices, times
from tickloom.ingest.contracts import TRADE
from tickloom.market.ticks import (
    symbol_period_window,
    trade_id_ordering,
    deduplicate_trades,
    get_tradable_quotes,
)
from tickloom.operators.ordered import Ordering, agg_max_by, agg_max, agg_min, agg_sum
from tickloom.operators.smoothing import with_decaying_sum


def with_period_return(closes: DataFrame) -> DataFrame:
    """Add the ``log_return`` of ``close``; null if the immediately preceding period has no close."""
    is_consecutive = lag("period").over(symbol_period_window()) == col("period") - 1
    log_return = prices.log_return(
        col("close"), lag("close").over(symbol_period_window())
    )
    return closes.withColumn("log_return", when(is_consecutive, log_return))


def realized_volatility(quote_ticks: DataFrame) -> DataFrame:
    """Compute realized volatility and maximum drawdown per symbol and hour.

    ``volatility`` is the square root of the sum of squared log returns of each minute's closing mid
    price. ``max_drawdown`` uses every quote and is relative to the running peak mid price within
    the hour.
    """
    quotes = get_tradable_quotes(quote_ticks, "arrived_at").select(
        "symbol",
        "update_id",
        times.period_start("arrived_at", times.HOUR).alias("hour_start"),
        times.period_number("arrived_at", times.MINUTE).alias("period"),
        prices.mid_units().alias("mid"),
    )
    hourly_keys = ["symbol", "hour_start"]
    minute_bars = (
        Ordering(hourly_keys, ["update_id"], quote_ticks)
        .scan(quotes, through={"peak": agg_max("mid")})
        .groupBy(*hourly_keys, "period")
        .agg(
            max_by("mid", "update_id").alias("close"),
            expr("max((peak - mid) / peak) AS drawdown"),
        )
    )
    return (
        with_period_return(minute_bars)
        .groupBy(*hourly_keys)
        .agg(
            count("log_return").alias("n_returns"),
            expr("sqrt(sum(log_return * log_return)) AS volatility"),
            F.max("drawdown").alias("max_drawdown"),
        )
    )


def compute_ewma_volatility(
    trade_ticks: DataFrame, decay: float = 0.94, shock_sigmas: int = 5
) -> DataFrame:
    """Compute each trade's log return and the EWMA volatility over its symbol's full history.

    A shock is a return whose magnitude exceeds ``shock_sigmas`` times the previous volatility.
    """
    trades = deduplicate_trades(trade_ticks, "price").select(
        *TRADE.key, prices.price_to_units("price").alias("units")
    )
    running_aggregations = {
        "n_before": agg_sum("1"),
        "previous_units": agg_max_by("units", "agg_trade_id"),
        "low": agg_min("units"),
        "high": agg_max("units"),
    }
    returns = (
        trade_id_ordering(trade_ticks)
        .scan(trades, before=running_aggregations)
        .filter("n_before > 0")
        .select(
            *TRADE.key,
            "n_before",
            prices.log_return(col("units"), col("previous_units")).alias("log_return"),
            # Once the price has moved the variance is positive, even if it underflows to 0.
            expr("low < high AS has_moved"),
        )
    )
    weighted_squared_return = (
        f"if(n_before = 1, 1, 1 - {decay}BD) * log_return * log_return"
    )
    smoothed = with_decaying_sum(
        returns, ["symbol"], "n_before", weighted_squared_return, decay, "variance"
    )
    is_shock = (
        f"has_moved AND log_return * log_return > {shock_sigmas**2} * previous_variance"
    )
    return smoothed.selectExpr(
        *TRADE.key,
        "log_return",
        "sqrt(variance) AS volatility",
        f"{is_shock} AS is_shock",
    )
