"""Detect abnormal quoting activity: crossed quotes and quote bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, min_by

from tickloom.functions import prices, times
from tickloom.market.ticks import (
    symbol_period_window,
    update_id_ordering,
    deduplicate_quotes,
    deduplicate_trades,
)
from tickloom.operators.ordered import agg_max


def find_crossed_quote_episodes(quote_ticks: DataFrame) -> DataFrame:
    """Return one row per run of consecutive crossed quotes (ask < bid), with its recovery time.

    Quotes are ordered by ``update_id``. ``recovered_at`` is null while the book is still crossed.
    """
    quotes = deduplicate_quotes(
        quote_ticks, "arrived_at", "bid_price", "ask_price"
    ).withColumn("crossed", prices.is_crossed())
    quotes_with_prior_ids = update_id_ordering(quote_ticks).scan(
        quotes,
        before={
            "previous_id": agg_max("update_id"),
            "last_sound_id": agg_max("if(crossed, null, update_id)"),
        },
    )
    # An episode's crossed quotes and its recovery quote share the same preceding uncrossed
    # quote, so its ID (last_sound_id) serves as the grouping key.
    episode_quotes = quotes_with_prior_ids.filter(
        "crossed OR NOT previous_id <=> last_sound_id"
    )
    episodes = episode_quotes.groupBy("symbol", "last_sound_id").agg(
        F.min("update_id").alias("first_update_id"),
        expr("max(if(crossed, update_id, null)) AS last_update_id"),
        count_if("crossed").alias("n_quotes"),
        F.min(prices.spread()).alias("worst_spread"),
        min_by("arrived_at", "update_id").alias("started_at"),
        expr("max(if(crossed, null, arrived_at)) AS recovered_at"),
    )
    return episodes.drop("last_sound_id")


def quote_bursts(
    quote_ticks: DataFrame,
    trade_ticks: DataFrame,
    lookback_minutes: int = 30,
    min_ratio: int = 5,
    min_quotes: int = 10,
) -> DataFrame:
    """Return minutes where a symbol's quote count is at least ``min_ratio`` times its trailing mean.

    Each row includes the minute's trade count; a high quote-to-trade ratio suggests quote stuffing.
    """

    def count_per_minute(events: DataFrame, count_col: str) -> DataFrame:
        minute = times.period_number("arrived_at", times.MINUTE).alias("period")
        return events.groupBy("symbol", minute).agg(count("*").alias(count_col))

    quote_counts = count_per_minute(
        deduplicate_quotes(quote_ticks, "arrived_at"), "n_quotes"
    )
    trade_counts = count_per_minute(
        deduplicate_trades(trade_ticks, "arrived_at"), "n_trades"
    )
    bursts = quote_counts.withColumns(
        {
            "n_before": F.sum("n_quotes").over(
                symbol_period_window().rangeBetween(-lookback_minutes, -1)
            ),
            "first_period": F.min("period").over(symbol_period_window()),
        }
    ).filter(
        f"""period >= first_period + {lookback_minutes} AND n_quotes >= {min_quotes}
        AND {lookback_minutes} * n_quotes >= {min_ratio} * n_before"""
    )
    return bursts.join(trade_counts, ["symbol", "period"], "left").selectExpr(
        "symbol",
        f"timestamp_micros(period * {times.MINUTE}) AS minute_start",
        "n_quotes",
        "n_before",
        "coalesce(n_trades, 0) AS n_trades",
        f"{lookback_minutes} * n_quotes / n_before AS burst_ratio",
    )
