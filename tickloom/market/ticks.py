"""Shared helpers for market analytics: tick deduplication and standard orderings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import max_by

from tickloom.functions import prices, times
from tickloom.ingest.contracts import QUOTE, TRADE
from tickloom.operators.dedup import deduplicate_by_key
from tickloom.operators.ordered import Ordering


def deduplicate_trades(trade_ticks: DataFrame, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of each trade's first occurrence."""
    return _deduplicate_ticks(trade_ticks, TRADE.key, columns)


def deduplicate_quotes(quote_ticks: DataFrame, *columns: str) -> DataFrame:
    """Return the key and ``columns`` of each quote's first occurrence."""
    return _deduplicate_ticks(quote_ticks, QUOTE.key, columns)


def get_tradable_quotes(quote_ticks: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated quotes with bid and ask prices, excluding crossed and one-sided books."""
    quotes = deduplicate_quotes(quote_ticks, "bid_price", "ask_price", *columns)
    return quotes.filter(prices.is_tradable())


def get_closing_quotes(quote_ticks: DataFrame, width: int) -> DataFrame:
    """Return the last tradable bid and ask by update id, per symbol and arrival ``period``."""
    return (
        get_tradable_quotes(quote_ticks, "arrived_at")
        .groupBy("symbol", times.period_number("arrived_at", width).alias("period"))
        .agg(
            max_by("bid_price", "update_id").alias("bid_price"),
            max_by("ask_price", "update_id").alias("ask_price"),
        )
    )


def trade_id_ordering(trade_ticks: DataFrame) -> Ordering:
    return Ordering(["symbol"], ["agg_trade_id"], trade_ticks)


def update_id_ordering(quote_ticks: DataFrame) -> Ordering:
    return Ordering(["symbol"], ["update_id"], quote_ticks)


def symbol_period_window() -> WindowSpec:
    """Return a per-symbol window for data already aggregated to one row per ``period``.

    Partition size is bounded by the time range (about half a million minutes a year), so busy
    symbols cause no skew. Use an ``Ordering`` for tick-level data instead.
    """
    return Window.partitionBy("symbol").orderBy("period")


def _deduplicate_ticks(
    ticks: DataFrame, keys: list[str], columns: tuple[str, ...]
) -> DataFrame:
    required_columns = dict.fromkeys([*keys, "seq", *columns])
    return deduplicate_by_key(ticks.select(*required_columns), keys).select(
        *keys, *columns
    )
