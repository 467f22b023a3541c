"""Detect trades and periods whose prices are outliers relative to the surrounding market."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    isnotnull,
    lag,
    sort_array,
    timestamp_micros,
)

from tickloom.functions import prices, times
from tickloom.ingest.contracts import TRADE
from tickloom.market.execution import ARRIVAL_MICROS
from tickloom.market.ticks import (
    symbol_period_window,
    trade_id_ordering,
    deduplicate_trades,
    get_tradable_quotes,
)
from tickloom.operators.joins import join_lookup
from tickloom.operators.ordered import Ordering, agg_max, agg_min, agg_sum
from tickloom.operators.quantiles import MEDIAN, exact_quantiles
from tickloom.operators.sliding import aggregate_nearby
from tickloom.storage.scratch import materialize

RAMP_PERIOD = 5 * times.MINUTE
# Inclusive period offsets of each span, relative to the peak. The two periods on either side of
# the peak are excluded to allow for the rise and the fall.
RAMP_SPANS = {"before": (-8, -3), "peak": (0, 0), "after": (3, 8)}


@dataclass(frozen=True)
class SpikeRule:
    """Flags prices more than ``tolerance`` from the median of the previous ``history`` trades.

    Unlike a mean, the rolling median is robust to the spikes themselves.
    """

    history: int = 11
    tolerance: Decimal = Decimal("0.03")

    def breaches(self, trades: DataFrame, ordering: Ordering) -> DataFrame:
        """Return violating trades that have a full lookback, with their relative ``deviation``."""
        lag_columns = [f"back_{n}" for n in range(1, self.history + 1)]

        def lag_prices(window: WindowSpec) -> dict[str, Column]:
            return {
                name: lag("price", n).over(window)
                for n, name in enumerate(lag_columns, start=1)
            }

        median = col("median_price")
        price_diff = col("price") - col("median_price")
        return (
            ordering.look_around(trades, self.history, 0, lag_prices)
            .filter(isnotnull(lag_columns[-1]))
            .withColumn(
                "median_price", sort_array(array(*lag_columns))[(self.history - 1) // 2]
            )
            .filter(F.abs(price_diff) > median * self.tolerance)
            .select(
                *TRADE.key,
                times.trade_time().alias("trade_time"),
                "price",
                "median_price",
                (price_diff.cast("double") / median.cast("double")).alias("deviation"),
            )
        )


def price_spikes(trade_ticks: DataFrame, rule: SpikeRule = SpikeRule()) -> DataFrame:
    """Return trades that violate the spike rule, evaluated per symbol in trade id order."""
    trades = deduplicate_trades(trade_ticks, "trade_time_ms", "price")
    return rule.breaches(trades, trade_id_ordering(trade_ticks))


def find_trades_outside_quotes(
    trade_ticks: DataFrame, quote_ticks: DataFrame, max_offset: int = 5 * times.SECOND
) -> DataFrame:
    """Return trades priced outside the range quoted within ``max_offset`` microseconds of arrival.

    ``excess`` is the distance above the highest ask or, if negative, below the lowest bid. Trades
    with no quotes in the window cannot be evaluated and are excluded.
    """
    aggregates = {
        "n_quotes": agg_sum("1"),
        "lowest_bid": agg_min("bid_price"),
        "highest_ask": agg_max("ask_price"),
    }
    trades = deduplicate_trades(trade_ticks, "arrived_at", "price")
    quotes = get_tradable_quotes(quote_ticks, "arrived_at")
    return (
        aggregate_nearby(
            trades,
            quotes,
            ["symbol"],
            ARRIVAL_MICROS,
            (-max_offset, max_offset),
            aggregates,
            trade_ticks,
        )
        .filter("price < lowest_bid OR price > highest_ask")
        .selectExpr(
            *TRADE.key,
            "price",
            *aggregates,
            "price - if(price < lowest_bid, lowest_bid, highest_ask) AS excess",
        )
    )


def price_ramp_reversals(
    trade_ticks: DataFrame, min_ratio: Decimal = Decimal("1.05")
) -> DataFrame:
    """Return five-minute periods in which the price peaks and then reverts.

    The period's median price must be at least ``min_ratio`` times that of the half-hour spans
    before and after it. Each trade belongs to thirteen spans, so exact span medians are computed
    only for the few candidates that a cheaper bound cannot prune.
    """
    units = prices.price_to_units("price").alias("units")
    period = times.period_number(times.trade_time(), RAMP_PERIOD).alias("period")
    levels = materialize(
        deduplicate_trades(trade_ticks, "trade_time_ms", "price", "quantity")
        .groupBy("symbol", period, units)
        .agg(count("*").alias("n_trades"), F.sum("quantity").alias("quantity"))
    )
    span_levels = materialize(
        join_lookup(
            levels, _find_candidate_spans(levels, min_ratio), ["symbol", "period"]
        )
    )
    span_stats = exact_quantiles(
        span_levels,
        ["symbol", "peak_period", "span"],
        "units",
        {"median": MEDIAN},
        weight="n_trades",
        sums={"volume": "quantity"},
    ).withColumn("price", prices.units_to_price(col("median")))

    def pivot_metric(span: str, metric: str) -> Column:
        return expr(f"max(if(span = '{span}', {metric}, null)) AS {span}_{metric}")

    period_start = timestamp_micros(col("peak_period") * RAMP_PERIOD).alias(
        "period_start"
    )
    candidates = span_stats.groupBy("symbol", period_start).agg(
        *(pivot_metric(span, "price") for span in RAMP_SPANS),
        *(pivot_metric(span, "volume") for span in ("before", "peak")),
    )
    return candidates.filter(_exceeds_rise_threshold(min_ratio))


def _find_candidate_spans(levels: DataFrame, min_ratio: Decimal) -> DataFrame:
    """Return the periods that make up the spans of each candidate peak.

    The lowest period median is a lower bound on the span's median, so a peak that misses the
    threshold against that bound can safely be pruned.
    """
    medians = exact_quantiles(
        levels, ["symbol", "period"], "units", {"median": MEDIAN}, "n_trades"
    )
    median_price = prices.units_to_price(col("median"))
    lower_bounds = {
        f"{span}_price": F.min(median_price).over(
            symbol_period_window().rangeBetween(*offset_range)
        )
        for span, offset_range in RAMP_SPANS.items()
    }
    offsets = ", ".join(
        f"('{span}', {offset})"
        for span, (first, last) in RAMP_SPANS.items()
        for offset in range(first, last + 1)
    )
    return (
        medians.withColumns(lower_bounds)
        .filter(_exceeds_rise_threshold(min_ratio))
        .selectExpr("symbol", "period", f"inline(array({offsets})) AS (span, offset)")
        .selectExpr(
            "symbol", "period AS peak_period", "span", "period + offset AS period"
        )
    )


def _exceeds_rise_threshold(min_ratio: Decimal) -> Column:
    peak = col("peak_price")
    return (peak >= col("before_price") * min_ratio) & (
        peak >= col("after_price") * min_ratio
    )
