"""Anomaly features comparing each trade with others of the same symbol. No labels are used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    lead,
    log,
    percentile,
    sort_array,
    when,
)

from tickloom.functions import times
from tickloom.ingest.contracts import TRADE
from tickloom.market.ticks import (
    symbol_period_window,
    trade_id_ordering,
    deduplicate_trades,
)
from tickloom.operators.joins import join_lookup
from tickloom.operators.quantiles import binned_quantiles
from tickloom.storage.scratch import materialize
from tickloom.surveillance.patterns import MAX_WASH_PAUSE_MS

NEIGHBOURS = 3
LEVEL_PERIOD = 5 * times.MINUTE
LEVEL_PERIODS_AROUND = 8
# Log-scale bin width: price and size quantiles are accurate to within 0.1%.
LOG_STEP = 0.001

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_SIZE_STDDEV = 0.1


def build_trade_features(trade_ticks: DataFrame) -> DataFrame:
    """Return one row per trade, with its ``seq`` and the following features.

    size_z      robust z-score of the log quantity, relative to the symbol's median
    price_jump  absolute deviation of the log price from the median of the surrounding trades
    price_lift  excess of the log price over the higher of the earlier and later reference prices
    mirrors     how many of the two adjacent trades offset it: close in time, same size, opposite side
    """
    trades = materialize(
        deduplicate_trades(
            trade_ticks, "seq", "trade_time_ms", "price", "quantity", "is_buyer_maker"
        )
        .withColumn("period", times.period_number(times.trade_time(), LEVEL_PERIOD))
        .withColumns({"price": log("price"), "quantity": log("quantity")})
    )
    with_neighbours = trade_id_ordering(trades).look_around(
        trades, NEIGHBOURS, NEIGHBOURS, _neighbour_features
    )
    with_reference_prices = join_lookup(
        with_neighbours, _compute_reference_prices(trades), ["symbol", "period"]
    )
    return join_lookup(
        with_reference_prices, _compute_size_baselines(trades), ["symbol"]
    ).selectExpr(
        *TRADE.key,
        "seq",
        "(quantity - usual_size) / size_spread AS size_z",
        "abs(price - nearby[(size(nearby) - 1) div 2]) AS price_jump",
        "greatest(price - level, 0) AS price_lift",
        "double(mirrors) AS mirrors",
    )


def _neighbour_features(window: WindowSpec) -> dict[str, Column]:
    def flag_offsetting_trade(offset: int) -> Column:
        def get_neighbour(name: str) -> Column:
            return lead(name, offset).over(window)

        is_offsetting = (
            (get_neighbour("quantity") == col("quantity"))
            & (get_neighbour("is_buyer_maker") != col("is_buyer_maker"))
            & (
                F.abs(get_neighbour("trade_time_ms") - col("trade_time_ms"))
                <= MAX_WASH_PAUSE_MS
            )
        )
        return when(is_offsetting, 1).otherwise(0)

    offsets = [offset for offset in range(-NEIGHBOURS, NEIGHBOURS + 1) if offset]
    window_prices = array(
        "price", *(lead("price", offset).over(window) for offset in offsets)
    )
    return {
        "nearby": sort_array(array_compact(window_prices)),
        "mirrors": flag_offsetting_trade(-1) + flag_offsetting_trade(1),
    }


def _compute_reference_prices(trades: DataFrame) -> DataFrame:
    """Return the higher of the median prices before and after each period; null if neither exists."""
    medians = binned_quantiles(
        trades, ["symbol", "period"], "price", LOG_STEP, {"usual": 0.5}
    )

    def rolling_median(start: int, end: int) -> Column:
        return percentile("usual", 0.5).over(
            symbol_period_window().rangeBetween(start, end)
        )

    reference_price = greatest(
        rolling_median(-LEVEL_PERIODS_AROUND, -2),
        rolling_median(2, LEVEL_PERIODS_AROUND),
    )
    return medians.select("symbol", "period", reference_price.alias("level"))


def _compute_size_baselines(trades: DataFrame) -> DataFrame:
    quartiles = {"small": 0.25, "usual_size": 0.5, "large": 0.75}
    robust_stddev_sql = (
        f"greatest((large - small) / {_NORMAL_IQR}, {_MIN_SIZE_STDDEV}) AS size_spread"
    )
    size_quartiles = binned_quantiles(
        trades, ["symbol"], "quantity", LOG_STEP, quartiles
    )
    return size_quartiles.selectExpr("symbol", "usual_size", robust_stddev_sql)
