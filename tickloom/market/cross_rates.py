"""Cross rates implied by conversion paths through traded pairs.

Quotes are first reduced to one close per symbol and period. Each period forms a separate graph,
and the joins traverse all of these graphs at once.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    stack,
    struct,
    timestamp_micros,
)

from tickloom.functions import prices, times
from tickloom.market.ticks import get_closing_quotes
from tickloom.storage.scratch import checkpoint

_ASSET_HOUR_KEYS = ["hour_start", "asset"]
_TARGET_HOUR_KEYS = ["hour_start", "target"]


def compute_asset_valuation(
    quote_ticks: DataFrame, instruments: DataFrame, currency: str
) -> DataFrame:
    """Value each asset hourly in ``currency``, using mid prices along the shortest conversion path.

    Ties are broken by the smallest symbol. Unreachable assets get nulls.
    """
    mid = prices.mid_price().cast("double")
    edges = _build_conversion_edges(
        quote_ticks, instruments, selling=mid, buying=1 / mid
    )
    assets = edges.select(*_ASSET_HOUR_KEYS).distinct()

    valuations = assets.filter(col("asset") == currency).selectExpr(
        *_ASSET_HOUR_KEYS, "0 AS hops", "string(null) AS via_symbol", "1D AS unit_value"
    )
    for hops in count(1):
        frontier = valuations.filter(col("hops") == hops - 1).withColumnRenamed(
            "asset", "target"
        )
        candidates = edges.join(frontier, _TARGET_HOUR_KEYS).selectExpr(
            *_ASSET_HOUR_KEYS,
            f"{hops} AS hops",
            "symbol AS via_symbol",
            "unit_value * rate AS unit_value",
        )
        best_path = F.min(struct("hops", "via_symbol", "unit_value")).alias("best")
        merged = (
            valuations.unionByName(candidates).groupBy(*_ASSET_HOUR_KEYS).agg(best_path)
        )
        valuations = checkpoint(merged.select(*_ASSET_HOUR_KEYS, "best.*"))
        if valuations.filter(col("hops") == hops).isEmpty():
            return assets.join(valuations, _ASSET_HOUR_KEYS, "left")


def find_best_conversion_rates(
    quote_ticks: DataFrame,
    instruments: DataFrame,
    currency: str,
    max_conversions: int = 4,
) -> DataFrame:
    """Find each asset's best hourly conversion rate into ``currency`` at executable prices.

    Each iteration keeps only the best rate per asset, so paths are never enumerated. A rate above 1
    for the currency itself indicates an arbitrage cycle.
    """
    bid = col("bid_price").cast("double")
    ask = col("ask_price").cast("double")
    edges = _build_conversion_edges(
        quote_ticks, instruments, selling=bid, buying=1 / ask
    )
    direct_rates = edges.filter(col("target") == currency).selectExpr(
        *_ASSET_HOUR_KEYS, "rate AS best_rate", "rate AS direct_rate"
    )

    def get_best_rates(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy(*_ASSET_HOUR_KEYS).agg(
            F.max("best_rate").alias("best_rate"),
            F.max("direct_rate").alias("direct_rate"),
        )

    best_rates = get_best_rates(direct_rates)
    for _ in range(max_conversions - 1):
        target_rates = best_rates.selectExpr(
            "hour_start", "asset AS target", "best_rate"
        )
        cross_rates = edges.join(target_rates, _TARGET_HOUR_KEYS).selectExpr(
            *_ASSET_HOUR_KEYS, "rate * best_rate AS best_rate"
        )
        best_rates = get_best_rates(
            direct_rates.unionByName(cross_rates, allowMissingColumns=True)
        )
    return best_rates


def compute_triangular_mispricing(
    quote_ticks: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Compare each pair's minute close with the cross rate implied through a third asset.

    The pair A/C is compared with A/B times B/C, as listed and never inverted, in each minute in
    which all three were quoted. A ``price_ratio`` far from 1 indicates arbitrage or a faulty feed.
    """
    pairs = instruments.select("symbol", "base_asset", "quote_asset")
    leg_columns = ["direct_symbol", "first_leg", "second_leg"]
    legs = (
        pairs.toDF("first_leg", "a", "b")
        .join(pairs.toDF("second_leg", "b", "c"), "b")
        .join(pairs.toDF("direct_symbol", "a", "c"), ["a", "c"])
        .filter("a != b AND b != c AND a != c")
        .select(*leg_columns, explode(array(*leg_columns)).alias("symbol"))
    )
    closes = get_closing_quotes(quote_ticks, times.MINUTE).withColumn(
        "mid", prices.mid_price()
    )
    leg_prices = (
        closes.join(legs, "symbol")
        .groupBy(*leg_columns, "period")
        .agg(
            *(
                expr(f"max(if(symbol = {leg}, mid, null)) AS {leg}_mid")
                for leg in leg_columns
            )
        )
        .dropna()
    )
    return leg_prices.selectExpr(
        *leg_columns,
        f"timestamp_micros(period * {times.MINUTE}) AS minute_start",
        "direct_symbol_mid AS direct_price",
        "double(first_leg_mid) * double(second_leg_mid) AS implied_price",
        "implied_price / double(direct_price) AS price_ratio",
    )


def _build_conversion_edges(
    quote_ticks: DataFrame, instruments: DataFrame, selling: Column, buying: Column
) -> DataFrame:
    """Build hourly edges in both directions. ``rate`` is units of ``target`` per ``asset``."""
    closes = get_closing_quotes(quote_ticks, times.HOUR).join(instruments, "symbol")
    hour_start = timestamp_micros(col("period") * times.HOUR).alias("hour_start")
    directions = stack(
        lit(2),
        "base_asset",
        "quote_asset",
        selling,
        "quote_asset",
        "base_asset",
        buying,
    ).alias("asset", "target", "rate")
    return checkpoint(closes.select(hour_start, "symbol", directions))
