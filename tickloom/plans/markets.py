"""Market analytics on the tick tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.market import (
    bars,
    comovement,
    cross_rates,
    execution,
    liquidity,
    trading,
    volatility,
)
from tickloom.plans import inputs
from tickloom.sources.tables import INSTRUMENTS, QUOTE_TICKS, TRADE_TICKS

COMMON_CURRENCY = "UNDA"


def trade_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLCV bars by minute, hour and day for charts and research."""
    return bars.trade_bars(TRADE_TICKS.read(spark, data_dir))


def equal_volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build up to 50 roughly equal-volume bars per symbol and day to show buy/sell imbalance."""
    return bars.build_equal_volume_bars(TRADE_TICKS.read(spark, data_dir))


def rolling_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing five-minute VWAP, volume and price range as a benchmark for each trade."""
    return trading.compute_rolling_vwap(TRADE_TICKS.read(spark, data_dir))


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades per symbol and day with their share of daily notional."""
    return trading.get_largest_trades(TRADE_TICKS.read(spark, data_dir))


def price_impact_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price impact per symbol by regressing returns on net taker volume."""
    return trading.fit_price_impact(TRADE_TICKS.read(spark, data_dir))


def quote_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample the prevailing quote every minute for consumers that need a regular time series."""
    return liquidity.build_quote_snapshots(QUOTE_TICKS.read(spark, data_dir))


def time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly spread and depth, weighted by quote duration."""
    return liquidity.compute_time_weighted_spread(QUOTE_TICKS.read(spark, data_dir))


def order_flow_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order flow imbalance (net buying pressure) per symbol and minute from quotes."""
    return liquidity.order_flow_imbalance(QUOTE_TICKS.read(spark, data_dir))


def trades_with_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the prevailing quote at arrival to assess its execution price."""
    return execution.join_trades_with_quotes(*inputs.read_ticks(spark, data_dir))


def execution_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute effective (taker cost) and realized (maker revenue) spreads per symbol and hour."""
    return execution.compute_execution_costs(*inputs.read_ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly realized volatility and maximum drawdown per symbol from quotes."""
    return volatility.realized_volatility(QUOTE_TICKS.read(spark, data_dir))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility at each trade to detect price shocks."""
    return volatility.compute_ewma_volatility(TRADE_TICKS.read(spark, data_dir))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations of five-minute returns between symbols to identify shared risk."""
    return comovement.compute_return_correlations(QUOTE_TICKS.read(spark, data_dir))


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components linked by high return correlation."""
    return comovement.find_comovement_groups(QUOTE_TICKS.read(spark, data_dir))


def asset_valuation(
    spark: SparkSession, data_dir: str, currency: str = COMMON_CURRENCY
) -> DataFrame:
    """Compute each asset's hourly value in the given currency so amounts can be compared."""
    quotes = QUOTE_TICKS.read(spark, data_dir)
    instruments = INSTRUMENTS.read(spark, data_dir)
    return cross_rates.compute_asset_valuation(quotes, instruments, currency)


def best_conversion_rates(
    spark: SparkSession, data_dir: str, currency: str = COMMON_CURRENCY
) -> DataFrame:
    """Find each asset's best hourly rate into the given currency to expose arbitrage cycles."""
    quotes = QUOTE_TICKS.read(spark, data_dir)
    instruments = INSTRUMENTS.read(spark, data_dir)
    return cross_rates.find_best_conversion_rates(quotes, instruments, currency)


def triangular_mispricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair's price with its implied cross rate to detect arbitrage or a bad feed."""
    quotes = QUOTE_TICKS.read(spark, data_dir)
    instruments = INSTRUMENTS.read(spark, data_dir)
    return cross_rates.compute_triangular_mispricing(quotes, instruments)
