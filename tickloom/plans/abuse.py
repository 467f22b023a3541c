"""Market surveillance jobs on the tick tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import inputs
from tickloom.sources.tables import QUOTE_TICKS, TRADE_LABELS, TRADE_TICKS
from tickloom.surveillance import cases, off_market, patterns, quoting


def taker_sweeps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct aggressive orders that swept multiple price levels from their trades."""
    return patterns.find_taker_sweeps(TRADE_TICKS.read(spark, data_dir))


def ping_pong_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rapid runs of equal-size trades on alternating sides, a sign of wash trading."""
    return patterns.ping_pong_trades(TRADE_TICKS.read(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find off-market trades priced far from the median of the preceding trades."""
    return off_market.price_spikes(TRADE_TICKS.read(spark, data_dir))


def trades_outside_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades outside the bid-ask range of nearby quotes, where the two feeds disagree."""
    return off_market.find_trades_outside_quotes(*inputs.read_ticks(spark, data_dir))


def price_ramp_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods priced well above the periods before and after, as in a pump and dump."""
    return off_market.price_ramp_reversals(TRADE_TICKS.read(spark, data_dir))


def crossed_quote_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of quotes with a negative spread, during which the order book is unreliable."""
    return quoting.find_crossed_quote_episodes(QUOTE_TICKS.read(spark, data_dir))


def quote_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with quote counts far above the trailing average, a sign of quote stuffing."""
    trades, quotes = inputs.read_ticks(spark, data_dir)
    return quoting.quote_bursts(quotes, trades)


def surveillance_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List symbol-hours that trigger multiple rules as cases for investigation."""
    return cases.open_cases(*inputs.read_ticks(spark, data_dir))


def surveillance_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against review labels, to help prioritize rules."""
    return cases.evaluate_rules(
        *inputs.read_ticks(spark, data_dir), TRADE_LABELS.read(spark, data_dir)
    )
