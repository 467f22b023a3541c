"""Models fitted on the tick tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import liquidity_regimes, load_forecast, mid_move, trade_scores
from tickloom.sources.tables import QUOTE_TICKS, TRADE_LABELS, TRADE_TICKS
from tickloom.storage.scratch import new_scratch_path


def suspicious_trade_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all trades with a model trained on existing labels to prioritize review."""
    output_path = output_dir or new_scratch_path(spark, "model")
    trades = TRADE_TICKS.read(spark, data_dir)
    labels = TRADE_LABELS.read(spark, data_dir)
    return trade_scores.score_suspicious_trades(trades, labels, output_path)


def trade_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unsupervised trade anomaly scores and flag the top 1% to find new abuse patterns."""
    return trade_scores.score_trade_anomalies(TRADE_TICKS.read(spark, data_dir))


def mid_move_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the direction of the next mid-price move on held-out data."""
    output_path = output_dir or new_scratch_path(spark, "model")
    quotes = QUOTE_TICKS.read(spark, data_dir)
    return mid_move.predict_mid_moves(quotes, output_path)


def symbol_liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbol-hours into four liquidity regimes for peer comparison."""
    return liquidity_regimes.cluster_liquidity(QUOTE_TICKS.read(spark, data_dir))


def message_load_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast per-symbol quote traffic ten minutes ahead on held-out data, to plan capacity."""
    output_path = output_dir or new_scratch_path(spark, "model")
    quotes = QUOTE_TICKS.read(spark, data_dir)
    return load_forecast.forecast_message_load(quotes, output_path)
