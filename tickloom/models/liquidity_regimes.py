"""Clustering symbol-hours into liquidity regimes."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log1p, stddev_pop

from tickloom.functions import prices, times
from tickloom.market.ticks import get_tradable_quotes
from tickloom.storage.scratch import checkpoint
from tickloom.storage.tables import run_concurrently

# A single k-means initialization often converges to a poor local optimum.
N_INITIALIZATIONS = 4

_FEATURE_COLUMNS = ("n_quotes", "spread_bps", "range_bps")


def cluster_liquidity(
    quote_ticks: DataFrame, n_clusters: int = 4, min_quotes: int = 5, seed: int = 1
) -> DataFrame:
    """Return each symbol-hour's quote count, spread, price range and k-means ``cluster_id``."""
    mid = prices.mid_units()
    hourly_stats = checkpoint(
        get_tradable_quotes(quote_ticks, "arrived_at")
        .groupBy(
            "symbol", times.period_start("arrived_at", times.HOUR).alias("hour_start")
        )
        .agg(
            count("*").alias("n_quotes"),
            avg(prices.spread_bps()).alias("spread_bps"),
            ((F.max(mid) - F.min(mid)) / F.min(mid) * prices.BASIS_POINTS).alias(
                "range_bps"
            ),
        )
        .filter(col("n_quotes") >= min_quotes)
    )
    scaled_features = _standardize_log_features(hourly_stats)
    if not scaled_features:
        return hourly_stats.withColumn("cluster_id", lit(0))
    features_df = hourly_stats.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    k_means = KMeans(k=n_clusters, maxIter=50, tol=0.02, predictionCol="cluster_id")
    fit_tasks = (
        partial(k_means.fit, features_df, {k_means.seed: seed + i})
        for i in range(N_INITIALIZATIONS)
    )
    best_model = min(
        run_concurrently(hourly_stats.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")


def _standardize_log_features(hourly_stats: DataFrame) -> list[Column]:
    """Return z-scores of the log-transformed features, dropping any with zero variance."""
    log_features = [log1p(name) for name in _FEATURE_COLUMNS]
    moments = hourly_stats.agg(
        *(array(avg(feature), stddev_pop(feature)) for feature in log_features)
    ).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(log_features, moments)
        if stddev
    ]
