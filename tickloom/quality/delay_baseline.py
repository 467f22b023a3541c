"""Baseline delivery delay per symbol, estimated by iterative sigma clipping."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, least, var_pop

from tickloom.functions import times
from tickloom.operators import joins
from tickloom.storage.scratch import materialize

MAX_ITERATIONS = 20
SIGMA_THRESHOLD = 3.0

# Prevents floating-point rounding from clipping a delay that lies exactly on the threshold.
_TOLERANCE_FACTOR = 1 + 1e-12


def compute_clipped_delay_baseline(
    trade_ticks: DataFrame,
    sigma_threshold: float = SIGMA_THRESHOLD,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Return the mean and standard deviation of each symbol's delays after sigma clipping.

    Each iteration permanently drops delays more than ``sigma_threshold`` standard deviations from
    the mean of the remaining delays. ``n_rounds`` counts the iterations that dropped any.

    The ticks are scanned once into an exact histogram, which each iteration aggregates across the
    cluster. Converged symbols are pruned whenever that halves its size, so they soon add no cost.
    """
    delay = times.delivery_delay().alias("delay")
    histogram = materialize(
        trade_ticks.groupBy("symbol", delay).agg(count("*").alias("n"))
    )
    state = materialize(
        _compute_weighted_moments(histogram).selectExpr(
            "*", "n_kept AS n_rows", "0 AS n_rounds"
        )
    )
    join = joins.join_broadcast if joins.fits_broadcast(state) else joins.join_salted

    # The retained delays always form an interval, so the state needs only one row per symbol.
    margin = sigma_threshold * _TOLERANCE_FACTOR * col("deviation")
    low = greatest("least", col("mean") - margin)
    high = least("greatest", col("mean") + margin)
    has_outliers = (col("n_delays") > 1) & (
        (col("least") < low) | (col("greatest") > high)
    )
    converged, n_stored_bins = [], histogram.count()
    for _ in range(max_iterations):
        unconverged = state.filter(has_outliers).withColumn(
            "n_rounds", col("n_rounds") + 1
        )
        if not (n_active_bins := unconverged.agg(F.sum("n_delays")).first()[0]):
            break
        if 2 * n_active_bins <= n_stored_bins:
            histogram = materialize(
                join(histogram, unconverged, ["symbol"], "left_semi")
            )
            n_stored_bins = n_active_bins
        converged.append(state.filter(~has_outliers))
        inliers = join(histogram, unconverged, ["symbol"]).filter(
            col("delay").between(low, high)
        )
        state = materialize(_compute_weighted_moments(inliers, "n_rows", "n_rounds"))

    return reduce(DataFrame.unionByName, converged, state).selectExpr(
        "symbol",
        "n_rows",
        "n_kept",
        "n_rounds",
        f"mean / {times.MILLISECOND} AS mean_ms",
        f"deviation / {times.MILLISECOND} AS deviation_ms",
    )


def _compute_weighted_moments(
    histogram: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Compute the weighted mean and standard deviation of each symbol's delays.

    Spark's variance is numerically stable but unweighted, so it is computed per weight and merged.
    """
    stats_by_weight = histogram.groupBy("symbol", *passthrough_cols, "n").agg(
        count("*").alias("n_delays"),
        F.sum("n").alias("weight"),
        avg("delay").alias("center"),
        var_pop("delay").alias("variance"),
        F.min("delay").alias("least"),
        F.max("delay").alias("greatest"),
    )
    symbol_window = Window.partitionBy("symbol")
    weight = col("weight")
    mean = F.sum(weight * col("center")).over(symbol_window) / F.sum(weight).over(
        symbol_window
    )
    variance = "sum(weight * (variance + pow(center - mean, 2))) / sum(weight)"
    return (
        stats_by_weight.withColumn("mean", mean)
        .groupBy("symbol", *passthrough_cols)
        .agg(
            F.sum("n_delays").alias("n_delays"),
            F.sum(weight).alias("n_kept"),
            F.max("mean").alias("mean"),
            expr(f"if(sum(n_delays) > 1, sqrt({variance}), 0) AS deviation"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
        )
    )
