"""Forecasting each symbol's quote traffic one time slot ahead.

Traffic is modelled as the market total times the symbol's share. The total drifts between slots and
surges at the start of each hour. Shares are stable, but a single slot gives a noisy estimate, so
the latest share is shrunk towards the long-run share, more strongly at lower quote counts.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    row_number,
    timestamp_micros,
)

from tickloom.functions import times
from tickloom.market.ticks import symbol_period_window
from tickloom.models.evaluation import report_metrics
from tickloom.storage.scratch import checkpoint

SLOT_DURATION = 10 * times.MINUTE
TRAINING_FRACTION = Fraction(3, 4)

# Candidates for the expected count at which the latest and long-run shares have equal weight.
_SHRINKAGE_CANDIDATES = (0, 3, 10, 30, 100, 300, 1_000, 10_000, 100_000)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def forecast_message_load(quote_ticks: DataFrame, report_dir: str) -> DataFrame:
    """Train on the first 75 percent of slots and forecast quote counts for the rest.

    Writes the total absolute error of the model and of a previous-count baseline to ``report_dir``.
    """
    history = checkpoint(_build_history_features(quote_ticks))
    train_df = history.filter("is_training")
    log_surge = _fit_surge(train_df)
    errors = train_df.agg(
        *(
            _total_absolute_error(_forecast_expr(log_surge, shrinkage))
            for shrinkage in _SHRINKAGE_CANDIDATES
        )
    ).first()
    shrinkage = min(zip(errors, _SHRINKAGE_CANDIDATES))[1]

    forecasts = history.filter("NOT is_training").select(
        "symbol",
        timestamp_micros(col("slot") * SLOT_DURATION).alias("slot_start"),
        "n_actual",
        "n_previous",
        _forecast_expr(log_surge, shrinkage).alias("forecast"),
    )
    test_errors = forecasts.agg(
        _total_absolute_error(col("forecast")).alias("forecast_error"),
        _total_absolute_error(col("n_previous")).alias("previous_count_error"),
    ).first()
    metrics = {
        **test_errors.asDict(),
        "hour_opening_factor": math.exp(log_surge),
        "pull": shrinkage,
    }
    report_metrics(quote_ticks.sparkSession, report_dir, "message_load", metrics)
    return forecasts


def _forecast_expr(log_surge: float, shrinkage: int) -> Column:
    expected = "(market_previous * symbol_so_far / market_so_far)"
    recent_weight = f"coalesce(try_divide({expected}, {expected} + {shrinkage}), 0)"
    return expr(
        f"({expected} + {recent_weight} * (n_previous - {expected})) * exp({log_surge}D * turn)"
    )


def _total_absolute_error(forecast: Column) -> Column:
    return coalesce(F.sum(F.abs(forecast - col("n_actual"))), lit(0.0))


def _fit_surge(train_df: DataFrame) -> float:
    """Estimate the log of the factor by which market traffic rises in each hour's first slot."""
    log_ratio_sql = "turn * ln(market / market_previous) AS rise"
    transitions = (
        train_df.filter("turn != 0").selectExpr("slot", log_ratio_sql).distinct()
    )
    return transitions.selectExpr("coalesce(avg(rise), 0)").first()[0]


def _build_history_features(quote_ticks: DataFrame) -> DataFrame:
    """Build per-slot features for each symbol in the training set, using only earlier slots."""
    counts = checkpoint(
        quote_ticks.groupBy(
            "symbol", times.period_number("arrived_at", SLOT_DURATION).alias("slot")
        ).count()
    )
    market_slots = _aggregate_market_slots(counts)
    symbol_periods = (
        counts.join(market_slots.filter("is_training"), "slot")
        .groupBy("symbol")
        .agg(
            F.min("period").alias("first_period"), F.max("n_periods").alias("n_periods")
        )
        .selectExpr("symbol", "explode(sequence(first_period, n_periods)) AS period")
    )
    actual_count = coalesce("count", lit(0))
    return (
        symbol_periods.join(market_slots, "period")
        .join(counts, ["symbol", "slot"], "left")
        .withColumns(
            {
                "n_actual": actual_count,
                "n_previous": lag(actual_count).over(symbol_period_window()),
                "symbol_so_far": F.sum(actual_count).over(
                    symbol_period_window().rowsBetween(*_PRECEDING_FRAME)
                ),
            }
        )
        .filter("n_previous IS NOT NULL")
    )


def _aggregate_market_slots(counts: DataFrame) -> DataFrame:
    """Aggregate market totals per slot, dropping the first and last, which may be incomplete.

    The remaining slots are numbered from 1. There is one row per ten minutes regardless of traffic,
    so an unpartitioned window is safe.
    """
    slot_window = Window.orderBy("slot")
    unbounded_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    complete_slots = (
        counts.groupBy("slot")
        .agg(F.sum("count").alias("market"))
        .withColumn("period", row_number().over(slot_window) - 1)
        .withColumn("n_periods", count("*").over(unbounded_window) - 2)
        .filter("period BETWEEN 1 AND n_periods")
    )
    is_hour_start = (col("slot") % (times.HOUR // SLOT_DURATION) == 0).cast("int")
    fraction = TRAINING_FRACTION
    return complete_slots.withColumns(
        {
            "is_training": expr(
                f"period * {fraction.denominator} <= n_periods * {fraction.numerator}"
            ),
            "turn": is_hour_start - lag(is_hour_start).over(slot_window),
            "market_previous": lag("market").over(slot_window),
            "market_so_far": F.sum("market").over(
                slot_window.rowsBetween(*_PRECEDING_FRAME)
            ),
        }
    )
