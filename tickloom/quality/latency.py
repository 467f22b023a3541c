"""Venue-to-collector latency metrics for trades."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, percentile_approx

from tickloom.functions import times
from tickloom.ingest.contracts import TRADE
from tickloom.ingest.envelopes import ingest_lag
from tickloom.operators.projection import coalesce_large_scan
from tickloom.operators.quantiles import MEDIAN, exact_quantiles

# Envelope lag is negative, so the lowest quantiles represent tail latency.
_LAG_QUANTILES = {
    "min_lag_ms": Fraction(0),
    "p01_lag_ms": Fraction(1, 100),
    "p05_lag_ms": Fraction(1, 20),
    "p50_lag_ms": MEDIAN,
    "max_lag_ms": Fraction(1),
}
_DELAY_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def compute_hourly_ingest_lag(events: DataFrame) -> DataFrame:
    """Compute exact ingest lag quantiles for stored trades, per source and hour."""
    lags = events.filter(
        f"event_type = '{TRADE.stream_type}' AND source IS NOT NULL AND occurred_at IS NOT NULL"
    ).withColumns(
        {"hour": times.period_start("ingested_at", times.HOUR), "lag": ingest_lag()}
    )
    group_keys = ["source", "hour"]
    summary = exact_quantiles(
        lags, group_keys, "lag", _LAG_QUANTILES, sums={"n_events": "1"}
    )
    return summary.select(
        "source",
        times.hour_key("hour").alias("hour_key"),
        "n_events",
        *((col(name) / times.MILLISECOND).alias(name) for name in _LAG_QUANTILES),
    )


def approximate_delay_quantiles(
    trade_ticks: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate median and tail delay per symbol and overall in one pass with mergeable sketches."""
    delay = times.delivery_delay() / times.MILLISECOND
    estimates = percentile_approx(
        delay, list(_DELAY_QUANTILES.values()), round(1 / rank_error)
    )
    groups = coalesce_large_scan(trade_ticks).rollup("symbol")
    summary = groups.agg(count("*").alias("n_rows"), estimates.alias("estimates"))
    return summary.selectExpr(
        "if(symbol IS NULL, 'all', 'symbol') AS scope",
        "coalesce(symbol, '') AS symbol",
        "n_rows",
        *(
            f"estimates[{index}] AS {name}"
            for index, name in enumerate(_DELAY_QUANTILES)
        ),
    )
