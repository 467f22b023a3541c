"""Trading activity metrics: rolling VWAP, largest trades and price impact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lag, max_by, struct

from tickloom.functions import prices, times
from tickloom.market.bars import BAR_INPUT_COLUMNS, TRADE_ORDER
from tickloom.market.ticks import symbol_period_window, deduplicate_trades
from tickloom.operators.dedup import top_n_per_key
from tickloom.operators.ordered import agg_max, agg_min, agg_sum
from tickloom.operators.sliding import aggregate_nearby


def compute_rolling_vwap(trade_ticks: DataFrame, window_ms: int = 300_000) -> DataFrame:
    """For each trade, compute its symbol's volume, VWAP and price range over a trailing window.

    The window covers ``window_ms`` milliseconds up to and including the trade's timestamp, so
    trades in the same millisecond get identical values.
    """
    trades = deduplicate_trades(trade_ticks, "trade_time_ms", "price", "quantity")
    aggregations = {
        "n_trades": agg_sum("1"),
        "volume": agg_sum("quantity"),
        "turnover": agg_sum("double(price) * double(quantity)"),
        "high_price": agg_max("price"),
        "low_price": agg_min("price"),
    }
    rolling_stats = aggregate_nearby(
        trades,
        trades,
        ["symbol"],
        "trade_time_ms",
        (1 - window_ms, 0),
        aggregations,
        like=trade_ticks,
    )
    return rolling_stats.select(
        "symbol",
        "agg_trade_id",
        "trade_time_ms",
        "n_trades",
        col("volume").cast(prices.VOLUME),
        prices.average_price("turnover").alias("vwap"),
        "high_price",
        "low_price",
    )


def get_largest_trades(trade_ticks: DataFrame, per_day: int = 10) -> DataFrame:
    """Return the top trades by notional per symbol and day, with their share of daily turnover.

    Ties are broken by the lowest trade id.
    """
    daily_keys = ["symbol", "trade_date"]
    trades = deduplicate_trades(trade_ticks, *BAR_INPUT_COLUMNS).withColumns(
        {
            "trade_date": times.utc_date(times.trade_time()),
            "notional": prices.notional(),
        }
    )
    # Aggregate by side first so both branches read the same columns and share one deduplication.
    turnover_by_side = trades.groupBy(*daily_keys, "is_buyer_maker").agg(
        expr("sum(double(notional)) AS turnover")
    )
    daily_turnover = turnover_by_side.groupBy(*daily_keys).agg(
        F.sum("turnover").alias("turnover")
    )
    top_trades = top_n_per_key(
        trades, daily_keys, [desc("notional"), "agg_trade_id"], per_day, "size_rank"
    )
    return top_trades.join(daily_turnover, daily_keys).select(
        *daily_keys,
        "size_rank",
        "agg_trade_id",
        times.trade_time().alias("trade_time"),
        "is_buyer_maker",
        "notional",
        expr("double(notional) / turnover AS day_share"),
    )


def fit_price_impact(trade_ticks: DataFrame, min_minutes: int = 10) -> DataFrame:
    """Fit a per-symbol OLS regression of minute returns, in basis points, on net volume.

    Net volume is taker buy volume minus taker sell volume. Returns are measured from the previous
    minute that had trades. A steep ``slope`` indicates an illiquid market. A statistic is null when
    the data do not vary enough to define it.
    """
    minute_bars = (
        deduplicate_trades(trade_ticks, *BAR_INPUT_COLUMNS)
        .groupBy(
            "symbol",
            times.period_number(times.trade_time(), times.MINUTE).alias("period"),
        )
        .agg(
            prices.price_to_units(max_by("price", struct(*TRADE_ORDER))).alias("close"),
            F.sum(prices.signed_quantity()).alias("x"),
        )
    )
    return_bps = (
        prices.log_return(col("close"), lag("close").over(symbol_period_window()))
        * prices.BASIS_POINTS
    )
    observations = minute_bars.withColumn("y", return_bps).filter("y IS NOT NULL")
    x_varies = "min(x) < max(x)"
    y_varies = "min(y) < max(y)"
    squared_correlation = "try_divide(pow(covar_pop(y, x), 2), var_pop(x) * var_pop(y))"
    regressions = observations.groupBy("symbol").agg(
        count("*").alias("n_minutes"),
        expr(f"if({x_varies}, regr_slope(y, x), null) AS slope"),
        expr(f"if({x_varies}, regr_intercept(y, x), null) AS intercept"),
        expr(
            f"if({x_varies} AND {y_varies}, {squared_correlation}, null) AS r_squared"
        ),
    )
    return regressions.filter(col("n_minutes") >= min_minutes)
