"""Price bars by time and by volume."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    struct,
    timestamp_millis,
)

from tickloom.functions import prices, times
from tickloom.functions.prices import NOTIONAL, PRICE, VOLUME
from tickloom.market.ticks import deduplicate_trades
from tickloom.operators.ordered import Ordering, agg_sum

BAR_WIDTHS_S = (60, 3_600, 86_400)
BARS_PER_DAY = 50

BAR_INPUT_COLUMNS = ("trade_time_ms", "price", "quantity", "is_buyer_maker")
TRADE_ORDER = ("trade_time_ms", "agg_trade_id")

# Each bar stores the sort keys of its first and last trades so that bars can be merged.
# Its `turnover` is the notional as a double, which cannot overflow.
_TRADE_ORDER_TYPE = "struct<trade_time_ms: bigint, agg_trade_id: bigint>"
BAR_SCHEMA = f"""symbol string, bar_start timestamp, first {_TRADE_ORDER_TYPE}, last {_TRADE_ORDER_TYPE},
    open_price {PRICE}, high_price {PRICE}, low_price {PRICE}, close_price {PRICE}, n_trades bigint,
    volume {VOLUME}, buy_volume {VOLUME}, notional {NOTIONAL}, turnover double, n_parts bigint"""


def build_minute_bars(trades: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate deduplicated trades into one-minute bars by trade time."""
    sort_key = struct(*TRADE_ORDER)
    single_trade_bars = trades.select(
        *extra_keys,
        "symbol",
        times.period_start(times.trade_time(), times.MINUTE).alias("bar_start"),
        sort_key.alias("first"),
        sort_key.alias("last"),
        *(
            expr(f"price AS {prefix}_price")
            for prefix in ("open", "high", "low", "close")
        ),
        expr("1 AS n_trades"),
        expr("quantity AS volume"),
        expr("if(is_buyer_maker, 0, quantity) AS buy_volume"),
        prices.notional().alias("notional"),
        prices.notional().cast("double").alias("turnover"),
        expr("0 AS n_parts"),
    )
    bars = merge_bars(single_trade_bars, [*extra_keys, "symbol", "bar_start"])
    return bars.withColumn("n_parts", expr("1L"))


def merge_bars(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge bars built from disjoint sets of trades. ``n_parts`` counts the source minute bars."""
    agg_exprs = [
        "min(first) AS first",
        "max(last) AS last",
        "min_by(open_price, first) AS open_price",
        "max(high_price) AS high_price",
        "min(low_price) AS low_price",
        "max_by(close_price, last) AS close_price",
        "sum(n_trades) AS n_trades",
        f"CAST(sum(volume) AS {VOLUME}) AS volume",
        f"CAST(sum(buy_volume) AS {VOLUME}) AS buy_volume",
        "sum(turnover) AS turnover",
        "sum(n_parts) AS n_parts",
    ]
    return bars.groupBy(*keys).agg(
        *map(expr, agg_exprs), prices.total_notional().alias("notional")
    )


def trade_bars(
    trade_ticks: DataFrame, widths_s: Sequence[int] = BAR_WIDTHS_S
) -> DataFrame:
    """Build OHLCV bars at several widths by rolling up minute bars.

    Trades are bucketed by trade time, and empty periods have no bar. Open and close come from the
    first and last trade ordered by time, then id. ``buy_volume`` is the taker buy volume.
    """
    if any(width <= 0 or width % 60 for width in widths_s):
        raise ValueError(f"bar widths must be whole minutes: {widths_s}")
    width = col("width_s").cast("bigint") * times.SECOND
    exploded_bars = (
        build_minute_bars(deduplicate_trades(trade_ticks, *BAR_INPUT_COLUMNS))
        .withColumn("width_s", explode(lit(list(widths_s))))
        .withColumn("bar_start", times.period_start("bar_start", width))
    )
    bars = merge_bars(exploded_bars, ["symbol", "width_s", "bar_start"]).drop(
        "first", "last", "n_parts"
    )
    vwap = prices.average_price("coalesce(double(notional), turnover)")
    return bars.withColumn("vwap", vwap).drop("turnover")


def build_equal_volume_bars(
    trade_ticks: DataFrame, bars_per_day: int = BARS_PER_DAY
) -> DataFrame:
    """Build bars of roughly equal volume per symbol and day, including net taker volume.

    Each trade is assigned entirely to the bar in which it starts, so a large trade can leave gaps
    in ``bar_no``.
    """
    trades = deduplicate_trades(trade_ticks, *BAR_INPUT_COLUMNS).withColumn(
        "trade_date", times.utc_date(times.trade_time())
    )
    day_keys = ["symbol", "trade_date"]
    with_totals = Ordering(day_keys, TRADE_ORDER, trade_ticks).scan(
        trades,
        before={"earlier": agg_sum("quantity")},
        overall={"whole_day": agg_sum("quantity")},
    )
    # Reduce the precision first, since a product wider than 38 digits would be rounded.
    narrow_type = f"decimal({37 - len(str(bars_per_day))}, {prices.SCALE})"
    bar_no = f"int(CAST(coalesce(earlier, 0) AS {narrow_type}) * {bars_per_day}BD div whole_day)"
    return with_totals.groupBy(*day_keys, expr(bar_no).alias("bar_no")).agg(
        count("*").alias("n_trades"),
        prices.volume().alias("volume"),
        timestamp_millis(F.max("trade_time_ms")).alias("ended_at"),
        max_by("price", struct(*TRADE_ORDER)).alias("close_price"),
        prices.volume(prices.signed_quantity()).alias("net_volume"),
    )
