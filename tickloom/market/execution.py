"""Execution quality metrics. Quotes have no event time, so trades join to them on arrival time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, max_by, min_by

from tickloom.functions import prices, times
from tickloom.ingest.contracts import TRADE
from tickloom.market.ticks import deduplicate_trades, get_tradable_quotes
from tickloom.operators.as_of import as_of_join

ARRIVAL_MICROS = "unix_micros(arrived_at)"


def join_trades_with_quotes(
    trade_ticks: DataFrame, quote_ticks: DataFrame
) -> DataFrame:
    """As-of join each trade to the prevailing quote and classify its price against the spread.

    The prevailing quote is the tradable quote with the highest ``update_id`` as of the trade's
    arrival, regardless of age. ``quote_age_ms`` lets a consumer discard stale matches.
    """
    joined = as_of_join(
        deduplicate_trades(trade_ticks, "seq", "arrived_at", "price"),
        get_tradable_quotes(quote_ticks, "seq", "arrived_at"),
        keys=["symbol"],
        time=ARRIVAL_MICROS,
        version="update_id",
        take={name: name for name in ("update_id", "bid_price", "ask_price")}
        | {"quoted_at": "arrived_at"},
        like=(trade_ticks, quote_ticks),
    )
    placement_sql = """CASE
        WHEN update_id IS NULL THEN 'no_quote'
        WHEN price > ask_price THEN 'above_ask'
        WHEN price < bid_price THEN 'below_bid'
        WHEN price = ask_price THEN 'at_ask'
        WHEN price = bid_price THEN 'at_bid'
        ELSE 'inside'
    END"""
    return joined.select(
        *TRADE.key,
        "price",
        "update_id",
        "bid_price",
        "ask_price",
        (times.micros_between("quoted_at", "arrived_at") / times.MILLISECOND).alias(
            "quote_age_ms"
        ),
        expr(placement_sql).alias("placement"),
    )


def compute_execution_costs(
    trade_ticks: DataFrame, quote_ticks: DataFrame, horizon: int = times.MINUTE
) -> DataFrame:
    """Compute notional-weighted taker execution costs per symbol and hour, in basis points.

    The effective spread compares a trade with the mid at its arrival. The realized spread compares
    it with the mid ``horizon`` microseconds later, and measures maker revenue net of price impact.
    """

    def explode_horizons(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("wait", explode(lit([0, horizon])))
        return exploded.withColumn(
            "arrived_at", times.add_micros("arrived_at", col("wait"))
        )

    signed_notional = prices.taker_sign() * expr("double(price) * double(quantity)")
    trades = deduplicate_trades(
        trade_ticks.withColumn("flow", signed_notional),
        "seq",
        "arrived_at",
        "price",
        "flow",
    )
    joined = as_of_join(
        explode_horizons(trades.drop("agg_trade_id")),
        get_tradable_quotes(quote_ticks, "seq", "arrived_at").withColumn(
            "mid", prices.mid_units()
        ),
        keys=["symbol"],
        time=ARRIVAL_MICROS,
        version="update_id",
        take={"mid": "mid"},
        like=(explode_horizons(trade_ticks), quote_ticks),
    )
    trades_with_mids = (
        joined.groupBy("symbol", "seq")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            (2 * prices.price_to_units(F.min("price"))).alias("paid"),
            F.min("flow").alias("flow"),
            min_by("mid", "wait").alias("mid"),
            max_by("mid", "wait").alias("later_mid"),
        )
        .filter("mid IS NOT NULL")
    )

    def build_spread_sql(mid_col: str) -> str:
        return f"{2 * prices.BASIS_POINTS} * sum(flow * (paid - {mid_col}) / mid) / sum(abs(flow))"

    hour_start = times.period_start("arrived_at", times.HOUR).alias("hour_start")
    return trades_with_mids.groupBy("symbol", hour_start).agg(
        count("*").alias("n_trades"),
        expr(build_spread_sql("mid")).alias("effective_bps"),
        expr(build_spread_sql("later_mid")).alias("realized_bps"),
    )
