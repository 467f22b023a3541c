"""Order book liquidity metrics over time.

A symbol's prevailing quote at a given time is the one with the highest update id received so far,
so a stale, late-arriving quote never takes effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    timestamp_micros,
    unix_micros,
)

from tickloom.functions import prices, times
from tickloom.market.ticks import (
    symbol_period_window,
    update_id_ordering,
    get_tradable_quotes,
)
from tickloom.operators.ordered import Ordering, agg_max_by, agg_max

_MAX_TIMESTAMP_MICROS = 2**63 - 1


def build_quote_snapshots(
    quote_ticks: DataFrame, max_age: int = 15 * times.MINUTE
) -> DataFrame:
    """Snapshot the prevailing quote every minute, unless it is over ``max_age`` microseconds old.

    Only the highest update id before each minute boundary can appear in a snapshot, so quotes are
    pre-aggregated to those rows.
    """
    next_minute = -times.floor_div(-unix_micros("arrived_at"), times.MINUTE)
    value_columns = ("arrived_at", "bid_price", "ask_price")
    candidates = (
        get_tradable_quotes(quote_ticks, "arrived_at")
        .groupBy("symbol", next_minute.alias("period"))
        .agg(
            F.max("update_id").alias("update_id"),
            *(max_by(name, "update_id").alias(name) for name in value_columns),
        )
    )
    running_max_id = F.max("update_id").over(
        symbol_period_window().rowsBetween(Window.unboundedPreceding, 0)
    )
    last_fresh_period = times.period_number(
        times.add_micros("arrived_at", max_age), times.MINUTE
    )
    prevailing_quotes = (
        candidates.withColumn("record", running_max_id)
        .filter("update_id = record")
        .withColumn(
            "last_period",
            least(lead("period").over(symbol_period_window()) - 1, last_fresh_period),
        )
        .filter("period <= last_period")
    )
    snapshot_at = timestamp_micros(col("minute") * times.MINUTE)
    return prevailing_quotes.withColumn(
        "minute", explode(sequence("period", "last_period"))
    ).select(
        "symbol",
        snapshot_at.alias("snapshot_at"),
        "update_id",
        "bid_price",
        "ask_price",
        prices.mid_price().alias("mid_price"),
        (times.micros_between("arrived_at", snapshot_at) / times.MILLISECOND).alias(
            "age_ms"
        ),
    )


def compute_time_weighted_spread(
    quote_ticks: DataFrame, max_age: int = times.MINUTE
) -> DataFrame:
    """Compute hourly spread and depth, weighted by quote duration capped at ``max_age``.

    ``covered_s`` is the number of seconds in the hour with an unexpired quote. The spread is in
    basis points of the mid price, and the depth is the sum of the bid and ask quantities.
    """
    hours = sequence(
        times.floor_div(col("since"), times.HOUR),
        times.floor_div(col("until") - 1, times.HOUR),
    )
    hour_start = col("hour") * times.HOUR
    hourly_intervals = (
        _build_quote_intervals(quote_ticks, max_age)
        .withColumn("hour", explode(hours))
        .withColumn(
            "stood",
            least("until", hour_start + times.HOUR) - greatest("since", hour_start),
        )
    )
    return hourly_intervals.groupBy(
        "symbol", timestamp_micros(hour_start).alias("hour_start")
    ).agg(
        (F.sum("stood") / times.SECOND).alias("covered_s"),
        expr("sum(spread_bps * stood) / sum(stood) AS spread_bps"),
        expr("sum(depth_qty * stood) / sum(stood) AS depth_qty"),
    )


def _build_quote_intervals(quote_ticks: DataFrame, max_age: int) -> DataFrame:
    """Return each prevailing quote's validity interval, emitted by the row that closes it."""
    arrival = unix_micros("arrived_at").alias("arrival")
    quotes = get_tradable_quotes(
        quote_ticks, "arrived_at", "bid_qty", "ask_qty"
    ).select(
        "symbol",
        "update_id",
        arrival,
        prices.spread_bps().alias("spread_bps"),
        expr("double(bid_qty) + double(ask_qty) AS depth_qty"),
    )
    sentinel_rows = (
        quote_ticks.select("symbol")
        .distinct()
        .withColumn("arrival", lit(_MAX_TIMESTAMP_MICROS))
    )
    arrivals = quote_ticks.select(arrival, "update_id")
    scanned = Ordering(["symbol"], ["arrival", "update_id"], like=arrivals).scan(
        quotes.unionByName(sentinel_rows, allowMissingColumns=True),
        before={
            "standing_id": agg_max("update_id"),
            "since": agg_max_by("arrival", "update_id"),
            "spread_bps": agg_max_by("spread_bps", "update_id"),
            "depth_qty": agg_max_by("depth_qty", "update_id"),
        },
    )
    return (
        scanned.filter(
            "(update_id IS NULL OR update_id > standing_id) AND since < arrival"
        )
        .withColumn("until", least("arrival", col("since") + max_age))
        .select("symbol", "since", "until", "spread_bps", "depth_qty")
    )


def order_flow_imbalance(quote_ticks: DataFrame) -> DataFrame:
    """Compute order flow imbalance per symbol and minute (Cont, Kukanov and Stoikov, 2014).

    Each quote is compared with the previous update. Quantity added to the bid or removed from the
    ask counts as buying pressure, and the reverse as selling pressure. Each change is assigned to
    the minute in which the newer quote arrived.
    """
    quotes = get_tradable_quotes(quote_ticks, "arrived_at", "bid_qty", "ask_qty")
    quote_changes = (
        update_id_ordering(quote_ticks)
        .with_previous(quotes, "bid_price", "bid_qty", "ask_price", "ask_qty")
        .filter("previous_bid_price IS NOT NULL")
    )
    order_flow = expr("""if(bid_price >= previous_bid_price, bid_qty, 0)
        - if(bid_price <= previous_bid_price, previous_bid_qty, 0)
        - if(ask_price <= previous_ask_price, ask_qty, 0)
        + if(ask_price >= previous_ask_price, previous_ask_qty, 0)""")
    price_changed = expr(
        "bid_price != previous_bid_price OR ask_price != previous_ask_price"
    )
    minute_start = times.period_start("arrived_at", times.MINUTE).alias("minute_start")
    return quote_changes.groupBy("symbol", minute_start).agg(
        count("*").alias("n_steps"),
        prices.volume(order_flow).alias("imbalance"),
        count_if(price_changed).alias("n_price_changes"),
    )
