"""Boundary tests for market analytics and surveillance rules, with hand-computed results."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from tests import rows
from tests.rows import timestamp_at, instrument, quote, trade, values
from tickloom.market import bars, cross_rates, execution, liquidity, trading, volatility
from tickloom.sources.tables import INSTRUMENTS, QUOTE_TICKS, TRADE_TICKS
from tickloom.surveillance import off_market, patterns, quoting


@pytest.fixture
def trades(spark):
    return lambda *ticks: rows.create_df(spark, TRADE_TICKS, ticks)


@pytest.fixture
def quotes(spark):
    return lambda *ticks: rows.create_df(spark, QUOTE_TICKS, ticks)


def test_trade_bars_order_by_time_then_id_and_ignore_duplicates(trades):
    trades_df = trades(
        trade(1, 9, 0, price="4"),
        trade(2, 3, 59.999, price="6", quantity="2", sold=True),
        trade(3, 2, 59.999, price="8"),
        trade(4, 2, 1, price="99"),
        trade(5, 4, 60, price="1"),
    )
    assert values(bars.trade_bars(trades_df, [60])) == [
        ("ABC", 60, timestamp_at(0), 4, 8, 4, 6, 3, 4, 2, 24, 6.0),
        ("ABC", 60, timestamp_at(60), 1, 1, 1, 1, 1, 1, 1, 1, 1.0),
    ]
    with pytest.raises(ValueError):
        bars.trade_bars(trades_df, [90])


def test_volume_bar_boundaries_are_exact(trades):
    sizes = ["9999999999.99999999", "0.00000001", "10000000000"]
    trades_df = trades(*(trade(i, i, quantity=size) for i, size in enumerate(sizes)))
    assert values(bars.build_equal_volume_bars(trades_df), "bar_no") == [
        (0,),
        (24,),
        (25,),
    ]


def test_rolling_window_excludes_start_and_includes_same_millisecond_trades(trades):
    early_trades = [trade(1, 1, 0, price="99"), trade(2, 2, 0.001, price="2")]
    trades_df = trades(*early_trades, trade(3, 3, 300), trade(4, 4, 300))
    actual = values(
        trading.compute_rolling_vwap(trades_df),
        "agg_trade_id",
        "n_trades",
        "high_price",
    )
    assert actual == [(1, 1, 99), (2, 2, 99), (3, 3, 10), (4, 3, 10)]


def test_late_stale_quote_never_becomes_prevailing_quote(trades, quotes):
    quotes_df = quotes(
        quote(1, 5, 60), quote(2, 4, 70, bid="1"), quote(3, 6, 80, bid="12")
    )
    joined_df = execution.join_trades_with_quotes(
        trades(trade(1, 1, 59), trade(2, 2, 90)), quotes_df
    )
    placements = values(
        joined_df, "agg_trade_id", "update_id", "quote_age_ms", "placement"
    )
    assert placements == [(1, None, None, "no_quote"), (2, 5, 30_000, "at_bid")]
    snapshots = values(
        liquidity.build_quote_snapshots(quotes_df), "snapshot_at", "update_id"
    )
    assert snapshots == [(timestamp_at(60 * minute), 5) for minute in range(1, 17)]


def test_quote_duration_is_split_by_hour_and_capped_at_one_minute(quotes):
    quotes_df = quotes(
        quote(1, 1, 3_590, "99", "101"), quote(2, 2, 3_620, "100", "100")
    )
    spreads = values(
        liquidity.compute_time_weighted_spread(quotes_df),
        "hour_start",
        "covered_s",
        "spread_bps",
    )
    assert spreads == [(timestamp_at(0), 10, 200), (timestamp_at(3_600), 80, 50)]


def test_sell_has_positive_effective_and_negative_realized_spread_when_mid_falls(
    trades, quotes
):
    quotes_df = quotes(quote(1, 1, 0, "99", "101"), quote(2, 2, 70, "97", "99"))
    costs_df = execution.compute_execution_costs(
        trades(trade(1, 1, 10, "99", sold=True)), quotes_df
    )
    assert values(costs_df, "effective_bps", "realized_bps") == [
        pytest.approx((200, -200))
    ]


def test_volatility_shock_requires_positive_prior_variance(trades):
    prices = ["100", "100", "101", "120"]
    trades_df = trades(
        *(trade(i, i * 7, price=price) for i, price in enumerate(prices))
    )
    second_variance = 0.06 * math.log(1.01) ** 2
    third_variance = 0.94 * second_variance + 0.06 * math.log(120 / 101) ** 2
    assert values(
        volatility.compute_ewma_volatility(trades_df), "volatility", "is_shock"
    ) == [
        (0, False),
        (pytest.approx(second_variance**0.5), False),
        (pytest.approx(third_variance**0.5), True),
    ]


def test_asset_valuation_follows_multi_hop_paths_in_both_directions(spark, quotes):
    chain = ["UNDA", *"ABCDEF"]
    pairs = [*zip(chain[1:], chain), ("F", "G"), ("X", "Y")]
    instruments_df = rows.create_df(
        spark, INSTRUMENTS, [instrument(*pair) for pair in pairs]
    )
    quotes_df = quotes(
        *(quote(i, 1, 0, "1", "3", "".join(pair)) for i, pair in enumerate(pairs))
    )
    valuations = values(
        cross_rates.compute_asset_valuation(quotes_df, instruments_df, "UNDA"),
        "asset",
        "unit_value",
    )
    expected_chain_values = {asset: 2**hops for hops, asset in enumerate(chain)}
    assert dict(valuations) == expected_chain_values | {"G": 32, "X": None, "Y": None}


def test_arbitrage_cycle_yields_rate_above_one(spark, quotes):
    prices = {("A", "UNDA"): "2", ("B", "UNDA"): "3", ("A", "B"): "1"}
    instruments_df = rows.create_df(
        spark, INSTRUMENTS, [instrument(*pair) for pair in prices]
    )
    quotes_df = quotes(
        *(quote(int(p), 1, 0, p, p, "".join(pair)) for pair, p in prices.items())
    )
    rates_df = cross_rates.find_best_conversion_rates(
        quotes_df, instruments_df, "UNDA", max_conversions=3
    )
    best_rates = values(rates_df, "asset", "best_rate", "direct_rate")
    assert best_rates == [("A", 3, 2), ("B", 3, 3), ("UNDA", 1.5, None)]
    assert values(
        cross_rates.compute_triangular_mispricing(quotes_df, instruments_df),
        "price_ratio",
    ) == [(1.5,)]


def test_price_spike_must_exceed_three_percent(trades):
    prices = ["500"] + ["100"] * 10 + ["103", "96.99999999"]
    trades_df = trades(*(trade(i, i, price=price) for i, price in enumerate(prices)))
    assert values(
        off_market.price_spikes(trades_df), "agg_trade_id", "median_price"
    ) == [(12, 100)]


def test_five_second_quote_window_is_inclusive(trades, quotes):
    quotes_df = quotes(
        quote(1, 1, 4.999999, bid="1"), quote(2, 2, 5), quote(3, 3, 15, bid="9.5")
    )
    off_market_df = off_market.find_trades_outside_quotes(
        trades(trade(1, 1, 10, "9"), trade(2, 2, 99)), quotes_df
    )
    assert values(off_market_df, "agg_trade_id", "n_quotes", "excess") == [
        (1, 2, Decimal("-0.5"))
    ]


def test_id_gap_ends_sweep_but_not_ping_pong_run(trades):
    ids = [1, 2, 3, 5, 6]
    sweep_trades_df = trades(
        *(trade(i, i, price=min(i, 2) if i < 5 else 7) for i in ids)
    )
    sweeps = values(
        patterns.find_taker_sweeps(sweep_trades_df), "first_id", "last_id", "n_levels"
    )
    assert sweeps == [(1, 3, 2)]
    wash_trades_df = trades(
        *(trade(i, i, 10 * n, sold=n % 2 == 0) for n, i in enumerate(ids))
    )
    assert values(
        patterns.ping_pong_trades(wash_trades_df), "first_id", "n_trades"
    ) == [(1, 5)]
    assert values(
        patterns.find_ping_pong_run_members(wash_trades_df), "agg_trade_id"
    ) == [(i,) for i in ids]


def test_detects_crossed_quote_episodes_at_start_and_end_of_history(quotes):
    asks = ["9", "0", "10", "8"]
    quotes_df = quotes(*(quote(i, i * 3, i, "10", ask) for i, ask in enumerate(asks)))
    assert values(quoting.find_crossed_quote_episodes(quotes_df)) == [
        ("ABC", 0, 3, 2, -10, timestamp_at(0), timestamp_at(2)),
        ("ABC", 9, 9, 1, -2, timestamp_at(3), None),
    ]
