"""Boundary-case tests for reports, with hand-calculated expected results."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from tests import rows
from tests.rows import timestamp_at, quote, trade
from tickloom.models.evaluation import evaluate_scores
from tickloom.operators import joins
from tickloom.plans.catalog import PLANS
from tickloom.sources.tables import QUOTE_TICKS, TRADE_LABELS, TRADE_TICKS


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, trades=(), quotes=(), labels=()) -> list[tuple]:
        tables = {TRADE_TICKS: trades, QUOTE_TICKS: quotes, TRADE_LABELS: labels}
        return rows.values(PLANS[name](spark, rows.write_tables(tmp_path, tables)))

    return run_job


def test_sequence_regression_requires_id_below_previous_row(run):
    trades = [
        trade(1, 9),
        trade(2, 9),
        trade(3, 1, symbol="X"),
        trade(4, 4),
        trade(5, 5),
    ]
    assert run("sequence_regressions", trades, [quote(6, 3), quote(8, 2)]) == [
        ("aggTrade", 4, "ABC", 4, 2, 9, 5),
        ("bookTicker", 8, "ABC", 2, 6, 3, 1),
    ]


def test_late_trade_fills_gap_and_duplicate_does_not_change_gap_timestamps(run):
    trades = [
        trade(1, 1, 1),
        trade(2, 3, 3),
        trade(3, 5, 5),
        trade(4, 2, 2),
        trade(5, 5, 99),
    ]
    assert run("trade_id_gaps", [*trades, trade(6, 9, 9), trade(7, 7, symbol="X")]) == [
        ("ABC", 4, 4, 1, timestamp_at(3), timestamp_at(5)),
        ("ABC", 6, 8, 3, timestamp_at(5), timestamp_at(9)),
    ]


def test_duplicates_with_matching_values_are_not_conflicts(run):
    duplicates = [
        trade(1, 1),
        trade(2, 1, delay=5),
        trade(3, 1, quantity="2"),
        trade(4, 1, price="9"),
    ]
    assert run("duplicate_conflicts", duplicates, [quote(1, 1), quote(2, 1, 60)]) == [
        ("aggTrade", "ABC", 1, 4, 3, 1, 3, "price,quantity")
    ]


def test_price_ramp_requires_five_percent_above_lower_medians_of_both_windows(run):
    def make_ramp_trades(symbol: str, first_seq: int, peak_price: str) -> list[dict]:
        price_points = [
            (-2_400, "100"),
            (-601, "104"),
            (-600, "104"),
            (0, peak_price),
            (2_699, "90"),
        ]
        return [
            trade(first_seq + i, i, *point, symbol=symbol)
            for i, point in enumerate(price_points)
        ]

    actual = run(
        "price_ramp_reversals",
        [*make_ramp_trades("A", 0, "105"), *make_ramp_trades("B", 10, "104.99999999")],
    )
    assert actual == [("A", timestamp_at(0), 100, 105, 90, 2, 1)]


def test_burst_requires_ten_quotes_and_five_times_baseline_rate(run):
    def make_burst_quotes(
        symbol: str, first_seq: int, n_baseline: int, n_burst: int
    ) -> list[dict]:
        seconds = [0] * n_baseline + [1_800] * n_burst
        return [
            quote(first_seq + i, i, second, symbol=symbol)
            for i, second in enumerate(seconds)
        ]

    quotes = [
        *make_burst_quotes("ABC", 0, 60, 10),
        *make_burst_quotes("BUSY", 100, 61, 10),
        *make_burst_quotes("FEW", 200, 1, 9),
    ]
    duplicate = quote(300, 9, 1_800, symbol="FEW")
    actual = run(
        "quote_bursts", [trade(1, 1, 1_859), trade(2, 2, 1_860)], [*quotes, duplicate]
    )
    assert actual == [("ABC", timestamp_at(1_800), 10, 60, 1, 5.0)]


def test_returns_use_consecutive_minutes_across_hour_boundaries(run):
    mid_prices = [(3_360, 50), (3_540, 100), (3_600, 400), (3_610, 200), (3_660, 100)]
    quotes = [
        quote(i, i, second, mid, mid) for i, (second, mid) in enumerate(mid_prices)
    ]
    assert run(
        "realized_volatility", quotes=[*quotes, quote(9, 9, 3_661, bid="12")]
    ) == [
        ("ABC", timestamp_at(0), 0, None, 0.0),
        (
            "ABC",
            timestamp_at(3_600),
            2,
            pytest.approx(math.sqrt(2) * math.log(2)),
            0.75,
        ),
    ]


def test_order_flow_imbalance_uses_price_direction_of_each_side(run):
    quotes = [
        quote(1, 1, 0, "10", "12", bid_qty="1", ask_qty="2"),
        quote(2, 2, 1, "10", "12", bid_qty="4", ask_qty="8"),
        quote(3, 3, 2, "13", "12"),
        quote(4, 4, 60, "11", "13", bid_qty="16", ask_qty="32"),
        quote(5, 5, 61, "10", "12", bid_qty="64", ask_qty="0.5"),
    ]
    assert run("order_flow_imbalance", quotes=quotes) == [
        ("ABC", timestamp_at(0), 1, (4 - 1) - (8 - 2), 0),
        ("ABC", timestamp_at(60), 2, (16 + 8) - (16 + Decimal("0.5")), 2),
    ]


def test_price_impact_fit_requires_at_least_ten_observations(run):
    def make_alternating_trades(
        symbol: str, first_seq: int, n_minutes: int
    ) -> list[dict]:
        return [
            trade(
                first_seq + i,
                i,
                120 * i,
                10 + 10 * (i % 2),
                "4",
                symbol,
                sold=i % 2 == 0,
            )
            for i in range(n_minutes)
        ]

    actual = run(
        "price_impact_fit",
        [
            *make_alternating_trades("ABC", 0, 11),
            *make_alternating_trades("FEW", 20, 10),
        ],
    )
    assert actual == [
        pytest.approx(("ABC", 10, 10_000 * math.log(2) / 4, 0, 1), abs=1e-6)
    ]


def test_rules_with_no_flagged_trades_report_zero_counts(run):
    label = dict(
        review_id=1,
        symbol="ABC",
        agg_trade_id=1,
        reviewed_at=timestamp_at(0),
        is_suspicious=True,
    )
    actual = run("surveillance_rule_quality", [trade(1, 1)], labels=[label])
    rules = ["off_grid", "outside_quotes", "price_spike", "wash_trade"]
    assert actual == [(rule, 0, 0, 0, None, 0.0) for rule in rules]


def test_auc_distinguishes_adjacent_float_scores(spark):
    scores = [
        (0.0, False),
        (0.5, False),
        (math.nextafter(0.5, 1), True),
        (1.0, True),
        (1.0, False),
    ]
    metrics = evaluate_scores(
        spark.createDataFrame(scores, "p double, y boolean"), "p", "y"
    )
    assert metrics == pytest.approx(
        {"n_rows": 5, "auc": 4.5 / 6, "mean_squared_error": 1.5 / 5}
    )


@pytest.mark.parametrize("is_small", [True, False])
def test_anti_join_broadcasts_small_load_to_avoid_shuffling_store(
    spark, monkeypatch, is_small
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000 * is_small)
    new_rows_df = joins.anti_join_stored(
        spark.range(-2, 1), spark.range(2_000_000), ["id"]
    )
    assert rows.values(new_rows_df) == [(-2,), (-1,)]
    plan = new_rows_df._jdf.queryExecution().executedPlan().toString()
    store_scan_parent = plan[: plan.rindex("Range (0, 2000000")].splitlines()[-2]
    assert ("BroadcastHashJoin" in store_scan_parent) == is_small
