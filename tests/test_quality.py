"""Test feed quality checks on hand-computed cases and approximations against exact results."""

from __future__ import annotations

import math
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from random import Random

import pytest

from tests import rows
from tests.rows import timestamp_at, frame, quote, quote_message, trade, trade_message
from tickloom.plans import feed_quality
from tickloom.quality import collectors, delay_baseline, listing, retention, sequences
from tickloom.sources.tables import FRAMES, INSTRUMENTS, QUOTE_TICKS, TRADE_TICKS


@pytest.fixture(scope="module")
def many_trades() -> list[dict]:
    """Generate enough trades over two dates to compact sketches, with duplicates across hours."""
    rng = Random(1)
    frequent_sizes = [1] * 12 + [2] * 6 + [3] * 2
    return [
        trade(
            seq,
            rng.randrange(30_000),
            rng.randrange(4 * 3_600),
            quantity=(
                rng.choice(frequent_sizes) if seq % 40 == 0 else rng.randrange(4, 10**6)
            ),
            symbol=rng.choice(["BUSY"] * 8 + ["", "ÖB"]) if seq else "ONCE",
            delay=rng.choice([rng.expovariate(5)] * 50 + [-0.5, 5_000]),
        )
        for seq in range(40_000)
    ]


@pytest.fixture(scope="module")
def many_trades_dir(many_trades, tmp_path_factory) -> str:
    tables = {TRADE_TICKS: many_trades, QUOTE_TICKS: []}
    return rows.write_tables(tmp_path_factory.mktemp("many"), tables)


def test_delay_quantiles_are_within_rank_error(spark, many_trades, many_trades_dir):
    delays = defaultdict(list)
    for tick in many_trades:
        traded_at = timestamp_at((tick["trade_time_ms"] - rows.START_MS) / 1000)
        delay_ms = (tick["arrived_at"] - traded_at) // traded_at.resolution / 1000
        delays["all", ""].append(delay_ms)
        delays["symbol", tick["symbol"]].append(delay_ms)

    actual = rows.values(feed_quality.lag_quantiles_approx(spark, many_trades_dir))
    assert {row[:2]: row[2] for row in actual} == {
        key: len(ms) for key, ms in delays.items()
    }
    for scope, symbol, n, *estimates in actual:
        sorted_delays = sorted(delays[scope, symbol])
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((q - 0.002) * n) - 1
            max_rank = math.ceil((q + 0.002) * n)
            assert (
                sorted_delays[max(min_rank, 0)]
                <= estimate
                <= sorted_delays[min(max_rank, n - 1)]
            )


def test_approx_distinct_counts_are_within_two_percent(
    spark, many_trades, many_trades_dir
):
    events = defaultdict(list)
    for tick in many_trades:
        for period in ("%Y-%m-%dT%H", "%Y-%m-%d", "all"):
            events[f"{tick['arrived_at']:{period}}"].append(
                (tick["symbol"], tick["agg_trade_id"])
            )

    actual = rows.values(feed_quality.distinct_events_approx(spark, many_trades_dir))
    assert {row[1]: row[2] for row in actual} == {
        key: len(keys) for key, keys in events.items()
    }
    for _, period, _, estimate in actual:
        assert estimate == pytest.approx(len(set(events[period])), rel=0.02, abs=2)


def test_reports_all_frequent_trade_sizes_and_no_rare_sizes(
    spark, many_trades, many_trades_dir
):
    totals = Counter(tick["symbol"] for tick in many_trades)
    counts = Counter((tick["symbol"], tick["quantity"]) for tick in many_trades)
    frequent_keys = {
        key for key, n in counts.items() if n >= max(5, totals[key[0]] / 200)
    }

    actual = rows.values(
        feed_quality.frequent_trade_sizes_approx(spark, many_trades_dir)
    )
    assert frequent_keys and frequent_keys <= {row[:2] for row in actual}
    for symbol, quantity, symbol_rows, estimate in actual:
        assert symbol_rows == totals[symbol]
        assert abs(estimate - counts[symbol, quantity]) <= symbol_rows / 400
        assert counts[symbol, quantity] >= symbol_rows / 400


@pytest.mark.parametrize("max_passes", [2, 20])
def test_sigma_clipping_matches_reference_implementation(
    spark, awkward_dir, max_passes
):
    delays = defaultdict(list)
    for tick in rows.read_table(awkward_dir, TRADE_TICKS):
        arrival_ms = (tick["arrived_at"] - timestamp_at(0)).total_seconds() * 1000
        delays[tick["symbol"]].append(
            arrival_ms - (tick["trade_time_ms"] - rows.START_MS)
        )

    def sigma_clip(samples, n_rounds=0):
        mean = statistics.fmean(samples)
        stddev = statistics.pstdev(samples)
        inliers = [
            delay for delay in samples if abs(delay - mean) <= 3 * stddev * (1 + 1e-12)
        ]
        if len(inliers) < len(samples) and n_rounds < max_passes:
            return sigma_clip(inliers, n_rounds + 1)
        return len(samples), n_rounds, mean, stddev

    trades_df = TRADE_TICKS.read(spark, awkward_dir)
    actual = rows.values(
        delay_baseline.compute_clipped_delay_baseline(trades_df, 3, max_passes)
    )
    expected = [
        (symbol, len(samples), *sigma_clip(samples))
        for symbol, samples in sorted(delays.items())
    ]
    assert max(row[3] for row in actual) >= 2
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], 1e-9, 1e-6) for row in expected
    ]


def test_delay_at_exactly_three_sigma_is_not_clipped(spark):
    ticks = [trade(seq, seq, delay=0.01 * (seq == 0)) for seq in range(10)]
    baseline_df = delay_baseline.compute_clipped_delay_baseline(
        rows.create_df(spark, TRADE_TICKS, ticks)
    )
    assert rows.values(baseline_df) == [pytest.approx(("ABC", 10, 10, 0, 1.0, 3.0))]


def test_lateness_ignores_future_dated_rows_and_flags_duplicates(spark):
    ticks = [
        trade(1, 1, 0),
        trade(2, 2, 9_000, delay=-8_000),
        trade(3, 3, 700, symbol="X"),
    ]
    ticks += [trade(4, 4, 100), trade(5, 5, 99.999), trade(6, 1, 0)]
    trades_df = rows.create_df(spark, TRADE_TICKS, ticks)
    late_trades = rows.values(
        sequences.find_late_trades(trades_df), "seq", "behind_ms", "is_repeat"
    )
    assert late_trades == [(5, 600_001, False), (6, 700_000, True)]
    losses = rows.values(retention.estimate_watermark_losses(trades_df, [1, 600, 700]))
    assert losses == [(1, 2, 1, 2 / 6), (600, 1, 1, 1 / 6), (700, 0, 0, 0)]


def test_replay_age_is_measured_from_first_occurrence(spark):
    quotes_df = rows.create_df(
        spark, QUOTE_TICKS, [quote(s, 1, s * 10) for s in range(4)]
    )
    replay_counts_df = retention.count_replays_after_ttl(
        rows.create_df(spark, TRADE_TICKS, []), quotes_df, [10]
    )
    assert rows.values(replay_counts_df) == [
        ("aggTrade", 10, 0, 0),
        ("bookTicker", 10, 3, 2),
    ]


def test_fill_ranges_must_be_contiguous_across_consecutive_trades(spark):
    fill_ranges = {
        1: (1, 3),
        2: (4, 4),
        3: (6, 7),
        4: (7, 8),
        5: (10, 9),
        6: (50, 50),
        8: (1, 1),
    }
    ticks = [
        trade(i, i, first_trade_id=a, last_trade_id=b)
        for i, (a, b) in fill_ranges.items()
    ]
    breaks_df = sequences.find_fill_range_breaks(
        rows.create_df(spark, TRADE_TICKS, ticks)
    )
    problems = rows.values(breaks_df, "agg_trade_id", "problem")
    assert problems == [(3, "hole"), (4, "overlap"), (5, "reversed")]


def test_outage_counts_only_peer_frames_strictly_inside_gap(spark):
    collector_frames = [
        frame(1, None, 0),
        frame(2, None, 40),
        frame(3, None, 80.5, run="b"),
    ]
    peer_frames = [
        frame(10 + i, None, s, collector=2)
        for i, s in enumerate([40, 40.1, 60, 80.4, 80.5])
    ]
    outages_df = collectors.find_feed_outages(
        rows.create_df(spark, FRAMES, collector_frames + peer_frames)
    )
    assert rows.values(outages_df) == [
        (1, timestamp_at(40), timestamp_at(80.5), 40.5, True, 3)
    ]


def test_collectors_are_compared_by_first_arrival_of_each_event(spark):
    arrivals = [(1, 1, 0), (1, 1, 9), (1, 2, 1), (2, 1, 5), (2, 2, 3), (3, 2, 0)]
    frames = [
        frame(i, quote_message(u=u), s, collector)
        for i, (u, collector, s) in enumerate(arrivals)
    ]
    frames_df = rows.create_df(spark, FRAMES, frames)
    assert rows.values(collectors.compare_collector_latency(frames_df)) == [
        (1, 2, 2, 1, 1, 0, -2000.0)
    ]
    assert rows.values(collectors.summarize_collector_contributions(frames_df)) == [
        (1, 2, 0, 1),
        (2, 3, 1, 1),
    ]


def test_detects_clock_offset_despite_queueing_delay(spark):
    message = trade_message(E=rows.START_MS + 1_000)
    frames = [
        frame(
            1_000 * collector + queue_delay,
            message,
            1.03 + offset + queue_delay,
            collector,
        )
        for collector, offset in [(1, 0), (2, 0.001), (3, -0.2)]
        for queue_delay in [0, 5, 900]
    ]
    offsets_df = collectors.estimate_clock_offsets(
        rows.create_df(spark, FRAMES, frames)
    )
    assert rows.values(offsets_df, "collector_id", "offset_ms") == [
        (1, 0),
        (2, 1),
        (3, -200),
    ]


def test_suggests_closest_listed_symbol_for_unlisted_symbols(spark):
    expected = {
        " ABCD\n": "ABCD",
        "ABD": "ABCD",
        "ÄBCD": "ABCD",
        "XABCE": "ABCE",
        "ABCX": "ABCD",
    }
    expected |= {" ABCE": "ABCE", "BACD": None, "": None, "A" * 5_000: None}
    quotes = [
        quote(i, i, symbol=symbol) for i, symbol in enumerate([*expected, "ABCD"])
    ]
    unlisted_df = listing.find_unlisted_symbols(
        rows.create_df(spark, TRADE_TICKS, []),
        rows.create_df(spark, QUOTE_TICKS, quotes),
        rows.create_df(
            spark, INSTRUMENTS, [rows.instrument("AB", q) for q in ("CD", "CE")]
        ),
    )
    assert dict(rows.values(unlisted_df, "symbol", "suggestion")) == expected


def test_precision_inference_ignores_one_percent_outliers(spark):
    ticks = [
        trade(i, i, price="10.25" if i < 2 else "10", quantity="30") for i in range(99)
    ]
    ticks.append(trade(99, 99, quantity="0.00000001"))
    trades_df = rows.create_df(spark, TRADE_TICKS, ticks)
    assert rows.values(listing.infer_symbol_precisions(trades_df)) == [
        ("ABC", 100, 2, 0, 0, 1)
    ]
    assert rows.values(listing.find_excess_precision_trades(trades_df), "quantity") == [
        (Decimal("0.00000001"),)
    ]
