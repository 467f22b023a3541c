"""Holdout evaluation of the models on sample tables and synthetic data with injected patterns."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import count, pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest

from tests import rows
from tickloom.plans import learning
from tickloom.sources.tables import QUOTE_TICKS, TRADE_LABELS, TRADE_TICKS

SYMBOLS = ["BUSY", "", "ÖB", *"CDEFGHI"]
PARAMETRIZE_DATASETS = pytest.mark.parametrize(
    "data_dir", ["planted_dir", "sample_dir"], indirect=True
)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write synthetic data where outlier trades are suspicious and book imbalance drives prices."""
    rng, seqs = Random(1), count()
    trades, labels, quotes, bid_offsets = (
        [rows.trade(-1, 1, symbol="ONCE")],
        [],
        [],
        defaultdict(int),
    )
    for i in range(3_000):
        anomaly = rng.choice(["size", "price"] + [None] * 18)
        price = 1_000 + rng.randrange(3)
        size = rng.randrange(1, 20)
        price_and_size = price + 80 * (anomaly == "price"), size * 500 ** (
            anomaly == "size"
        )
        trades.append(
            rows.trade(next(seqs), i, i * 5, *price_and_size, rng.choice(SYMBOLS[:3]))
        )
        label = rng.choice([bool(anomaly)] * 60 + [not anomaly, None])
        labels.append(
            trades[-1] | dict(review_id=i, reviewed_at=rows.START, is_suspicious=label)
        )
    for slot in range(48):
        for symbol_index, symbol in enumerate(SYMBOLS):
            rate = (2 if slot % 6 == 0 else 1) * (40 if symbol_index < 4 else 6)
            for _ in range(round(rng.gauss(rate, rate**0.5))):
                bid = 5_000 + bid_offsets[symbol]
                sizes = rng.choices(range(6), k=2)
                seq = next(seqs)
                ask = bid + (1 if symbol_index % 2 else 40)
                quotes.append(
                    rows.quote(seq, seq, slot * 600, bid, ask, symbol, *sizes)
                )
                bid_offsets[symbol] += rng.choices([1, -1, 0], [*sizes, 1])[0]
    trades += [tick | {"seq": next(seqs), "price": Decimal(1)} for tick in trades[:50]]
    quotes += [
        rows.quote(next(seqs), -i, 600, bid=i, ask=0, symbol="BUSY") for i in range(5)
    ]
    tables = {TRADE_TICKS: trades, TRADE_LABELS: labels, QUOTE_TICKS: quotes}
    return rows.write_tables(tmp_path_factory.mktemp("planted"), tables)


@pytest.fixture
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def to_pandas_df(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def read_deduplicated_ticks(data_dir: str, table, id_column: str) -> dict[tuple, dict]:
    ticks = sorted(rows.read_table(data_dir, table), key=lambda tick: -tick["seq"])
    return {(tick["symbol"], tick[id_column]): tick for tick in ticks}


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(list(scores)).rank().to_numpy()
    labels = np.array(list(labels), dtype=bool)
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def read_report(output_dir) -> dict:
    (report_path,) = output_dir.glob("quality/*.txt")
    return json.loads(report_path.read_text())


@PARAMETRIZE_DATASETS
def test_suspicious_trade_model_meets_auc_threshold_on_temporal_holdout(
    spark, data_dir, tmp_path
):
    scored_pdf = to_pandas_df(
        learning.suspicious_trade_model(spark, data_dir, tmp_path)
    )
    trades = read_deduplicated_ticks(data_dir, TRADE_TICKS, "agg_trade_id")
    scored_pdf["seq"] = [
        trades.pop(key)["seq"]
        for key in zip(scored_pdf.symbol, scored_pdf.agg_trade_id)
    ]
    assert not trades and scored_pdf.score.between(0, 1).all()

    train_pdf, test_pdf = (
        scored_pdf[scored_pdf.split_name == name] for name in ("train", "test")
    )
    assert (
        len(train_pdf) == scored_pdf.label.count() * 7 // 10
        and train_pdf.seq.max() < test_pdf.seq.min()
    )
    auc = area_under_curve(test_pdf.score, test_pdf.label)
    assert auc >= 0.8
    assert read_report(tmp_path)["auc"] == pytest.approx(auc, abs=0.01)


def test_holdout_labels_do_not_leak_into_scores(spark, planted_dir, tmp_path):
    scored_df = learning.suspicious_trade_model(spark, planted_dir)
    holdout_keys = set(
        rows.values(scored_df.where("split_name = 'test'"), "symbol", "agg_trade_id")
    )
    labels = rows.read_table(planted_dir, TRADE_LABELS)
    for label in labels:
        if (label["symbol"], label["agg_trade_id"]) in holdout_keys:
            label["is_suspicious"] = not label["is_suspicious"]
    tables = {
        TRADE_LABELS: labels,
        TRADE_TICKS: rows.read_table(planted_dir, TRADE_TICKS),
    }
    rescored_df = learning.suspicious_trade_model(
        spark, rows.write_tables(tmp_path, tables)
    )

    columns = ("symbol", "agg_trade_id", "score")
    assert rows.values(rescored_df, *columns) == rows.values(scored_df, *columns)


@PARAMETRIZE_DATASETS
def test_unsupervised_anomaly_scores_agree_with_labels(spark, data_dir, tmp_path):
    rows.write_tables(tmp_path, {TRADE_TICKS: rows.read_table(data_dir, TRADE_TICKS)})
    scored = rows.values(learning.trade_anomaly_scores(spark, tmp_path))
    trades = read_deduplicated_ticks(data_dir, TRADE_TICKS, "agg_trade_id")
    assert [row[:2] for row in scored] == sorted(trades)
    assert all(math.isfinite(row[2]) for row in scored)
    ranked = sorted(scored, key=lambda row: (-row[2], trades[row[:2]]["seq"]))
    assert [row[3] for row in ranked] == [
        rank < len(ranked) / 100 for rank in range(len(ranked))
    ]

    trade_labels = defaultdict(set)
    for label in rows.read_table(data_dir, TRADE_LABELS):
        trade_labels[label["symbol"], label["agg_trade_id"]] |= {
            label["is_suspicious"]
        } - {None}
    labeled_scores = [
        (row[2], *trade_labels[row[:2]])
        for row in scored
        if len(trade_labels[row[:2]]) == 1
    ]
    assert area_under_curve(*zip(*labeled_scores)) >= 0.7


@PARAMETRIZE_DATASETS
def test_mid_move_model_is_comparable_to_bid_share_baseline(spark, data_dir, tmp_path):
    quotes = read_deduplicated_ticks(data_dir, QUOTE_TICKS, "update_id")
    valid_quotes = [
        (*key, quote["seq"], quote["bid_price"] + quote["ask_price"])
        for key, quote in sorted(quotes.items())
        if 0 < quote["bid_price"] <= quote["ask_price"]
    ]
    moves = sorted(
        (seq, symbol, update_id, next_quote[3] > mid)
        for (symbol, update_id, seq, mid), next_quote in pairwise(valid_quotes)
        if next_quote[0] == symbol and next_quote[3] != mid
    )
    predictions_df = learning.mid_move_model(spark, data_dir, tmp_path)
    holdout_moves = sorted(move[1:] for move in moves[len(moves) * 7 // 10 :])
    assert (
        rows.values(predictions_df, "symbol", "update_id", "went_up") == holdout_moves
    )

    test_pdf = to_pandas_df(predictions_df)
    baseline_auc = area_under_curve(test_pdf.bid_share, test_pdf.went_up)
    assert (
        area_under_curve(test_pdf.up_probability, test_pdf.went_up)
        >= baseline_auc - 0.02
    )
    assert ((test_pdf.up_probability - test_pdf.went_up) ** 2).mean() < 0.25
    assert read_report(tmp_path)["bid_share"]["auc"] == pytest.approx(
        baseline_auc, abs=0.001
    )


@PARAMETRIZE_DATASETS
def test_liquidity_clusters_are_compact_and_converged(spark, data_dir):
    hourly_pdf = to_pandas_df(learning.symbol_liquidity_clusters(spark, data_dir))
    log_features = np.log1p(
        hourly_pdf[["n_quotes", "spread_bps", "range_bps"]].to_numpy(float)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    centroids = np.array(
        [points[hourly_pdf.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    nearest_cluster = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (
        len(hourly_pdf) >= 50
        and (nearest_cluster == hourly_pdf.cluster_id).mean() >= 0.95
    )
    assert ((points - centroids[hourly_pdf.cluster_id]) ** 2).sum() <= 0.6 * (
        points**2
    ).sum()


@pytest.mark.parametrize("asks", [["11", "11"], ["11", "12"]])
def test_assigns_one_cluster_per_distinct_point_when_fewer_than_k(
    spark, tmp_path, asks
):
    quotes = [rows.quote(i, i, i // 5 * 3_600, ask=asks[i // 5]) for i in range(10)]
    data_dir = rows.write_tables(tmp_path, {QUOTE_TICKS: quotes})
    clusters = rows.values(
        learning.symbol_liquidity_clusters(spark, data_dir), "cluster_id"
    )
    assert len(clusters) == 2 and len(set(clusters)) == len(set(asks))


@PARAMETRIZE_DATASETS
def test_load_forecast_beats_naive_baseline(spark, data_dir, tmp_path):
    quotes = rows.read_table(data_dir, QUOTE_TICKS)
    counts = Counter(
        (quote["symbol"], quote["arrived_at"].timestamp() // 600) for quote in quotes
    )
    slots = sorted({slot for _, slot in counts})[1:-1]
    n_training = len(slots) * 3 // 4
    expected = sorted(
        (symbol, slot * 600, counts[symbol, slot], counts[symbol, previous_slot])
        for symbol in {symbol for symbol, slot in counts if slot in slots[:n_training]}
        for previous_slot, slot in pairwise(slots[n_training - 1 :])
    )
    forecasts_df = learning.message_load_forecast(spark, data_dir, tmp_path)
    actuals_df = forecasts_df.selectExpr(
        "symbol", "unix_seconds(slot_start)", "n_actual", "n_previous"
    )
    assert rows.values(actuals_df) == expected

    test_pdf = to_pandas_df(forecasts_df)
    total_abs_error = (test_pdf.forecast - test_pdf.n_actual).abs().sum()
    assert (test_pdf.forecast >= 0).all()
    assert total_abs_error < (test_pdf.n_previous - test_pdf.n_actual).abs().sum()
    assert read_report(tmp_path)["forecast_error"] == pytest.approx(total_abs_error)


@pytest.mark.parametrize(
    "job, prediction",
    [
        (learning.suspicious_trade_model, "score"),
        (learning.trade_anomaly_scores, "anomaly_score"),
        (learning.mid_move_model, "up_probability"),
        (learning.symbol_liquidity_clusters, "cluster_id"),
        (learning.message_load_forecast, "forecast"),
    ],
)
def test_predictions_are_finite_on_edge_case_data(spark, awkward_dir, job, prediction):
    predictions = rows.values(job(spark, awkward_dir), prediction)
    assert predictions and all(math.isfinite(value) for (value,) in predictions)
