"""Supervised and unsupervised scores that rank trades for review."""

from __future__ import annotations

import math
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickloom.ingest.contracts import TRADE
from tickloom.models import evaluation
from tickloom.models.trade_features import LOG_STEP, build_trade_features
from tickloom.operators.joins import join_lookup
from tickloom.operators.quantiles import binned_quantiles, first_n_condition
from tickloom.storage.scratch import materialize
from tickloom.surveillance.cases import get_latest_labels

# (low, high) bounds of each feature's 0-1 ramps. Multiple ramps let a linear model learn a threshold.
_FEATURE_RAMPS = {
    "size_z": [(1, 2.5), (2.5, 3.5), (3.5, 5)],
    "price_jump": [(0.005, 0.02), (0.02, 0.04)],
    "price_lift": [(0.01, 0.03), (0.03, 0.07)],
    "mirrors": [(0, 1), (1, 2)],
}
# Added to each price feature's per-symbol baseline to avoid inflating low-volatility symbols' scores.
_FEATURE_TOLERANCES = {"price_jump": 0.002, "price_lift": 0.01}
_SCORE_STEPS = 1_000_000


def score_suspicious_trades(
    trade_ticks: DataFrame, trade_labels: DataFrame, report_dir: str
) -> DataFrame:
    """Train on the earliest 70 percent of labelled trades and score every trade from 0 to 1.

    A trade's label is its latest decided verdict. The remaining labelled trades are held out for
    evaluation; the metrics and model weights are written to ``report_dir``.
    """
    ramp_features = {
        f"{name}_{index}": expr(
            f"least(1D, greatest(0D, ({name} - {low}) / ({high} - {low})))"
        )
        for name, bounds in _FEATURE_RAMPS.items()
        for index, (low, high) in enumerate(bounds)
    }
    trades = materialize(build_trade_features(trade_ticks)).withColumns(ramp_features)
    labelled = evaluation.with_training_flag(
        trades.join(get_latest_labels(trade_labels), TRADE.key)
    )

    model = evaluation.fit_logistic(
        labelled.filter("is_training"), list(ramp_features), "label"
    )
    predictions = labelled.filter("NOT is_training").withColumn(
        "score", model.probability()
    )
    metrics = evaluation.evaluate_scores(predictions, "score", "label") | asdict(model)
    evaluation.report_metrics(
        trades.sparkSession, report_dir, "suspicious_trades", metrics
    )

    split_name = "if(label IS NULL, 'unlabelled', if(is_training, 'train', 'test')) AS split_name"
    return trades.join(
        labelled.select("seq", "label", "is_training"), "seq", "left"
    ).select(*TRADE.key, "label", expr(split_name), model.probability().alias("score"))


def score_trade_anomalies(trade_ticks: DataFrame, flag_one_in: int = 100) -> DataFrame:
    """Score every trade by its distance from its symbol's baseline and flag the highest scores.

    Price features are normalized per symbol, so a volatile symbol needs a larger jump to be flagged.
    """
    features = materialize(build_trade_features(trade_ticks))
    scaled = features
    for name, tolerance in _FEATURE_TOLERANCES.items():
        baselines = binned_quantiles(
            features, ["symbol"], name, LOG_STEP, {"usual": 0.75}
        )
        scaled_value = col(name) / (col("usual") + tolerance)
        scaled = (
            join_lookup(scaled, baselines, ["symbol"])
            .withColumn(name, scaled_value)
            .drop("usual")
        )

    distance = """sqrt(pow(if(size_z > 0, size_z, size_z / 2), 2) + pow(price_jump, 2)
        + pow(price_lift, 2) + pow(2.5 * mirrors, 2))"""
    quantized_score = f"bigint({distance} * {_SCORE_STEPS}) AS steps"
    scored = materialize(scaled.selectExpr(*TRADE.key, "seq", quantized_score))
    is_flagged = first_n_condition(
        scored, ["~steps", "seq"], lambda n: math.ceil(n / flag_one_in)
    )
    score = col("steps") / _SCORE_STEPS
    return scored.select(
        *TRADE.key, score.alias("anomaly_score"), is_flagged.alias("is_flagged")
    )
