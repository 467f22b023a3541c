"""Predicting the direction of the next quote's mid-price move."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import expr, lag, lead

from tickloom.functions import prices
from tickloom.ingest.contracts import QUOTE
from tickloom.market.ticks import update_id_ordering, get_tradable_quotes
from tickloom.models import evaluation

_FEATURES = {
    "pressure": "bid_share - 0.5",
    "pressure_cubed": "pow(bid_share - 0.5, 3)",
    "last_move": "coalesce(sign(mid - previous_mid), 0)",
}


def predict_mid_moves(quote_ticks: DataFrame, report_dir: str) -> DataFrame:
    """Train on the earliest 70 percent of mid-price moves and predict the direction of the rest.

    Features are the bid's share of quoted size and the direction of the previous move. Writes
    metrics for the model and for a bid-share baseline to ``report_dir``.
    """

    def get_adjacent_mids(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_mid": lag("mid").over(window),
            "next_mid": lead("mid").over(window),
        }

    bid_share = "coalesce(try_divide(double(bid_qty), double(bid_qty + ask_qty)), 0.5)"
    quotes = get_tradable_quotes(quote_ticks, "seq", "bid_qty", "ask_qty").select(
        *QUOTE.key,
        "seq",
        prices.mid_units().alias("mid"),
        expr(bid_share).alias("bid_share"),
    )
    moves = (
        update_id_ordering(quote_ticks)
        .look_around(quotes, 1, 1, get_adjacent_mids)
        .filter("next_mid != mid")
        .withColumn("went_up", expr("next_mid > mid"))
    )
    examples = evaluation.with_training_flag(moves).withColumns(
        {name: expr(sql) for name, sql in _FEATURES.items()}
    )

    model = evaluation.fit_logistic(
        examples.filter("is_training"), list(_FEATURES), "went_up"
    )
    predictions = examples.filter("NOT is_training").select(
        *QUOTE.key, "went_up", "bid_share", model.probability().alias("up_probability")
    )
    metrics = {
        score_column: evaluation.evaluate_scores(predictions, score_column, "went_up")
        for score_column in ("up_probability", "bid_share")
    }
    evaluation.report_metrics(
        predictions.sparkSession, report_dir, "mid_move", metrics | asdict(model)
    )
    return predictions
