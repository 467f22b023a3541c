"""Chronological train/test splitting, classifier training and metrics reporting."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, expr, lit

from tickloom.operators.ordered import Ordering, agg_sum
from tickloom.operators.quantiles import first_n_condition
from tickloom.storage.folders import child
from tickloom.storage.scratch import materialize

logger = logging.getLogger(__name__)

TRAINING_FRACTION = Fraction(7, 10)

# Ordering requires integer sort keys, so encode a score's first 124 fractional bits as two integers.
_SCALED_SCORE = f"level * {2**62}D"
_SCORE_SORT_KEYS = (f"floor({_SCALED_SCORE})", f"floor({_SCALED_SCORE} % 1 * {2**62}D)")


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression, saved with its metrics so that any score can be explained."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (f" + {weight}D * {name}" for name, weight in self.weights.items())
        return expr(f"1 / (1 + exp(-({self.intercept}D{''.join(terms)})))")


def with_training_flag(examples: DataFrame) -> DataFrame:
    """Materialize the examples and flag the earliest by ``seq`` as ``is_training``.

    The test set therefore always follows the training set in time.
    """
    materialized = materialize(examples)
    is_training = first_n_condition(
        materialized, ["seq"], lambda n: math.floor(n * TRAINING_FRACTION)
    )
    return materialized.withColumn("is_training", is_training)


def fit_logistic(
    train_df: DataFrame, feature_columns: list[str], label_column: str
) -> LogisticModel:
    """Fit a logistic regression, or return an intercept-only model if either class is missing."""
    n_positive, n_negative = train_df.agg(
        count_if(label_column), count_if(~col(label_column))
    ).first()
    if not (n_positive and n_negative):
        return LogisticModel(math.log((n_positive + 1) / (n_negative + 1)), {})
    examples = train_df.select(
        array_to_vector(array(*feature_columns)).alias("features"),
        col(label_column).cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(examples)
    return LogisticModel(
        model.intercept, dict(zip(feature_columns, model.coefficients.tolist()))
    )


def evaluate_scores(
    predictions: DataFrame, score_column: str, label_column: str
) -> dict[str, float | None]:
    """Compute the ROC AUC and mean squared error of scores between 0 and 1.

    The AUC is exact: each positive counts the negatives with a lower score, plus half of those tied.
    """
    counts_by_score = materialize(
        predictions.groupBy(col(score_column).alias("level")).agg(
            count_if(label_column).alias("n_true"),
            count_if(~col(label_column)).alias("n_false"),
        )
    )
    cumulative_counts = Ordering([], _SCORE_SORT_KEYS, like=counts_by_score).scan(
        counts_by_score, {"n_up_to": agg_sum("n_false")}
    )
    metrics = cumulative_counts.selectExpr(
        "coalesce(sum(n_true + n_false), 0) AS n_rows",
        """try_divide(sum(n_true * (n_up_to - n_false / 2)),
            double(sum(n_true)) * sum(n_false)) AS auc""",
        """try_divide(sum(n_true * pow(1 - level, 2) + n_false * pow(level, 2)),
            sum(n_true + n_false)) AS mean_squared_error""",
    )
    return metrics.first().asDict()


def report_metrics(
    spark: SparkSession, report_dir: str, model_name: str, metrics: Mapping
) -> None:
    """Log a model's holdout metrics and append them as a JSON line under ``report_dir``."""
    json_line = json.dumps({"model": model_name, **metrics})
    logger.info("model quality", extra={"fields": {"model": model_name, **metrics}})
    report_df = spark.range(1, numPartitions=1).select(lit(json_line))
    report_df.write.mode("append").text(child(report_dir, "quality"))
