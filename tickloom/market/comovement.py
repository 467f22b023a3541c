"""Return correlations and correlation-based clustering of symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tickloom.functions import prices, times
from tickloom.market.ticks import get_closing_quotes
from tickloom.market.volatility import with_period_return
from tickloom.operators.components import find_connected_components
from tickloom.operators.correlation import compute_pairwise_correlations
from tickloom.storage.scratch import checkpoint


def compute_return_correlations(
    quote_ticks: DataFrame, width: int = 5 * times.MINUTE, min_periods: int = 10
) -> DataFrame:
    """Correlate mid-price returns for each pair of symbols sharing at least ``min_periods``.

    A return is the log change of the closing mid between adjacent periods of ``width``
    microseconds. Gaps are not forward-filled, so a sparsely quoted symbol has fewer periods rather
    than spurious zero returns.
    """
    closes = get_closing_quotes(quote_ticks, width).withColumn(
        "close", prices.mid_units()
    )
    returns = (
        with_period_return(closes)
        .filter("log_return IS NOT NULL")
        .selectExpr("symbol AS series", "period", "log_return AS value")
    )
    pairs = compute_pairwise_correlations(returns, min_periods)
    return pairs.toDF("symbol_a", "symbol_b", "n_periods", "correlation")


def find_comovement_groups(
    quote_ticks: DataFrame, min_correlation: float = 0.7
) -> DataFrame:
    """Group symbols into connected components, with an edge for each highly correlated pair.

    ``group_id`` is the smallest symbol in the component. Every quoted symbol gets a row, with its
    degree in ``n_links``. A symbol without edges forms a singleton group.
    """
    correlated_pairs = compute_return_correlations(quote_ticks).filter(
        col("correlation") >= min_correlation
    )
    edges = checkpoint(correlated_pairs.selectExpr("symbol_a AS a", "symbol_b AS b"))
    membership_rows = (
        quote_ticks.select("symbol")
        .distinct()
        .selectExpr("symbol", "symbol AS group_id", "0 AS n_links")
        .union(find_connected_components(edges).selectExpr("node", "root", "0"))
        .union(edges.selectExpr("stack(2, a, a, 1, b, b, 1)"))
    )
    members = checkpoint(
        membership_rows.groupBy("symbol").agg(
            F.min("group_id").alias("group_id"), F.sum("n_links").alias("n_links")
        )
    )
    sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return members.join(sizes, "group_id").select(
        "symbol", "group_id", "group_size", "n_links"
    )
