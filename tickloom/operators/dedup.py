"""Deduplication and top-N per key. Both reduce before the shuffle to avoid skew from duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str = "seq",
    count_as: str | None = None,
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key; ``order_by`` must be unique within a key.

    Each column is aggregated separately, so unused columns are pruned from the scan and fixed-width
    columns use hash aggregation without a sort.
    """
    agg_exprs = [
        (
            f"min({name}) AS {name}"
            if name == order_by
            else f"min_by({name}, {order_by}) AS {name}"
        )
        for name in df.columns
        if name not in keys
    ]
    if count_as:
        agg_exprs.append(f"count(*) AS {count_as}")
    return df.groupBy(*keys).agg(*map(expr, agg_exprs))


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int = 1,
    rank_as: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, keeping rows intact even when ``order_by`` has ties.

    Spark plans this as a window group limit, which each map task applies before the shuffle.
    """
    rank_column = rank_as or "_rank"
    window = Window.partitionBy(*keys).orderBy(*order_by)
    top_rows = df.withColumn(rank_column, row_number().over(window)).filter(
        col(rank_column) <= n
    )
    return top_rows if rank_as else top_rows.drop(rank_column)
