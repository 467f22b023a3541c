"""Quantiles and rank cutoffs for groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, percentile, rint

from tickloom.operators.dedup import top_n_per_key
from tickloom.operators.ordered import Ordering, agg_sum
from tickloom.operators.ranges import range_partition_id

MAX_SORTED_ROWS = 100_000
MEDIAN = Fraction(1, 2)


def exact_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
    weight: str = "1",
    sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute exact nearest-rank quantiles of the integer ``value_column`` per key.

    Quantile ``q`` is the value at ascending rank ``ceil(n * q)``, so the median of an even count
    is the lower middle value. Each row counts ``weight`` times. ``sums`` maps output columns to
    SQL expressions to sum in the same pass.

    Spark's ``percentile`` holds a group's distinct values in one task's memory. This function
    ranks them with a range-partitioned running count instead.
    """
    sums = sums or {}
    value_counts = rows.groupBy(*keys, value_column).agg(
        F.expr(f"sum({weight}) AS _weight"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sums.items()),
    )
    ranked = Ordering(keys, [value_column], like=rows).scan(
        value_counts,
        through={"_rank": agg_sum("_weight")},
        overall={"_count": agg_sum("_weight")},
    )
    quantile_exprs = [
        f"min(if(_rank * {q.denominator} >= _count * {q.numerator}, {value_column}, null)) AS {name}"
        for name, q in quantiles.items()
    ]
    sum_exprs = [f"sum({name}) AS {name}" for name in sums]
    return ranked.groupBy(*keys).agg(*map(F.expr, quantile_exprs + sum_exprs))


def binned_quantiles(
    rows: DataFrame,
    keys: Sequence[str],
    value_column: str,
    bin_width: float,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Approximate the quantiles of ``value_column`` per key to within ``bin_width``.

    Intended for values with a limited range, such as logarithms. Each key is reduced to at most
    one row per bin. Unlike with a sketch, the result does not depend on task completion order.
    """
    bins = rows.groupBy(
        *keys, rint(col(value_column) / bin_width).alias("_bin")
    ).count()
    return bins.groupBy(*keys).agg(
        *(
            (percentile("_bin", q, col("count")) * bin_width).alias(name)
            for name, q in quantiles.items()
        )
    )


def first_n_condition(
    rows: DataFrame, order: Sequence[str], limit_fn: Callable[[int], int]
) -> Column:
    """Build a predicate matching exactly the first ``limit_fn(n)`` of ``n`` rows in a unique order.

    Row counts per range identify the range that contains the cutoff. That range is split
    recursively until it is small enough to sort. ``rows`` is scanned several times, so it should
    be materialized.
    """
    sort_key = array(*(F.expr(expr).cast("bigint") for expr in order))
    range_column = range_partition_id(rows, order)
    bucketed = rows.select(range_column.alias("range"), sort_key.alias("position"))
    range_sizes = sorted(bucketed.groupBy("range").count().collect())
    rank = limit_fn(sum(size for _, size in range_sizes))
    for range_id, size in range_sizes:
        if 0 < rank <= size:
            if size > MAX_SORTED_ROWS:
                return first_n_condition(
                    rows.filter(range_column == range_id), order, lambda _: rank
                )
            range_rows = bucketed.filter(col("range") == range_id)
            first_rows = top_n_per_key(range_rows, ["range"], ["position"], rank)
            (cutoff,) = first_rows.agg(F.max("position")).first()
            return sort_key <= lit(cutoff).cast("array<bigint>")
        rank -= size
    return lit(rank > 0)
