"""Range partitioning of a sort order into ranges with roughly equal row counts."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANGES_PER_PARTITION = 4
MAX_RANGES = 65_536
SAMPLES_PER_RANGE = 20


def range_partition_id(
    like: DataFrame, order: Sequence[str], n_ranges: int | None = None
) -> Column:
    """Build a zero-based range id expression that is non-decreasing in ``order``.

    ``order`` lists integer SQL expressions, most significant first. The boundaries are quantiles of
    a sample of ``like``, and the sample size depends only on the number of ranges. Boundaries
    affect load balance, never results, and are embedded in the plan as literals, so a retried task
    assigns the same ids.
    """
    boundaries = _sample_range_boundaries(
        like, order, n_ranges or get_hot_key_split_count(like.sparkSession)
    )
    if len(np.unique(boundaries[:, 0])) == len(boundaries):
        # No value of the first expression fills a range, so the others need not be compared.
        sort_key = f"({order[0]})"
        bounds = boundaries[:, 0]
        bounds_type = "array<bigint>"
    else:
        sort_key = f"array({_cast_to_bigint_sql(order)})"
        bounds = boundaries
        bounds_type = "array<array<bigint>>"
    strides = ", ".join(
        str(2**bit) for bit in reversed(range(max(len(boundaries), 1).bit_length()))
    )
    bounds_sql = f"from_json('{json.dumps(bounds.tolist())}', '{bounds_type}')"
    return F.expr(
        f"""coalesce(aggregate(array({strides}), 0, (passed, stride) ->
            if(get({bounds_sql}, passed + stride - 1) <= {sort_key}, passed + stride, passed)), 0)"""
    )


def get_hot_key_split_count(spark: SparkSession) -> int:
    """Return how many splits a hot key needs for hash partitioning to load all tasks evenly."""
    n_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = n_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    n_tasks = max(int(n_partitions), spark.sparkContext.defaultParallelism)
    return min(n_tasks * RANGES_PER_PARTITION, MAX_RANGES)


def _cast_to_bigint_sql(order: Sequence[str]) -> str:
    return ", ".join(f"bigint({expr})" for expr in order)


def _sample_range_boundaries(
    like: DataFrame, order: Sequence[str], n_ranges: int
) -> np.ndarray:
    """Return up to ``n_ranges - 1`` distinct boundaries in ascending order, one per array row."""
    fraction = min(1.0, n_ranges * SAMPLES_PER_RANGE / max(like.count(), 1))
    sort_keys = like.selectExpr(
        *(f"bigint({expr}) AS part_{i}" for i, expr in enumerate(order))
    )
    sample = np.column_stack(
        sort_keys.sample(fraction, seed=0).dropna().toArrow().columns
    )
    if not len(sample):
        return np.empty((0, len(order)), dtype=np.int64)
    sorted_sample = sample[np.lexsort(sample.T[::-1])]
    return np.unique(
        sorted_sample[np.arange(1, n_ranges) * len(sample) // n_ranges], axis=0
    )
