"""Helpers for evaluating expensive columns once and tuning scan parallelism."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.session import get_expected_parallelism


def select_with_pushdown_barrier(
    rows: DataFrame, passthrough: Sequence[str], computed: Sequence[str]
) -> DataFrame:
    """Select columns, blocking predicate pushdown through the ``computed`` expressions.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    would parse a message once per reference. Wrapping them in a generator prevents this. Filters
    on ``passthrough`` columns are still pushed down to the scan.
    """
    return rows.selectExpr(
        *passthrough, f"inline(array(struct({', '.join(computed)})))"
    )


def repartition_small_scan(
    rows: DataFrame, *by: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a scan that would leave most cores idle; return larger scans unchanged.

    Partitioning ``by`` a unique column keeps the rows in order. For a streaming DataFrame, pass
    the equivalent batch read as ``scan``.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = (rows if scan is None else scan).rdd.getNumPartitions()
    return rows if 2 * n_partitions > n_cores else rows.repartition(n_cores, *by)


def coalesce_large_scan(rows: DataFrame) -> DataFrame:
    """Coalesce a large scan to two partitions per core, without a shuffle.

    Intended for sketch aggregations: every task produces a partial sketch per group and a single
    task merges them, so the task count should scale with cluster size rather than input size.
    """
    return rows.coalesce(2 * get_expected_parallelism(rows.sparkSession))
