"""Pairwise Pearson correlations between overlapping series, computed in tiles.

A self-join on period would emit a row for every pair in every period. Instead, the series-by-period
matrix is partitioned into tiles of bounded size. Each task reduces two tiles to one row of moments
per pair, and Spark merges these partial aggregates over time (Chan, Golub and LeVeque, 1979).
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tickloom.functions.times import floor_div
from tickloom.storage.scratch import checkpoint

SERIES_PER_TILE = 256
PERIODS_PER_TILE = 2_048

_MOMENTS_SCHEMA = """x binary, y binary, n bigint, mean_x double, mean_y double, xx double, yy double,
    xy double, min_x double, min_y double, max_x double, max_y double"""


def compute_pairwise_correlations(
    points: DataFrame,
    min_overlap: int,
    series_per_tile: int = SERIES_PER_TILE,
    periods_per_tile: int = PERIODS_PER_TILE,
) -> DataFrame:
    """Return ``(a, b, n, correlation)`` for series ``a < b`` over their ``n`` overlapping periods.

    ``points`` has one row per ``series`` and integer ``period``, with a ``value``. The correlation
    is null if either series is constant over the overlapping periods.
    """
    # Cast series names to binary because pandas compares strings only up to a NUL character.
    points = checkpoint(
        points.selectExpr("binary(series) AS series", "period", "value")
    )
    n_tiles = max(
        1, math.ceil(points.select("series").distinct().count() / series_per_tile)
    )
    tiled_points = points.select(
        "*",
        pmod(xxhash64("series"), lit(n_tiles)).alias("tile"),
        explode(sequence(lit(0), lit(n_tiles - 1))).alias("partner"),
    ).withColumns(
        {
            "left": least("tile", "partner"),
            "right": greatest("tile", "partner"),
            "span": floor_div(col("period"), periods_per_tile),
        }
    )
    moments = _compute_tile_moments(tiled_points).groupBy("x", "y")
    return (
        moments.agg(
            F.sum("n").alias("n"), expr(_merged_correlation_sql()).alias("correlation")
        )
        .where(col("n") >= min_overlap)
        .selectExpr(
            "string(least(x, y)) AS a",
            "string(greatest(x, y)) AS b",
            "n",
            "correlation",
        )
    )


def _compute_tile_moments(tiled_points: DataFrame) -> DataFrame:
    """Compute per-span moments for each pair of left-tile series ``x`` and right-tile series ``y``."""

    def reduce_tiles(key, pdf):
        left, right, _ = key
        pivoted = pdf.pivot(
            index=["tile", "series"], columns="period", values="value"
        ).sort_index()
        tiles, names = (
            pivoted.index.get_level_values(level).to_numpy() for level in (0, 1)
        )
        matrix, moment_rows = pivoted.to_numpy(), []
        for i in np.flatnonzero(tiles == left):
            overlap = ~np.isnan(matrix[i] + matrix)
            pair_mask = (tiles == right) & overlap.any(axis=1)
            pair_mask[: i + 1] = False
            x, y = np.broadcast_arrays(matrix[i], matrix[pair_mask])
            reduce_kwargs = {"axis": 1, "where": overlap[pair_mask]}
            mean_x = x.mean(**reduce_kwargs)
            mean_y = y.mean(**reduce_kwargs)
            dx, dy = x - mean_x[:, None], y - mean_y[:, None]
            moment_rows += zip(
                repeat(names[i]),
                names[pair_mask],
                overlap[pair_mask].sum(axis=1),
                mean_x,
                mean_y,
                *(
                    product.sum(**reduce_kwargs)
                    for product in (dx * dx, dy * dy, dx * dy)
                ),
                *(values.min(**reduce_kwargs, initial=np.inf) for values in (x, y)),
                *(values.max(**reduce_kwargs, initial=-np.inf) for values in (x, y)),
            )
        return pd.DataFrame(moment_rows)

    return tiled_points.groupBy("left", "right", "span").applyInPandas(
        reduce_tiles, _MOMENTS_SCHEMA
    )


def _merged_correlation_sql() -> str:
    def comoment_sql(first: str, second: str) -> str:
        a, b = f"mean_{first}", f"mean_{second}"
        between_spans = f"sum(n * {a} * {b}) - sum(n * {a}) * sum(n * {b}) / sum(n)"
        return f"(sum({first}{second}) + if(count(*) = 1, 0, {between_spans}))"

    denominator = f"sqrt({comoment_sql('x', 'x')} * {comoment_sql('y', 'y')})"
    return f"""if(min(min_x) < max(max_x) AND min(min_y) < max(max_y),
        greatest(-1, least(1, try_divide({comoment_sql("x", "y")}, {denominator}))), null)"""
