"""Exponentially decaying sums over long sequences, without a sequential loop."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, coalesce, col, lit

# Weights vary by a factor of up to 10^220 within a chunk. Doubles range from 10^-324 to 10^308, so
# a chunk's terms do not overflow, and their contribution underflows to zero after two more chunks.
_CHUNK_DECADES = 220


def with_decaying_sum(
    rows: DataFrame,
    keys: Sequence[str],
    row_index: str,
    value: str,
    decay: float,
    name: str,
) -> DataFrame:
    """Add ``s[i] = decay * s[i-1] + value[i]`` as ``name``, and ``s[i-1]`` as ``previous_<name>``.

    ``row_index`` numbers each key's rows consecutively from any non-negative start, and ``value``
    is a SQL expression. The recurrence equals ``decay^i`` times a running sum of
    ``value[j] / decay^j``. To avoid overflow, the exponent resets in every chunk of a few thousand
    rows. Each chunk's total is carried over to the next two chunks, after which it underflows to
    zero in double precision.
    """
    if not 0 < decay < 1:
        raise ValueError(f"the decay must lie strictly between 0 and 1: {decay}")
    chunk_size = max(1, int(_CHUNK_DECADES / -math.log10(decay)))
    chunk_decay = decay**chunk_size

    terms = rows.selectExpr(
        "*",
        f"{row_index} div {chunk_size} AS _chunk",
        f"{row_index} % {chunk_size} AS _step",
        f"({value}) * pow({decay}D, -({row_index} % {chunk_size})) AS _term",
    )
    # Referencing the same columns in both passes lets them reuse one upstream shuffle.
    placeholder_exprs = [
        any_value(column).alias(column) for column in rows.columns if column not in keys
    ]
    carryover_rows = (
        terms.groupBy(*keys, "_chunk")
        .agg(F.sum("_term").alias("_total"), *placeholder_exprs)
        .selectExpr(
            *rows.columns,
            f"""stack(2, _chunk + 1, _total * {chunk_decay}D, _chunk + 2, _total * {chunk_decay}D * {chunk_decay}D)
                AS (_chunk, _term)""",
        )
        .withColumn("_step", lit(-1))
    )

    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy("_step")
    preceding_sum = coalesce(
        F.sum("_term").over(chunk_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0.0),
    )
    return (
        terms.unionByName(carryover_rows)
        .withColumn(f"previous_{name}", preceding_sum * F.pow(decay, col("_step") - 1))
        .filter("_step >= 0")
        .selectExpr(
            *rows.columns,
            f"previous_{name}",
            f"{decay}D * previous_{name} + ({value}) AS {name}",
        )
    )
