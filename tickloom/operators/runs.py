"""Gaps-and-islands detection: maximal runs of consecutive rows linked by a predicate."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lag, struct, when

from tickloom.operators.ordered import Ordering, agg_max
from tickloom.storage.scratch import checkpoint


def find_consecutive_runs(
    rows: DataFrame,
    ordering: Ordering,
    id_column: str,
    continues_run: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the rows in runs of two or more, labelled with the run's starting id as ``first_id``.

    ``continues_run(previous, current)`` compares two rows passed as structs. ``id_column`` must
    increase with the sort order. Rows that do not continue a run are filtered out before
    labelling, and a run may span any number of tasks.
    """
    current = struct(*(name for name in rows.columns if name not in ordering.keys))
    previous = col("_before")
    second_previous = col("_earlier")
    lagged = ordering.look_around(
        rows,
        2,
        0,
        lambda window: {
            "_before": lag(current).over(window),
            "_earlier": lag(current, 2).over(window),
        },
    )
    previous_starts_run = ~continues_run(second_previous, previous).eqNullSafe(True)
    continuation_rows = checkpoint(
        lagged.filter(continues_run(previous, current)).select(
            *rows.columns, when(previous_starts_run, previous).alias("_opener")
        )
    )
    labelled = ordering.scan(
        continuation_rows, through={"first_id": agg_max(f"_opener.{id_column}")}
    )
    run_members = array_compact(array("_opener", current))
    return labelled.select(*ordering.keys, "first_id", inline(run_members))
