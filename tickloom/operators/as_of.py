"""As-of join: match each probe row to the latest version available at its timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tickloom.operators.ordered import Ordering, agg_max_by

# Updates sort before probes at the same timestamp; `seq` lets a hot timestamp be split into ranges.
_ORDER = ("_time", "_is_probe", "seq")


def as_of_join(
    probes: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    time: str,
    version: str,
    take: Mapping[str, str],
    like: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Join each probe to the same-key update with the highest ``version`` at or before its time.

    Both sides need the join ``keys``, a ``seq`` column and the columns used by ``time``, an integer
    SQL expression. ``take`` maps each output column to its source in ``updates``; these columns are
    null for unmatched probes. ``like`` optionally provides a cheaper DataFrame for each side to
    sample timestamps from.

    The two sides are unioned and scanned in time order, which avoids a many-to-many join.
    """
    probes_like, updates_like = like or (probes, updates)
    sample_source = _union_probes_and_updates(
        probes_like, updates_like, time, ["seq"], ["seq"]
    )
    update_exprs = [f"{source} AS _offered_{name}" for name, source in take.items()]
    timeline = _union_probes_and_updates(
        probes,
        updates,
        time,
        probes.columns,
        [*keys, "seq", f"{version} AS _version", *update_exprs],
    )
    latest_values = {name: agg_max_by(f"_offered_{name}", "_version") for name in take}
    scanned = Ordering(keys, _ORDER, sample_source).scan(
        timeline, through=latest_values
    )
    return scanned.filter("_is_probe = 1").select(*probes.columns, *take)


def _union_probes_and_updates(
    probes: DataFrame,
    updates: DataFrame,
    time: str,
    probe_columns: Sequence[str],
    update_columns: Sequence[str],
) -> DataFrame:
    return probes.selectExpr(
        *probe_columns, f"{time} AS _time", "1 AS _is_probe"
    ).unionByName(
        updates.selectExpr(*update_columns, f"{time} AS _time", "0 AS _is_probe"),
        allowMissingColumns=True,
    )
