"""Running aggregates and bounded window functions over sequences too long for one task.

``Window.partitionBy("symbol")`` sorts a symbol's entire history in a single task. This module
splits the sort order into equally sized ranges and makes each (key, range) pair, called a block,
its own window partition. Context from other blocks is passed in as a few extra rows. Only those
rows, a fixed number per block, go through a window over the entire key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, col, collect_set, explode, lag, lit
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tickloom.operators.dedup import top_n_per_key
from tickloom.operators.ranges import range_partition_id

_RANGE_COLUMN = "_range"
_OWN = "_own"
_FIXED_WIDTH_TYPES = (NumericType, BooleanType, DateType, TimestampType)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be computed by merging partial results with the same function.

    ``value`` and ``by`` are SQL expressions. Nulls are ignored.
    """

    function: str
    value: str
    by: str | None = None


def agg_sum(value: str) -> MergeableAggregate:
    return MergeableAggregate("sum", value)


def agg_max(value: str) -> MergeableAggregate:
    return MergeableAggregate("max", value)


def agg_min(value: str) -> MergeableAggregate:
    return MergeableAggregate("min", value)


def agg_max_by(value: str, by: str) -> MergeableAggregate:
    """Build an aggregate that takes ``value`` from the row with the highest ``by``."""
    return MergeableAggregate("max_by", value, by)


class Ordering:
    """Range-partitioned window operations on rows grouped by ``keys`` and sorted by ``order``.

    ``order`` lists integer SQL expressions that together are unique within a key; ``~id`` sorts in
    descending order. ``like`` is sampled for range boundaries. It can be any table that is cheap
    to scan and has the same sort key distribution as the input, such as the ticks before
    deduplication.
    """

    def __init__(
        self, keys: Sequence[str], order: Sequence[str], like: DataFrame
    ) -> None:
        self.keys = list(keys)
        self._order = list(order)
        self._range_number = range_partition_id(like, order)

    def scan(
        self,
        rows: DataFrame,
        through: Mapping[str, MergeableAggregate] | None = None,
        before: Mapping[str, MergeableAggregate] | None = None,
        overall: Mapping[str, MergeableAggregate] | None = None,
        block_as: str | None = None,
    ) -> DataFrame:
        """Add a column for each running or per-key aggregate.

        ``through`` aggregates run up to and including the current row, ``before`` aggregates
        exclude it, and ``overall`` aggregates cover all rows of the key.

        ``block_as`` names an output column for the block id. Downstream windows and groupings by
        the keys and that column need no shuffle.
        """
        through, before, overall = through or {}, before or {}, overall or {}
        running_aggs = _Accumulators({**through, **before}, "_running")
        overall_aggs = _Accumulators(overall, "_complete")
        blocks = rows.withColumn(_RANGE_COLUMN, self._range_number)

        # Referencing the same columns in both passes lets them reuse one upstream shuffle.
        placeholder_exprs = [
            f"any_value({field.name}) AS {field.name}"
            for field in rows.schema
            if field.name not in self.keys
            and isinstance(field.dataType, _FIXED_WIDTH_TYPES)
        ]
        block_summaries = blocks.groupBy(*self.keys, _RANGE_COLUMN).agg(
            *map(
                F.expr,
                placeholder_exprs + running_aggs.summaries() + overall_aggs.summaries(),
            )
        )
        key_window = Window.partitionBy(*self.keys).orderBy(_RANGE_COLUMN)
        context_rows = block_summaries.withColumns(
            running_aggs.merged(key_window.rowsBetween(Window.unboundedPreceding, -1))
            | overall_aggs.merged(
                key_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            )
        )

        block_window = Window.partitionBy(*self.keys, _RANGE_COLUMN).orderBy(
            _OWN, *map(F.expr, self._order)
        )
        inclusive_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        exclusive_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
        result_columns = (
            {name: running_aggs.result(name).over(inclusive_window) for name in through}
            | {
                name: running_aggs.result(name).over(exclusive_window)
                for name in before
            }
            | {
                name: overall_aggs.result(name).over(inclusive_window)
                for name in overall
            }
        )
        block_rows = blocks.selectExpr("*", *running_aggs.inputs())
        result = self._evaluate(
            block_rows, context_rows, result_columns, blocks.columns
        )
        return (
            result.withColumnRenamed(_RANGE_COLUMN, block_as)
            if block_as
            else result.drop(_RANGE_COLUMN)
        )

    def look_around(
        self,
        rows: DataFrame,
        n_preceding: int,
        n_following: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> DataFrame:
        """Add window columns reading up to ``n_preceding`` rows back and ``n_following`` ahead."""
        blocks = rows.withColumn(_RANGE_COLUMN, self._range_number)
        ascending = [F.expr(expr) for expr in self._order]
        descending = [F.expr(f"~({expr})") for expr in self._order]
        overlaps = [
            self._last_rows_before(blocks, n_rows, order)
            for n_rows, order in ((n_preceding, ascending), (n_following, descending))
            if n_rows
        ]
        block_window = Window.partitionBy(*self.keys, _RANGE_COLUMN).orderBy(*ascending)
        context_rows = reduce(DataFrame.union, overlaps)
        return self._evaluate(
            blocks, context_rows, build_columns(block_window), rows.columns
        )

    def with_previous(self, rows: DataFrame, *names: str) -> DataFrame:
        """Add a ``previous_<name>`` lag column per name, null in the first row of each key."""

        def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
            return {f"previous_{name}": lag(name).over(window) for name in names}

        return self.look_around(rows, 1, 0, build_lag_columns)

    def _last_rows_before(
        self, blocks: DataFrame, n_rows: int, order: list[Column]
    ) -> DataFrame:
        """Return copies of the ``n_rows`` rows before each block, which may span several blocks."""
        tails = top_n_per_key(
            blocks, [*self.keys, _RANGE_COLUMN], [expr.desc() for expr in order], n_rows
        )
        following_window = (
            Window.partitionBy(*self.keys).orderBy(*order).rowsBetween(1, n_rows)
        )
        target_ranges = array_remove(
            collect_set(_RANGE_COLUMN).over(following_window), col(_RANGE_COLUMN)
        )
        return tails.withColumn(_RANGE_COLUMN, target_ranges).withColumn(
            _RANGE_COLUMN, explode(_RANGE_COLUMN)
        )

    @staticmethod
    def _evaluate(
        block_rows: DataFrame,
        context_rows: DataFrame,
        result_columns: Mapping[str, Column],
        input_columns: Sequence[str],
    ) -> DataFrame:
        combined = block_rows.withColumn(_OWN, lit(True)).unionByName(
            context_rows.withColumn(_OWN, lit(False)), allowMissingColumns=True
        )
        passthrough_columns = [
            name for name in input_columns if name not in result_columns
        ]
        added_columns = [column.alias(name) for name, column in result_columns.items()]
        return (
            combined.select(*passthrough_columns, *added_columns, _OWN)
            .filter(_OWN)
            .drop(_OWN)
        )


class _Accumulators:
    """Intermediate aggregation columns: one per distinct aggregate and one per distinct ``by``."""

    def __init__(
        self, aggregates: Mapping[str, MergeableAggregate], prefix: str
    ) -> None:
        self._folds = aggregates
        ordering_aggs = [agg_max(agg.by) for agg in aggregates.values() if agg.by]
        distinct_aggs = dict.fromkeys([*aggregates.values(), *ordering_aggs])
        self._columns = {agg: f"{prefix}_{i}" for i, agg in enumerate(distinct_aggs)}

    def inputs(self) -> list[str]:
        """Return SQL expressions that initialize each intermediate column from a single row."""
        return [f"{agg.value} AS {column}" for agg, column in self._columns.items()]

    def summaries(self) -> list[str]:
        """Return SQL expressions that aggregate a group of rows into each intermediate column."""
        return [
            f"{agg.function}({', '.join(filter(None, (agg.value, agg.by)))}) AS {column}"
            for agg, column in self._columns.items()
        ]

    def merged(self, window: WindowSpec) -> dict[str, Column]:
        return {
            column: self._merge(agg).over(window)
            for agg, column in self._columns.items()
        }

    def result(self, name: str) -> Column:
        return self._merge(self._folds[name])

    def _merge(self, agg: MergeableAggregate) -> Column:
        by_arg = f", {self._columns[agg_max(agg.by)]}" if agg.by else ""
        return F.expr(f"{agg.function}({self._columns[agg]}{by_arg})")
