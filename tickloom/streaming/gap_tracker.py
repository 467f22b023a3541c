"""Detect gaps in trade ids from trade ticks in ``seq`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tickloom.ingest.contracts import TRADE
from tickloom.operators.dedup import deduplicate_by_key
from tickloom.operators.ordered import Ordering, agg_max_by, agg_max
from tickloom.sources.tables import TRADE_TICKS
from tickloom.storage.batches import (
    BatchLog,
    PartitionedBatchLog,
    PartitionSpec,
    UpsertTable,
)
from tickloom.storage.folders import child
from tickloom.storage.tables import cached, run_concurrently
from tickloom.streaming.job import MIN_SEQ, ForeachBatchJob

_GAP_COLUMNS = ("gap_start", "gap_end", "opened_seq")
_GAP_KEY = ["symbol", "gap_start"]
_TRADE_SCHEMA = "symbol string, agg_trade_id bigint, seq bigint"
# Bit widths of the nested id bins. A gap is partitioned by the smallest bin that contains it.
_BIN_BITS = (16, 24, 32, 48)


class GapTracker(ForeachBatchJob):
    """Opens a gap when a symbol skips trade ids, and closes it once all missing ids have arrived.

    A gap is stored as a pair of bounds, so its cost is independent of its size. Gaps and the trades
    that fill them are partitioned by id bin, and a batch reads only the bins of its own late
    trades and each symbol's maximum id.
    """

    inputs = (TRADE_TICKS,)

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        shared_bins = f"array_intersect({_bin_names_sql('gap_start')}, {_bin_names_sql('gap_end')})"
        partition_spec = PartitionSpec("bin", expr(f"{shared_bins}[0]"))
        self.gaps = UpsertTable(
            spark,
            child(output_dir, "gaps"),
            """symbol string, gap_start bigint, gap_end bigint, opened_seq bigint, n_filled bigint,
            closed_seq bigint""",
            _GAP_KEY,
            partition_spec,
        )
        self._fills = PartitionedBatchLog(
            spark, child(output_dir, "fills"), _TRADE_SCHEMA, partition_spec
        )
        self._tops = BatchLog(
            spark, child(output_dir, "tops"), "symbol string, agg_trade_id bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*TRADE.key, "seq")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        previous_max_ids = self._tops.read_latest(before=batch_id).withColumn(
            "seq", lit(MIN_SEQ)
        )
        trades = batch.unionByName(previous_max_ids)
        max_ids = trades.groupBy("symbol").agg(
            F.max("agg_trade_id").alias("agg_trade_id")
        )
        with (
            cached(_find_gaps_and_late_trades(trades)) as gaps_and_late_trades,
            cached(self._placed(gaps_and_late_trades, batch_id)) as gaps_and_fills,
        ):
            run_concurrently(
                self.spark,
                lambda: self.gaps.upsert(batch_id, _get_changed_gaps(gaps_and_fills)),
                lambda: self._fills.write(
                    batch_id, gaps_and_fills.filter("is_new AND seq IS NOT NULL")
                ),
                lambda: self._tops.write(batch_id, max_ids),
            )

    def read(self) -> DataFrame:
        return self.gaps.current()

    def _placed(self, gaps_and_late_trades: DataFrame, batch_id: int) -> DataFrame:
        affected_bins = gaps_and_late_trades.filter("seq IS NOT NULL").selectExpr(
            f"explode({_bin_names_sql('agg_trade_id')})"
        )
        bin_names = (
            [name for (name,) in affected_bins.distinct().collect()] if batch_id else []
        )
        open_gaps = (
            self.gaps.current(batch_id, bin_names)
            .filter("closed_seq IS NULL")
            .select("symbol", *_GAP_COLUMNS)
        )
        fills = self._fills.read_parts(bin_names, batch_id).drop("batch_id")
        new_rows = gaps_and_late_trades.join(fills, TRADE.key, "left_anti")
        return _assign_trades_to_gaps(
            new_rows, open_gaps.unionByName(fills, allowMissingColumns=True)
        )


def _bin_names_sql(id_column: str) -> str:
    """Return a SQL expression for the names of the bins that contain an id, smallest first."""
    bin_exprs = (
        f"concat('{bits}x', shiftright({id_column}, {bits}))" for bits in _BIN_BITS
    )
    return f"array({', '.join(bin_exprs)}, 'all')"


def _tagged(df: DataFrame, is_new: bool) -> DataFrame:
    return df.withColumn("is_new", lit(is_new))


def _find_gaps_and_late_trades(trades: DataFrame) -> DataFrame:
    """Return one row per id gap, plus the trades at or below their symbol's previous maximum id."""
    ordering = Ordering(["symbol"], ["seq"], like=trades)
    with_previous_max = ordering.scan(trades, before={"top": agg_max("agg_trade_id")})
    is_new_max = "agg_trade_id > top"
    is_gap_or_late = f"if({is_new_max}, agg_trade_id - 1 > top, top IS NOT NULL)"
    return deduplicate_by_key(
        with_previous_max.filter(is_gap_or_late), TRADE.key
    ).selectExpr(
        "symbol",
        f"if({is_new_max}, null, agg_trade_id) AS agg_trade_id",
        f"if({is_new_max}, null, seq) AS seq",
        f"if({is_new_max}, top + 1, null) AS gap_start",
        f"if({is_new_max}, agg_trade_id - 1, null) AS gap_end",
        f"if({is_new_max}, seq, null) AS opened_seq",
    )


def _assign_trades_to_gaps(new_rows: DataFrame, existing_rows: DataFrame) -> DataFrame:
    """Return the gaps, plus each late trade that falls in a gap, with that gap's columns populated.

    Gaps never overlap, so in id order only the nearest preceding gap can contain a trade.
    """
    sort_exprs = ["coalesce(gap_start, agg_trade_id)", "int(gap_start IS NULL)"]
    events = _tagged(new_rows, is_new=True).unionByName(
        _tagged(existing_rows, is_new=False)
    )
    with_preceding_gap = Ordering(["symbol"], sort_exprs, like=events).scan(
        events, through={name: agg_max_by(name, "gap_start") for name in _GAP_COLUMNS}
    )
    return with_preceding_gap.filter("agg_trade_id IS NULL OR agg_trade_id <= gap_end")


def _get_changed_gaps(gaps_and_fills: DataFrame) -> DataFrame:
    gaps = gaps_and_fills.groupBy("symbol", *_GAP_COLUMNS).agg(
        count("agg_trade_id").alias("n_filled"),
        expr("if(gap_start + count(seq) > gap_end, max(seq), null) AS closed_seq"),
        F.max("is_new").alias("is_changed"),
    )
    return gaps.filter("is_changed").drop("is_changed")
