"""Persisted one-minute bars that are updated as late trades arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from tickloom.functions import times
from tickloom.functions.prices import PRICE, QUANTITY
from tickloom.ingest.contracts import TRADE
from tickloom.market import bars
from tickloom.operators.dedup import top_n_per_key
from tickloom.operators.joins import anti_join_stored
from tickloom.storage.batches import BatchLog, UpsertTable, partition_by_hour
from tickloom.storage.folders import child
from tickloom.storage.scratch import materialize

_BAR_KEY = ["symbol", "bar_start"]
_PROCESSED_TRADE_SCHEMA = f"""symbol string, agg_trade_id bigint, trade_time_ms bigint, price {PRICE},
    quantity {QUANTITY}, is_buyer_maker boolean, load bigint"""


class BarTable:
    """A bar table that is updated incrementally, without rereading processed trades."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._table = UpsertTable(
            spark, base_dir, bars.BAR_SCHEMA, _BAR_KEY, partition_by_hour("bar_start")
        )
        self.changes = self._table.changes

    def read(self) -> DataFrame:
        return self._table.current()

    def add(self, batch_id: int, new_bars: DataFrame) -> None:
        """Merge bars built from previously unprocessed trades. Only affected bars are written."""
        existing_bars = self._table.matching(new_bars, batch_id)
        self._table.upsert(
            batch_id, bars.merge_bars(new_bars.unionByName(existing_bars), _BAR_KEY)
        )


class HourlyBarLoader:
    """Loads trades into a bar table incrementally, one arrival hour at a time.

    Each loaded hour is recorded with a checksum of its rows. Unchanged hours are skipped. An hour
    that has gained rows is reloaded, and only its new trades are aggregated.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.bars = BarTable(spark, child(base_dir, "bars"))
        self._counted = BatchLog(
            spark, child(base_dir, "counted"), _PROCESSED_TRADE_SCHEMA
        )
        self._hours = BatchLog(
            spark,
            child(base_dir, "hours"),
            "hour bigint, n_rows bigint, checksum bigint",
        )

    def finished_loads(self) -> list[int]:
        """Return the ids of the committed loads that changed at least one bar."""
        return self.bars.changes.committed()

    def refresh(self, trade_ticks: DataFrame) -> None:
        """Apply one load per new or changed hour, in order.

        The new trades for all loads are found in one pass and logged before any load is applied,
        so an interrupted refresh is completed by the next one.
        """
        self._apply_recorded()
        ticks = trade_ticks.withColumn(
            "hour", times.period_number("arrived_at", times.HOUR)
        )
        hourly_checksums = ticks.groupBy("hour").agg(
            count("*").alias("n_rows"), bit_xor(xxhash64("seq")).alias("checksum")
        )
        changed_hours = materialize(hourly_checksums.subtract(self._hours.read_all()))
        if hours := sorted(row.hour for row in changed_hours.collect()):
            self._record_new_trades(ticks, hours)
            self._apply_recorded()
            self._hours.write(self._hours.next_id(), changed_hours)

    def _record_new_trades(self, ticks: DataFrame, hours: list[int]) -> None:
        load_id = col("hour") + (self.bars.changes.next_id() - hours[0])
        pending_ticks = ticks.filter(col("hour").isin(hours)).withColumn(
            "load", load_id
        )
        deduplicated = top_n_per_key(pending_ticks, TRADE.key, ["arrived_at", "seq"])
        trades = deduplicated.select(*TRADE.key, *bars.BAR_INPUT_COLUMNS, "load")
        new_trades = anti_join_stored(
            trades, self._counted.read_all(), TRADE.key, like=pending_ticks
        )
        self._counted.write(self._counted.next_id(), new_trades)

    def _apply_recorded(self) -> None:
        pending_trades = self._counted.read_latest().filter(
            col("load") >= self.bars.changes.next_id()
        )
        if load_ids := sorted(
            row.load for row in pending_trades.select("load").distinct().collect()
        ):
            new_bars = materialize(
                bars.build_minute_bars(pending_trades, "load"), "load"
            )
            for load_id in load_ids:
                self.bars.add(
                    load_id, new_bars.filter(col("load") == load_id).drop("load")
                )
