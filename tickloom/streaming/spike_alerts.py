"""Streaming alerts for off-market trades, computed from trade ticks in ``seq`` order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number

from tickloom.functions.prices import PRICE
from tickloom.ingest.contracts import TRADE
from tickloom.operators.dedup import top_n_per_key
from tickloom.operators.ordered import Ordering
from tickloom.sources.tables import TRADE_TICKS
from tickloom.storage.batches import BatchLog
from tickloom.storage.folders import child
from tickloom.storage.tables import cached, run_concurrently
from tickloom.streaming.dedup import deduplicate_stream
from tickloom.streaming.job import MIN_SEQ, ForeachBatchJob
from tickloom.surveillance.off_market import SpikeRule

_TRADE_SCHEMA = f"symbol string, agg_trade_id bigint, price {PRICE}"
_ALERT_SCHEMA = (
    f"{_TRADE_SCHEMA}, trade_time timestamp, median_price {PRICE}, deviation double"
)


class PriceSpikeAlerts(ForeachBatchJob):
    """Appends each trade that violates the spike rule to ``alerts``.

    Each trade is evaluated once, on first arrival and regardless of lateness, against the trades
    that arrived just before it. Alerts are never duplicated or updated.
    """

    inputs = (TRADE_TICKS,)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, rule: SpikeRule = SpikeRule()
    ) -> None:
        super().__init__(spark, folder)
        self._rule = rule
        self.alerts = BatchLog(spark, child(folder, "alerts"), _ALERT_SCHEMA)
        self._recent = BatchLog(
            spark,
            child(folder, "recent"),
            f"{_TRADE_SCHEMA}, seq bigint, trade_time_ms bigint",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select(*TRADE.key, "price", "seq", "trade_time_ms"), TRADE.key
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        row_index = row_number().over(Window.partitionBy("symbol").orderBy("seq")) - 1
        history = self._recent.read_latest(before=batch_id).withColumn(
            "seq", MIN_SEQ + row_index
        )
        with cached(batch):
            trades = batch.unionByName(history)
            # Trades from earlier batches have too few preceding rows here to be flagged again.
            spikes = self._rule.breaches(
                trades, Ordering(["symbol"], ["seq"], like=batch)
            )
            recent = top_n_per_key(
                trades, ["symbol"], [desc("seq")], self._rule.history
            )
            run_concurrently(
                self.spark,
                lambda: self.alerts.write(batch_id, spikes),
                lambda: self._recent.write(batch_id, recent),
            )

    def read(self) -> DataFrame:
        return self.alerts.read_all()
