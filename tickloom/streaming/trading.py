"""Streaming event-time bars and trading sessions, computed from trade ticks in ``seq`` order.

Trades are deduplicated, keeping the first row. A late trade always updates its bar or session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tickloom.functions import prices, times
from tickloom.ingest.contracts import TRADE
from tickloom.market import bars
from tickloom.sources.tables import TRADE_TICKS
from tickloom.storage.batches import UpsertTable, partition_by_hour
from tickloom.storage.folders import child
from tickloom.storage.tables import cached
from tickloom.store.bar_table import BarTable
from tickloom.streaming.dedup import deduplicate_stream
from tickloom.streaming.job import ForeachBatchJob


class LiveBars(ForeachBatchJob):
    """Maintains one-minute bars, writing the new and updated bars of each batch."""

    inputs = (TRADE_TICKS,)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.bars = BarTable(spark, child(folder, "bars"))

    def transform(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream.select(*TRADE.key, "seq", *bars.BAR_INPUT_COLUMNS), TRADE.key
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(bars.build_minute_bars(batch)) as new_bars:
            self.bars.add(batch_id, new_bars)

    def read(self) -> DataFrame:
        return self.bars.read()


class TradingSessions(ForeachBatchJob):
    """Groups trades into sessions separated by gaps longer than ``max_gap`` microseconds.

    A late trade may merge two sessions, in which case the absorbed one is retracted. Spark's
    session windows do not support update mode, so sessions are merged in a stored table. It is
    partitioned by session end, so a batch only reads back as far as its oldest trade.
    """

    inputs = (TRADE_TICKS,)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, max_gap: int = 30 * times.SECOND
    ) -> None:
        super().__init__(spark, folder)
        self._max_pause = max_gap
        self.sessions = UpsertTable(
            spark,
            child(folder, "sessions"),
            f"""symbol string, started_at timestamp, ended_at timestamp, n_trades bigint,
            volume {prices.VOLUME}, high_price {prices.PRICE}, low_price {prices.PRICE}""",
            ["symbol", "started_at"],
            partition_by_hour("ended_at"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        trades = stream.select(*TRADE.key, "seq", "trade_time_ms", "price", "quantity")
        return deduplicate_stream(trades, TRADE.key)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._pieces(batch)) as fragments:
            existing = self._stored_near(fragments, batch_id).withColumn(
                "is_new", lit(False)
            )
            self.sessions.upsert(
                batch_id, self._changes(fragments.unionByName(existing))
            )

    def read(self) -> DataFrame:
        return self.sessions.current()

    def _stored_near(self, fragments: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored sessions that could merge with the given session fragments.

        Earlier partitions can be pruned: a session's end time never decreases, so its latest
        version is never in an earlier hour.
        """
        max_gap = f"INTERVAL {self._max_pause} MICROSECONDS"
        bounds = fragments.groupBy("symbol").agg(
            expr(f"min(started_at) - {max_gap} AS since"),
            expr(f"max(ended_at) + {max_gap} AS until"),
        )
        (min_hour,) = bounds.agg(times.hour_key(F.min("since"))).first()
        hours = [
            hour
            for hour in self.sessions.changes.parts()
            if min_hour and hour >= min_hour
        ]
        recent = self.sessions.current(batch_id, hours).join(bounds, "symbol")
        return recent.filter("ended_at >= since AND started_at <= until").drop(
            "since", "until"
        )

    def _changes(self, fragments: DataFrame) -> DataFrame:
        window = Window.partitionBy("symbol", "session")
        merged = self._numbered(fragments).withColumns(
            {
                "is_changed": F.max("is_new").over(window),
                "is_withdrawn": col("started_at") > F.min("started_at").over(window),
                "ended_at": F.max("ended_at").over(window),
                "n_trades": F.sum("n_trades").over(window),
                "volume": F.sum("volume").over(window),
                "high_price": F.max("high_price").over(window),
                "low_price": F.min("low_price").over(window),
            }
        )
        changes = merged.filter(
            "is_changed AND (opens OR (is_withdrawn AND NOT is_new))"
        )
        return changes.drop("is_new", "is_changed", "opens", "session")

    def _pieces(self, trades: DataFrame) -> DataFrame:
        """Pre-aggregate trades into session fragments, one per symbol and time bucket.

        Buckets are as long as the maximum gap, so all trades in one belong to the same session. As
        with sessions, the number of fragments per symbol is bounded by the time range.
        """
        trade_time = times.trade_time()
        bucket = times.period_number(trade_time, self._max_pause).alias("slot")
        fragments = trades.groupBy("symbol", bucket).agg(
            F.min(trade_time).alias("started_at"),
            F.max(trade_time).alias("ended_at"),
            count("*").alias("n_trades"),
            prices.volume().alias("volume"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
        )
        return fragments.drop("slot").withColumn("is_new", lit(True))

    def _numbered(self, fragments: DataFrame) -> DataFrame:
        window = Window.partitionBy("symbol").orderBy("started_at", "is_new")
        previous_end = F.max("ended_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = (
            times.micros_between(previous_end, "started_at") <= self._max_pause
        )
        flagged = fragments.withColumn("opens", ~is_within_gap.eqNullSafe(True))
        return flagged.withColumn(
            "session", F.sum(col("opens").cast("int")).over(window)
        )
