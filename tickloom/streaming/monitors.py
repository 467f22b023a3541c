"""Streaming feed health monitors. Neither job uses a watermark, so late rows are always counted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, window

from tickloom.functions import times
from tickloom.ingest import validation
from tickloom.sources.tables import FRAMES, TRADE_TICKS
from tickloom.storage.batches import UpsertTable, partition_by_hour
from tickloom.storage.folders import child
from tickloom.storage.tables import cached
from tickloom.streaming.job import ForeachBatchJob


class SlidingDelay(ForeachBatchJob):
    """Tracks delivery delay per symbol in five-minute arrival-time windows sliding every minute."""

    inputs = (TRADE_TICKS,)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, slow_threshold: int = times.SECOND
    ) -> None:
        super().__init__(spark, folder)
        self._slow_above = slow_threshold
        self.windows = UpsertTable(
            spark,
            child(folder, "windows"),
            """symbol string, window_start timestamp, n_rows bigint, n_slow bigint, n_ahead bigint,
            min_delay_ms double, max_delay_ms double""",
            ["symbol", "window_start"],
            partition_by_hour("window_start"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        delay = times.delivery_delay()
        windows = stream.groupBy(
            "symbol", window("arrived_at", "5 minutes", "1 minute")
        ).agg(
            count("*").alias("n_rows"),
            count_if(delay > self._slow_above).alias("n_slow"),
            count_if(delay < 0).alias("n_ahead"),
            (F.min(delay) / times.MILLISECOND).alias("min_delay_ms"),
            (F.max(delay) / times.MILLISECOND).alias("max_delay_ms"),
        )
        return windows.withColumn("window_start", col("window.start")).drop("window")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.windows.upsert(batch_id, batch)

    def read(self) -> DataFrame:
        return self.windows.current()


class RejectAlerts(ForeachBatchJob):
    """Alerts on ten-minute windows where a collector's reject rate exceeds ``1/rate_denominator``.

    An alert reports the most frequent reason and is retracted if later frames bring the rate back
    within the threshold.
    """

    inputs = (FRAMES,)
    output_mode = "update"
    _WINDOW = ["collector_id", "window_start"]

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rate_denominator: int = 10,
        min_rejected: int = 3,
    ) -> None:
        super().__init__(spark, folder)
        self._is_alert = f"n_rejected >= {min_rejected} AND n_rejected * {rate_denominator} > n_frames"
        self.alerts = UpsertTable(
            spark,
            child(folder, "alerts"),
            """collector_id bigint, window_start timestamp, n_frames bigint, n_rejected bigint,
            reject_share double, top_reason string""",
            self._WINDOW,
            partition_by_hour("window_start"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        # The set of reject reasons is fixed, so each window's state is a single row of counters.
        reasons = sorted(validation.possible_reasons())
        reason_counts = ", ".join(
            f"count_if(array_contains(reasons, '{reason}'))" for reason in reasons
        )
        window_start = times.period_start("arrived_at", 10 * times.MINUTE).alias(
            "window_start"
        )
        top_reason_index = "array_position(tallies, array_max(tallies)) - 1"
        return (
            validation.validate_frames(stream)
            .groupBy("collector_id", window_start)
            .agg(
                count("*").alias("n_frames"),
                count_if(~validation.is_accepted()).alias("n_rejected"),
                expr(f"array({reason_counts}) AS tallies"),
            )
            .selectExpr(
                "* EXCEPT (tallies)",
                "n_rejected / n_frames AS reject_share",
                f"array{tuple(reasons)}[{top_reason_index}] AS top_reason",
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            existing_alerts = self.alerts.matching(batch, batch_id).select(
                *self._WINDOW
            )
            changes = (
                batch.selectExpr("*", f"NOT ({self._is_alert}) AS is_withdrawn")
                .join(
                    existing_alerts.withColumn("was_raised", lit(True)),
                    self._WINDOW,
                    "left",
                )
                .filter("was_raised OR NOT is_withdrawn")
            )
            self.alerts.upsert(batch_id, changes.drop("was_raised"))

    def read(self) -> DataFrame:
        return self.alerts.current()
