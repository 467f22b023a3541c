"""Landing jobs that deduplicate events using either unbounded or watermark-bounded state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, struct, when

from tickloom.functions import times
from tickloom.ingest import envelopes, validation
from tickloom.ingest.contracts import TRADE
from tickloom.ingest.envelopes import (
    ENVELOPE_COLUMNS,
    ENVELOPE_SCHEMA,
    EnvelopeSettings,
)
from tickloom.quality.sequences import WATERMARK_DELAY_MS
from tickloom.sources.tables import FRAMES, TRADE_TICKS
from tickloom.storage.batches import BatchLog
from tickloom.storage.folders import child
from tickloom.storage.tables import cached, run_with_cache, run_concurrently
from tickloom.streaming.dedup import deduplicate_within_arrow_batches
from tickloom.streaming.job import ForeachBatchJob
from tickloom.streaming.progress import observe_validation_counts


class EventLanding(ForeachBatchJob):
    """Appends each event's envelope to ``events`` exactly once, however late duplicates arrive.

    Event ids are kept in the state store, so batch cost does not grow with the data already landed.
    """

    inputs = (FRAMES,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: EnvelopeSettings = EnvelopeSettings(),
    ) -> None:
        super().__init__(spark, folder)
        self._settings = settings
        self.events = BatchLog(
            spark, child(folder, "events"), f"seq bigint, {ENVELOPE_SCHEMA}"
        )
        self.rejects = BatchLog(
            spark, child(folder, "rejects"), validation.REJECT_SCHEMA
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_key_too_long = validation.is_accepted() & ~envelopes.is_valid_key_length(
            "symbol"
        )
        long_key_reasons = lit([envelopes.LONG_PARTITION_KEY])
        reasons = when(is_key_too_long, long_key_reasons).otherwise(col("reasons"))
        validated = validation.validate_frames(stream).withColumn("reasons", reasons)

        is_event = validation.is_accepted()
        fields = envelopes.envelope_fields(self._settings)
        envelope = struct(
            "seq", *(fields[name].alias(name) for name in ENVELOPE_COLUMNS)
        )
        events_and_rejects = observe_validation_counts(validated, is_event).select(
            when(is_event, envelope).alias("event"),
            when(~is_event, struct(*validation.REJECT_COLUMNS)).alias("reject"),
        )
        # Rejects stay in the same stream, keyed by seq, so frames are parsed once for both outputs.
        keyed = events_and_rejects.withColumn(
            "key", expr("coalesce(unhex(event.event_id), binary(string(reject.seq)))")
        )
        return deduplicate_within_arrow_batches(keyed, ["key"]).dropDuplicates(["key"])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        def flatten_struct(column: str) -> DataFrame:
            return batch.filter(isnotnull(column)).select(f"{column}.*")

        run_with_cache(
            batch,
            lambda: self.events.write(batch_id, flatten_struct("event")),
            lambda: self.rejects.write(batch_id, flatten_struct("reject")),
        )

    def read(self) -> DataFrame:
        return self.events.read_all()


class WatermarkedTradeDedup(ForeachBatchJob):
    """Deduplicates trades with bounded state, dropping those that arrive behind the watermark.

    Future-dated rows go to ``future_dated`` and bypass the watermark, since a single one would
    make every valid trade look late. A ``ProgressLog`` records how many rows were dropped.
    """

    inputs = (TRADE_TICKS,)

    def __init__(
        self, spark: SparkSession, folder: str, delay_ms: int = WATERMARK_DELAY_MS
    ) -> None:
        super().__init__(spark, folder)
        self._delay_ms = delay_ms
        self.trades = BatchLog(spark, child(folder, "trades"), TRADE_TICKS.schema)
        self.future_dated = BatchLog(
            spark, child(folder, "future_dated"), TRADE_TICKS.schema
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_future = times.is_future_dated()
        valid_trades = observe_validation_counts(stream, ~is_future).filter(~is_future)
        # Including the event time in the key lets Spark evict it once the watermark has passed.
        deduplicated = (
            deduplicate_within_arrow_batches(
                valid_trades, [*TRADE.key, "trade_time_ms"]
            )
            .withColumn("trade_time", times.trade_time())
            .withWatermark("trade_time", f"{self._delay_ms} milliseconds")
            .dropDuplicates([*TRADE.key, "trade_time"])
        )
        return deduplicated.drop("trade_time").unionByName(stream.filter(is_future))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_future = times.is_future_dated()
        with cached(batch):
            run_concurrently(
                self.spark,
                lambda: self.trades.write(batch_id, batch.filter(~is_future)),
                lambda: self.future_dated.write(batch_id, batch.filter(is_future)),
            )

    def read(self) -> DataFrame:
        return self.trades.read_all()
