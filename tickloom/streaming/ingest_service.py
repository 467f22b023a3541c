"""The ingestion service: validate a stream of frames, store the results and update the counters."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, max_by

from tickloom.functions import identity, prices
from tickloom.ingest import validation
from tickloom.ingest.contracts import QUOTE, TRADE, Contract
from tickloom.ingest.counters import COUNTER_SCHEMA, compute_run_counters
from tickloom.ingest.validation import ORIGIN_COLUMNS
from tickloom.logs.lines import HEARTBEAT, VALIDATION_FAILED
from tickloom.sources.tables import FRAMES, QUOTE_TICKS, TRADE_TICKS
from tickloom.storage.batches import BatchLog, PartitionedBatchLog, partition_by_hour
from tickloom.storage.folders import child
from tickloom.storage.tables import run_with_cache
from tickloom.streaming.job import ForeachBatchJob
from tickloom.streaming.progress import observe_validation_counts

logger = logging.getLogger(__name__)

_COMMON_SCHEMA = """seq bigint, collector_id bigint, run_id string, arrived_at timestamp, dedup_key string,
    event_id string, schema_version string"""
_TRADE_SCHEMA = f"{_COMMON_SCHEMA}, {TRADE.schema}, trade_time timestamp, notional {prices.NOTIONAL}"
_QUOTE_SCHEMA = f"""{_COMMON_SCHEMA}, {QUOTE.schema}, spread {prices.SPREAD}, mid_price {prices.MID_PRICE},
    is_crossed boolean"""
_COUNTER_NAMES = ("processed", "failed", "agg_trades", "book_tickers")


class IngestService(ForeachBatchJob):
    """Routes every frame to exactly one of ``trades``, ``quotes`` and ``rejects``.

    Late and duplicate frames are kept, and no frame can fail the job. After each batch, the
    counters of every collector run are written as JSON Lines with this instance's correlation id.
    Trades and quotes are stored as the tick tables, partitioned by arrival hour, so other jobs can
    use ``output_dir`` as a batch or streaming source.
    """

    inputs = (FRAMES,)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rejected_dir: str | None = None,
        checkpoint_dir: str | None = None,
        schema_version: str = identity.DEFAULT_SCHEMA_VERSION,
        correlation_id: str | None = None,
    ) -> None:
        identity.validate_schema_version(schema_version)
        super().__init__(spark, output_dir, checkpoint_dir)
        self.schema_version = schema_version
        self.correlation_id = correlation_id or str(uuid.uuid4())
        rejected_dir = rejected_dir or child(output_dir, "rejects")
        correlation_field = "correlation_id string"
        partition_spec = partition_by_hour("arrived_at")
        self.trades = PartitionedBatchLog(
            spark, TRADE_TICKS.path_in(output_dir), _TRADE_SCHEMA, partition_spec
        )
        self.quotes = PartitionedBatchLog(
            spark, QUOTE_TICKS.path_in(output_dir), _QUOTE_SCHEMA, partition_spec
        )
        self.rejects = PartitionedBatchLog(
            spark,
            rejected_dir,
            f"{validation.REJECT_SCHEMA}, {correlation_field}",
            partition_spec,
        )
        self.counters = BatchLog(
            spark,
            child(output_dir, "counters"),
            f"{COUNTER_SCHEMA}, {correlation_field}",
            "json",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        validated = validation.drop_accepted_text(validation.validate_frames(stream))
        return observe_validation_counts(validated, validation.is_accepted())

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Populate the cache with the cheapest action so that the writes don't block each other.
        log_reasons = partial(
            self._log_reasons, validation.rejected_frames(batch), batch_id
        )
        run_with_cache(batch, log_reasons, *self.output_steps(batch, batch_id))

    def output_steps(
        self, validated: DataFrame, batch_id: int
    ) -> list[Callable[[], None]]:
        """Return the independent, idempotent write steps for one batch.

        Tables that committed the batch before an interruption are skipped, since their rows would
        be computed only to be discarded.
        """
        trades = validation.accepted_trades(validated, *ORIGIN_COLUMNS)
        quotes = validation.accepted_quotes(validated, *ORIGIN_COLUMNS)
        rejects = validation.rejected_frames(validated)
        outputs = {
            self.trades: self._with_event_id(trades, TRADE),
            self.quotes: self._with_event_id(quotes, QUOTE),
            self.rejects: self._tagged(rejects),
        }
        pending_tables = [
            table for table in outputs if table.latest(batch_id + 1) != [batch_id]
        ]
        return [
            *(
                partial(table.write, batch_id, outputs[table])
                for table in pending_tables
            ),
            lambda: self._write_counters(validated, batch_id),
        ]

    def read(self) -> DataFrame:
        """Return each collector run's counters and last accepted event."""
        return self.counters.read_latest().drop("last_seq", "correlation_id")

    def batch_figures(self, batch_id: int) -> dict[str, int] | None:
        """Return the batch's accepted and failed counts (counter deltas) and counter state size."""
        if self.counters.latest(batch_id + 1) != [batch_id]:
            return None
        counters = self.counters.read([*self.counters.latest(batch_id), batch_id])
        metrics = counters.withColumn(
            "is_after", col("batch_id") == batch_id
        ).selectExpr(
            "sum(if(is_after, processed, -processed)) AS n_accepted",
            "sum(if(is_after, failed, -failed)) AS n_failed",
            "count_if(is_after) AS state_rows",
            "sum(if(is_after, octet_length(to_json(struct(*))), 0)) AS state_bytes",
        )
        return metrics.fillna(0).first().asDict()

    def stored_records(self) -> DataFrame:
        """Return one row per stored frame, with the sink it was written to."""

        def read_sink(
            table: BatchLog, sink_name: str, key_expr: str = "dedup_key"
        ) -> DataFrame:
            return table.read_all().selectExpr(
                "seq", "run_id", f"'{sink_name}' AS sink", key_expr
            )

        return (
            read_sink(self.trades, "trades")
            .union(read_sink(self.quotes, "quotes"))
            .union(read_sink(self.rejects, "rejects", key_expr="null"))
        )

    def _with_event_id(self, events: DataFrame, contract: Contract) -> DataFrame:
        version = lit(self.schema_version)
        event_id = identity.event_id(
            lit(contract.stream_type), col("dedup_key"), version
        )
        return events.withColumns({"event_id": event_id, "schema_version": version})

    def _tagged(self, df: DataFrame) -> DataFrame:
        return df.withColumn("correlation_id", lit(self.correlation_id))

    def _write_counters(self, validated: DataFrame, batch_id: int) -> None:
        previous_counters = self.counters.read_latest(before=batch_id).drop(
            "correlation_id"
        )
        totals = Observation()
        counters = compute_run_counters(validated, previous_counters).observe(
            totals,
            *(F.sum(name).alias(name) for name in _COUNTER_NAMES),
            *(
                max_by(name, "last_seq").alias(name)
                for name in ("last_symbol", "last_dedup_key")
            ),
        )
        self.counters.write(batch_id, self._tagged(counters))
        self._log(logging.INFO, HEARTBEAT, batch_id, **totals.get)

    def _log_reasons(self, rejects: DataFrame, batch_id: int) -> None:
        """Log reject counts by reason in one line per batch; the set of reasons is fixed."""
        reasons = (
            rejects.select(explode("reasons").alias("reason")).groupBy("reason").count()
        )
        if counts := dict(sorted(reasons.collect())):
            self._log(logging.WARNING, VALIDATION_FAILED, batch_id, reasons=counts)

    def _log(self, level: int, message: str, batch_id: int, **fields) -> None:
        context = {"correlation_id": self.correlation_id, "batch_id": batch_id}
        logger.log(level, message, extra={"fields": context | fields})


class FaultInjectingService(ForeachBatchJob):
    """Runs a service on its own checkpoint and injects a failure between two writes of a batch."""

    inputs = IngestService.inputs

    def __init__(
        self, service: IngestService, batch_id: int = 1, after_steps: int = 1
    ) -> None:
        super().__init__(service.spark, service.folder, service.checkpoint_dir)
        self._service = service
        self._batch_id = batch_id
        self._after_steps = after_steps
        self.was_interrupted = False

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._service.transform(stream)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id != self._batch_id:
            self._service.write_batch(batch, batch_id)
            return
        for step in self._service.output_steps(batch, batch_id)[: self._after_steps]:
            step()
        self.was_interrupted = True
        raise RuntimeError(f"planned interruption of batch {batch_id}")

    def read(self) -> DataFrame:
        return self._service.stored_records()

    def drain(self, stream: DataFrame) -> DataFrame:
        """Run until the injected failure and return the records written so far."""
        try:
            return super().drain(stream)
        except StreamingQueryException:
            if not self.was_interrupted:
                raise
            return self.read()
