"""Persistent per-batch progress metrics for streaming queries."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Iterator
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, desc, from_json, inline, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tickloom.storage.batches import BatchLog
from tickloom.storage.folders import child
from tickloom.streaming.job import StreamJob

logger = logging.getLogger(__name__)

_VALIDATION_OBSERVATION = "verdicts"
_SCHEMA = """correlation_id string, batch_no bigint, started_at timestamp, n_input bigint,
    n_accepted bigint, n_failed bigint, n_dropped_late bigint, duration_ms bigint,
    rows_per_second double, n_input_total bigint, backlog_rows bigint, state_rows bigint,
    state_bytes bigint"""


def observe_validation_counts(stream: DataFrame, is_accepted: Column) -> DataFrame:
    """Attach accepted and failed row counts as observed metrics for ``ProgressLog`` to record."""
    n_accepted = count_if(is_accepted)
    n_failed = count_if(~is_accepted)
    return stream.observe(
        _VALIDATION_OBSERVATION, n_accepted.alias("accepted"), n_failed.alias("failed")
    )


class ProgressLog:
    """Stores a job's per-batch metrics as JSON lines under ``progress`` in its folder.

    Spark's progress reports are lost when the process exits. If the job implements
    ``batch_figures``, records lost in a crash are backfilled from it, without their timings.
    """

    def __init__(self, job: StreamJob, correlation_id: str | None = None) -> None:
        self._job = job
        self._records = BatchLog(
            job.spark, child(job.folder, "progress"), _SCHEMA, "json"
        )
        self.correlation_id = correlation_id or str(uuid.uuid4())

    def read(self) -> DataFrame:
        return self._records.read_all()

    def follow(
        self,
        query: StreamingQuery,
        count_landed: Callable[[], int] | None = None,
        poll_interval_s: int = 60,
    ) -> None:
        """Record batch metrics until the query terminates, resuming after the last recorded batch.

        ``count_landed`` returns the source's current row count, used to compute the backlog.
        """
        last_record = {"batch_no": -1, "n_input_total": 0}
        if self._records.latest():
            last_record = (
                self._records.read_latest().orderBy(desc("batch_no")).first().asDict()
            )
        is_terminated = False
        while not is_terminated:
            try:
                is_terminated = query.awaitTermination(poll_interval_s)
            finally:
                records = self._new_batches(
                    query.recentProgress, last_record["batch_no"], is_terminated
                )
                last_record = self._record(list(records), last_record, count_landed)

    def _new_batches(
        self,
        reports: list[StreamingQueryProgress],
        last_recorded_id: int,
        is_terminated: bool,
    ) -> Iterator[dict]:
        spark_metrics = {
            r.batchId: _extract_progress_metrics(r)
            for r in reports
            if "addBatch" in r.durationMs
        }
        for batch_id in count(last_recorded_id + 1):
            is_completed = batch_id <= max(spark_metrics, default=-1)
            job_metrics = (
                self._job.batch_figures(batch_id)
                if is_completed or is_terminated
                else None
            )
            if job_metrics or batch_id in spark_metrics:
                yield {
                    "batch_no": batch_id,
                    **spark_metrics.get(batch_id, {}),
                    **(job_metrics or {}),
                }
            elif not is_completed:
                return

    def _record(
        self,
        records: list[dict],
        last_record: dict,
        count_landed: Callable[[], int] | None,
    ) -> dict:
        if not records:
            return last_record
        n_landed = count_landed() if count_landed else None
        n_input_total = last_record["n_input_total"]
        for record in records:
            # Spark counts a source's rows once for every branch of the plan that reads it.
            if "n_accepted" in record:
                record["n_input"] = record["n_accepted"] + record["n_failed"]
            n_input_total += record["n_input"]
            record |= {
                "correlation_id": self.correlation_id,
                "n_input_total": n_input_total,
            }
            if "duration_ms" in record:
                record["rows_per_second"] = (
                    record["n_input"] * 1_000 / max(record["duration_ms"], 1)
                )
            if n_landed is not None:
                record["backlog_rows"] = max(n_landed - n_input_total, 0)
            logger.info("batch finished", extra={"fields": record})
        parsed = from_json(lit(json.dumps(records)), f"array<struct<{_SCHEMA}>>")
        one_row = self._job.spark.range(1, numPartitions=1)
        self._records.write(self._records.next_id(), one_row.select(inline(parsed)))
        return records[-1]


def _extract_progress_metrics(report: StreamingQueryProgress) -> dict:
    state_operators = report.stateOperators
    metrics = {
        "started_at": report.timestamp,
        "n_input": report.numInputRows,
        "n_dropped_late": sum(op.numRowsDroppedByWatermark for op in state_operators),
        "duration_ms": report.batchDuration,
        "state_rows": sum(op.numRowsTotal for op in state_operators),
        "state_bytes": sum(op.memoryUsedBytes for op in state_operators),
    }
    if counts := report.observedMetrics.get(_VALIDATION_OBSERVATION):
        metrics |= {"n_accepted": counts["accepted"], "n_failed": counts["failed"]}
    return metrics
