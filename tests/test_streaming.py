"""Tests for streaming jobs under uneven batches, crashes and restarts. Messages are synthetic."""

from __future__ import annotations

import json
import os
import re
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException

from tests import rows
from tests.compare import assert_matches_sql, connect_duckdb
from tests.rows import timestamp_at, frame, quote_message, trade, trade_message
from tickloom.logs.lines import VALIDATION_FAILED
from tickloom.plans import streams_sql
from tickloom.plans.shared_sql import ENVELOPES
from tickloom.sources.streams import replay_in_order
from tickloom.sources.tables import FRAMES, QUOTE_TICKS, TRADE_TICKS
from tickloom.storage import folders
from tickloom.streaming.event_files import HourlyEventFiles
from tickloom.streaming.gap_tracker import GapTracker
from tickloom.streaming.ingest_service import IngestService, FaultInjectingService
from tickloom.streaming.landing import EventLanding, WatermarkedTradeDedup
from tickloom.streaming.monitors import RejectAlerts, SlidingDelay
from tickloom.streaming.progress import ProgressLog
from tickloom.streaming.spike_alerts import PriceSpikeAlerts
from tickloom.streaming.top_of_book import TopOfBook
from tickloom.streaming.trading import LiveBars, TradingSessions


class StreamHarness:
    """Manage a job's landing directories. Each run restarts the job and reads one file per batch."""

    def __init__(self, spark, base_dir, job_class):
        self._folder = base_dir
        self.job = job_class(spark, base_dir / "job")

    def land(self, *batches, table=None) -> StreamHarness:
        table = table or self.job.inputs[0]
        rows.land(self._folder / table.stored_name, table, *batches)
        return self

    def streams(self):
        return self.job.streams_in(self._folder, files_per_batch=1)

    def run(self):
        return self.job.drain(*self.streams())

    def count_spark_jobs(self) -> int:
        """Run the streaming query and return the number of Spark jobs it submitted."""
        query = self.job.start(*self.streams())
        sc = self.job.spark.sparkContext
        query.awaitTermination()
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(query.runId))


def split_uneven_batches(data_dir: str, table) -> list[list[dict]]:
    sorted_rows = sorted(rows.read_table(data_dir, table), key=lambda row: row["seq"])
    boundaries = [
        round(fraction * len(sorted_rows)) for fraction in (0, 0.2, 0.5, 0.501, 0.8, 1)
    ]
    return [sorted_rows[start:end] for start, end in pairwise(boundaries)]


@contextmanager
def crash_in_batch(batch_id: int, committed: str):
    """Fail a batch, allowing only outputs whose paths match ``committed`` to commit."""
    original_create_marker = folders.create_marker

    def create_marker_or_crash(spark, path):
        marker_name = path.rpartition("/")[2]
        if not marker_name.isdigit() or int(marker_name) != batch_id:
            return original_create_marker(spark, path)
        if re.search(f"/({committed})/_committed/", path):
            original_create_marker(spark, path)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(folders, "create_marker", create_marker_or_crash)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            yield


@pytest.mark.parametrize(
    "job_class, statement, needs_order",
    [
        (IngestService, "INGEST_STREAM", False),
        (RejectAlerts, "STREAM_REJECT_ALERTS", False),
        (SlidingDelay, "STREAM_SLIDING_LAG", False),
        (LiveBars, "STREAM_TRADE_BARS", True),
        (TradingSessions, "STREAM_TRADE_SESSIONS", True),
        (TopOfBook, "STREAM_TOP_OF_BOOK", True),
        (GapTracker, "STREAM_GAP_TRACKER", True),
        (PriceSpikeAlerts, "STREAM_PRICE_SPIKES", True),
    ],
)
def test_result_is_unaffected_by_batching_and_crashes(
    spark, awkward_dir, tmp_path, job_class, statement, needs_order
):
    harness = StreamHarness(spark, tmp_path, job_class)
    for table in job_class.inputs:
        reverse_order = not needs_order and table is job_class.inputs[0]
        harness.land(
            *split_uneven_batches(awkward_dir, table)[:: -1 if reverse_order else 1],
            table=table,
        )
    with crash_in_batch(1, committed="changes|alerts|rejects"):
        harness.run()
    with crash_in_batch(3, committed="counters|books|fills|tops|recent"):
        harness.run()
    sql = getattr(streams_sql, statement)
    expected_columns = connect_duckdb(awkward_dir).sql(sql).columns
    assert_matches_sql(harness.run().select(expected_columns), sql, awkward_dir)


def test_events_land_exactly_once_despite_crash_and_duplicate_input(
    spark, awkward_dir, tmp_path
):
    batches = split_uneven_batches(awkward_dir, FRAMES)
    harness = StreamHarness(spark, tmp_path, EventLanding).land(
        *batches[::-1], batches[1]
    )
    with crash_in_batch(2, committed="events"):
        harness.run()
    landed_events = rows.values(harness.run(), "event_id", "seq")

    reference_query = connect_duckdb(awkward_dir).sql(
        f"WITH {ENVELOPES} SELECT event_id, seq FROM envelopes"
    )
    input_events = reference_query.fetchall()
    assert [event_id for event_id, _ in landed_events] == sorted(dict(input_events))
    assert set(landed_events) <= set(input_events)
    rejected_seqs = {row["seq"] for batch in batches for row in batch} - {
        seq for _, seq in input_events
    }
    assert [
        seq for (seq,) in rows.values(harness.job.rejects.read_all(), "seq")
    ] == sorted(rejected_seqs)


def test_landing_runs_one_spark_job_per_output(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, EventLanding).land(
        [frame(1, trade_message()), frame(2, None)]
    )
    assert harness.count_spark_jobs() == 2


def test_landing_deduplicates_across_reject_only_and_empty_batches(spark, tmp_path):
    invalid_frames = [frame(1, None), frame(1, None), frame(None, "", run=None)]
    valid_frames = [frame(2, trade_message(), run=None)] * 2
    harness = StreamHarness(spark, tmp_path, EventLanding).land(
        invalid_frames, [], valid_frames, [*valid_frames, *invalid_frames]
    )
    assert rows.values(harness.run(), "seq", "partition_key") == [(2, "ABC")]
    assert rows.values(harness.job.rejects.read_all(), "seq", "raw") == [
        (None, ""),
        (1, None),
    ]


def test_restart_reprocesses_only_partially_written_batch(spark, tmp_path):
    second_batch = [
        frame(2, trade_message(a=2)),
        frame(3, quote_message()),
        frame(4, None),
    ]
    harness = StreamHarness(spark, tmp_path, IngestService).land(
        [frame(1, trade_message())], second_batch
    )
    assert rows.values(
        FaultInjectingService(harness.job).drain(*harness.streams()), "seq"
    ) == [(1,), (2,)]

    query = harness.job.start(*harness.streams())
    query.awaitTermination()
    assert [
        (progress.batchId, progress.numInputRows) for progress in query.recentProgress
    ] == [(1, 3)]
    sinks = rows.values(harness.job.stored_records(), "seq", "sink")
    assert sinks == [(1, "trades"), (2, "trades"), (3, "quotes"), (4, "rejects")]
    (file,) = tmp_path.glob("job/counters/batch_id=1/*.json")
    counters = json.loads(file.read_text())
    assert (counters["correlation_id"], counters["received"]) == (
        harness.job.correlation_id,
        4,
    )


def test_ingest_runs_no_extra_spark_job_to_materialize_batch(spark, tmp_path):
    batch = [frame(1, trade_message()), frame(2, quote_message()), frame(3, None)]
    # One Spark job for validation, then two per step: one for the shuffle and one for the result.
    assert (
        StreamHarness(spark, tmp_path, IngestService).land(batch).count_spark_jobs()
        <= 1 + 2 * 5
    )


def test_outputs_commit_independently_of_trades_and_retry_reads_frames_once(
    spark, tmp_path, caplog
):
    invalid_frames = [
        frame(2, None),
        frame(2, None),
        frame(3, trade_message(p="0", q=rows.ABSENT), run=None),
    ]
    harness = StreamHarness(spark, tmp_path, IngestService).land(
        [], [frame(1, trade_message()), *invalid_frames]
    )
    with crash_in_batch(1, committed="rejects|counters"):
        harness.run()
    outputs = (harness.job.trades, harness.job.rejects, harness.job.counters)
    assert [output.latest() for output in outputs] == [[0], [1], [1]]

    query = harness.job.start(*harness.streams())
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [4]
    counts = rows.values(harness.job.read(), "run_id", "processed", "failed")
    assert counts == [(None, 0, 1), ("a", 1, 2)]
    logged_reasons = [
        record.fields["reasons"]
        for record in caplog.records
        if record.msg == VALIDATION_FAILED
    ]
    assert (
        logged_reasons
        == [{"malformed_json": 2, "missing:quantity": 1, "not_positive:price": 1}] * 2
    )


@pytest.mark.parametrize("n_written", [1, 2, 3])
def test_restart_skips_tables_that_already_committed_batch(spark, tmp_path, n_written):
    batch = [frame(1, trade_message())] * 2 + [frame(2, quote_message(), run=None)]
    batch.append(frame(None, None) | {"arrived_at": None})
    baseline, restarted = (
        StreamHarness(spark, tmp_path, IngestService) for _ in range(2)
    )
    restarted.job = IngestService(spark, tmp_path / "restarted")
    n_jobs = baseline.land(batch).count_spark_jobs()
    FaultInjectingService(restarted.job, batch_id=0, after_steps=n_written).drain(
        *restarted.streams()
    )

    assert restarted.count_spark_jobs() == n_jobs - 2 * n_written
    assert rows.values(restarted.job.read()) == rows.values(baseline.job.read())
    assert rows.values(restarted.job.stored_records()) == [
        (None, "a", "rejects", None),
        (1, "a", "trades", "ABC:1"),
        (1, "a", "trades", "ABC:1"),
        (2, None, "quotes", "ABC:1"),
    ]


def test_hourly_files_append_across_restarts_without_duplicates(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, HourlyEventFiles)
    harness.land([frame(1, trade_message(), 0.000001), frame(2, "")]).run()
    events_df = harness.land(
        [frame(3, quote_message(), 1), frame(4, trade_message(), 3_600)]
    ).run()
    assert rows.values(events_df, "hour_key", "ingested_at") == [
        ("2025-01-31T22", timestamp_at(0.000001)),
        ("2025-01-31T22", timestamp_at(1)),
        ("2025-01-31T23", timestamp_at(3_600)),
    ]


def test_reads_new_file_with_old_modification_time(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, HourlyEventFiles)
    harness.land([frame(1, trade_message())]).run()
    harness.land([frame(2, trade_message())])
    os.utime(max(tmp_path.glob("frames.parquet/*")), (1, 1))
    assert harness.run().count() == 2


def test_stream_preserves_session_config(spark, tmp_path):
    original_conf = spark.conf.getAll
    StreamHarness(spark, tmp_path, SlidingDelay).land([trade(1, 1)]).run()
    assert spark.conf.getAll == original_conf


def test_state_store_does_not_preallocate_disk_space(spark, tmp_path):
    local_dir = Path(SparkFiles.getRootDirectory()).parent
    pattern = "StateStoreId*/*/MANIFEST-*"
    existing_manifests = set(local_dir.glob(pattern))
    harness = StreamHarness(spark, tmp_path, EventLanding).land(
        [frame(1, trade_message())]
    )
    query = harness.job.start(*harness.streams(), interval="1 second")
    try:
        query.processAllAvailable()
        manifests = set(local_dir.glob(pattern)) - existing_manifests
        assert max(512 * file.stat().st_blocks for file in manifests) < 1024 * 1024
    finally:
        query.stop()


def test_rejects_existing_output_with_new_checkpoint(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, IngestService).land([frame(1, None)])
    harness.run()
    new_checkpoint_job = IngestService(
        spark, harness.job.folder, checkpoint_dir=tmp_path / "new"
    )
    with pytest.raises(ValueError, match="in use"):
        new_checkpoint_job.start(*harness.streams())
    with pytest.raises(ValueError, match="MAJOR.MINOR.PATCH"):
        IngestService(spark, tmp_path, schema_version="1")


def test_watermark_drops_late_rows_evicts_state_and_ignores_future_dated_rows(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, WatermarkedTradeDedup)
    progress = ProgressLog(harness.job)
    for batch in (
        [trade(1, 1, 0), trade(2, 1, 0), trade(3, 2, 90_000, delay=-90_000)],
        [trade(4, 3, 1_000), trade(5, 1, 0)],
        [trade(6, 3, 1_000), trade(7, 4, 400.001), trade(8, 5, 400), trade(9, 1, 0)],
    ):
        progress.follow(harness.job.start(*harness.land(batch).streams()))

    assert rows.values(harness.job.read(), "agg_trade_id") == [(1,), (3,), (4,)]
    assert rows.values(harness.job.future_dated.read_all(), "seq") == [(3,)]
    metrics = rows.values(progress.read(), "batch_no", "n_dropped_late", "state_rows")
    assert sum(n_dropped for _, n_dropped, _ in metrics) == 2
    assert metrics[-1][2] == 2
    assert rows.values(progress.read().groupBy().sum("n_input", "n_failed")) == [(9, 1)]


def test_missing_progress_is_backfilled_from_counters(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, IngestService).land(
        [frame(1, trade_message()), frame(2, None)]
    )
    harness.run()
    progress = ProgressLog(harness.job)
    progress.follow(
        harness.job.start(*harness.land([frame(3, None)]).streams()),
        count_landed=lambda: 5,
    )
    columns = ("batch_no", "n_accepted", "n_failed", "n_input_total", "backlog_rows")
    assert rows.values(progress.read(), *columns) == [(0, 1, 1, 2, 3), (1, 0, 1, 3, 2)]


def test_downstream_job_counts_trade_once_after_ingest_crash(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, IngestService).land(
        [frame(1, trade_message())]
    )
    downstream_job = SlidingDelay(spark, tmp_path / "follower")
    with crash_in_batch(0, committed="rejects"):
        harness.run()
    downstream_job.drain(*downstream_job.streams_in(harness.job.folder))
    harness.run()
    windows_df = downstream_job.drain(*downstream_job.streams_in(harness.job.folder))
    assert rows.values(windows_df, "n_rows") == [(1,)] * 5


def test_late_spike_and_spike_after_outlier_id_each_alert_once(spark, tmp_path):
    baseline_trades = [*(trade(i, i) for i in range(20) if i != 5), trade(30, 10**15)]
    spikes = [
        trade(31, 5, price="20"),
        trade(32, 20, price="30"),
        trade(33, 5, price="20"),
    ]
    alerts_df = (
        StreamHarness(spark, tmp_path, PriceSpikeAlerts)
        .land(baseline_trades, spikes)
        .run()
    )
    assert rows.values(alerts_df, "agg_trade_id", "deviation") == [(5, 1.0), (20, 2.0)]


@pytest.mark.parametrize(
    "job_class",
    [LiveBars, TradingSessions, GapTracker, SlidingDelay, RejectAlerts, IngestService],
)
def test_batch_does_not_read_old_partitions(spark, tmp_path, job_class):
    def make_tick(seq: int, hour: int, offset: int) -> dict:
        if job_class.inputs == (FRAMES,):
            return frame(seq, None, 3_600 * hour + 60)
        return trade(seq, (hour << 16) + offset, 3_600 * hour + 60, symbol=f"S{hour}")

    history = [
        make_tick(10 * hour + offset, hour, offset)
        for hour in range(12)
        for offset in (0, 2, 4)
    ]
    harness = StreamHarness(spark, tmp_path, job_class).land(history)
    harness.run()
    # Corrupt all but the latest partition so that reading an older one fails the batch.
    files = list(tmp_path.glob("job/**/*=*/batch_id=0/*.parquet"))
    old_files = [
        file for file in files if not re.search("=(2025-02-01T09|16x11)/", str(file))
    ]
    assert len(files) > len(old_files) >= 11
    for file in old_files:
        file.write_bytes(b"unreadable")
    harness.job.start(
        *harness.land([make_tick(500, 11, 1)]).streams()
    ).awaitTermination()
    assert list(tmp_path.glob("job/**/*=*/batch_id=1/*.parquet"))


def test_alert_is_withdrawn_when_valid_frames_lower_reject_rate(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, RejectAlerts)
    alerts_df = harness.land([frame(1, "[]"), frame(2, ""), frame(3, "{}")]).run()
    assert rows.values(alerts_df) == [(1, timestamp_at(0), 3, 3, 1.0, "malformed_json")]
    assert (
        harness.land([frame(seq, quote_message(), 599) for seq in range(4, 31)])
        .run()
        .isEmpty()
    )
    assert rows.values(harness.job.alerts.changes.read([1]), "is_withdrawn") == [
        (True,)
    ]


def test_late_trade_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, TradingSessions)
    columns = ("started_at", "ended_at", "n_trades")
    assert (
        harness.land([trade(1, 1, 0), trade(2, 3, 60), trade(3, 4, 90.001)])
        .run()
        .count()
        == 3
    )
    sessions_df = harness.land([trade(4, 2, 30), trade(5, 3, 75)]).run()
    assert rows.values(sessions_df, *columns) == [
        (timestamp_at(0), timestamp_at(60), 3),
        (timestamp_at(90.001), timestamp_at(90.001), 1),
    ]
    changes = rows.values(
        harness.job.sessions.changes.read([1]), "started_at", "is_withdrawn"
    )
    assert changes == [(timestamp_at(0), False), (timestamp_at(60), True)]


def test_gap_closes_on_last_missing_id_and_stays_closed(spark, tmp_path):
    id_batches = [
        [(1, 10), (2, 13)],
        [(3, 12), (4, 12), (5, 9)],
        [(6, 12), (7, 11)],
        [(8, 11), (9, 14)],
    ]
    harness = StreamHarness(spark, tmp_path, GapTracker).land(
        *([trade(*ids) for ids in batch] for batch in id_batches)
    )
    with crash_in_batch(2, committed="changes"):
        harness.run()
    assert rows.values(harness.run()) == [("ABC", 11, 12, 2, 2, 7)]
    history = rows.values(
        harness.job.gaps.changes.read_parts(), "batch_id", "n_filled", "closed_seq"
    )
    assert history == [(0, 0, None), (1, 1, None), (2, 2, 7)]


@pytest.mark.parametrize(
    "job_class", [TopOfBook, GapTracker, PriceSpikeAlerts, LiveBars]
)
def test_late_duplicates_with_lower_seq_do_not_change_output(
    spark, tmp_path, job_class
):
    def make_tick(seq: int, venue_id: int) -> dict:
        price = 20 if venue_id == 13 else 10
        if job_class is TopOfBook:
            return rows.quote(seq, venue_id, bid=price, ask=price)
        return trade(seq, venue_id, price=price)

    harness = StreamHarness(spark, tmp_path, job_class)
    initial_output = rows.values(
        harness.land([make_tick(100 + i, i) for i in [*range(15), 20]]).run()
    )
    late_duplicates = [make_tick(i, i) for i in range(15) if i != 5]
    assert (
        initial_output
        and rows.values(harness.land(late_duplicates).run()) == initial_output
    )


def test_replay_orders_batches_by_seq_and_resumes_after_table_grows(spark, tmp_path):
    shuffled_df = spark.range(60_000).selectExpr("id * 7919 % 60000 AS seq")
    batch_stats = []

    def record_batch_stats(batch_df, _):
        batch_stats.append(
            batch_df.selectExpr("min(seq)", "max(seq)", "count(*)").first()
        )

    interrupted_replay = replay_in_order(
        shuffled_df.filter("seq < 45000"), f"{tmp_path}/replay", 3
    )
    next(interrupted_replay)
    for stream_df in replay_in_order(shuffled_df, f"{tmp_path}/replay", min_batches=3):
        writer = stream_df.writeStream.foreachBatch(record_batch_stats).trigger(
            availableNow=True
        )
        writer.start(checkpointLocation=f"{tmp_path}/checkpoint").awaitTermination()
    assert len(batch_stats) == 4 and sum(count for _, _, count in batch_stats) == 60_000
    assert all(previous[1] < current[0] for previous, current in pairwise(batch_stats))
