"""End-to-end CLI tests, from frame ingestion to live bars. All messages are synthetic."""

from __future__ import annotations

import json
import os
import shlex
import signal
from pathlib import Path

import pytest

from tests import rows
from tests.rows import frame, trade_message
from tickloom import cli
from tickloom.logs import lines
from tickloom.plans.catalog import PLANS
from tickloom.sources.tables import FRAMES, TRADE_TICKS
from tickloom.streaming.trading import LiveBars


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command: str) -> str:
        cli.main(shlex.split(command))
        return capsys.readouterr().out

    return run_command


def test_all_jobs_are_listed_and_documented_in_readme(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(PLANS)
    readme = (Path(cli.__file__).parents[1] / "README.md").read_text()
    assert [name for name in PLANS if f"`{name}`" not in readme] == []


def test_jobs_share_event_store_in_output_dir(spark, run, awkward_dir, tmp_path):
    appended_counts = []
    for _ in range(2):
        run(f"run replay_safe_append --data {awkward_dir} --output {tmp_path}")
        appended_counts.append(spark.read.parquet(f"{tmp_path}/result").count())
        run(f"run event_store_compact --data {awkward_dir} --output {tmp_path}")
    assert appended_counts[0] > 0 and appended_counts[1] == 0


def test_job_shows_preview_without_output_dir(run, awkward_dir):
    assert "malformed_json" in run(f"run route_counts --data {awkward_dir}")


def test_forwards_supported_job_options_and_rejects_others(run, awkward_dir):
    assert "|east-feed|" in run(
        f"run envelopes_build --data {awkward_dir} --source east-feed"
    )
    with pytest.raises(ValueError, match="MAJOR.MINOR.PATCH"):
        run(f"run schema_version_migrate --data {awkward_dir} --target-version 3")
    with pytest.raises(SystemExit, match="route_counts takes no --prefix, --source"):
        run(f"run route_counts --data {awkward_dir} --source east-feed --prefix Ticks")


def test_schema_version_and_prefix_options_apply_to_output(spark, run, tmp_path):
    tables = {TRADE_TICKS: [rows.trade(1, 7)], FRAMES: [frame(1, trade_message())]}
    path_args = f"--data {rows.write_tables(tmp_path, tables)} --output {tmp_path}/out"
    run(f"run trades_curate {path_args} --schema-version 2.0.0")
    run(f"run hourly_event_files {path_args} --prefix Ticks")
    (curated_row,) = spark.read.parquet(f"{tmp_path}/out/trades").collect()
    assert curated_row.event_id == rows.sha256("aggTrade|ABC:7|2.0.0")
    assert (tmp_path / "out/Ticks/hour_key=2025-01-31T22").is_dir()


def test_backfill_writes_control_totals_and_feeds_downstream_jobs(spark, run, tmp_path):
    rows.land(tmp_path / "in", FRAMES, [frame(1, trade_message()), frame(2, "")])
    assert "2025-01-31T22" in run(
        f"backfill --input {tmp_path}/in --output {tmp_path}/out"
    )
    totals_df = spark.read.parquet(f"{tmp_path}/out/control_totals")
    assert rows.values(totals_df, "n_trades", "n_rejected") == [(1, 1)]
    assert "10.50000000" in run(f"run trade_bars --data {tmp_path}/out")


def test_ingest_resumes_from_checkpoint_logs_json_and_feeds_downstream_streams(
    spark, run, tmp_path
):
    path_args = f"--output {tmp_path}/out --rejected {tmp_path}/bad --checkpoint {tmp_path}/state"
    for run_index, price in enumerate(["5.0", "7.0"]):
        batch = [
            frame(run_index, trade_message(a=run_index, p=price)),
            frame(run_index + 10, ""),
        ]
        rows.land(tmp_path / "in", FRAMES, batch)
        stdout = run(
            f"--correlation-id start-{run_index} ingest --input {tmp_path}/in {path_args}"
        )
        run(f"stream trade_bars --data {tmp_path}/out --output {tmp_path}/bars")

    logs_by_message = {
        line["message"]: line for line in map(json.loads, stdout.splitlines())
    }
    heartbeat = logs_by_message[lines.HEARTBEAT]
    assert (
        heartbeat["correlation_id"],
        heartbeat["processed"],
        heartbeat["failed"],
    ) == ("start-1", 2, 2)
    assert (heartbeat["last_symbol"], heartbeat["last_dedup_key"]) == ("ABC", "ABC:1")
    assert logs_by_message[lines.VALIDATION_FAILED]["reasons"] == {"malformed_json": 1}
    assert logs_by_message["batch finished"]["backlog_rows"] == 0
    bars_df = LiveBars(spark, tmp_path / "bars").read()
    assert rows.values(bars_df, "open_price", "close_price", "n_trades") == [(5, 7, 2)]


def test_sigint_stops_running_stream_gracefully(
    run, monkeypatch, awkward_dir, tmp_path
):
    original_write_batch = LiveBars.write_batch

    def signal_and_write(*args):
        os.kill(os.getpid(), signal.SIGINT)
        original_write_batch(*args)

    monkeypatch.setattr(LiveBars, "write_batch", signal_and_write)
    stdout = run(
        f"stream trade_bars --data {awkward_dir} --output {tmp_path} --interval '1 hour'"
    )
    assert json.loads(stdout.splitlines()[-1])["message"] == lines.SHUTDOWN
