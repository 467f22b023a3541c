"""Tests for collector log parsing and analysis. Log lines, hosts and errors are synthetic."""

from __future__ import annotations

import json
import logging

from tests import rows
from tests.rows import timestamp_at, log_line
from tickloom.logs import lines, runs
from tickloom.logs.output import LineFormatter
from tickloom.plans import operations
from tickloom.sources.tables import SERVICE_LOGS

DAY = 86_400


def test_load_logs_enforces_types_and_quarantines_unparseable_lines(spark, tmp_path):
    valid = log_line(
        1, 0.5, "m", "-", processed=1.0, failed=2, error=5, delay_seconds=3, url="u"
    )
    invalid_timestamps = [
        "2025-01-31T22:00:00",
        "2025-01-31",
        "2025-13-01T00:00:00+00:00",
        5,
    ]
    invalid = [
        log_line(2 + i, 0, "m", timestamp=ts) for i, ts in enumerate(invalid_timestamps)
    ]
    invalid += [
        log_line(8, 0, None),
        {"line_id": 9, "collector_id": 1, "log_line": None},
    ]

    parsed_df = lines.load_logs(
        rows.create_df(spark, SERVICE_LOGS, [valid, valid, *invalid]), tmp_path
    )
    assert rows.values(parsed_df) == [
        (
            1,
            1,
            timestamp_at(0.5),
            "INFO",
            "m",
            None,
            None,
            None,
            2,
            None,
            3.0,
            '{"url":"u"}',
            timestamp_at(0).date(),
        )
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/unreadable_lines")
    assert rows.values(quarantined_df) == [tuple(line.values()) for line in invalid]


def test_line_formatter_output_can_be_parsed(spark):
    exc_info = (ValueError, ValueError("why"), None)
    record = logging.LogRecord(
        "tickloom", logging.ERROR, "", 0, lines.HEARTBEAT, None, exc_info
    )
    record.fields = {"processed": 7}
    text = LineFormatter(correlation_id="a").format(record)
    assert "ValueError: why" in json.loads(text)["exception"]

    logs_df = rows.create_df(
        spark, SERVICE_LOGS, [dict(line_id=1, collector_id=1, log_line=text)]
    )
    assert rows.values(runs.summarize_runs(logs_df), "correlation_id", "processed") == [
        ("a", 7)
    ]


def test_outage_ends_at_next_successful_connection(spark):
    log_rows = [
        log_line(9, 10, lines.CONNECTION_CLOSED, attempt=1, delay_seconds=1),
        log_line(2, 11, lines.CONNECTION_ERROR, attempt=2, delay_seconds=5),
        log_line(3, 16.5, lines.CONNECTED),
        log_line(4, 16.5, lines.CONNECTION_ERROR, attempt=9, delay_seconds=60),
    ]
    assert rows.values(
        runs.find_connection_outages(rows.create_df(spark, SERVICE_LOGS, log_rows))
    ) == [
        ("a", 4, timestamp_at(16.5), None, None, 1, 0),
        ("a", 9, timestamp_at(10), timestamp_at(16.5), 6.5, 2, 1),
    ]


def test_template_mining_finds_injected_errors_and_trends(spark, tmp_path):
    words = ["alpha", "beta", "gämma", "delta"]
    cases = {
        "cannot reach <*> via <*>": (
            "steady",
            [32, 32, 32],
            "cannot reach {word} via {other}",
        ),
        "<address> left after <number> s": (
            "growing",
            [4, 4, 40],
            "192.0.2.{i} left after {i} s",
        ),
        "bad value <text>": ("fading", [40, 40, 1], "bad\n  value '{word} {i}'"),
        "<*> refused": ("steady", [8, 8, 8], "{word} refused"),
        "disk full": ("new", [0, 0, 3], "disk full"),
    }
    errors = [
        (
            day * DAY + DAY / 2,
            text.format(i=i, word=words[i % 4], other=words[i // 4 % 4]),
        )
        for _, daily_counts, text in cases.values()
        for day, count in enumerate(daily_counts)
        for i in range(count)
    ]
    log_rows = [
        log_line(n, second, "m", error=error)
        for n, (second, error) in enumerate(errors)
    ]
    log_rows += [
        *log_rows[:20],
        log_line(-1, 0, "m"),
        {**log_rows[0], "line_id": -2, "log_line": "{"},
    ]

    data_dir = rows.write_tables(tmp_path, {SERVICE_LOGS: log_rows})
    templates_df = operations.error_template_mining(spark, data_dir)
    assert rows.values(templates_df, "template", "trend", "n_lines") == sorted(
        (template, trend, sum(daily_counts))
        for template, (trend, daily_counts, _) in cases.items()
    )
