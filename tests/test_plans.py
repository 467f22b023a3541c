"""Test catalog jobs against their reference SQL and on empty and oversized input."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from tests import rows
from tests.compare import assert_matches_sql
from tickloom.logs.lines import HEARTBEAT
from tickloom.plans.catalog import PLANS
from tickloom.sources.tables import FRAMES, LANDED_EVENTS, SERVICE_LOGS, TRADE_TICKS


def get_sql_statement(name: str) -> str | None:
    module_name = f"{PLANS[name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), name.upper(), None)
    return None


@pytest.mark.parametrize("name", [name for name in PLANS if get_sql_statement(name)])
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_job_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(PLANS[name](spark, data_dir), get_sql_statement(name), data_dir)


@pytest.mark.parametrize("name", PLANS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    result_df = PLANS[name](spark, empty_dir)
    count_columns = [column for column in result_df.columns if column.startswith("n_")]
    for row in result_df.collect():
        assert count_columns and not any(row[column] for column in count_columns)


@pytest.mark.parametrize(
    "name",
    ["ingest_batch", "trades_merge", "trade_bars", "ping_pong_trades"],
)
def test_decimal_overflow_yields_null_without_failing_job(spark, tmp_path, name):
    price, size = "9999999999", "99999999999"
    trades = [rows.trade(i, i, 2 * i, price, size, sold=i % 2 == 0) for i in range(31)]
    frames = [
        rows.frame(i, rows.trade_message(a=i, p=price, q=size)) for i in range(31)
    ]
    data_dir = rows.write_tables(tmp_path, {TRADE_TICKS: trades, FRAMES: frames})
    row_with_most_trades = max(
        (row.asDict() for row in PLANS[name](spark, data_dir).collect()),
        key=lambda row: row.get("n_trades", 0),
    )
    assert row_with_most_trades.get("notional") is None
    assert row_with_most_trades.get("vwap", float(price)) == float(price)


@pytest.mark.parametrize(
    "name",
    [
        "hourly_event_files",
        "payload_key_drift",
        "event_store_replay",
        "heartbeat_throughput",
    ],
)
def test_job_handles_pathological_json(spark, tmp_path, name):
    # Synthetic values that parse successfully but can break downstream processing.
    tokens = ['{"a":' * depth + "1" + "}" * depth for depth in (254, 255, 996)]
    tokens += [r'{"\ud800":1,"\ud801":2}', "-1e999", str(-(2**63)), str(2**63 - 1)]
    tables = {FRAMES: [], LANDED_EVENTS: [], SERVICE_LOGS: []}
    for i, token in enumerate(tokens):
        for table, row, json_column in [
            (FRAMES, rows.frame(i, rows.trade_message(x="?")), "raw"),
            (LANDED_EVENTS, rows.envelope(rows.trade_payload(x="?")), "payload"),
            (
                SERVICE_LOGS,
                rows.log_line(i, i, HEARTBEAT, processed="?", failed=0),
                "log_line",
            ),
        ]:
            tables[table].append(
                row | {json_column: row[json_column].replace('"?"', token)}
            )
    assert PLANS[name](spark, rows.write_tables(tmp_path, tables)).collect()
