"""Tests for table maintenance: written output, idempotent reruns and failure recovery.

The invalid envelopes and messages are synthetic test data.
"""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests import rows
from tests.compare import assert_matches_sql
from tests.rows import (
    START_MS,
    timestamp_at,
    envelope,
    frame,
    quote_payload,
    trade_message,
    trade_payload,
)
from tickloom.ingest.envelopes import (
    ENVELOPE_COLUMNS,
    EnvelopeSettings,
    extract_valid_envelopes,
)
from tickloom.plans import stores, stores_sql
from tickloom.sources.tables import FRAMES, LANDED_EVENTS, QUOTE_TICKS, TRADE_TICKS
from tickloom.store import (
    audit,
    curated,
    hourly_files,
    key_layout,
    migration,
    rebuild,
    reconcile,
)
from tickloom.store.bar_table import BarTable, HourlyBarLoader
from tickloom.store.event_store import EventStore
from tickloom.store.latest_quotes import LatestQuotes


def create_envelopes_df(spark, *frames: dict):
    return extract_valid_envelopes(
        rows.create_df(spark, FRAMES, frames), EnvelopeSettings()
    )


def events(spark, *envelopes: dict):
    return rows.create_df(spark, LANDED_EVENTS, envelopes)


def test_hourly_files_preserve_envelopes_and_overwrite_only_affected_partitions(
    spark, tmp_path
):
    payload = trade_payload(s="雲ö", note={"deep": [1, None]})
    next_hour_frame = frame(
        2, rows.compact({"stream": "@aggTrade", "data": payload}), 3_600.000001
    )
    overflow_frame = frame(1, trade_message(x=0).replace('"x":0', '"x":1e999'))
    hourly_files.write_hourly_files(
        create_envelopes_df(spark, overflow_frame, next_hour_frame), tmp_path
    )
    hourly_files.write_hourly_files(
        create_envelopes_df(spark, next_hour_frame), tmp_path
    )

    (file,) = tmp_path.glob("Events/hour_key=2025-01-31T23/part-*")
    record = json.loads(file.read_text())
    assert list(record) == ENVELOPE_COLUMNS
    assert (record["payload"], record["ingested_at"]) == (
        payload,
        "2025-01-31T23:00:00.000001Z",
    )
    stored_df = hourly_files.read_hourly_files(spark, tmp_path)
    assert rows.values(stored_df, "hour_key", "partition_key", "ingested_at") == [
        ("2025-01-31T22", "ABC", timestamp_at(0)),
        ("2025-01-31T23", "雲Ö", timestamp_at(3_600.000001)),
    ]


def test_append_inserts_new_ids_once_and_preserves_existing_rows(spark, tmp_path):
    store = EventStore(spark, tmp_path)
    existing_event = envelope(trade_payload(a=1), -90_000)
    store.publish(
        events(
            spark,
            existing_event,
            existing_event,
            envelope(trade_payload(a=2), 0, "0.9.0"),
        )
    )
    incoming_df = create_envelopes_df(
        spark,
        *(
            frame(seq, trade_message(a=trade_id))
            for seq, trade_id in [(1, 1), (3, 2), (2, 2)]
        ),
    )

    appended_df = store.append_new(incoming_df)
    assert rows.values(appended_df, "seq", "event_id") == [
        (2, rows.sha256("aggTrade|ABC:2|1.0.0"))
    ]
    assert store.append_new(incoming_df).isEmpty()
    assert store.read().count() == 4


def test_compaction_keeps_earliest_duplicate_and_preserves_previous_snapshot(
    spark, tmp_path
):
    store = EventStore(spark, tmp_path)
    earliest_event = envelope(trade_payload(), 5, extras="{}")
    store.publish(
        events(
            spark, earliest_event, earliest_event, envelope(trade_payload(p="1"), 4_000)
        )
    )
    store.append_new(create_envelopes_df(spark, frame(1, trade_message(a=2))))
    with pytest.raises(PySparkException):
        store.compact(
            store.read().withColumn("source", raise_error("lost").cast("string"))
        )
    snapshot_df = store.read()

    report = rows.values(store.compact(), "hour_key", "rows_before", "rows_after")
    assert report == [("2025-01-31T22", 3, 2), ("2025-01-31T23", 1, 0)]
    assert rows.values(store.read(), "ingested_at", "extras") == [
        (timestamp_at(0), None),
        (timestamp_at(5), "{}"),
    ]
    assert snapshot_df.count() == 4
    assert rows.values(store.compact(), "rows_removed") == [(0,)]


def test_key_lookup_reads_matching_bucket(spark, tmp_path):
    keys = ["", "a", "A", "a ", "../x=y", "é" * 256]
    envelopes = [
        envelope(quote_payload(), partition_key=key) for key in [*keys, None, "x" * 257]
    ]
    stored_df = key_layout.write_by_key(events(spark, *envelopes), tmp_path)
    for key in keys:
        assert rows.values(
            key_layout.get_events_by_key(stored_df, key), "partition_key"
        ) == [(key,)]
    invalid_keys_df = spark.read.parquet(f"{tmp_path}/unusable_keys")
    assert rows.values(invalid_keys_df, "partition_key") == [(None,), ("x" * 257,)]


def test_audit_preserves_invalid_envelopes_and_lists_all_violations(spark, tmp_path):
    valid_event = envelope(trade_payload(), 0, "01.2.3", source="", extras="{ }")
    invalid_event = envelope(
        trade_payload(), 0, "1.0.0\n", source=None, payload="{} x", extras="[]"
    )
    invalid_df = audit.check_envelopes(
        events(spark, valid_event, invalid_event), tmp_path
    )
    violations = "bad_version,extra_fields,missing:source,payload_not_object"
    assert rows.values(invalid_df) == [(*invalid_event.values(), violations)]
    valid_df = spark.read.parquet(f"{tmp_path}/sound_envelopes")
    assert rows.values(valid_df) == [
        tuple(valid_event[name] for name in ENVELOPE_COLUMNS)
    ]


def test_migration_merges_versions_maps_old_ids_and_is_idempotent(spark, tmp_path):
    legacy_events = [
        envelope(quote_payload(), 5),
        envelope(quote_payload(s="abc"), 2, "0.9"),
    ]
    unkeyed_event = envelope(quote_payload(u="1"))
    new_id = rows.sha256("bookTicker|ABC:1|2.0.0")
    merged_df = migration.migrate_envelopes(
        events(spark, *legacy_events, unkeyed_event), tmp_path / "a", "2.0.0"
    )
    assert rows.values(merged_df) == [
        (new_id, "bookTicker", "ABC:1", 2, 2, timestamp_at(2))
    ]
    id_map = rows.values(spark.read.parquet(f"{tmp_path}/a/id_map"), "old_id", "new_id")
    assert dict(id_map) == {row["event_id"]: new_id for row in legacy_events}
    assert rows.values(spark.read.parquet(f"{tmp_path}/a/unkeyed")) == [
        tuple(unkeyed_event.values())
    ]

    migrated_df = LANDED_EVENTS.read_path(spark, f"{tmp_path}/a/events")
    assert rows.values(migrated_df, "event_id", "schema_version") == [(new_id, "2.0.0")]
    rerun_df = migration.migrate_envelopes(migrated_df, tmp_path / "b", "2.0.0")
    assert rows.values(rerun_df, "event_id") == [(new_id,)]
    with pytest.raises(ValueError):
        migration.migrate_envelopes(migrated_df, tmp_path / "c", "2")


def test_rebuild_revalidates_payloads(spark, tmp_path):
    stored_events = [
        envelope(trade_payload(p="3"), 9),
        envelope(trade_payload(p="2"), 1, "0.1.0"),
    ]
    stored_events += [
        envelope(trade_payload(p="0")),
        envelope(quote_payload(), event_type=None),
    ]
    rebuilt_df = rebuild.rebuild_from_events(events(spark, *stored_events), tmp_path)
    assert rows.values(rebuilt_df, "venue_id", "price", "n_copies") == [(1, 2, 2)]
    assert rows.values(
        spark.read.parquet(f"{tmp_path}/set_aside"), "event_type", "reasons"
    ) == [
        (None, ["unknown_stream_type"]),
        ("aggTrade", ["not_positive:price"]),
    ]


def test_reconciliation_distinguishes_all_four_outcomes(spark):
    quotes = [rows.quote(u, u, bid="10", ask="10.5", ask_qty="2") for u in (1, 2, 3)]
    stored_payloads = [
        quote_payload(u=1),
        quote_payload(u=1),
        quote_payload(u=2, A="3"),
        quote_payload(u=4),
    ]
    counts_df = reconcile.reconcile_events(
        events(spark, *map(envelope, stored_payloads)),
        rows.create_df(spark, TRADE_TICKS, []),
        rows.create_df(spark, QUOTE_TICKS, quotes),
    )
    assert rows.values(counts_df) == [("bookTicker", "2025-01-31T22", 1, 1, 1, 1)]


@pytest.mark.parametrize("job", [stores.trades_curate, stores.quotes_curate])
def test_curation_writes_sorted_files_and_is_idempotent(
    spark, awkward_dir, tmp_path, job
):
    first_run_rows = rows.values(job(spark, awkward_dir, tmp_path))
    assert rows.values(job(spark, awkward_dir, tmp_path)) == first_run_rows
    files = list(tmp_path.glob("*/hour_key=*/*.parquet"))
    symbols = [
        pq.ParquetFile(file).read(["symbol"])["symbol"].to_pylist() for file in files
    ]
    assert sum(map(len, symbols)) == len(first_run_rows)
    assert symbols == list(map(sorted, symbols))


def test_merge_adds_files_only_to_partitions_with_new_trades(spark, tmp_path):
    curated.write_trades(
        rows.create_df(spark, TRADE_TICKS, [rows.trade(1, 1)]), tmp_path
    )
    partition_dir = tmp_path / "trades" / "hour_key=2025-01-31T22"
    original_files = set(partition_dir.iterdir())
    previous_hour_ms = START_MS - 1
    frames_df = rows.create_frames_df(
        spark,
        trade_message(T=previous_hour_ms),
        trade_message(a=2, T=previous_hour_ms),
        "{",
    )

    load_id = curated.merge_trades(frames_df, tmp_path)
    curated.merge_trades(frames_df, tmp_path)
    trades_df = curated.read_trades(spark, tmp_path)
    assert rows.values(trades_df, "agg_trade_id", "hour_key", "load_id") == [
        (1, "2025-01-31T22", curated.INITIAL_LOAD_ID),
        (2, "2025-01-31T21", load_id),
    ]
    assert set(partition_dir.iterdir()) == original_files
    assert rows.values(spark.read.parquet(f"{tmp_path}/rejects/{load_id}"), "raw") == [
        ("{",)
    ]


def test_upsert_replaces_quote_only_for_higher_update_id(spark, tmp_path):
    def create_quotes_df(bid: str, **update_ids: int):
        ticks = [
            rows.quote(0, update_id, bid=bid, symbol=symbol)
            for symbol, update_id in update_ids.items()
        ]
        return rows.create_df(spark, QUOTE_TICKS, ticks)

    table = LatestQuotes(spark, tmp_path)
    table.upsert(create_quotes_df("1", A=5, B=5, C=5))
    table.upsert(create_quotes_df("2", A=6, B=5, D=1))
    assert rows.values(
        table.read(), "symbol", "bid_price", "outcome", "previous_update_id"
    ) == [
        ("A", 2, "updated", 5),
        ("B", 1, "kept", 5),
        ("C", 1, "kept", 5),
        ("D", 2, "inserted", None),
    ]


def test_incremental_load_updates_only_bars_with_new_trades(spark, tmp_path):
    ticks = [rows.trade(1, 1, 0), rows.trade(2, 3, 60)]
    loader = HourlyBarLoader(spark, tmp_path)
    loader.refresh(rows.create_df(spark, TRADE_TICKS, ticks))
    ticks += [
        rows.trade(3, 3, 60, delay=3_600),
        rows.trade(4, 2, 1, price="12", delay=7_200),
    ]
    loader.refresh(rows.create_df(spark, TRADE_TICKS, ticks))

    _, late_load_id = loader.finished_loads()
    updated_df = loader.bars.changes.read([late_load_id])
    assert rows.values(updated_df, "bar_start", "n_trades", "close_price") == [
        (timestamp_at(0), 2, 12)
    ]


def test_refresh_reloads_hour_with_new_rows(spark, tmp_path):
    ticks = [rows.trade(1, 1, 0)]
    loader = HourlyBarLoader(spark, tmp_path)
    loader.refresh(rows.create_df(spark, TRADE_TICKS, ticks))
    ticks += [rows.trade(2, 2, 30), rows.trade(3, 3, 3_600)]
    for _ in range(2):
        loader.refresh(rows.create_df(spark, TRADE_TICKS, ticks))
    assert rows.values(loader.bars.read(), "bar_start", "n_trades") == [
        (timestamp_at(0), 2),
        (timestamp_at(3_600), 1),
    ]
    assert len(loader.finished_loads()) == 3


def test_refresh_resumes_after_interruption(spark, awkward_dir, tmp_path, monkeypatch):
    original_add = BarTable.add

    def fail_after_two_loads(table, load, new_bars):
        if len(table.changes.committed()) == 2:
            raise InterruptedError
        original_add(table, load, new_bars)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BarTable, "add", fail_after_two_loads)
        stores.bars_incremental_refresh(spark, awkward_dir, tmp_path)
    bars_df = stores.bars_incremental_refresh(spark, awkward_dir, tmp_path)
    assert_matches_sql(bars_df, stores_sql.BARS_INCREMENTAL_REFRESH, awkward_dir)
