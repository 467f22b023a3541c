"""Tests for envelopes, backfill, counters, quarantine and subscriptions. Messages are synthetic."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from tests import rows
from tests.compare import assert_matches_sql
from tests.rows import START_MS, timestamp_at, frame, quote_message, trade_message
from tickloom.ingest import counters, quarantine, subscriptions
from tickloom.ingest.backfill import backfill
from tickloom.ingest.envelopes import EnvelopeSettings, build_envelopes
from tickloom.plans import ingestion
from tickloom.plans.shared_sql import ENVELOPES
from tickloom.sources.tables import COLLECTORS, FRAMES


def test_envelopes_match_reference_sql_and_preserve_payload(spark, awkward_dir):
    envelopes_df = ingestion.envelopes_build(spark, awkward_dir)
    reference_sql = f"""WITH {ENVELOPES} SELECT * EXCLUDE (payload),
        (epoch_us(occurred_at) - epoch_us(ingested_at)) / 1e3 AS ingest_lag_ms FROM envelopes"""
    assert_matches_sql(envelopes_df.drop("payload"), reference_sql, awkward_dir)

    raw_by_seq = {
        row["seq"]: row["raw"] for row in rows.read_table(awkward_dir, FRAMES)
    }
    for seq, payload in rows.values(envelopes_df, "seq", "payload"):
        message = json.loads(raw_by_seq[seq])
        assert json.loads(payload) == message.get("data", message)


def test_event_id_is_stable_across_deliveries(spark, tmp_path):
    frames = [
        frame(1, trade_message(), 0.25),
        frame(2, trade_message(s="abc", e="x"), 9, run="b"),
    ]
    settings = EnvelopeSettings("east", "2.1.0")
    envelopes_df = build_envelopes(
        rows.create_df(spark, FRAMES, frames), tmp_path, settings
    )
    event_id = rows.sha256("aggTrade|ABC:1|2.1.0")
    assert rows.values(
        envelopes_df, "event_id", "source", "occurred_at", "ingest_lag_ms"
    ) == [
        (event_id, "east", timestamp_at(0), -9000.0),
        (event_id, "east", timestamp_at(0), -250.0),
    ]


def test_partition_key_length_counts_code_points_after_uppercasing(spark, tmp_path):
    frames_df = rows.create_frames_df(
        spark, quote_message(s="𝒳" * 256), quote_message(s="ß" * 129)
    )
    assert rows.values(
        build_envelopes(frames_df, tmp_path, EnvelopeSettings()), "seq"
    ) == [(0,)]
    assert rows.values(spark.read.parquet(f"{tmp_path}/long_partition_key"), "seq") == [
        (1,)
    ]


def test_quarantines_short_frame_when_uppercased_key_exceeds_limit(spark, tmp_path):
    message = json.loads(quote_message(s="\u0390" * 86))
    raw = json.dumps(message, ensure_ascii=False, separators=",:")
    assert len(raw) < 256
    assert build_envelopes(
        rows.create_frames_df(spark, raw), tmp_path, EnvelopeSettings()
    ).isEmpty()
    assert rows.values(spark.read.parquet(f"{tmp_path}/long_partition_key"), "seq") == [
        (0,)
    ]


@pytest.mark.parametrize("settings", [{"source": ""}, {"schema_version": "1.0"}])
def test_rejects_invalid_envelope_settings(settings):
    with pytest.raises(ValueError):
        EnvelopeSettings(**settings)


def test_backfill_deduplicates_partitions_by_hour_and_is_idempotent(spark, tmp_path):
    rows.land(
        tmp_path / "in",
        FRAMES,
        [
            frame(5, trade_message(p="99"), 10),
            frame(3, quote_message(), 20),
            frame(4, None, 30),
        ],
        [frame(2, trade_message(), 3_600), frame(1, trade_message(p="0"), 3_600)],
    )
    for _ in range(2):
        totals_df = backfill(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        assert rows.values(totals_df) == [
            ("2025-01-31T22", 3, 1, 1, 0, 1, Decimal(0)),
            ("2025-01-31T23", 2, 1, 0, 1, 0, Decimal(21)),
        ]
        trades_df = spark.read.parquet(
            f"{tmp_path}/out/trade_ticks.parquet/hour_key=2025-01-31T22"
        )
        assert rows.values(trades_df, "seq", "price") == [(2, Decimal("10.5"))]
        rejects_df = spark.read.parquet(f"{tmp_path}/out/rejects")
        assert rows.values(rejects_df, "seq", "reasons", "raw") == [
            (1, ["not_positive:price"], trade_message(p="0")),
            (4, ["malformed_json"], None),
        ]


def test_heartbeat_counters_are_computed_per_run(spark):
    messages = [
        trade_message(),
        "",
        quote_message(u=7),
        "",
        trade_message(),
        trade_message(a=2),
    ]
    frames = [frame(seq**5, raw) for seq, raw in enumerate(messages)]
    frames.append(frame(2, trade_message(), run="b"))
    heartbeats_df = counters.compute_heartbeats(
        rows.create_df(spark, FRAMES, frames), interval=2
    )
    assert rows.values(heartbeats_df) == [
        ("a", 2, 2**5, 1, 1, 1, "ABC", "ABC:7"),
        ("a", 4, 5**5, 2, 3, 1, "ABC", "ABC:2"),
    ]


def test_redrive_recovers_microsecond_trades_and_retains_other_rejects(spark, tmp_path):
    micros = START_MS * 1000 + 999
    unrecoverable = [trade_message(T=START_MS // 1000), trade_message(T=-(2**63))]
    unrecoverable += [trade_message(T=micros, p="0"), None]
    frames_df = rows.create_frames_df(
        spark, trade_message(), trade_message(T=micros), *unrecoverable
    )
    rejects_df = quarantine.quarantine_rejects(frames_df, tmp_path)

    recovered_df = quarantine.redrive_microsecond_trades(rejects_df, tmp_path)
    recovered_rows = rows.values(recovered_df, "seq", "event_time_ms", "trade_time_ms")
    assert recovered_rows == [(1, START_MS + 1, START_MS)]
    remaining_df = spark.read.parquet(f"{tmp_path}/remaining_rejects")
    assert rows.values(remaining_df, "seq", "raw") == list(
        enumerate(unrecoverable, start=2)
    )


def test_subscriptions_preserve_order_and_duplicates(spark):
    settings = [rows.collector(1, " ÖB ,\t,x y\n,öb", "T, "), rows.collector(2, "a")]
    settings += [rows.collector(3, None), rows.collector(4, "a", "")]
    expanded_df = subscriptions.expand_subscriptions(
        rows.create_df(spark, COLLECTORS, settings)
    )
    assert rows.values(expanded_df, "collector_id", "stream_no", "stream_name") == [
        (1, 1, "öb@T"),
        (1, 2, "x y@T"),
        (1, 3, "öb@T"),
        (2, 1, "a@aggTrade"),
        (2, 2, "a@bookTicker"),
    ]
