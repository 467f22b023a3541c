"""Tests for JSON parsing without parser limits or rounding. Edge-case messages are synthetic."""

from __future__ import annotations

import json
from random import Random

from tests import rows
from tickloom.functions import json_values
from tickloom.ingest.envelopes import EnvelopeSettings, extract_valid_envelopes
from tickloom.logs import lines
from tickloom.sources.tables import LANDED_EVENTS, SERVICE_LOGS
from tickloom.store import audit, hourly_files

# Valid JSON object members that common parsers reject or alter.
EXTREME_MEMBERS = [
    '"x":' + "[" * 260 + "]" * 260,
    '"x":' + '{"a":[' * 20_000 + "]}" * 20_000,
    '"x":' + "9" * 1_200,
    '"x":1e999',
    r'"x":"\ud800"',
    f'"{"k" * 60_000}":1',
    '"x":1,"x":2',
]


def with_member(document: str, member: str) -> str:
    return f"{document[:-1]},{member}}}"


def test_validation_and_parsed_members_match_stdlib_json(spark):
    rng = Random(0)
    strings = ["", "a", "[", "},", '":', "\\", "é\n", "😀", "\x01"]

    def generate_value(depth: int):
        size = rng.randrange(4)
        kind = rng.randrange(3 if depth else 1)
        if kind == 0:
            return rng.choice([*strings, 0, -1.5e30, True, None])
        items = [generate_value(depth - 1) for _ in range(size)]
        return items if kind == 1 else dict(zip(rng.sample(strings, size), items))

    def generate_fuzzed_json() -> str:
        indent = rng.choice([None, 0])
        ensure_ascii = rng.random() < 0.5
        document = json.dumps(
            generate_value(rng.choice([2, 4])), indent=indent, ensure_ascii=ensure_ascii
        )
        pos = rng.randrange(len(document) + 1)
        mutation = rng.choice([*'[]{}",:0\\ e', "", "],[", "}{", "\x01"])
        return rng.choice(
            [document, document[:pos] + mutation + document[pos + rng.randrange(2) :]]
        )

    raw_df = spark.createDataFrame(
        [(generate_fuzzed_json(),) for _ in range(4_000)], "raw string"
    )
    parsed_df = raw_df.selectExpr(
        "raw",
        f"{json_values.is_valid_json('raw')} AS is_valid",
        f"if(is_valid, {json_values.members('raw')}, null) AS members",
        f"{json_values.to_json_object('members')} AS rebuilt",
    )
    for raw, is_valid, members, rebuilt in parsed_df.collect():
        try:
            expected = json.loads(raw)
        except ValueError:
            assert not is_valid, raw
            continue
        assert is_valid and (members is not None) == isinstance(expected, dict), raw
        if members is not None and "�" not in rebuilt:
            assert {
                key: json.loads(raw_value) for key, raw_value in reversed(members)
            } == expected, raw
            assert json.loads(rebuilt) == expected, raw


def test_hourly_files_preserve_extreme_members_verbatim(spark, tmp_path):
    payloads = [
        with_member(rows.compact(rows.trade_payload()), m) for m in EXTREME_MEMBERS
    ]
    frames_df = rows.create_frames_df(
        spark, *(f'{{"stream":"@aggTrade","data":{p}}}' for p in payloads)
    )
    hourly_files.write_hourly_files(
        extract_valid_envelopes(frames_df, EnvelopeSettings()), tmp_path
    )
    stored_rows = rows.values(
        hourly_files.read_hourly_files(spark, tmp_path), "payload"
    )
    assert [payload for (payload,) in stored_rows] == sorted(payloads)


def test_parses_stored_payloads_and_log_lines_with_extreme_members(spark, tmp_path):
    def build_variants(row: dict, column: str) -> list[dict]:
        return [
            row | {column: with_member(row[column], member)}
            for member in EXTREME_MEMBERS
        ]

    stored_rows = build_variants(rows.envelope(rows.trade_payload()), "payload")
    events_df = rows.create_df(spark, LANDED_EVENTS, stored_rows)
    assert set(rows.values(audit.with_violations(events_df), "violations")) == {("",)}
    assert audit.audit_event_ids(events_df).isEmpty()
    logs_df = rows.create_df(
        spark, SERVICE_LOGS, build_variants(rows.log_line(1, 0, "m"), "log_line")
    )
    assert lines.load_logs(logs_df, tmp_path).count() == len(EXTREME_MEMBERS)
