"""Tests for routing, type coercion and contract validation. The invalid messages are synthetic."""

from __future__ import annotations

import json
import re
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest

from tests import rows
from tests.rows import ABSENT, compact, quote_message, trade_message, trade_payload
from tickloom.functions.coercion import OUT_OF_CONTRACT, WRONG_TYPE
from tickloom.ingest import contracts, routing, validation
from tickloom.ingest.contracts import EARLIEST_MS, LATEST_MS, TRADE
from tickloom.quality import frame_reports

PAYLOAD = compact(trade_payload())

# Raw message -> expected (stream name, stream type, route).
ROUTING_CASES = {
    None: (None, None, "malformed_json"),
    "": (None, None, "malformed_json"),
    trade_message()[:-1]: (None, None, "malformed_json"),
    trade_message() + "x": (None, None, "malformed_json"),
    "[1]": (None, None, "not_an_object"),
    "null": (None, None, "not_an_object"),
    '{"stream":null}': (None, None, "bad_stream_name"),
    '{"stream":["a@aggTrade"]}': (None, None, "bad_stream_name"),
    '{"Stream":"a@aggTrade"}': ("", None, "unknown_stream_type"),
    '{"stream":"aggTrade"}': ("aggTrade", None, "unknown_stream_type"),
    '{"stream":"a@"}': ("a@", "", "unknown_stream_type"),
    '{"stream":"a@AggTrade"}': ("a@AggTrade", "AggTrade", "unknown_stream_type"),
    '{"stream":"a@aggTrade@1s"}': ("a@aggTrade@1s", "1s", "unknown_stream_type"),
    '{"stream":"@aggTrade","data":null}': (
        "@aggTrade",
        "aggTrade",
        "payload_not_object",
    ),
    '{"stream":"@aggTrade","data":"{}"}': (
        "@aggTrade",
        "aggTrade",
        "payload_not_object",
    ),
    '{"stream":"a@b@aggTrade"}': ("a@b@aggTrade", "aggTrade", "aggTrade"),
    ' { "data": {}, "str\\u0065am": "\\u0040bookTicker" }': (
        "@bookTicker",
        *["bookTicker"] * 2,
    ),
    trade_message(): ("abc@aggTrade", "aggTrade", "aggTrade"),
}

# Trade field -> {JSON token: expected coerced value}.
CONVERSION_CASES = {
    "agg_trade_id": {
        **dict.fromkeys(
            ["5", "5.0", "5.000", "0.5e1", '"5"', '" +5 "', '"005"', '"5.00"'], 5
        ),
        **{"true": 1, "false": 0, "-0": 0, "1e3": 1000, str(-(2**63)): -(2**63)},
        f'"{2**63 - 1}"': 2**63 - 1,
        **{"9007199254740993e0": 9007199254740993, r'"7"': 7},
    },
    "price": {
        **dict.fromkeys(
            ['"1.5"', "1.5", '" 1.5 "', '"+15e-1"', '".15E+1"'], Decimal("1.5")
        ),
        '"1.5' + "0" * 60 + '"': Decimal("1.5"),
        '"' + "0" * 60 + '7."': Decimal(7),
        "1234567890.12345678e0": Decimal("1234567890.12345678"),
        "1e-8": Decimal("0.00000001"),
        "9999999999.99999999": Decimal("9999999999.99999999"),
    },
    "is_buyer_maker": {
        **dict.fromkeys(["1", "1.0", "1.00", "10e-1", "0.1E1"], True),
        **dict.fromkeys(["true", '"1"', '"ON"', '"Yes"', '"t"'], True),
        **dict.fromkeys(
            ["false", "0", "-0.0", "0e9", '"0"', '"off"', '"N"', '"FALSE"'], False
        ),
    },
    "symbol": {'""': "", '" ab "': " AB ", '"straße"': "STRASSE", r'"a\"é"': 'A"É'},
}

# (Trade field, error code) -> JSON tokens that trigger the error.
CONVERSION_ERROR_CASES = {
    ("agg_trade_id", WRONG_TYPE): [
        "5.5",
        '"5.5"',
        '"1e3"',
        '"1_000"',
        '""',
        '"٥"',
        "null",
        "[5]",
    ],
    ("agg_trade_id", OUT_OF_CONTRACT): [
        str(2**63),
        f'"{-(2**63) - 1}"',
        "1e30",
        "9" * 1_200,
    ],
    ("price", WRONG_TYPE): [
        "true",
        '"NaN"',
        '"Infinity"',
        '"1,5"',
        '"."',
        '"0x1"',
        '"1f"',
        "{}",
    ],
    ("price", OUT_OF_CONTRACT): [
        '"1.123456789"',
        '"10000000000"',
        "1e999",
        '"1e-99999999999"',
    ],
    ("is_buyer_maker", WRONG_TYPE): [
        *("2", "10", "-1", "0.5", "0.1", "1e1"),
        *('" true"', '"1.0"', '"maybe"', "null"),
    ],
    ("symbol", WRONG_TYPE): ["5", "true", "null", '["A"]', "1e999"],
}

VALIDATION_CASES = {
    trade_message(): "",
    trade_message(E=EARLIEST_MS, T=LATEST_MS): "",
    trade_message(e="other", s="", f=9, l=1, extra=[{}]): "",
    trade_message(p=ABSENT, price="3"): "",
    trade_message(price="-3"): "",
    trade_message(p=None, price="3"): "type:price",
    trade_message(p=ABSENT, P="3"): "missing:price",
    trade_message(p="0.0", q="-1"): "not_positive:price,not_positive:quantity",
    trade_message(E=EARLIEST_MS - 1): "implausible_ts:event_time_ms",
    trade_message(T=LATEST_MS + 1): "implausible_ts:trade_time_ms",
    trade_message(T="x", a=ABSENT, q="0"): (
        "missing:agg_trade_id,not_positive:quantity,type:trade_time_ms"
    ),
    compact({"stream": "abc@aggTrade"} | trade_payload()): "",
    quote_message(b="0", B="-0.0", a="0"): "",
    quote_message(b="11", a="10"): "",
    quote_message(b="-1", A="-0.00000001"): "negative:ask_qty,negative:bid_price",
    "{": "malformed_json",
    trade_message(p="?").replace(
        '"?"', "1.00000000000000000001e0"
    ): f"{OUT_OF_CONTRACT}:price",
    quote_message(b="?").replace('"?"', "-1e-400"): f"{OUT_OF_CONTRACT}:bid_price",
}


def validate_messages(spark, messages, *columns: str) -> list[tuple]:
    validated_df = validation.validate_frames(
        rows.create_frames_df(spark, *messages), also=["is_plain"]
    )
    return [row[1:] for row in rows.values(validated_df, "seq", *columns)]


def with_token(field: str, token: str) -> str:
    return trade_message(**{TRADE.field(field).wire_key: "?"}).replace('"?"', token)


def test_frames_use_first_matching_route(spark):
    routed_df = routing.route_frames(rows.create_frames_df(spark, *ROUTING_CASES))
    actual = rows.values(routed_df, "raw", "stream_name", "stream_type", "route")
    assert {raw: tuple(route) for raw, *route in actual} == ROUTING_CASES


def test_payload_falls_back_to_full_message_only_without_data_key(spark):
    flat_message = '{"stream":"a@aggTrade","x":1}'
    frames_df = rows.create_frames_df(
        spark, trade_message(), flat_message, '{"stream":"a@aggTrade","data":null}'
    )
    payloads = rows.values(routing.route_frames(frames_df), "seq", "payload")
    assert payloads == [(0, PAYLOAD), (1, flat_message), (2, "null")]


@pytest.mark.parametrize("field", CONVERSION_CASES)
def test_coerces_alternative_formats_exactly(spark, field):
    tokens = CONVERSION_CASES[field]
    actual = validate_messages(
        spark, [with_token(field, token) for token in tokens], field, "reasons"
    )
    assert dict(zip(tokens, actual)) == {
        token: (value, []) for token, value in tokens.items()
    }


@pytest.mark.parametrize("field, fault", CONVERSION_ERROR_CASES)
def test_rejects_wrong_type_and_out_of_contract_values(spark, field, fault):
    tokens = CONVERSION_ERROR_CASES[field, fault]
    actual = validate_messages(
        spark, [with_token(field, token) for token in tokens], field, "reasons"
    )
    assert dict(zip(tokens, actual)) == dict.fromkeys(
        tokens, (None, [f"{fault}:{field}"])
    )


def test_random_number_coercion_matches_exact_arithmetic(spark):
    rng = Random(2)

    def generate_digits(max_length: int) -> str:
        return "".join(rng.choices("0000159", k=rng.randrange(max_length + 1)))

    def generate_token() -> str:
        integer_part = generate_digits(rng.choice([3, 13, 21]))
        fraction = rng.choice(["", "." + generate_digits(11)])
        if rng.random() < 0.4:
            exponent = rng.choice(["", f"e{rng.randrange(-25, 25)}"])
            return f"{rng.choice(['', '-'])}{int(integer_part or 0)}{fraction.rstrip('.')}{exponent}"
        exponent = rng.choice(
            ["", "", f"e{rng.randrange(-25, 25)}", f"E+{generate_digits(2)}"]
        )
        return (
            f'"{rng.choice(["", "", " ", "+", "-"])}{integer_part}{fraction}{exponent}"'
        )

    def compute_expected(token: str, quoted_pattern: str, unit: Fraction, limit: int):
        if token.startswith('"') and not re.fullmatch(
            f'" ?[+-]?{quoted_pattern}"', token
        ):
            return WRONG_TYPE
        number = Fraction(Decimal(token.strip('"')))
        if number % unit:
            return WRONG_TYPE if unit == 1 else OUT_OF_CONTRACT
        return number if abs(number) < limit else OUT_OF_CONTRACT

    tokens = [generate_token() for _ in range(3_000)]
    for field, *rules in [
        ("agg_trade_id", r"\d+(\.0+)?", Fraction(1), 2**63),
        ("quantity", r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", Fraction(1, 10**8), 10**11),
    ]:
        results = validate_messages(
            spark, [with_token(field, token) for token in tokens], field, "reasons"
        )
        for text, (value, reasons) in zip(tokens, results):
            actual = reasons[0].partition(":")[0] if value is None else Fraction(value)
            assert actual == compute_expected(text, *rules), text


def test_reports_all_reject_reasons_in_order(spark):
    actual = [
        reasons for (reasons,) in validate_messages(spark, VALIDATION_CASES, "reasons")
    ]
    assert dict(zip(VALIDATION_CASES, map(",".join, actual))) == VALIDATION_CASES
    assert {reason for reasons in actual for reason in reasons} <= set(
        validation.possible_reasons()
    )


def test_fast_path_matches_json_parser(spark):
    rng = Random(1)
    fragments = [
        "",
        "",
        "0",
        "4",
        "9" * 9,
        ".",
        "-",
        '"',
        ",",
        ":",
        "}",
        "e",
        "@",
        "\\",
        "é",
        "\n",
    ]
    fragments += [',"z":0', ',"M":true', ',"p":"1.0"', ',"price":"x"', ',"data":"1"']

    def mutate(message: str) -> str:
        position = rng.choice([rng.randrange(len(message))] * 5 + [len(message) - 2])
        return (
            message[:position]
            + rng.choice(fragments)
            + message[position + rng.randrange(2) :]
        )

    originals = [
        trade_message(p="1.0", q="0.1"),
        quote_message(z=0),
        trade_message(M=ABSENT),
    ]
    messages = [mutate(rng.choice(originals)) for _ in range(6_000)]
    # A leading space bypasses the fast path and forces the message through the JSON parser.
    padded_messages = [" " + message for message in messages]

    columns = ["is_plain", "stream_name", "route", "reasons", *contracts.FIELDS]
    fast_path_rows = validate_messages(spark, messages, *columns)
    parser_rows = validate_messages(spark, padded_messages, *columns)
    assert sum(row[0] for row in fast_path_rows) > 500 and not any(
        row[0] for row in parser_rows
    )
    for message, fast_path_row, parser_row in zip(
        messages, fast_path_rows, parser_rows
    ):
        assert fast_path_row[1:] == parser_row[1:], message
    for report in (
        frame_reports.payload_key_drift,
        frame_reports.field_coercion_report,
    ):
        expected = rows.values(report(rows.create_frames_df(spark, *padded_messages)))
        assert rows.values(report(rows.create_frames_df(spark, *messages))) == expected


def test_rejects_pathological_messages_without_failing_job(spark):
    tokens = [
        "9" * 5_000,
        f'"{"9" * 100_000}"',
        "1e2147483648",
        r'{"\ud800":1,"\ud801":2}',
    ]
    tokens += ['{"a":' * depth + "1" + "}" * depth for depth in (254, 996)]
    messages = [
        "[" * 100_000,
        "\x00",
        *(with_token("price", token) for token in tokens),
    ]
    assert all(
        reasons
        for reasons, _ in validate_messages(spark, messages, "reasons", "payload")
    )


def test_long_messages_are_not_truncated(spark):
    message = compact(
        {"padding": "x" * 2_000_000, **json.loads(trade_message(s="y" * 100_000))}
    )
    assert validate_messages(spark, [message], "reasons", "symbol") == [
        ([], "Y" * 100_000)
    ]
