"""A small synthetic market dataset that covers edge cases.

The data is skewed towards one symbol, one event is duplicated hundreds of times, and timestamps are
coarse so that ties and exact window boundaries are common. The malformed text is deliberate.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal
from itertools import count
from random import Random

from tests import rows
from tests.rows import ABSENT, START
from tickloom.logs import lines
from tickloom.sources import tables as schemas

DURATION_HOURS = 3
LOG_DUPLICATE_COUNT = 300

_ASSET_PAIRS = [
    ("A", "UNDA"),
    ("B", "UNDA"),
    ("A", "B"),
    ("C", "B"),
    ("C", "D"),
    ("E", "D"),
    ("X", "Y"),
]
# The last two symbols sort differently by code point than by UTF-16 code unit.
_UNLISTED_SYMBOLS = ["", " AUNDA ", "AUNDB", "L" * 300, "Ｚ", "𝒳"]
_BUSY, _FLAT = "AUNDA", "XY"

_EDGE_CASE_VALUES = [
    ABSENT,
    None,
    True,
    [],
    {},
    "",
    "x",
    "0",
    "-1",
    " 7 ",
    "7.0",
    7.0,
    7.5,
    "1e2",
    "on",
]
_EDGE_CASE_VALUES += [
    "1.123456789",
    "123456789012",
    2**63,
    rows.START_MS * 1000,
    rows.START_MS // 1000,
]
_MALFORMED_MESSAGES = [
    None,
    "",
    "{",
    "[1]",
    "null",
    '"x"',
    "{}",
    '{"stream":null}',
    '{"stream":7}',
]
_MALFORMED_MESSAGES += ['{"stream":""}', '{"stream":"a@aggTrade","data":null}']
_MALFORMED_MESSAGES += ['{"stream":"a@depth","b":[]}']


def tables(seed: int) -> dict[schemas.Table, list[dict]]:
    rng = Random(seed)
    symbols = [base + quote for base, quote in _ASSET_PAIRS] + _UNLISTED_SYMBOLS
    trades = _simulate_delivery(
        rng, [t for s in symbols for t in _generate_trades(rng, s)], "quantity"
    )
    quotes = _simulate_delivery(
        rng, [q for s in symbols for q in _generate_quotes(rng, s)], "bid_price"
    )
    return {
        schemas.TRADE_TICKS: trades,
        schemas.QUOTE_TICKS: quotes,
        schemas.FRAMES: _generate_frames(rng, rng.sample(trades + quotes, 1_500)),
        schemas.LANDED_EVENTS: _generate_envelopes(
            rng, rng.sample(trades + quotes, 500)
        ),
        schemas.SERVICE_LOGS: _generate_log_lines(rng),
        schemas.TRADE_LABELS: _generate_labels(rng, trades),
        schemas.INSTRUMENTS: [
            rows.instrument(*pair) for pair in [*_ASSET_PAIRS, ("Q", "Q")]
        ],
        schemas.COLLECTORS: [
            rows.collector(1, "Aunda, ,\tab\n,aunda"),
            rows.collector(2, "ÖB,cd", " bookTicker ,depth,"),
            rows.collector(4, None),
            rows.collector(5, "ab", ""),
        ],
    }


def _generate_offsets_seconds(rng: Random, symbol: str, base_count: int) -> list[int]:
    n_rows = base_count * (12 if symbol == _BUSY else 1)
    return sorted(rng.randrange(0, DURATION_HOURS * 3600, 5) for _ in range(n_rows))


def _price(rng: Random, symbol: str, second: int) -> Decimal:
    """Return a noisy sine-wave price with a temporary spike midway, or a constant for ``_FLAT``."""
    if symbol == _FLAT:
        return Decimal(100)
    spike = 25 if 5_400 <= second < 6_000 else 0
    return Decimal(100 + spike + round(5 * math.sin(second / 200)) + rng.randrange(3))


def _generate_trades(rng: Random, symbol: str) -> list[dict]:
    trades, trade_id = [], rng.choice([-20, 1, 2**62])
    for second in _generate_offsets_seconds(rng, symbol, 30):
        quantity = rng.choice(["0.00000001", "1", "1", "2.5", "9000000"])
        is_sell = False
        gap_seconds = rng.choice([0, 0, 5, 10])
        for _ in range(rng.choice([1, 1, 2, 6])):
            trade_id += rng.choice([1] * 20 + [2, 3, 10**12])
            price = _price(rng, symbol, second)
            fills = {"first_trade_id": trade_id + rng.choice([0] * 30 + [-1, 1])}
            trades.append(
                rows.trade(
                    0, trade_id, second, price, quantity, symbol, is_sell, **fills
                )
            )
            second = second + gap_seconds
            is_sell = is_sell != bool(gap_seconds)
    for trade in rng.sample(trades, 3):
        trade["trade_time_ms"] += rng.choice(
            [-3_600_000, -600_000, 60_000, 60_001, 10**12]
        )
    return trades


def _generate_quotes(rng: Random, symbol: str) -> list[dict]:
    quotes = []
    update_id = rng.choice([-50, 1, 2**62])
    seconds = _generate_offsets_seconds(rng, symbol, 100) + [7_200] * 40
    for second in sorted(seconds):
        update_id += rng.randrange(1, 9)
        price = _price(rng, symbol, second)
        bid_ask_pairs = [(price, price + 1)] * 12
        bid_ask_pairs += [(price, price), (price, price - 1), (0, price), (price, 0)]
        bid, ask = (price, price) if symbol == _FLAT else rng.choice(bid_ask_pairs)
        sizes = rng.choices([0, 1, 2, 5], k=2)
        quotes.append(rows.quote(0, update_id, second, bid, ask, symbol, *sizes))
    return quotes


def _simulate_delivery(
    rng: Random, ticks: list[dict], conflict_column: str
) -> list[dict]:
    """Inject duplicates, conflicting values and late arrivals; assign ``seq`` in arrival order."""
    duplicates = [
        dict(tick)
        for tick in rng.choices(ticks, k=150) + [ticks[40]] * LOG_DUPLICATE_COUNT
    ]
    for duplicate in rng.sample(duplicates, 40):
        duplicate[conflict_column] += rng.choice([1, 2])
    for tick in duplicates + rng.sample(ticks, 200):
        tick["arrived_at"] += (
            rows.timestamp_at(rng.choice([0, 0.000001, 1, 5, 60, 605, 4_000])) - START
        )
    delivered = sorted(
        ticks + duplicates, key=lambda tick: (tick["arrived_at"], rng.random())
    )
    for tick, seq in zip(delivered, count(-5)):
        tick["seq"] = seq**3
    for tick in rng.sample(delivered, 60):
        tick["arrived_at"] -= rows.timestamp_at(5) - START
    rng.shuffle(delivered)
    return delivered


def _build_payload(rng: Random, tick: dict) -> dict:
    symbol = rng.choice([tick["symbol"]] * 18 + [tick["symbol"].lower(), "straße"])
    if "update_id" in tick:
        prices = {"b": f"{tick['bid_price']:.8f}", "a": f"{tick['ask_price']:.8f}"}
        sizes = {"B": f"{tick['bid_qty']:.8f}", "A": f"{tick['ask_qty']:.8f}"}
        return rows.quote_payload(u=tick["update_id"], s=symbol, **prices, **sizes)
    amounts = {"p": f"{tick['price']:.8f}", "q": f"{tick['quantity']:.8f}"}
    metadata = {
        "E": tick["event_time_ms"],
        "T": tick["trade_time_ms"],
        "m": tick["is_buyer_maker"],
    }
    fills = {"f": tick["first_trade_id"], "l": tick["last_trade_id"]}
    return rows.trade_payload(
        a=tick["agg_trade_id"], s=symbol, **amounts, **metadata, **fills
    )


def _generate_frames(rng: Random, ticks: list[dict]) -> list[dict]:
    frames = []
    for seq, tick in enumerate(sorted(ticks, key=lambda tick: tick["arrived_at"])):
        payload = _build_payload(rng, tick)
        stream = (
            f"{tick['symbol'].lower()}@{'bookTicker' if 'u' in payload else 'aggTrade'}"
        )
        for key in rng.sample(sorted(payload), rng.choice([0, 0, 0, 0, 1, 2])):
            payload[key] = rng.choice(_EDGE_CASE_VALUES)
        payload = {key: value for key, value in payload.items() if value is not ABSENT}
        if "s" in payload and rng.random() < 0.05:
            payload["symbol"] = payload.pop("s")
        message = {"stream": stream, "data": payload}
        variants = [rows.compact(message)] * 15 + [json.dumps(message, indent=1)]
        variants += [
            rows.compact({"stream": stream} | payload),
            rows.compact(message)[:-1],
        ]
        variants += [rows.compact(message) + "}", rng.choice(_MALFORMED_MESSAGES)]
        second = (tick["arrived_at"] - START).total_seconds()
        collector_id = rng.choice([1, 1, 1, 2, 3])
        run_id = f"{collector_id}-{second > 7_000}"
        frames.append(
            rows.frame(
                seq * 1_000_003, rng.choice(variants), second, collector_id, run_id
            )
        )
    return frames


def _generate_envelopes(rng: Random, ticks: list[dict]) -> list[dict]:
    faults = [{}] * 40 + [
        {name: None} for name in ("event_type", "schema_version", "source")
    ]
    faults += [{name: None} for name in ("partition_key", "occurred_at", "payload")]
    faults += [
        {"payload": "[]"},
        {"payload": '{"s":"A"'},
        {"payload": '{"s":"A","a":1.0,"u":"1"}'},
    ]
    faults += [
        {"extras": " { } "},
        {"extras": '{"x":1}'},
        {"event_id": "ABC"},
        {"source": ""},
    ]
    envelopes = [
        rows.envelope(
            _build_payload(rng, tick),
            (tick["arrived_at"] - START).total_seconds(),
            rng.choice(["1.0.0"] * 10 + ["01.1.0", "1.0", "1.0.0\n"]),
            **rng.choice(faults) | rng.choice(faults),
        )
        for tick in ticks
    ]
    return envelopes + rng.choices(envelopes, k=50)


def _generate_log_lines(rng: Random) -> list[dict]:
    log_rows = []
    for line_id in range(400):
        attempt = rng.choice([1, 2, 3, 7, 5_000, None, "2"])
        retry = {
            "attempt": attempt,
            "delay_seconds": rng.choice([1, 2.0, 4, 60.0, None]),
        }
        processed = line_id * 100 + rng.choice([0, 0, -900])
        raw = rng.choice(
            [rows.trade_payload(), rows.trade_payload(p="0", T=ABSENT), None, "x"]
        )
        failure = {
            "stream": rng.choice(["a@aggTrade", "a@aggTrade", "a@depth", ""]),
            "raw": raw,
        }
        message, fields = rng.choice(
            [(lines.HEARTBEAT, {"processed": processed, "failed": line_id // 9})] * 4
            + [
                (lines.HEARTBEAT, {"processed": 1.5}),
                (lines.CONNECTED, {}),
                (lines.SHUTDOWN, {}),
            ]
            + [(lines.CONNECTION_CLOSED, retry)]
            + [(lines.CONNECTION_ERROR, retry | {"error": "reset"})]
            + [(lines.VALIDATION_FAILED, failure | {"error": f"bad price {line_id}"})]
        )
        fields |= rng.choice([{}] * 30 + [{"timestamp": "2025-02-30T00:00:00+00:00"}])
        fields |= rng.choice([{}] * 30 + [{"timestamp": "2025-02-01T05:00:00.5+05:45"}])
        run_id = rng.choice("aaaabc-")
        second = line_id // 3 * 60 + rng.choice([0, 0, 0.25, -90])
        line = rows.log_line(
            line_id, second, message, run_id, rng.choice([1, 1, 2]), **fields
        )
        variants = [line["log_line"]] * 40 + [None, "", "Killed", line["log_line"][:50]]
        log_rows += [line | {"log_line": rng.choice(variants)}] * rng.choice(
            [1, 1, 1, 2]
        )
    return log_rows + [log_rows[10]] * LOG_DUPLICATE_COUNT


def _generate_labels(rng: Random, trades: list[dict]) -> list[dict]:
    return [
        {
            "review_id": review_id,
            "symbol": trade["symbol"],
            "agg_trade_id": trade["agg_trade_id"] + rng.choice([0] * 9 + [10**6]),
            "reviewed_at": rows.timestamp_at(rng.choice([90_000, 95_000])),
            "is_suspicious": rng.choice(
                [trade["quantity"] > 100] * 8 + [True, False, None]
            ),
        }
        for review_id, trade in enumerate(rng.choices(trades, k=600))
    ]
