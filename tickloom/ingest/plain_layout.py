"""Fast path for valid messages in the venue's standard ("plain") layout.

Nearly every message has its wire keys in contract order, no whitespace, no escapes, and numbers
that satisfy their types and rules. A single regex verifies this at a fraction of the cost of
parsing JSON. Matching messages are accepted without parsing, and jobs extract only the values they
need. All others fall back to the full parser, so the fast path never changes a validation result.

All functions take and return SQL expression strings.
"""

from __future__ import annotations

from tickloom.functions.prices import PRICE, QUANTITY
from tickloom.ingest import contracts
from tickloom.ingest.contracts import CONTRACTS, Contract, Field

_STREAM_NAME_PREFIX = '{"stream":"'
_PAYLOAD_PREFIX = '","data":'

# Regex for a plain-layout value of each contract type.
_VALUE_PATTERNS = {
    "string": '"[A-Za-z0-9]*+"',
    "bigint": "[1-9][0-9]{0,17}+",
    "boolean": "(?:true|false)",
    PRICE: r'"[0-9]{1,10}+(?:\.[0-9]{1,8}+)?+"',
    QUANTITY: r'"[0-9]{1,11}+(?:\.[0-9]{1,8}+)?+"',
}
_EXTRA_VALUE_PATTERN = '(?:true|false|0|[1-9][0-9]{0,17}+|"[A-Za-z0-9.]{0,64}+")'

# Each rule's lookahead matches only valid values. Timestamps are checked by their leading digits.
_TIMESTAMP_PREFIXES = range(
    contracts.EARLIEST_MS // 10**11 + 1, contracts.LATEST_MS // 10**11
)
_RULE_LOOKAHEADS = {
    None: "",
    contracts.NOT_NEGATIVE: "",
    contracts.POSITIVE: '(?="[0.]*+[1-9])',
    contracts.PLAUSIBLE_TIME: f"(?=(?:{'|'.join(map(str, _TIMESTAMP_PREFIXES))})[0-9]{{11}}[^0-9])",
}


def is_plain_frame(raw: str) -> str:
    suffixes = "|".join(
        c.stream_type + _PAYLOAD_PREFIX + _payload_pattern(c) for c in CONTRACTS
    )
    return rf"coalesce({raw} RLIKE r'\A\{_STREAM_NAME_PREFIX}[a-z0-9]++@(?:{suffixes})\}}\z', false)"


def is_plain_payload(payload: str, stream_type: str) -> str:
    branches = " ".join(
        rf"WHEN '{contract.stream_type}' THEN {payload} RLIKE r'\A{_payload_pattern(contract)}\z'"
        for contract in CONTRACTS
    )
    return f"coalesce(CASE {stream_type} {branches} END, false)"


def stream_name(raw: str) -> str:
    return f"""substr(substring_index({raw}, '"', 4), {len(_STREAM_NAME_PREFIX) + 1})"""


def payload_text(raw: str, stream: str) -> str:
    """Extract the payload by byte offset. Plain frames are ASCII, so no character scan is needed."""
    start = f"octet_length({stream}) + {len(_STREAM_NAME_PREFIX + _PAYLOAD_PREFIX) + 1}"
    return f"string(substr(binary({raw}), {start}, octet_length({raw}) - ({start})))"


def extract_value_text(text: str, field: Field) -> str:
    """Extract a field's unquoted value from a plain frame or payload."""
    key = f'"{field.wire_key}":'
    if _VALUE_PATTERNS[field.type].startswith('"'):
        return f"""substring_index(substring_index({text}, '{key}"', -1), '"', 1)"""
    after_key = f"substring_index({text}, '{key}', -1)"
    return f"substring_index(substring_index({after_key}, ',', 1), '}}', 1)"


def skeleton(payload: str) -> str:
    """Replace a plain payload's string and number values with zeros, preserving keys and types."""
    return f"""regexp_replace({payload}, ':(?:(")[^"]*+"|[0-9]++)', r':$1\\0$1')"""


def _payload_pattern(contract: Contract) -> str:
    """Build a regex for the contract's fields, then optional extra scalars, with no duplicate keys."""
    required_pattern = ",".join(
        f'"{field.wire_key}":{_RULE_LOOKAHEADS[field.rule]}{_VALUE_PATTERNS[field.type]}'
        for field in contract.fields
    )
    wire_keys = "|".join(field.wire_key for field in contract.fields)
    group = contract.stream_type
    extra_key_pattern = (
        rf'"(?!(?:{wire_keys})")(?<{group}>\w{{1,64}}+)":(?!.*"\k<{group}>":)'
    )
    return rf"\{{{required_pattern}(?:,{extra_key_pattern}{_EXTRA_VALUE_PATTERN}){{0,8}}+\}}"
