"""Data contracts for trades and quotes. All validation is derived from these definitions."""

from __future__ import annotations

from dataclasses import dataclass

from tickloom.functions.prices import PRICE, QUANTITY

# Epoch milliseconds outside July 2017 to October 2096 are assumed to be in another unit.
EARLIEST_MS = 1_500_000_000_000
LATEST_MS = 4_000_000_000_000


@dataclass(frozen=True)
class Rule:
    """A validation rule for a converted value, with the reason code reported on failure."""

    code: str
    condition: str

    def holds(self, column: str) -> str:
        return f"({column} {self.condition})"


POSITIVE = Rule("not_positive", "> 0")
NOT_NEGATIVE = Rule("negative", ">= 0")
PLAUSIBLE_TIME = Rule("implausible_ts", f"BETWEEN {EARLIEST_MS} AND {LATEST_MS}")


@dataclass(frozen=True)
class Field:
    """A required payload field, identified by its wire key or its full name."""

    wire_key: str
    name: str
    type: str
    rule: Rule | None = None


@dataclass(frozen=True)
class Contract:
    """The schema of one stream type. The symbol and ``id_column`` form an event's unique key."""

    stream_type: str
    id_column: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def key(self) -> list[str]:
        return ["symbol", self.id_column]

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]


# Wire keys and their full field names, in the order the venue sends them.
TRADE = Contract(
    "aggTrade",
    "agg_trade_id",
    (
        Field("e", "event_type", "string"),
        Field("E", "event_time_ms", "bigint", PLAUSIBLE_TIME),
        Field("s", "symbol", "string"),
        Field("a", "agg_trade_id", "bigint"),
        Field("p", "price", PRICE, POSITIVE),
        Field("q", "quantity", QUANTITY, POSITIVE),
        Field("f", "first_trade_id", "bigint"),
        Field("l", "last_trade_id", "bigint"),
        Field("T", "trade_time_ms", "bigint", PLAUSIBLE_TIME),
        Field("m", "is_buyer_maker", "boolean"),
    ),
)
QUOTE = Contract(
    "bookTicker",
    "update_id",
    (
        Field("u", "update_id", "bigint"),
        Field("s", "symbol", "string"),
        Field("b", "bid_price", PRICE, NOT_NEGATIVE),
        Field("B", "bid_qty", QUANTITY, NOT_NEGATIVE),
        Field("a", "ask_price", PRICE, NOT_NEGATIVE),
        Field("A", "ask_qty", QUANTITY, NOT_NEGATIVE),
    ),
)
CONTRACTS = (TRADE, QUOTE)
STREAM_TYPES = tuple(contract.stream_type for contract in CONTRACTS)
FIELDS = {field.name: field for contract in CONTRACTS for field in contract.fields}


def contract_fields_sql(stream_type: str) -> str:
    """Build SQL for a stream type's ``(name, wire_key, type, rule)`` array; null if unknown."""

    def to_sql(field: Field) -> str:
        return (
            f"named_struct('name', '{field.name}', 'wire_key', '{field.wire_key}', "
            f"'type', '{field.type}', 'rule', '{field.rule.code if field.rule else ''}')"
        )

    branches = (
        f"WHEN '{contract.stream_type}' THEN array({', '.join(map(to_sql, contract.fields))})"
        for contract in CONTRACTS
    )
    return f"CASE {stream_type} {' '.join(branches)} END"
