"""Factories for test input rows. All market data, addresses and log lines are synthetic."""

from __future__ import annotations

import hashlib
import json
import os
import time
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.tables import FRAMES, Table

START = datetime(2025, 1, 31, 22, tzinfo=UTC)
START_MS = int(START.timestamp()) * 1000
ABSENT = object()

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "decimal(18,8)": pa.decimal128(18, 8),
    "decimal(19,8)": pa.decimal128(19, 8),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compact(document) -> str:
    return json.dumps(document, separators=(",", ":"), ensure_ascii=False)


def trade_payload(**changes) -> dict:
    """Build a valid trade payload with wire-format keys. Keys set to ``ABSENT`` are omitted."""
    defaults = {
        "e": "aggTrade",
        "E": START_MS + 1,
        "s": "ABC",
        "a": 1,
        "p": "10.5",
        "q": "2.0",
    }
    defaults |= {"f": 7, "l": 8, "T": START_MS, "m": False, "M": True}
    return {
        key: value for key, value in (defaults | changes).items() if value is not ABSENT
    }


def quote_payload(**changes) -> dict:
    defaults = {"u": 1, "s": "ABC", "b": "10.0", "B": "1.0", "a": "10.5", "A": "2.0"}
    return {
        key: value for key, value in (defaults | changes).items() if value is not ABSENT
    }


def trade_message(**changes) -> str:
    return compact({"stream": "abc@aggTrade", "data": trade_payload(**changes)})


def quote_message(**changes) -> str:
    return compact({"stream": "abc@bookTicker", "data": quote_payload(**changes)})


def frame(
    seq: int, raw: str | None, second: float = 0, collector: int = 1, run: str = "a"
) -> dict:
    return dict(
        seq=seq,
        collector_id=collector,
        run_id=run,
        arrived_at=timestamp_at(second),
        raw=raw,
    )


def trade(
    seq: int,
    trade_id: int,
    second: float = 0,
    price="10",
    quantity="1",
    symbol: str = "ABC",
    sold: bool = False,
    delay: float = 0,
    **changes,
) -> dict:
    """Build a trade tick executed at ``second`` that arrives ``delay`` seconds later."""
    time_ms = START_MS + round(second * 1000)
    row = dict(
        seq=seq,
        arrived_at=timestamp_at(second + delay),
        event_type="aggTrade",
        event_time_ms=time_ms,
    )
    row |= dict(
        symbol=symbol, agg_trade_id=trade_id, trade_time_ms=time_ms, is_buyer_maker=sold
    )
    row |= dict(price=Decimal(price), quantity=Decimal(quantity))
    return row | dict(first_trade_id=trade_id, last_trade_id=trade_id) | changes


def quote(
    seq: int,
    update_id: int,
    second: float = 0,
    bid="10",
    ask="11",
    symbol: str = "ABC",
    bid_qty="1",
    ask_qty="1",
) -> dict:
    row = dict(
        seq=seq, arrived_at=timestamp_at(second), update_id=update_id, symbol=symbol
    )
    row |= dict(bid_price=Decimal(bid), bid_qty=Decimal(bid_qty))
    return row | dict(ask_price=Decimal(ask), ask_qty=Decimal(ask_qty))


def envelope(
    payload: dict, second: float = 0, version: str = "1.0.0", /, **changes
) -> dict:
    """Wrap a payload in a valid envelope row. Overrides in ``changes`` may invalidate it."""
    event_type, id_field = ("bookTicker", "u") if "u" in payload else ("aggTrade", "a")
    event_id = sha256(
        f"{event_type}|{payload['s'].upper()}:{payload[id_field]}|{version}"
    )
    row = dict(
        event_id=event_id, event_type=event_type, schema_version=version, source="feed"
    )
    row |= dict(
        partition_key=payload["s"],
        occurred_at=timestamp_at(0),
        ingested_at=timestamp_at(second),
    )
    return row | dict(payload=compact(payload), extras=None) | changes


def log_line(
    line_id: int,
    second: float,
    message: str,
    run: str = "a",
    collector: int = 1,
    **fields,
) -> dict:
    line = dict(
        timestamp=timestamp_at(second).isoformat(),
        level="INFO",
        correlation_id=run,
        message=message,
    )
    return dict(
        line_id=line_id, collector_id=collector, log_line=json.dumps(line | fields)
    )


def collector(
    collector_id: int, symbols, stream_types=None, url="wss://feed.invalid/all"
) -> dict:
    return dict(
        collector_id=collector_id,
        ws_url=url,
        symbols=symbols,
        stream_types=stream_types,
    )


def instrument(base_asset: str, quote_asset: str) -> dict:
    return dict(
        symbol=base_asset + quote_asset, base_asset=base_asset, quote_asset=quote_asset
    )


def to_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in table.columns.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def create_frames_df(spark: SparkSession, *messages: str | None) -> DataFrame:
    """Create a DataFrame with one frame per message and ``seq`` starting at 0."""
    return create_df(
        spark, FRAMES, (frame(seq, raw) for seq, raw in enumerate(messages))
    )


def write_tables(data_dir: Path, tables: Mapping[Table, Iterable[Mapping]]) -> str:
    for table, rows in tables.items():
        pq.write_table(to_arrow_table(table, rows), table.path_in(data_dir))
    return str(data_dir)


def read_table(data_dir: str, table: Table) -> list[dict]:
    return pq.read_table(table.path_in(data_dir)).to_pylist()


def land(landing_dir: Path, table: Table, *batches: Iterable[Mapping]) -> None:
    """Write one file per batch to a landing directory, with increasing modification times."""
    landing_dir.mkdir(exist_ok=True)
    for batch in batches:
        file_index = len(list(landing_dir.iterdir()))
        path = landing_dir / f"{file_index:04}.parquet"
        pq.write_table(to_arrow_table(table, batch), path)
        mtime = time.time() - 1000 + file_index
        os.utime(path, (mtime, mtime))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])
