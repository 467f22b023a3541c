"""Curated tables: one row per trade or book update, with derived columns, partitioned by hour."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from tickloom.functions import identity, prices, times
from tickloom.functions.identity import DEFAULT_SCHEMA_VERSION
from tickloom.ingest import validation
from tickloom.ingest.contracts import QUOTE, TRADE, Contract
from tickloom.operators.dedup import deduplicate_by_key
from tickloom.operators.joins import anti_join_stored
from tickloom.storage.folders import child, exists
from tickloom.storage.scratch import materialize
from tickloom.storage.tables import run_concurrently, create_table_writer, write_table

TRADE_TABLE = "trades"
QUOTE_TABLE = "quotes"
INITIAL_LOAD_ID = "initial"

_TRADE_SCHEMA = f"""symbol string, agg_trade_id bigint, seq bigint, price {prices.PRICE},
    quantity {prices.QUANTITY}, is_buyer_maker boolean, trade_time timestamp, hour_key string,
    notional {prices.NOTIONAL}, dedup_key string, event_id string, n_copies bigint,
    load_id string"""


def write_trades(
    trade_ticks: DataFrame,
    output_dir: str,
    schema_version: str = DEFAULT_SCHEMA_VERSION,
) -> DataFrame:
    """Rebuild the trade table from scratch and return it.

    Deduplicates trades, keeping the lowest ``seq``, and adds the event time, notional, ids and
    number of copies. ``load_id`` identifies the load that inserted the row.
    """
    transform = partial(
        _curate_trades,
        event_id=_event_id(TRADE, schema_version),
        load_id=INITIAL_LOAD_ID,
    )
    trades = _deduplicate_trades(trade_ticks)
    return write_table(
        trades, output_dir, TRADE_TABLE, ["hour_key"], TRADE.key, transform
    )


def write_quotes(
    quote_ticks: DataFrame,
    output_dir: str,
    schema_version: str = DEFAULT_SCHEMA_VERSION,
) -> DataFrame:
    """Rebuild the quote table from scratch and return it.

    Deduplicates quotes, keeping the lowest ``seq``, and adds the spread, mid price, id and number
    of copies.
    """
    transform = partial(_curate_quotes, event_id=_event_id(QUOTE, schema_version))
    quotes = deduplicate_by_key(quote_ticks, QUOTE.key, count_as="n_copies")
    quotes_with_hour = quotes.withColumn("hour_key", times.hour_key("arrived_at"))
    return write_table(
        quotes_with_hour, output_dir, QUOTE_TABLE, ["hour_key"], QUOTE.key, transform
    )


def has_trades(spark: SparkSession, output_dir: str) -> bool:
    """Return whether ``output_dir`` contains a fully written trade table."""
    return exists(spark, child(output_dir, TRADE_TABLE, "_SUCCESS"))


def read_trades(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(_TRADE_SCHEMA).parquet(child(output_dir, TRADE_TABLE))


def merge_trades(
    frames: DataFrame, output_dir: str, schema_version: str = DEFAULT_SCHEMA_VERSION
) -> str:
    """Insert the trades in ``frames`` that are not yet in the table, and return the load id.

    Trades are immutable, so the merge only appends files to each trade's hour partition. A replayed
    trade may have a different timestamp, so keys are looked up across all partitions. Invalid
    frames are written to ``rejects/<load id>``.
    """
    spark = frames.sparkSession
    load_id = uuid.uuid4().hex
    validated = validation.drop_accepted_text(validation.validate_frames(frames))
    trades_and_rejects = materialize(
        validated.filter(~validation.is_accepted_as(QUOTE))
    )
    incoming = validation.accepted_trades(trades_and_rejects, "seq")
    stored = read_trades(spark, output_dir)
    new_trades = anti_join_stored(
        _deduplicate_trades(incoming), stored, TRADE.key, like=incoming
    )
    transform = partial(
        _curate_trades, event_id=_event_id(TRADE, schema_version), load_id=load_id
    )
    writer = create_table_writer(new_trades, ["hour_key"], TRADE.key, transform)
    rejects = validation.rejected_frames(trades_and_rejects)
    run_concurrently(
        spark,
        lambda: writer.parquet(child(output_dir, TRADE_TABLE), mode="append"),
        lambda: write_table(rejects, child(output_dir, "rejects"), load_id),
    )
    return load_id


def summarize_merge(trades: DataFrame, load_id: str) -> DataFrame:
    """Count the trades inserted by a load and all other trades, per symbol and hour.

    The volume and notional totals cover both groups.
    """
    is_inserted = col("load_id") == load_id
    return trades.groupBy("symbol", "hour_key").agg(
        count_if(~is_inserted).alias("n_stored"),
        count_if(is_inserted).alias("n_inserted"),
        prices.volume().alias("volume"),
        prices.total_notional().alias("notional"),
    )


def _deduplicate_trades(trade_ticks: DataFrame) -> DataFrame:
    trades = deduplicate_by_key(trade_ticks, TRADE.key, count_as="n_copies")
    return trades.withColumn("hour_key", times.hour_key(times.trade_time()))


def _curate_trades(trades: DataFrame, event_id: Column, load_id: str) -> DataFrame:
    return trades.select(
        *TRADE.key,
        "seq",
        "price",
        "quantity",
        "is_buyer_maker",
        times.trade_time().alias("trade_time"),
        "hour_key",
        prices.notional().alias("notional"),
        identity.dedup_key(*TRADE.key).alias("dedup_key"),
        event_id.alias("event_id"),
        "n_copies",
        lit(load_id).alias("load_id"),
    )


def _curate_quotes(quotes: DataFrame, event_id: Column) -> DataFrame:
    return quotes.select(
        *QUOTE.key,
        "seq",
        "arrived_at",
        "hour_key",
        "bid_price",
        "bid_qty",
        "ask_price",
        "ask_qty",
        prices.spread().alias("spread"),
        prices.mid_price().alias("mid_price"),
        prices.is_crossed().alias("is_crossed"),
        event_id.alias("event_id"),
        "n_copies",
    )


def _event_id(contract: Contract, schema_version: str) -> Column:
    identity.validate_schema_version(schema_version)
    dedup_key = identity.dedup_key(*contract.key)
    return identity.event_id(lit(contract.stream_type), dedup_key, lit(schema_version))
