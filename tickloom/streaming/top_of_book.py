"""Change feed of each symbol's best bid and ask, computed from quote ticks in ``seq`` order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by

from tickloom.functions.prices import PRICE
from tickloom.operators.ordered import Ordering, agg_max_by, agg_max
from tickloom.sources.tables import QUOTE_TICKS
from tickloom.storage.batches import BatchLog
from tickloom.storage.folders import child
from tickloom.storage.tables import cached, run_concurrently
from tickloom.streaming.job import MIN_SEQ, ForeachBatchJob

_QUOTE_SCHEMA = (
    f"symbol string, update_id bigint, seq bigint, bid_price {PRICE}, ask_price {PRICE}"
)
_VALUE_COLUMNS = ("seq", "bid_price", "ask_price")
_PREVIOUS_PRICE_COLUMNS = ("previous_bid", "previous_ask")


class TopOfBook(ForeachBatchJob):
    """Appends a row to ``changes`` whenever a non-stale update changes the bid or ask price.

    A per-key stateful function would send all rows of a hot symbol to one task. To avoid that skew,
    state is stored as one row per symbol and prepended to each batch, which is then scanned in
    blocks.
    """

    inputs = (QUOTE_TICKS,)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.changes = BatchLog(
            spark,
            child(folder, "changes"),
            f"{_QUOTE_SCHEMA}, previous_bid {PRICE}, previous_ask {PRICE}, n_size_updates bigint",
        )
        self.books = BatchLog(
            spark, child(folder, "books"), f"{_QUOTE_SCHEMA}, n_pending bigint"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("symbol", "update_id", *_VALUE_COLUMNS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        previous_books = self.books.read_latest(before=batch_id).withColumn(
            "seq", lit(MIN_SEQ)
        )
        quotes = batch.unionByName(previous_books, allowMissingColumns=True)
        with cached(
            _aggregate_by_price_move(
                _drop_stale_updates(quotes, like=batch), within=["symbol", "block"]
            )
        ) as block_segments:
            # Only the first and last segments of a block can cross a block boundary.
            is_complete = expr("moves AND last_move IS NOT NULL")
            merged = _aggregate_by_price_move(
                block_segments.filter(~is_complete), within=["symbol"]
            )
            segments = (
                block_segments.filter(is_complete).drop("block").unionByName(merged)
            )
            changes = segments.filter("moves").drop("moves", "last_move")
            run_concurrently(
                self.spark,
                lambda: self.changes.write(batch_id, changes),
                lambda: self.books.write(batch_id, _get_current_books(segments)),
            )

    def read(self) -> DataFrame:
        return self.changes.read_all()


def _drop_stale_updates(quotes: DataFrame, like: DataFrame) -> DataFrame:
    """Keep rows that advance their symbol's update id, flagging price changes in ``moves``."""
    highest_id_earliest_seq = "struct(update_id, ~seq)"
    scanned = Ordering(["symbol"], ["seq"], like).scan(
        quotes,
        before={
            "standing_id": agg_max("update_id"),
            "previous_bid": agg_max_by("bid_price", highest_id_earliest_seq),
            "previous_ask": agg_max_by("ask_price", highest_id_earliest_seq),
        },
        block_as="block",
    )
    is_price_move = "n_pending IS NULL AND NOT (bid_price <=> previous_bid AND ask_price <=> previous_ask)"
    return scanned.filter("standing_id IS NULL OR update_id > standing_id").selectExpr(
        "*",
        f"{is_price_move} AS moves",
        "if(moves, 0, coalesce(n_pending, 1)) AS n_size_updates",
    )


def _aggregate_by_price_move(updates: DataFrame, within: list[str]) -> DataFrame:
    """Aggregate each price move and the size updates before it into one segment.

    Size updates after the last move form a segment of their own.
    """
    window = Window.partitionBy(*within).orderBy("update_id")
    last_move = expr("max(if(moves, update_id, null))").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    segments = updates.withColumn("last_move", last_move).groupBy(*within, "last_move")
    return segments.agg(
        *_latest_value_aggregates(*_VALUE_COLUMNS, *_PREVIOUS_PRICE_COLUMNS, "moves"),
        F.sum("n_size_updates").alias("n_size_updates"),
    )


def _get_current_books(segments: DataFrame) -> DataFrame:
    """Return each symbol's latest quote and its size update count since the last price move."""
    with_pending = segments.withColumn(
        "n_pending", expr("if(moves, 0, n_size_updates)")
    )
    return with_pending.groupBy("symbol").agg(
        *_latest_value_aggregates(*_VALUE_COLUMNS, "n_pending")
    )


def _latest_value_aggregates(*columns: str) -> list[Column]:
    values = (max_by(column, "update_id").alias(column) for column in columns)
    return [F.max("update_id").alias("update_id"), *values]
