"""A persisted table of the latest quote for each symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, struct

from tickloom.ingest.contracts import QUOTE
from tickloom.operators.dedup import top_n_per_key
from tickloom.storage.batches import BatchLog

_SCHEMA = (
    f"{QUOTE.schema}, arrived_at timestamp, outcome string, previous_update_id bigint"
)
_VALUE_COLUMNS = [
    "update_id",
    "bid_price",
    "bid_qty",
    "ask_price",
    "ask_qty",
    "arrived_at",
]


class LatestQuotes:
    """A versioned table of the latest quote for each symbol.

    Every upsert writes a new version, so an interrupted one leaves the previous version readable.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._versions = BatchLog(spark, base_dir, _SCHEMA)

    def read(self) -> DataFrame:
        """Return one row per symbol, with the outcome of the last upsert."""
        latest = self._versions.read_latest()
        return latest.select("symbol", *_VALUE_COLUMNS, "outcome", "previous_update_id")

    def upsert(self, quotes: DataFrame) -> None:
        """Insert new symbols, and update existing ones only if the update id is strictly higher."""
        latest_quotes = top_n_per_key(quotes, ["symbol"], [desc("update_id"), "seq"])
        incoming = latest_quotes.select(
            "symbol", struct(*_VALUE_COLUMNS).alias("incoming")
        )
        stored = self.read().select("symbol", struct(*_VALUE_COLUMNS).alias("stored"))
        merged = stored.join(incoming, "symbol", "full").selectExpr(
            "symbol",
            """CASE
                WHEN stored IS NULL THEN 'inserted'
                WHEN incoming.update_id > stored.update_id THEN 'updated'
                ELSE 'kept'
            END AS outcome""",
            "if(outcome = 'kept', stored, incoming) AS winner",
            "stored.update_id AS previous_update_id",
        )
        snapshot = merged.select("symbol", "winner.*", "outcome", "previous_update_id")
        self._versions.write(self._versions.next_id(), snapshot)
