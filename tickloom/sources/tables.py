"""The input tables and their declared schemas."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.prices import PRICE, QUANTITY
from tickloom.storage.folders import child


@dataclass(frozen=True)
class Table:
    """A Parquet table. The explicit schema avoids a schema inference job and pins the types."""

    name: str
    schema: str

    @property
    def columns(self) -> dict[str, str]:
        """A mapping of column names to data types."""
        return dict(column.split() for column in re.split(r",\s", self.schema))

    @property
    def stored_name(self) -> str:
        return f"{self.name}.parquet"

    def path_in(self, data_dir: str) -> str:
        return child(data_dir, self.stored_name)

    def read_path(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file or folder, dropping partition columns that are not in the schema."""
        return spark.read.schema(self.schema).parquet(path).selectExpr(*self.columns)

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its path under ``data_dir``."""
        return self.read_path(spark, self.path_in(data_dir))


FRAMES = Table(
    "frames",
    "seq bigint, collector_id bigint, run_id string, arrived_at timestamp, raw string",
)
TRADE_TICKS = Table(
    "trade_ticks",
    f"""seq bigint, arrived_at timestamp, event_type string, event_time_ms bigint, symbol string,
    agg_trade_id bigint, price {PRICE}, quantity {QUANTITY}, first_trade_id bigint,
    last_trade_id bigint, trade_time_ms bigint, is_buyer_maker boolean""",
)
QUOTE_TICKS = Table(
    "quote_ticks",
    f"""seq bigint, arrived_at timestamp, update_id bigint, symbol string,
    bid_price {PRICE}, bid_qty {QUANTITY}, ask_price {PRICE}, ask_qty {QUANTITY}""",
)
LANDED_EVENTS = Table(
    "landed_events",
    """event_id string, event_type string, schema_version string, source string,
    partition_key string, occurred_at timestamp, ingested_at timestamp, payload string,
    extras string""",
)
SERVICE_LOGS = Table(
    "service_logs", "line_id bigint, collector_id bigint, log_line string"
)
COLLECTORS = Table(
    "collectors",
    """collector_id bigint, service_name string, environment string, ws_url string,
    symbols string, stream_types string""",
)
INSTRUMENTS = Table(
    "instruments", "symbol string, base_asset string, quote_asset string"
)
TRADE_LABELS = Table(
    "trade_labels",
    """review_id bigint, symbol string, agg_trade_id bigint, reviewed_at timestamp,
    is_suspicious boolean""",
)
TABLES = (
    FRAMES,
    TRADE_TICKS,
    QUOTE_TICKS,
    LANDED_EVENTS,
    SERVICE_LOGS,
    COLLECTORS,
    INSTRUMENTS,
    TRADE_LABELS,
)
