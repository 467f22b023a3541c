"""Expand collector subscriptions and check their coverage against received frames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    flatten,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
)

from tickloom.ingest.contracts import STREAM_TYPES
from tickloom.ingest.routing import filter_named_frames

# Matches one entry of a comma-separated list, excluding leading and trailing whitespace.
_ENTRY_PATTERN = r"(?U)[^,\s\x1c-\x1f](?:[^,]*[^,\s\x1c-\x1f])?"


def with_streams(collectors: DataFrame) -> DataFrame:
    """Add ``streams``: all symbol and type pairs in symbol-major order, including duplicates."""
    symbols = transform(_split_entries(col("symbols")), lambda symbol: lower(symbol))
    stream_types = _split_entries(coalesce("stream_types", lit(",".join(STREAM_TYPES))))

    def build_streams(symbol: Column) -> Column:
        return transform(
            stream_types,
            lambda stream_type: struct(
                symbol.alias("symbol"),
                stream_type.alias("stream_type"),
                concat(symbol, lit("@"), stream_type).alias("stream_name"),
            ),
        )

    return collectors.withColumn("streams", flatten(transform(symbols, build_streams)))


def expand_subscriptions(collectors: DataFrame) -> DataFrame:
    """Return one row per collector and subscribed stream, numbered from 1 in list order."""
    exploded = with_streams(collectors).select("collector_id", posexplode("streams"))
    return exploded.selectExpr("collector_id", "pos + 1 AS stream_no", "col.*")


def subscription_coverage(collectors: DataFrame, frames: DataFrame) -> DataFrame:
    """Mark each collector's streams as ``ok``, ``missing`` (no frames) or ``unexpected``."""
    join_keys = ["collector_id", "stream_name"]
    expected = (
        expand_subscriptions(collectors)
        .selectExpr(*join_keys, "true AS is_expected")
        .distinct()
    )
    observed = (
        filter_named_frames(frames)
        .filter("stream_name != ''")
        .groupBy(*join_keys)
        .agg(count("*").alias("n_frames"), F.max("arrived_at").alias("last_seen_at"))
    )
    return expected.join(observed, join_keys, "full").selectExpr(
        *join_keys,
        "if(n_frames IS NULL, 'missing', if(is_expected, 'ok', 'unexpected')) AS status",
        "coalesce(n_frames, 0) AS n_frames",
        "last_seen_at",
    )


def _split_entries(comma_separated: Column) -> Column:
    return regexp_extract_all(comma_separated, lit(_ENTRY_PATTERN), 0)
