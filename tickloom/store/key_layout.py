"""A copy of the event store optimized for single-symbol reads.

Keys may be empty, very long or differ only by case, so they are unsafe as directory names. Events
are therefore partitioned by a hash bucket of the key and sorted by key within each file: a reader
scans one bucket and uses Parquet statistics to skip the other keys in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tickloom.ingest.envelopes import is_valid_key_length
from tickloom.storage.tables import run_concurrently, write_table

DEFAULT_BUCKETS = 32


def write_by_key(
    events: DataFrame, output_dir: str, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Write ``events_by_key`` and return it. Null and overlong keys go to ``unusable_keys``."""
    has_valid_key = is_valid_key_length().eqNullSafe(True)
    bucketed = events.filter(has_valid_key).withColumn(
        "key_bucket", _bucket_id(col("partition_key"), num_buckets)
    )
    sort_columns = ["partition_key", "ingested_at"]
    events_by_key, _ = run_concurrently(
        events.sparkSession,
        lambda: write_table(
            bucketed, output_dir, "events_by_key", ["key_bucket"], sort_columns
        ),
        lambda: write_table(events.filter(~has_valid_key), output_dir, "unusable_keys"),
    )
    return events_by_key


def get_events_by_key(
    events_by_key: DataFrame, key: str, num_buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Return the events for ``key``, scanning only its bucket."""
    in_bucket = col("key_bucket") == _bucket_id(lit(key), num_buckets)
    return events_by_key.filter(in_bucket & (col("partition_key") == key))


def compute_key_distribution(events: DataFrame) -> DataFrame:
    """Return each partition key's row count, distinct id count, payload size and share of rows."""
    return events.groupBy("partition_key").agg(
        count("*").alias("n_rows"),
        count_distinct("event_id").alias("n_ids"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("payload_bytes"),
        (count("*") / events.count()).alias("row_share"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def _bucket_id(key: Column, num_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(num_buckets)).cast("int")
