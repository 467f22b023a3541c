"""Envelopes as JSON Lines files, partitioned by ingestion hour, for consumers outside Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count,
    count_distinct,
    expr,
    from_json,
    inline,
    lit,
    regexp_extract,
    rtrim,
    struct,
    substring_index,
    to_json,
)

from tickloom.functions import times
from tickloom.ingest.envelopes import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from tickloom.storage.folders import child
from tickloom.storage.tables import claim_table, create_table_writer

DEFAULT_PREFIX = "Events"

# Spark's default format would truncate timestamps to milliseconds.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# The payload is the last field. It bypasses JSON parsing to preserve the original text.
_PAYLOAD_FIELD_PREFIX = ',"payload":'


def to_json_lines(envelopes: DataFrame) -> DataFrame:
    """Return a JSON ``line`` and ``hour_key`` per envelope, with the payload as a nested object."""
    metadata_json = to_json(
        struct(*(c for c in ENVELOPE_COLUMNS if c != "payload")), _JSON_OPTIONS
    )
    payload = expr(r"replace(replace(payload, '\n', ' '), '\r', ' ')")
    line = concat(
        rtrim(metadata_json, lit("}")), lit(_PAYLOAD_FIELD_PREFIX), payload, lit("}")
    )
    return envelopes.select(
        line.alias("line"), times.hour_key("ingested_at").alias("hour_key")
    )


def write_hourly_files(
    envelopes: DataFrame, base_dir: str, prefix: str = DEFAULT_PREFIX
) -> None:
    """Write JSON Lines text files to ``<base_dir>/<prefix>/hour_key=<hour>``.

    Pass complete hours: each hour partition in ``envelopes`` is overwritten, and all other
    partitions are left unchanged.
    """
    path = claim_table(envelopes.sparkSession, base_dir, prefix)
    writer = create_table_writer(to_json_lines(envelopes), ["hour_key"]).mode(
        "overwrite"
    )
    writer.option("partitionOverwriteMode", "dynamic").text(path)


def read_hourly_files(
    spark: SparkSession, base_dir: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Read the envelopes with their ``hour_key``. A malformed line fails the read."""
    lines = spark.read.text(child(base_dir, prefix))
    if "hour_key" not in lines.columns:
        lines = lines.withColumn("hour_key", lit(None).cast("string"))
    metadata_json = concat(substring_index("value", _PAYLOAD_FIELD_PREFIX, 1), lit("}"))
    parsed = from_json(
        metadata_json, ENVELOPE_SCHEMA, {**_JSON_OPTIONS, "mode": "FAILFAST"}
    )
    payload = regexp_extract("value", rf"(?s){_PAYLOAD_FIELD_PREFIX}(.*)\}}", 1)
    return (
        lines.select(inline(array(parsed)), "*")
        .withColumn("payload", payload)
        .drop("value")
    )


def build_manifest(events: DataFrame) -> DataFrame:
    """Return row counts, distinct id and key counts, and time ranges per hour and event type."""
    # Each id belongs to one key, so summing the per-key counts avoids a second distinct count.
    key_stats = events.groupBy("hour_key", "event_type", "partition_key").agg(
        count("*").alias("n_events"),
        count_distinct("event_id").alias("n_ids"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.max("occurred_at").alias("max_occurred_at"),
    )
    return key_stats.groupBy("hour_key", "event_type").agg(
        F.sum("n_events").alias("n_events"),
        F.sum("n_ids").alias("n_ids"),
        count("*").alias("n_keys"),
        F.min("first_ingested_at").alias("first_ingested_at"),
        F.max("last_ingested_at").alias("last_ingested_at"),
        F.max("max_occurred_at").alias("max_occurred_at"),
    )
