"""Archive web pages as WARC files with payload deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    conv,
    count,
    expr,
    format_string,
    left,
    lit,
    lpad,
    make_valid_utf8,
    map_from_arrays,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sha1,
    sha2,
    substring_index,
    transform,
    translate,
    when,
)

from tickloom.llm import warc_source
from tickloom.operators.joins import join_lookup
from tickloom.operators.projection import select_with_pushdown_barrier
from tickloom.storage.folders import resolve

# Standard WARC profile for a revisit record whose payload matches an earlier record's.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Extension header with the payload length, set even on revisit records, which omit the payload.
PAYLOAD_LENGTH = "Payload-Length"

_DIGITS_TO_BASE32 = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)


def write_warc(records: DataFrame, path: str, **options: int) -> None:
    """Append rows with any subset of ``warc_source.COLUMNS`` to a directory of WARC files."""
    spark = records.sparkSession
    warc_source.register(spark)
    records.write.save(_qualify_path(spark, path), "warc", mode="append", **options)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(warc_source.COLUMNS),
    where: Column | str = "true",
) -> DataFrame:
    """Read the WARC records matching ``where`` from a file or directory.

    Predicates on header columns are pushed down, so payloads of non-matching records are never
    decoded. No payloads are decoded if ``columns`` omits ``payload``.

    Downstream filters are blocked from being pushed into the scan. Spark retains only the last
    filters pushed into a Python data source, so reusing the DataFrame would otherwise lose rows.
    """
    warc_source.register(spark)
    schema = ", ".join(f"{name} {warc_source.COLUMNS[name]}" for name in columns)
    parallelism = spark.sparkContext.defaultParallelism
    records = spark.read.load(
        _qualify_path(spark, path), "warc", schema, minPartitions=parallelism
    )
    return select_with_pushdown_barrier(records.filter(where), [], columns)


def archive_pages(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write one WARC record per ``(page_id, url, html)`` row, treating null ``html`` as empty.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with the smallest id
    become response records, and the rest become revisit records that refer to them. Null ids sort
    last. A null URL is omitted from the record's headers.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    dedup_key = sha2(payload, 256).alias("key")
    hashed_pages = pages.select("page_id", "url", payload.alias("payload"), dedup_key)
    payload_groups = hashed_pages.filter(
        octet_length("payload") >= min_revisit_bytes
    ).groupBy("key")
    payload_counts = payload_groups.agg(
        F.min("page_id").alias("original"), count("*").alias("n")
    )
    duplicate_payloads = payload_counts.filter("n > 1").drop("n")

    is_revisit = expr("original IS NOT NULL AND NOT original <=> page_id")
    headers = {
        PAYLOAD_LENGTH: octet_length("payload").cast("string"),
        "WARC-Profile": when(is_revisit, IDENTICAL_PAYLOAD),
    }
    records = join_lookup(hashed_pages, duplicate_payloads, ["key"], "left").select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _format_record_id("page_id").alias("record_id"),
        when(is_revisit, _format_record_id("original")).alias("refers_to"),
        make_valid_utf8("url").alias("target_uri"),
        concat(lit("sha1:"), base32_sha1(col("payload"))).alias("payload_digest"),
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        lit(200).alias("http_status"),
        expr("map('Content-Type', 'text/html; charset=utf-8') AS http_headers"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, path)


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read the metadata of pages written by ``archive_pages``.

    Includes each page's record type, payload size and digest, and the original page it refers to.
    Size and digest are computed from the payload for responses and read from headers for revisits.
    """
    header_columns = ["record_type", "record_id", "refers_to", "target_uri"]

    def read_by_type(
        record_type: str, columns: list[str], size: Column, digest: Column
    ) -> DataFrame:
        records = read_warc(
            spark, path, header_columns + columns, col("record_type") == record_type
        )
        return records.select(
            _parse_page_id("record_id").alias("page_id"),
            size.cast("bigint").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            _parse_page_id("refers_to").alias("refers_to"),
            col("target_uri").alias("url"),
        )

    payload = col("payload")
    declared_size = col("headers")[PAYLOAD_LENGTH.lower()]
    declared_digest = substring_index("payload_digest", ":", -1)
    responses = read_by_type(
        "response", ["payload"], octet_length(payload), base32_sha1(payload)
    )
    revisits = read_by_type(
        "revisit", ["headers", "payload_digest"], declared_size, declared_digest
    )
    return responses.union(revisits)


def base32_sha1(data: Column) -> Column:
    """Return the Base32 SHA-1 digest, converting every ten hex digits to eight Base32 digits."""
    hex_chunks = regexp_extract_all(sha1(data), lit("(.{10})"))
    base32_chunks = transform(
        hex_chunks, lambda chunk: lpad(conv(chunk, 16, 32), 8, "0")
    )
    return translate(array_join(base32_chunks, ""), *_DIGITS_TO_BASE32)


def _format_record_id(page_id_col: str) -> Column:
    return format_string("<urn:page:%s:%s>", page_id_col, left("key", lit(32)))


def _parse_page_id(record_id_col: str) -> Column:
    return regexp_extract(record_id_col, "^<urn:page:(-?[0-9]+):", 1).try_cast("bigint")


def _qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve a path with no scheme against the cluster file system, not executor-local disk."""
    file_system, hadoop_path = resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()
