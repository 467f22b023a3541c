"""Tests for WARC round trips, third-party archives, predicate pushdown and column pruning."""

from __future__ import annotations

import gzip
import io
import random
from collections import Counter

import pytest
from pyspark import TaskContext

from tests.llm.corpus import with_clashing_columns
from tickloom.llm import warc, warc_records

# Synthetic records that mimic crawler output.
CRAWL = [
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nwarc-type:response\r\nWARC-Target-URI: http://a.example/\r\nNote: one\r\n two\r\n"
    b"Content-Type: application/http\r\nContent-Length: 40\r\n\r\n"
    b"HTTP/1.1 404 Gone\r\nA: b\r\n\r\n\r\n\r\nWARC/1.0\r\n\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: ftp://b\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n",
]
LAYOUTS = {
    "plain.warc": b"".join(CRAWL),
    "members.warc.gz": b"".join(map(gzip.compress, CRAWL)),
    "whole.warc.gz": gzip.compress(b"".join(CRAWL)),
    "skippable.warc.gz": b"".join(
        warc_records.build_gzip_member(record, 1) for record in CRAWL
    ),
}


@pytest.mark.parametrize("min_revisit_bytes", [0, 3])
def test_pages_round_trip_with_duplicates_as_revisits(
    spark, tmp_path, min_revisit_bytes
):
    bodies = [
        None,
        "",
        "é",
        "\r\n\r\nWARC/1.1\r\n",
        "<p>hot</p>",
        "<p>hot</p>",
        "<p>hot</p>",
    ]
    rows = [(i - 5, f"http://a.example/{i}", bodies[i % 7]) for i in range(70)]
    rows += [
        (80, None, "long " * 900_000),
        (81, "a\r\nb: c", "own"),
        rows[2],
        (None, "", "é"),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).repartition(3)
    archive_dir = str(tmp_path / "my archive")
    warc.archive_pages(
        with_clashing_columns(pages_df, "payload"), archive_dir, min_revisit_bytes
    )

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        first_id = min(
            i for i, _, other in rows if i is not None and (other or "") == (html or "")
        )
        digest = warc_records.payload_digest(payload).removeprefix("sha1:")
        is_revisit = page_id != first_id and len(payload) >= min_revisit_bytes
        record_type, original_id = (
            ("revisit", first_id) if is_revisit else ("response", None)
        )
        return page_id, len(payload), digest, record_type, original_id

    actual = warc.read_archived_pages(spark, archive_dir).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        build_expected_row(i, html) for i, _, html in rows
    )
    assert {row.url for row in actual if row.page_id in (80, 81)} == {
        None,
        "a%0D%0Ab: c",
    }


def test_reads_and_filters_third_party_archives(spark, tmp_path):
    for name, content in LAYOUTS.items():
        (tmp_path / name).write_bytes(content)

    def read_filtered(condition):
        return warc.read_warc(spark, str(tmp_path), where=condition).collect()

    responses = read_filtered(
        "record_type = 'response' AND content_length > 4 AND http_status = 404"
    )
    assert [
        (row.payload, row.headers["note"], row.http_headers) for row in responses
    ] == [(b"\r\n\r\nWARC/1.0\r", "one two", {"a": "b"})] * len(LAYOUTS)
    non_http_rows = read_filtered(
        "NOT target_uri LIKE 'http%' AND record_type IN ('warcinfo', 'resource')"
    )
    assert [row.target_uri for row in non_http_rows] == ["ftp://b"] * len(LAYOUTS)


def test_records_can_be_queried_twice_with_different_filters(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(LAYOUTS["plain.warc"])
    records_df = warc.read_warc(
        spark, str(tmp_path), ["record_type", "offset"], "offset > 0"
    )
    record_types = ["response", "resource"]
    responses_df, resources_df = (
        records_df.filter(records_df.record_type == t) for t in record_types
    )
    assert [
        row.record_type for row in responses_df.union(resources_df).collect()
    ] == record_types
    assert records_df.count() == 2


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    payload = random.Random(0).randbytes(200_000)
    first, second = (
        warc_records.build_gzip_member(
            warc_records.format_record({"WARC-Type": record_type}, payload), 1
        )
        for record_type in ("metadata", "resource")
    )
    # Corrupt the first payload so that any attempt to decompress it fails.
    (tmp_path / "a.warc.gz").write_bytes(
        first[:9_000] + b"\xff" * (len(first) - 9_000) + second
    )
    filtered_df = warc.read_warc(
        spark, str(tmp_path), where="record_type != 'metadata'"
    )
    assert filtered_df.select("offset", "payload").collect() == [(len(first), payload)]
    assert warc.read_warc(spark, str(tmp_path), ["record_type"]).count() == 2
    with pytest.raises(Exception, match="decompressing"):
        warc.read_warc(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("name", LAYOUTS)
def test_truncated_archive_raises_error(name):
    content = LAYOUTS[name][:-30]
    with pytest.raises(warc_records.WarcError):
        list(warc_records.read_records(io.BytesIO(content), len(content)))


def test_ignores_files_from_failed_task_attempts(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned loss of a task")

    df = spark.range(0, 25_000, 1, 1).selectExpr("binary(string(id)) AS payload")
    warc.write_warc(
        df.mapInArrow(fail_first_attempt, df.schema),
        str(tmp_path),
        maxFileBytes=1 << 20,
    )
    (tmp_path / "part-stray.warc").write_bytes(b"WARC/1.1\r\nhalf")
    stored_df = warc.read_warc(spark, str(tmp_path), ["payload"])
    totals_df = stored_df.selectExpr(
        "payload", "spark_partition_id() AS task"
    ).selectExpr("count(*)", "count(DISTINCT payload)", "max(task) > 1")
    assert totals_df.first() == (25_000, 25_000, True)
