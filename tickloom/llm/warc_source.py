"""The ``warc`` data source, which reads and writes web archives on any PyArrow file system.

The reader packs files into partitions of about ``maxPartitionBytes``. Predicates on header columns
are pushed down: headers are parsed first, and the content blocks of non-matching records are
skipped. Payloads are also skipped if the read schema has no ``payload``. Spark retains the last
pushed predicates on a loaded DataFrame, so reload for each query, or use ``warc.read_warc``.

The writer produces files of about ``maxFileBytes``, with each record a gzip member at
``compressionLevel`` (0 writes uncompressed files). Each task attempt uses unique file names, and
the job commit lists the files of successful attempts in a manifest. If a directory has manifests,
only the listed files are read, so retries and failed jobs never add records.
"""

from __future__ import annotations

import io
import operator
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.llm import warc_records
from tickloom.llm.batches import distribute_library

# Maps column names to standard WARC header names.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "content_length": "bigint",
    "file": "string",
    "offset": "bigint",
    "headers": "map<string, string>",
    "http_status": "int",
    "http_headers": "map<string, string>",
    "payload": "binary",
}
_BLOCK_COLUMNS = {"http_status", "http_headers", "payload"}
_PUSHDOWN_COLUMNS = {(name,) for name in COLUMNS.keys() - _BLOCK_COLUMNS - {"headers"}}

_MANIFEST_DIR = "_manifests"
_DEFAULT_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_BUFFER_BYTES = 1 << 20

_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` available in this session."""
    distribute_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(ds.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in COLUMNS.items())

    def reader(self, schema: StructType) -> WarcReader:
        max_bytes = int(self.options.get("maxPartitionBytes", _DEFAULT_BYTES))
        min_partitions = int(self.options.get("minPartitions", 1))
        return WarcReader(
            self.options["path"], to_arrow_schema(schema), max_bytes, min_partitions
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError(
                "archives are never overwritten; append, or name a new folder"
            )
        max_bytes = int(self.options.get("maxFileBytes", _DEFAULT_BYTES))
        level = int(self.options.get("compressionLevel", 4))
        return WarcWriter(self.options["path"], max_bytes, level)


@dataclass
class WarcFiles(ds.InputPartition, ds.WriterCommitMessage):
    paths: list[str]


class WarcReader(ds.DataSourceReader):
    def __init__(
        self, path: str, schema: pa.Schema, max_bytes: int, min_partitions: int
    ):
        self.path, self.schema = path, schema
        self.max_bytes = max_bytes
        self.min_partitions = min_partitions
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        self.filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[WarcFiles]:
        files = sorted(
            _list_archives(*_open_store(self.path)),
            key=lambda file: (-file.size, file.path),
        )
        target_bytes = min(
            self.max_bytes, sum(file.size for file in files) / self.min_partitions
        )
        partitions, partition_bytes = [WarcFiles([])], 0
        for file in files:
            if partition_bytes and partition_bytes + file.size > target_bytes:
                partitions.append(WarcFiles([]))
                partition_bytes = 0
            partitions[-1].paths.append(file.path)
            partition_bytes += file.size
        return partitions

    def read(self, partition: WarcFiles) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            batch_bytes += len(row.get("payload", b"")) + sum(
                map(len, row["headers"].values())
            )
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _rows(self, path: str) -> Iterator[dict[str, Any]]:
        requested_block_columns = _BLOCK_COLUMNS.intersection(self.schema.names)
        with _open_store(self.path)[0].open_input_file(path) as file:
            buffered = io.BufferedReader(file, _BUFFER_BYTES)
            for record in warc_records.read_records(buffered, file.size()):
                headers = record.headers
                row = {
                    column: headers.get(name.lower())
                    for column, name in HEADER_COLUMNS.items()
                }
                row |= {"file": path, "offset": record.offset, "headers": headers}
                row["content_length"] = int(headers["content-length"])
                if all(_evaluate_filter(predicate, row) for predicate in self.filters):
                    if requested_block_columns:
                        row["http_status"], row["http_headers"] = (
                            record.read_http_head()
                        )
                    if "payload" in requested_block_columns:
                        row["payload"] = record.read_rest()
                    yield row


class WarcWriter(ds.DataSourceArrowWriter):
    """Write rows with any of the reader's columns. Type defaults to ``resource``, date to now."""

    def __init__(self, path: str, max_bytes: int, level: int):
        self.path = path
        self.max_bytes = max_bytes
        self.level = level
        self.now = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
        filesystem, directory = _open_store(path)
        if filesystem.get_file_info(directory).type != fs.FileType.NotFound:
            if not _has_manifests(filesystem, directory) and _list_archives(
                filesystem, directory
            ):
                raise FileExistsError(
                    f"{path} holds archives that a manifest would hide"
                )
        filesystem.create_dir(posixpath.join(directory, _MANIFEST_DIR))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcFiles:
        filesystem, directory = _open_store(self.path)
        records = (self._record(row) for batch in iterator for row in batch.to_pylist())
        file_names = []
        for first_record in records:
            file_names.append(
                f"part-{uuid.uuid4().hex}.warc{'.gz' if self.level else ''}"
            )
            path = posixpath.join(directory, file_names[-1])
            with filesystem.open_output_stream(path, None, _BUFFER_BYTES) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.max_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return WarcFiles(file_names)

    def commit(self, messages: list[WarcFiles]) -> None:
        filesystem, directory = _open_store(self.path)
        manifest = posixpath.join(directory, _MANIFEST_DIR, uuid.uuid4().hex)
        with filesystem.open_output_stream(f"{manifest}.open") as file:
            file.write(
                "".join(f"{name}\n" for msg in messages for name in msg.paths).encode()
            )
        filesystem.move(f"{manifest}.open", f"{manifest}.txt")

    def _record(self, row: dict[str, Any]) -> bytes:
        block = payload = row.get("payload") or b""
        fields = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        fields["WARC-Type"] = row.get("record_type") or "resource"
        fields["WARC-Record-ID"] = row.get("record_id") or f"<{uuid.uuid4().urn}>"
        fields["WARC-Date"] = row.get("date") or self.now
        if not row.get("payload_digest") and row.get("record_type") != "revisit":
            fields["WARC-Payload-Digest"] = warc_records.payload_digest(payload)
        if (status := row.get("http_status")) is not None:
            fields["Content-Type"] = "application/http; msgtype=response"
            http_headers = dict(row.get("http_headers") or ())
            block = (
                warc_records.format_header_block(f"HTTP/1.1 {status} ", http_headers)
                + payload
            )
        reserved = {name.lower() for name in [*fields, "Content-Length"]}
        extra_headers = row.get("headers") or ()
        fields |= {
            name: value for name, value in extra_headers if name.lower() not in reserved
        }
        record = warc_records.format_record(fields, block)
        return (
            warc_records.build_gzip_member(record, self.level) if self.level else record
        )


def _open_store(path: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
    )


def _has_manifests(filesystem: fs.FileSystem, directory: str) -> bool:
    return (
        filesystem.get_file_info(posixpath.join(directory, _MANIFEST_DIR)).type
        == fs.FileType.Directory
    )


def _list_archives(filesystem: fs.FileSystem, path: str) -> list[fs.FileInfo]:
    """List archives at or under ``path``, skipping uncommitted files where manifests are used."""
    if (info := filesystem.get_file_info(path)).is_file:
        return [info]
    entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
    archives = [
        file
        for file in entries
        if file.is_file and file.path.endswith((".warc", ".warc.gz"))
    ]
    managed_dirs = {
        posixpath.dirname(entry.path)
        for entry in entries
        if entry.base_name == _MANIFEST_DIR
    }
    committed = set(_committed(filesystem, entries))
    if missing := committed - {file.path for file in archives}:
        raise FileNotFoundError(
            f"{len(missing)} committed archives are missing, such as {min(missing)}"
        )
    return [
        f
        for f in archives
        if f.path in committed or posixpath.dirname(f.path) not in managed_dirs
    ]


def _committed(
    filesystem: fs.FileSystem, entries: Iterable[fs.FileInfo]
) -> Iterator[str]:
    for entry in entries:
        directory, parent_name = posixpath.split(posixpath.dirname(entry.path))
        if parent_name == _MANIFEST_DIR and entry.extension == "txt":
            with filesystem.open_input_stream(entry.path) as file:
                yield from (
                    posixpath.join(directory, name)
                    for name in file.read().decode().split()
                )


def _is_header_filter(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _is_header_filter(predicate.child)
    is_supported = isinstance(
        predicate, (ds.IsNull, ds.IsNotNull, ds.EqualNullSafe, *_COMPARISONS)
    )
    return is_supported and tuple(predicate.attribute) in _PUSHDOWN_COLUMNS


def _evaluate_filter(predicate: ds.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, returning None for unknown."""
    if isinstance(predicate, ds.Not):
        result = _evaluate_filter(predicate.child, row)
        return None if result is None else not result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
