"""Read stored tables as streams with bounded micro-batch sizes."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, format_string, spark_partition_id

from tickloom.session import get_expected_parallelism
from tickloom.sources.tables import Table
from tickloom.storage import folders
from tickloom.storage.scratch import materialize

BYTES_PER_CORE = 128 * 1024 * 1024
MIN_ROWS_PER_FILE = 5_000
MAX_ROWS_PER_FILE = 1_000_000

# By default Spark ignores files more than a week older than the newest file it has read.
_MAX_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession, table: Table, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a landing folder or a single file in place, processing the oldest files first."""
    reader = spark.readStream.schema(table.schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", get_expected_parallelism(spark) * BYTES_PER_CORE
        )
    if folders.is_file(spark, path):
        # The file source requires a folder or a glob, so wrap the file name in a glob pattern.
        parent, slash, name = str(path).rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(str(path)).selectExpr(*table.columns)


def replay_in_order(
    df: DataFrame, folder: str, min_batches: int = 2
) -> Iterator[DataFrame]:
    """Replay stored rows as a stream, one ``seq`` range at a time.

    Yields the same stream after each range lands in ``folder``; process all available data before
    advancing the iterator. Each range has about one file per core. Rows already in the folder are
    skipped, so a replay can be resumed even after the source table has grown.
    """
    spark = df.sparkSession
    feed_path = folders.child(folder, "feed")
    folders.create_marker(spark, folders.child(feed_path, "_replay"))
    stream = spark.readStream.schema(df.schema).option("maxFileAge", _MAX_FILE_AGE)
    stream = stream.parquet(feed_path, recursiveFileLookup=True)
    replayed = spark.read.schema(df.schema).parquet(feed_path, recursiveFileLookup=True)
    if is_resumed := bool(replayed.inputFiles()):
        df = materialize(df.join(replayed, "seq", "left_anti"))
    n_rows = df.count()
    if is_resumed or not n_rows:
        yield stream
    if not n_rows:
        return

    max_files_per_range = max(1, n_rows // (min_batches * MIN_ROWS_PER_FILE))
    files_per_range = min(get_expected_parallelism(spark), max_files_per_range)
    n_files = max(min_batches * files_per_range, math.ceil(n_rows / MAX_ROWS_PER_FILE))
    range_id = format_string("%09d", floor(spark_partition_id() / files_per_range))
    attempt_id = uuid.uuid4().hex
    staging_path = folders.child(folder, "staged", attempt_id)
    partitioned = df.repartitionByRange(n_files, "seq").withColumn("range", range_id)
    partitioned.write.partitionBy("range").parquet(staging_path)
    for name in sorted(folders.names_descending(spark, staging_path)):
        if name.startswith("range="):
            target = folders.child(feed_path, attempt_id, name)
            folders.move_folder(spark, folders.child(staging_path, name), target)
            yield stream
