"""Write Parquet tables as a small number of files of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import spark_partition_id

from tickloom.storage import folders

MAX_ROWS_PER_FILE = 5_000_000
# Salt buckets per partition, to keep writes parallel when a partition is too small to be split.
LANES = 4


def create_table_writer(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    add_columns: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrameWriter:
    """Create a writer that coalesces small partitions into one file each and splits large ones.

    The rebalance hint lets adaptive execution split a skewed partition across tasks, whereas
    ``repartition`` would send it all to one. ``add_columns`` adds large columns after the shuffle.
    """
    if partition_by:
        salted = rows.withColumn("_lane", spark_partition_id() % LANES)
        rows = salted.hint("rebalance", *partition_by, "_lane").drop("_lane")
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    if add_columns:
        rows = add_columns(rows)
    return rows.write.partitionBy(*partition_by).option(
        "maxRecordsPerFile", MAX_ROWS_PER_FILE
    )


def write_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    add_columns: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write ``rows`` to the table ``name`` in ``folder`` and return the stored table.

    A rerun overwrites that table without affecting the rest of the folder.
    """
    path = claim_table(rows.sparkSession, folder, name)
    writer = create_table_writer(rows, partition_by, sort_by, add_columns)
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")
    schema = (add_columns(rows) if add_columns else rows).schema
    return rows.sparkSession.read.schema(schema).parquet(path).select(*schema.names)


def claim_table(spark: SparkSession, folder: str, name: str) -> str:
    """Return a table path that is safe to overwrite, creating an ownership marker if it is new.

    An existing path without a marker fails the job, so a mistyped output folder cannot overwrite
    unrelated data.
    """
    path = folders.child(folder, name)
    marker_path = folders.child(folder, "_tables", name)
    if not folders.exists(spark, marker_path):
        if folders.exists(spark, path):
            raise FileExistsError(
                f"{path} exists and is not the output of an earlier batch job"
            )
        folders.create_marker(spark, marker_path)
    return path


@contextmanager
def cached(
    rows: DataFrame, fill: Callable[[], Any] | None = None
) -> Iterator[DataFrame]:
    """Cache a DataFrame while several outputs are written from it. Lost blocks are recomputed.

    The cache is populated eagerly so that concurrent actions do not each compute the rows. This
    runs a count unless ``fill`` provides an action that has to read every row anyway.
    """
    rows.persist()
    try:
        (fill or rows.count)()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that stragglers do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def run_with_cache(
    rows: DataFrame, first_action: Callable[[], Any], *other_actions: Callable[[], Any]
) -> None:
    """Populate the cache with ``first_action``, then run the other actions concurrently.

    ``first_action`` must read all of ``rows``, and at least one other action is required.
    """
    with cached(rows, fill=first_action):
        run_concurrently(rows.sparkSession, *other_actions)
