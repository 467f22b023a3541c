"""Store intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import is_single_machine
from tickloom.storage.folders import child, resolve

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_staging_paths: ContextVar[list[str]] = ContextVar("own_stages")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return child(_get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back.

    Use for large, expensive results that are read several times: later scans benefit from column
    and partition pruning, and the planner gets accurate size statistics.
    """
    staging_path = new_scratch_path(df.sparkSession, "stage")
    df.write.partitionBy(*partition_by).parquet(staging_path, mode="errorifexists")
    _staging_paths.get([]).append(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staging folders that ``materialize`` created within the block.

    A job's result may still read from them, so write or collect it inside the block.
    """
    created_paths: list[str] = []
    token = _staging_paths.set(created_paths)
    try:
        yield
    finally:
        _staging_paths.reset(token)
        for staging_path in created_paths:
            file_system, hadoop_path = resolve(spark, staging_path)
            file_system.delete(hadoop_path, True)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint eagerly to truncate lineage. Cheaper than ``materialize`` for aggregates."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(_get_shared_folder(df.sparkSession))
    return df.checkpoint()


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_single_machine(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tickloom-")
