"""SparkSession setup with the recommended configuration for this library.

Results do not depend on these settings: all time arithmetic is done on epoch values, so a
session in another time zone gives the same rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # The default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches fall back to sort-based aggregation above this many groups per task (default 128).
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# With dynamic allocation, a cluster has very few executors while a job is being planned.
MIN_CLUSTER_CORES = 200


def build_session(
    app_name: str = "tickloom",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create the SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(overrides or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def get_expected_parallelism(spark: SparkSession) -> int:
    """Return the expected number of concurrent tasks, tunable via ``spark.default.parallelism``."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_single_machine(spark) else max(cores, MIN_CLUSTER_CORES)
