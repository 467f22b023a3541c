"""Operational reports built from collector logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.logs import lines, runs, templates
from tickloom.plans import inputs
from tickloom.storage.scratch import new_scratch_path


def service_logs_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load log lines into a typed, searchable table and quarantine malformed lines."""
    output_path = output_dir or new_scratch_path(spark, "logs")
    parsed_logs = lines.load_logs(inputs.service_logs(spark, data_dir), output_path)
    return parsed_logs.drop("further_keys", "day")


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each collector run in one row to identify degraded or crashed runs."""
    return runs.summarize_runs(inputs.service_logs(spark, data_dir))


def connection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connection outages (periods of data loss) and check retries against backoff policy."""
    return runs.find_connection_outages(inputs.service_logs(spark, data_dir))


def heartbeat_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly message and failure rates per collector without scanning the frames."""
    return runs.heartbeat_throughput(inputs.service_logs(spark, data_dir))


def error_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract error templates per collector and label them new, growing, fading or steady."""
    return templates.compute_error_trends(inputs.service_logs(spark, data_dir))
