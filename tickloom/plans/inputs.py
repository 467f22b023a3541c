"""Shared input readers. JSON inputs are repartitioned as needed so parsing uses all cores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.projection import repartition_small_scan
from tickloom.sources.streams import file_stream
from tickloom.sources.tables import FRAMES, QUOTE_TICKS, SERVICE_LOGS, TRADE_TICKS


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(FRAMES.read(spark, data_dir), "seq")


def read_frame_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = file_stream(spark, FRAMES, FRAMES.path_in(data_dir))
    return repartition_small_scan(stream, "seq", scan=FRAMES.read(spark, data_dir))


def service_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(SERVICE_LOGS.read(spark, data_dir))


def read_ticks(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the tick tables and return them as (trades, quotes)."""
    return TRADE_TICKS.read(spark, data_dir), QUOTE_TICKS.read(spark, data_dir)
