"""Stream envelopes to hourly JSON Lines files as frames arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tickloom.ingest.envelopes import EnvelopeSettings, extract_valid_envelopes
from tickloom.sources.tables import FRAMES
from tickloom.storage.folders import child
from tickloom.store import hourly_files
from tickloom.streaming.job import StreamJob


class HourlyEventFiles(StreamJob):
    """Appends the envelope of every accepted frame, including duplicates, to its hour partition.

    Spark's file sink tracks committed files in a metadata log, so Spark reads each line exactly
    once. Other readers may see duplicate lines after a crash and can detect them by ``event_id``.
    """

    inputs = (FRAMES,)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: EnvelopeSettings = EnvelopeSettings(),
        prefix: str = hourly_files.DEFAULT_PREFIX,
    ) -> None:
        super().__init__(spark, output_dir)
        self._settings = settings
        self._prefix = prefix

    def transform(self, stream: DataFrame) -> DataFrame:
        return hourly_files.to_json_lines(
            extract_valid_envelopes(stream, self._settings)
        )

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        text_writer = writer.format("text").partitionBy("hour_key")
        return text_writer.option("path", child(self.folder, self._prefix))

    def read(self) -> DataFrame:
        return hourly_files.read_hourly_files(self.spark, self.folder, self._prefix)
