"""Streaming deduplication operators that reduce duplicates before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, min_by


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit each key's lowest-``seq`` row once, in the first micro-batch that contains the key.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch, so this uses an aggregation
    in update mode instead. A key is new if its first and latest batch timestamps are equal. Batch
    timestamps are checkpointed, so retries are deterministic.
    """
    value_columns = [name for name in stream.columns if name not in keys]
    with_batch_time = stream.withColumn("_batch_time", current_timestamp())
    aggregated = with_batch_time.groupBy(*keys).agg(
        *(min_by(name, "seq").alias(name) for name in value_columns),
        (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"),
    )
    return aggregated.filter("_is_new").select(*stream.columns)


def deduplicate_within_arrow_batches(
    stream: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep one row per key within each Arrow batch of each task.

    Streaming ``dropDuplicates`` has no map-side aggregation, so without this step a repeatedly
    replayed message would cause skew by shuffling all of its duplicates to a single task.
    """
    keys = list(keys)

    def deduplicate_batches(batches):
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema)
