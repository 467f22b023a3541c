"""Apply vectorised functions to a text column in slices of bounded size."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

# Intermediate arrays are tens of times the slice size and should roughly fit in the CPU cache.
SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 256


def text_bytes(name: str) -> Column:
    """Cast a text column to valid UTF-8 bytes, treating null as an empty string."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).cast("binary")


def slice_texts(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive row slices, each at most ``max_bytes`` excluding its first text."""
    return slice_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def slice_by_size(sizes: np.ndarray, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    cumulative_bytes = np.cumsum(sizes.astype(np.int64) + _BYTES_PER_ROW)
    start_indices = np.flatnonzero(
        np.diff(cumulative_bytes // max_bytes, prepend=-1)
    ).tolist()
    return map(slice, start_indices, [*start_indices[1:], len(sizes)])


def with_text_results(
    df: DataFrame,
    text_column: str,
    function: Callable[[pa.Array], dict[str, pa.Array | np.ndarray]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, which ``function`` computes from a binary array of texts.

    Only the text column is sent to Python workers. There is no shuffle, and both batch and
    streaming DataFrames are supported.
    """
    distribute_library(df.sparkSession)

    @arrow_udf(schema)
    def text_results(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_texts(texts, slice_bytes):
                yield pa.record_batch(function(texts[row_slice])).to_struct_array()
        # Python workers are reused, so release unused Arrow memory before the next operator runs.
        pa.default_memory_pool().release_unused()

    # Catalyst would inline a deterministic UDF into a downstream filter and evaluate it twice.
    results_udf = text_results.asNondeterministic()
    temp_column = temp_column_name()
    fields = {field: col(temp_column)[field] for field in results_udf.returnType.names}
    return (
        df.withColumn(temp_column, results_udf(text_bytes(text_column)))
        .withColumns(fields)
        .drop(temp_column)
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def distribute_library(spark: SparkSession) -> None:
    """Add this library to the workers' ``PYTHONPATH`` so they can import it without installing it.

    The library's path must be accessible from the workers.
    """
    environment = spark.sparkContext.environment
    existing_paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    paths = dict.fromkeys(
        [*filter(None, existing_paths), str(Path(__file__).resolve().parents[2])]
    )
    environment["PYTHONPATH"] = os.pathsep.join(paths)
