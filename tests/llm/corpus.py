"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that operators use internally, plus one that requires quoting.
CLASHING_NAMES = (
    "id",
    "key",
    "row",
    "root",
    "salt",
    "count",
    "label",
    "bucket",
    "group",
    "a.b",
)


def generate_vocabulary(size: int, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(size)]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame with three partitions from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").repartition(
        3
    )


def with_clashing_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in (*CLASHING_NAMES, *extra_names)}
    )
