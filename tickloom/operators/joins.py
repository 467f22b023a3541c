"""Joins between a large, possibly skewed table and a lookup table with few rows per key.

All joins here are inner, left, semi or anti joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tickloom.operators.ranges import get_hot_key_split_count
from tickloom.storage.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024

# A key is hot if its row count, estimated from a SAMPLED_SHARE sample, is at least MIN_HOT_ROWS.
SAMPLED_SHARE = 0.01
MIN_HOT_ROWS = 10_000
MAX_HOT_KEYS = 1_000

# Upper bound on the size of a fixed-width value in a row, including high-precision decimals.
_BYTES_PER_VALUE = 24


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize the lookup, then use a broadcast join if it fits or a salted join otherwise."""
    materialized_lookup = materialize(lookup)
    join_fn = join_broadcast if fits_broadcast(materialized_lookup) else join_salted
    return join_fn(rows, materialized_lookup, keys, how)


def anti_join_stored(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Return the ``incoming`` rows, already deduplicated by key, whose key is not in ``stored``.

    A small batch is materialized and its keys are broadcast to avoid shuffling a larger stored
    table. Otherwise the batch keeps its partitioning from deduplication, and the stored keys are
    shuffled to match.

    The batch size is estimated by counting ``incoming`` or a cheaper proxy table ``like``, such as
    its source rows. The estimate affects only performance, never the result.
    """
    stored_keys = stored.select(*keys)
    n_incoming = (incoming if like is None else like).count()
    may_fit = n_incoming * len(keys) * _BYTES_PER_VALUE <= MAX_BROADCAST_BYTES
    if may_fit and n_incoming < stored_keys.count():
        incoming = materialize(incoming)
        if fits_broadcast(incoming_keys := incoming.select(*keys)):
            duplicate_keys = join_broadcast(
                stored_keys, incoming_keys, keys, "left_semi"
            ).distinct()
            return join_broadcast(incoming, duplicate_keys, keys, "left_anti")
    # Catalyst would push an anti join below the deduplication and shuffle the full rows twice.
    flagged = incoming.join(
        stored_keys.distinct().withColumn("_stored", lit(True)), list(keys), "left"
    )
    return flagged.filter(col("_stored").isNull()).drop("_stored")


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table of string and fixed-width columns is small enough to broadcast."""
    size_exprs = [f"{_BYTES_PER_VALUE * len(table.columns)}L"] + [
        f"coalesce(octet_length({name}), 0)"
        for name, dtype in table.dtypes
        if dtype == "string"
    ]
    (size_bytes,) = table.selectExpr(
        f"coalesce(sum({' + '.join(size_exprs)}), 0)"
    ).first()
    return size_bytes <= MAX_BROADCAST_BYTES


def join_broadcast(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast ``lookup`` and join it to ``rows``. The lookup must satisfy ``fits_broadcast``."""
    return rows.join(broadcast(lookup), list(keys), how)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their distinct rows across all tasks.

    Hot keys are detected from a sample of ``rows`` or of a cheaper proxy table ``like``. Detection
    affects only load balance, never the result. Hot keys beyond ``MAX_HOT_KEYS`` are left to
    Spark's skew join.
    """
    key_hash = xxhash64(*keys)
    sample = (
        (rows if like is None else like)
        .select(key_hash.alias("key"))
        .sample(SAMPLED_SHARE, 0)
    )
    hot_key_counts = (
        sample.groupBy("key")
        .count()
        .filter(col("count") >= MIN_HOT_ROWS * SAMPLED_SHARE)
    )
    hot_hashes = [
        row.key for row in hot_key_counts.orderBy(desc("count")).take(MAX_HOT_KEYS)
    ]
    if not hot_hashes:
        return rows.join(lookup, list(keys), how)

    n_salts = when(
        key_hash.isin(hot_hashes), get_hot_key_split_count(rows.sparkSession)
    ).otherwise(1)
    salted = rows.withColumn("_salt", pmod(F.hash(*rows.columns), n_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
