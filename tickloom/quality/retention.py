"""Metrics for tuning a stream's watermark delay and deduplication state TTL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from tickloom.functions import times
from tickloom.ingest.contracts import QUOTE, TRADE, Contract
from tickloom.operators.dedup import deduplicate_by_key
from tickloom.operators.joins import join_lookup
from tickloom.quality.sequences import find_late_trades

CANDIDATE_DURATIONS_S = (1, 10, 60, 600, 3_600, 21_600, 86_400)


def estimate_watermark_losses(
    trade_ticks: DataFrame, delays_s: Sequence[int] = CANDIDATE_DURATIONS_S
) -> DataFrame:
    """Count the trades each candidate watermark delay could lose and the replays it would drop.

    ``lost_share`` is the number of lost trades as a fraction of all input rows.
    """
    late_trades = find_late_trades(trade_ticks, delay_ms=min(delays_s) * 1_000)

    def count_losses(delay_s: int) -> Column:
        is_dropped = col("behind_ms") > delay_s * 1_000
        return struct(
            lit(delay_s).alias("delay_s"),
            count_if(is_dropped & ~col("is_repeat")).alias("n_lost"),
            count_if(is_dropped & col("is_repeat")).alias("n_replays_dropped"),
        )

    losses = late_trades.select(inline(array(*map(count_losses, delays_s))))
    return losses.withColumn(
        "lost_share", try_divide("n_lost", lit(trade_ticks.count()))
    )


def count_replays_after_ttl(
    trade_ticks: DataFrame,
    quote_ticks: DataFrame,
    ttls_s: Sequence[int] = CANDIDATE_DURATIONS_S,
) -> DataFrame:
    """Count replays that arrive after their id has expired, per stream type and candidate TTL.

    The TTL, reported as ``memory_s``, is measured from the event's first arrival.
    """
    age = times.micros_between("first_arrival", "arrived_at")

    def count_misses(ttl_s: int) -> Column:
        return struct(
            lit(ttl_s).alias("memory_s"),
            count("*").alias("n_replays"),
            count_if(age > ttl_s * times.SECOND).alias("n_missed"),
        )

    def summarize_replays(ticks: DataFrame, contract: Contract) -> DataFrame:
        counts_by_ttl = inline(array(*map(count_misses, ttls_s)))
        stream_type = lit(contract.stream_type).alias("stream_type")
        return (
            _find_replays(ticks, contract.key)
            .select(counts_by_ttl)
            .select(stream_type, "*")
        )

    return summarize_replays(trade_ticks, TRADE).unionByName(
        summarize_replays(quote_ticks, QUOTE)
    )


def _find_replays(ticks: DataFrame, key: list[str]) -> DataFrame:
    """Return every occurrence of an event after the first, with the event's ``first_arrival``."""
    arrivals = ticks.select(*key, "seq", "arrived_at")
    first_arrivals = (
        deduplicate_by_key(arrivals, key, count_as="n_copies")
        .filter("n_copies > 1")
        .selectExpr(*key, "seq AS first_seq", "arrived_at AS first_arrival")
    )
    return join_lookup(arrivals, first_arrivals, key).filter("seq > first_seq")
