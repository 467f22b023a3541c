"""Data quality jobs for the feed and its collectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import inputs
from tickloom.quality import (
    collectors,
    delay_baseline,
    frame_reports,
    latency,
    listing,
    retention,
    sequences,
    sketches,
)
from tickloom.sources.tables import FRAMES, INSTRUMENTS, LANDED_EVENTS, TRADE_TICKS
from tickloom.storage.scratch import new_scratch_path
from tickloom.storage.tables import write_table


def frames_peek(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five messages of each stream."""
    return frame_reports.sample_first_frames(inputs.frames(spark, data_dir))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and accepted frames per route, including empty routes, as a feed overview."""
    return frame_reports.route_counts(inputs.frames(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by rule and collector, and the frames each fix would recover."""
    return frame_reports.count_reject_reasons(inputs.frames(spark, data_dir))


def field_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's raw format and coercion outcome, to show what lenient parsing accepts."""
    return frame_reports.field_coercion_report(inputs.frames(spark, data_dir))


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed payload keys and JSON types, to detect schema drift at the venue."""
    return frame_reports.payload_key_drift(inputs.frames(spark, data_dir))


def accepted_frame_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accepted frames with anomalies that the data contracts do not check."""
    return frame_reports.find_accepted_frame_warnings(inputs.frames(spark, data_dir))


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages in which a collector received nothing for longer than its keep-alive timeout."""
    return collectors.find_feed_outages(FRAMES.read(spark, data_dir))


def redundant_feed_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare two collectors' arrival times for shared events, to identify the faster route."""
    return collectors.compare_collector_latency(inputs.frames(spark, data_dir))


def sequence_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose venue id decreased, indicating out-of-order delivery or replays."""
    return sequences.sequence_regressions(*inputs.read_ticks(spark, data_dir))


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that a ten-minute watermark could drop, distinguishing data loss from replays."""
    return sequences.find_late_trades(TRADE_TICKS.read(spark, data_dir))


def trade_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trade ids so they can be backfilled."""
    return sequences.trade_id_gaps(TRADE_TICKS.read(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events with conflicting duplicates, where deduplication discards data."""
    return sequences.duplicate_conflicts(*inputs.read_ticks(spark, data_dir))


def ingest_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly ingest lag quantiles of stored trades, to monitor each feed."""
    return latency.compute_hourly_ingest_lag(LANDED_EVENTS.read(spark, data_dir))


def lag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate delivery delay quantiles per symbol and overall in one cheap pass."""
    return latency.approximate_delay_quantiles(TRADE_TICKS.read(spark, data_dir))


def lag_baseline_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's baseline delivery delay, for setting alert thresholds."""
    return delay_baseline.compute_clipped_delay_baseline(
        TRADE_TICKS.read(spark, data_dir)
    )


def distinct_events_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hourly sketches and use them to estimate distinct event counts and the replay rate."""
    sketch_dir = output_dir or new_scratch_path(spark, "sketches")
    hourly_sketches = sketches.build_hourly_event_sketches(
        *inputs.read_ticks(spark, data_dir)
    )
    stored_sketches = write_table(hourly_sketches, sketch_dir, "hourly_sketches")
    return sketches.estimate_distinct_events(stored_sketches)


def frequent_trade_sizes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent order sizes, a sign of bot activity."""
    return sketches.find_frequent_trade_sizes(TRADE_TICKS.read(spark, data_dir))


def watermark_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many trades each candidate watermark delay would drop, to help choose one."""
    return retention.estimate_watermark_losses(TRADE_TICKS.read(spark, data_dir))


def replay_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replays that deduplication would miss for each candidate state TTL."""
    return retention.count_replays_after_ttl(*inputs.read_ticks(spark, data_dir))


def collector_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events each collector received exclusively or first, to show which are needed."""
    return collectors.summarize_collector_contributions(inputs.frames(spark, data_dir))


def collector_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each collector's hourly clock offset, which shifts all quote timestamps."""
    return collectors.estimate_clock_offsets(inputs.frames(spark, data_dir))


def fill_range_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades with non-contiguous fill ids, indicating missing or double-counted volume."""
    return sequences.find_fill_range_breaks(TRADE_TICKS.read(spark, data_dir))


def unlisted_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find symbols that the venue does not list, each with its most likely listed match."""
    instruments = INSTRUMENTS.read(spark, data_dir)
    return listing.find_unlisted_symbols(
        *inputs.read_ticks(spark, data_dir), instruments
    )


def symbol_precisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each symbol's price and size precision, and report the trades that exceed it.

    The venue's listing does not include these precisions.
    """
    return listing.infer_symbol_precisions(TRADE_TICKS.read(spark, data_dir))
