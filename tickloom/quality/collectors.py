"""Collector comparisons: outages, relative latency and clock skew."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    struct,
    timestamp_millis,
    unix_micros,
)

from tickloom.functions import times
from tickloom.ingest import validation
from tickloom.ingest.contracts import TRADE
from tickloom.operators.joins import join_lookup
from tickloom.operators.ordered import Ordering, agg_sum
from tickloom.operators.quantiles import MEDIAN, exact_quantiles
from tickloom.sources.connection import ConnectionPolicy
from tickloom.storage.scratch import materialize

_EVENT_KEY = ("stream_type", "symbol", "venue_id")


def find_feed_outages(
    frames: DataFrame, policy: ConnectionPolicy = ConnectionPolicy()
) -> DataFrame:
    """Return intervals in which a collector received no frames for longer than its keep-alive.

    ``n_elsewhere`` counts the frames other collectors received during the outage, which
    distinguishes a dead connection from an idle venue.
    """
    timeout_us = round(policy.keep_alive_s * times.SECOND)
    outages = materialize(_find_outages(frames, timeout_us))
    join_keys = ["collector_id", "silent_from"]
    return outages.join(
        _count_frames_during_outages(outages, frames), join_keys
    ).select(
        *join_keys,
        "silent_until",
        (times.micros_between("silent_from", "silent_until") / times.SECOND).alias(
            "silent_s"
        ),
        "restarted",
        "n_elsewhere",
    )


def _find_outages(frames: DataFrame, timeout_us: int) -> DataFrame:
    """Find gaps longer than the timeout by comparing the first and last frames of time buckets.

    No outage fits in a timeout-sized bucket, so one row per collector and bucket always suffices.
    """
    frame = struct("arrived_at", "seq", "run_id")
    bucket = times.period_number("arrived_at", timeout_us).alias("slot")
    bucket_bounds = frames.groupBy("collector_id", bucket).agg(
        F.min(frame).alias("first"), F.max(frame).alias("last")
    )
    previous_frame = lag("last").over(
        Window.partitionBy("collector_id").orderBy("slot")
    )
    return (
        bucket_bounds.withColumn("before", previous_frame)
        .selectExpr(
            "collector_id",
            "before.arrived_at AS silent_from",
            "first.arrived_at AS silent_until",
            "before.run_id != first.run_id AS restarted",
        )
        .filter(times.micros_between("silent_from", "silent_until") > timeout_us)
    )


def _count_frames_during_outages(outages: DataFrame, frames: DataFrame) -> DataFrame:
    """Count frames strictly inside each outage by differencing a running count at its bounds."""
    boundaries = outages.selectExpr(
        "collector_id",
        "silent_from",
        """stack(2, unix_micros(silent_from) + 1, -1, unix_micros(silent_until), 1)
            AS (instant, sign)""",
    ).selectExpr("*", "0 AS n_frames")

    # Exact arrival times are only needed in seconds that contain an outage boundary.
    second = expr(f"instant - pmod(instant, {times.SECOND})")
    boundary_seconds = boundaries.select(
        second.alias("second"), lit(True).alias("is_watched")
    ).distinct()
    arrival_times = frames.select(unix_micros("arrived_at").alias("instant"))
    arrival_counts = (
        join_lookup(
            arrival_times.withColumn("second", second),
            boundary_seconds,
            ["second"],
            "left",
        )
        .groupBy(expr("if(is_watched, instant, second) AS instant"))
        .agg(count("*").alias("n_frames"))
    )
    timeline = materialize(
        boundaries.unionByName(arrival_counts, allowMissingColumns=True)
    )
    running_counts = Ordering([], ["instant", "n_frames"], timeline).scan(
        timeline, through={"n_before": agg_sum("n_frames")}
    )
    return (
        running_counts.filter("sign IS NOT NULL")
        .groupBy("collector_id", "silent_from")
        .agg(expr("sum(sign * n_before) AS n_elsewhere"))
    )


def compare_collector_latency(frames: DataFrame) -> DataFrame:
    """Return first-arrival counts and the median lead for each collector pair with shared events.

    Events are deduplicated per collector before pairing, so the work per event is bounded by the
    number of collectors regardless of how often it was replayed.
    """
    shared_events = (
        _get_first_arrivals(frames)
        .groupBy(*_EVENT_KEY)
        .agg(expr("sort_array(collect_list(struct(collector_id, time))) AS seen"))
        .filter("size(seen) > 1")
    )
    pair_keys = ["collector_a", "collector_b"]
    leads = materialize(
        shared_events.selectExpr("seen", "posexplode(seen) AS (place, a)")
        .selectExpr("a", "explode(slice(seen, place + 2, size(seen))) AS b")
        .selectExpr("a.collector_id", "b.collector_id", "b.time - a.time")
        .toDF(*pair_keys, "lead")
    )
    count_exprs = {
        "n_shared": "1",
        "n_a_first": "int(lead > 0)",
        "n_b_first": "int(lead < 0)",
        "n_tied": "int(lead = 0)",
    }
    summary = exact_quantiles(
        leads, pair_keys, "lead", {"median": MEDIAN}, sums=count_exprs
    )
    return summary.selectExpr(
        *pair_keys, *count_exprs, f"median / {times.MILLISECOND} AS median_lead_ms"
    )


def summarize_collector_contributions(frames: DataFrame) -> DataFrame:
    """Count the events each collector received exclusively or first.

    Of a collector's ``n_events``, ``n_sole`` reached no other collector, and ``n_first`` reached
    multiple collectors but this one first. Ties are broken by the lowest collector id.
    """
    first_arrivals = materialize(_get_first_arrivals(frames))
    earliest_collectors = first_arrivals.groupBy(*_EVENT_KEY).agg(
        F.min(struct("time", "collector_id"))["collector_id"].alias("collector_id"),
        (count("*") == 1).alias("is_sole"),
    )
    return (
        first_arrivals.unionByName(earliest_collectors, allowMissingColumns=True)
        .groupBy("collector_id")
        .agg(
            count("time").alias("n_events"),
            count_if("is_sole").alias("n_sole"),
            count_if(~col("is_sole")).alias("n_first"),
        )
    )


def _get_first_arrivals(frames: DataFrame) -> DataFrame:
    """Return the earliest arrival ``time`` of each event at each collector."""
    return (
        validation.validate_frames(frames)
        .filter(validation.is_accepted())
        .withColumn("venue_id", validation.venue_id())
        .groupBy(*_EVENT_KEY, "collector_id")
        .agg(F.min(unix_micros("arrived_at")).alias("time"))
    )


def estimate_clock_offsets(
    frames: DataFrame, floor_quantile: Fraction = Fraction(1, 20)
) -> DataFrame:
    """Estimate each collector's hourly clock offset from the fleet (positive means ahead).

    ``floor_ms`` is a low quantile of the delay from the venue sending a trade to its arrival.
    Queueing barely affects it, so it approximates network latency plus clock error.
    ``offset_ms`` is that floor minus the lower median of all collectors' floors in the same hour.
    """
    trades = validation.validate_frames(frames).filter(validation.is_accepted_as(TRADE))
    delays = materialize(
        trades.select(
            "collector_id",
            times.period_start("arrived_at", times.HOUR).alias("hour_start"),
            times.micros_between(timestamp_millis("event_time_ms"), "arrived_at").alias(
                "delay"
            ),
        )
    )
    group_keys = ["collector_id", "hour_start"]
    floors = exact_quantiles(
        delays, group_keys, "delay", {"quick": floor_quantile}, sums={"n_trades": "1"}
    )
    median_floor = "percentile_disc(0.5) WITHIN GROUP (ORDER BY quick) OVER (PARTITION BY hour_start)"
    return floors.selectExpr(
        *group_keys,
        "n_trades",
        f"quick / {times.MILLISECOND} AS floor_ms",
        f"(quick - {median_floor}) / {times.MILLISECOND} AS offset_ms",
    )
