"""Profiling and validation failure reports for raw feed frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, expr, lit, when

from tickloom.functions import coercion, json_values, prices, times
from tickloom.ingest import plain_layout, routing, validation
from tickloom.ingest.contracts import (
    CONTRACTS,
    STREAM_TYPES,
    TRADE,
    contract_fields_sql,
)
from tickloom.operators.dedup import top_n_per_key
from tickloom.operators.projection import select_with_pushdown_barrier


def sample_first_frames(frames: DataFrame, per_stream: int = 5) -> DataFrame:
    """Return the first ``per_stream`` frames of each stream, valid or not, for inspection."""
    named_frames = routing.filter_named_frames(frames)
    sample = top_n_per_key(
        named_frames, ["stream_name"], ["seq"], per_stream, rank_as="sample_no"
    )
    return sample.select("stream_name", "sample_no", "seq", "arrived_at", "raw")


def route_counts(frames: DataFrame) -> DataFrame:
    """Count total and accepted frames per route, including routes with no frames."""
    validated = validation.validate_frames(frames).select(
        "route", validation.is_accepted().alias("accepted")
    )
    routes = lit([*STREAM_TYPES, *routing.ERROR_ROUTES])
    all_routes = frames.sparkSession.range(1).select(explode(routes).alias("route"))
    return (
        validated.unionByName(all_routes, allowMissingColumns=True)
        .groupBy("route")
        .agg(
            count("accepted").alias("n_frames"),
            count_if("accepted").alias("n_accepted"),
        )
    )


def count_reject_reasons(frames: DataFrame) -> DataFrame:
    """Count rejected frames per collector and reason, and how many failed only for that reason."""
    reasons = validation.validate_frames(frames).selectExpr(
        "*", "size(reasons) = 1 AS sole", "explode(reasons) AS reason"
    )
    return reasons.groupBy("collector_id", "reason").agg(
        count("*").alias("n_frames"),
        count_if("sole").alias("n_sole"),
        F.min("seq").alias("first_seq"),
        F.max("arrived_at").alias("last_seen_at"),
    )


def field_coercion_report(frames: DataFrame) -> DataFrame:
    """Count frames per contract field by the payload key used and the type coercion outcome.

    Frames are pre-aggregated by their combination of keys and reasons, which has low cardinality,
    so only those combinations are exploded into fields.
    """
    known_keys = {
        key
        for c in CONTRACTS
        for field in c.fields
        for key in (field.wire_key, field.name)
    }
    keys_expr = (
        f"array_intersect(array{tuple(sorted(known_keys))}, payload_keys) AS keys"
    )
    combinations = (
        validation.validate_frames(frames, also=["is_plain", keys_expr])
        .filter(col("route").isin(*STREAM_TYPES))
        .groupBy("stream_type", "is_plain", "keys", "reasons")
        .count()
    )
    error_cases = " ".join(
        f"WHEN array_contains(reasons, concat('{error}:', name)) THEN '{error}'"
        for error in coercion.CONVERSION_ERRORS
    )
    fields = combinations.selectExpr(
        "*", f"inline({contract_fields_sql('stream_type')})"
    ).selectExpr(
        "stream_type",
        "name AS field_name",
        """CASE
            WHEN is_plain OR array_contains(keys, wire_key) THEN 'wire'
            WHEN array_contains(keys, name) THEN 'long'
            ELSE 'absent'
        END AS spelling""",
        f"CASE {error_cases} ELSE 'ok' END AS outcome",
        "count",
    )
    return fields.groupBy("stream_type", "field_name", "spelling", "outcome").agg(
        F.sum("count").alias("n_frames")
    )


def payload_key_drift(frames: DataFrame) -> DataFrame:
    """Report each top-level payload key and JSON type per stream type, and when it was seen.

    Validation ignores unknown keys, so schema drift at the venue shows up here first.
    Frames are pre-aggregated by payload shape, so only the distinct shapes are exploded into keys.
    """

    def key_types_sql(members: str) -> str:
        return f"array_distinct(transform({members}, m -> (m.key, {json_values.kind('m.text')})))"

    shape_exprs = [
        f"if(is_plain, {plain_layout.skeleton(routing.PLAIN_PAYLOAD)}, null) AS skeleton",
        f"{key_types_sql('payload_members')} AS kinds",
    ]
    shapes = (
        select_with_pushdown_barrier(
            routing.decode_frames(frames), ["arrived_at"], ["stream_type", *shape_exprs]
        )
        .filter("stream_type IS NOT NULL")
        .groupBy("stream_type", "skeleton", "kinds")
        .agg(
            count("*").alias("n_frames"),
            F.min("arrived_at").alias("first_seen_at"),
            F.max("arrived_at").alias("last_seen_at"),
        )
    )
    in_contract = f"""coalesce(
        exists({contract_fields_sql("stream_type")}, f -> payload_key IN (f.wire_key, f.name)), false)"""
    entries = f"coalesce(kinds, {key_types_sql(json_values.members('skeleton'))})"
    return (
        shapes.selectExpr("*", f"inline({entries}) AS (payload_key, json_kind)")
        .groupBy("stream_type", "payload_key", "json_kind")
        .agg(
            F.sum("n_frames").alias("n_frames"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
        .withColumn("in_contract", expr(in_contract))
    )


def find_accepted_frame_warnings(frames: DataFrame) -> DataFrame:
    """Return one row per accepted frame and anomaly that contract validation does not reject."""
    # A check on a field from the other contract evaluates to null, so it never emits a warning.
    checks = {
        "symbol_mismatch": expr(
            "symbol != upper(substring_index(stream_name, '@', 1))"
        ),
        "empty_symbol": expr("symbol = ''"),
        "event_type_mismatch": col("event_type") != TRADE.stream_type,
        "fills_reversed": expr("first_trade_id > last_trade_id"),
        "sent_before_trade": expr("event_time_ms < trade_time_ms"),
        "future_dated": times.is_future_dated(),
        "crossed": prices.is_crossed(),
    }
    warnings = array(
        *(when(condition, warning) for warning, condition in checks.items())
    )
    return (
        validation.validate_frames(frames)
        .filter(validation.is_accepted())
        .select("seq", explode(warnings).alias("warning"), "stream_type", "symbol")
        .filter("warning IS NOT NULL")
    )
