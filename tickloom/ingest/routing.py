"""Decode raw frames and route each one to a contract or an error route."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions import json_values
from tickloom.ingest import plain_layout
from tickloom.ingest.contracts import STREAM_TYPES
from tickloom.operators.projection import select_with_pushdown_barrier

MALFORMED_JSON = "malformed_json"
NOT_AN_OBJECT = "not_an_object"
BAD_STREAM_NAME = "bad_stream_name"
UNKNOWN_STREAM_TYPE = "unknown_stream_type"
PAYLOAD_NOT_OBJECT = "payload_not_object"
ERROR_ROUTES = (
    MALFORMED_JSON,
    NOT_AN_OBJECT,
    BAD_STREAM_NAME,
    UNKNOWN_STREAM_TYPE,
    PAYLOAD_NOT_OBJECT,
)

# Columns added by `decode_frames`, and the routing expressions derived from them.
DECODED_COLUMNS = (
    "stream_name",
    "stream_type",
    "route",
    "is_plain",
    "payload_text",
    "payload_keys",
)
PLAIN_PAYLOAD = plain_layout.payload_text("raw", "stream_name")
ROUTING_COLUMNS = (
    "stream_name",
    "stream_type",
    "route",
    f"if(is_plain, {PLAIN_PAYLOAD}, payload_text) AS payload",
)


def route_frames(frames: DataFrame) -> DataFrame:
    """Add routing columns derived from ``raw`` to a batch or streaming DataFrame.

    stream_name  the ``stream`` string; empty if the key is missing, null if it cannot be parsed
    stream_type  the part of the stream name after the last ``@``
    route        the stream type if it has a contract and an object payload, else an error route
    payload      the JSON text of ``data``, or of the whole message if that key is missing
    """
    decoded = select_with_pushdown_barrier(
        decode_frames(frames), frames.columns, DECODED_COLUMNS
    )
    return decoded.selectExpr(*frames.columns, *ROUTING_COLUMNS)


def filter_named_frames(frames: DataFrame) -> DataFrame:
    """Keep frames whose ``stream`` value is a string, and add it as ``stream_name``."""
    name_sql = "if(is_named, stream_name, null) AS stream_name"
    return select_with_pushdown_barrier(
        decode_frames(frames), frames.columns, [name_sql]
    ).filter("stream_name IS NOT NULL")


def decode_frames(frames: DataFrame) -> DataFrame:
    """Route frames and add intermediate payload columns. The caller adds the pushdown barrier.

    ``is_plain`` marks frames in the plain layout, which skip JSON parsing. Other frames get
    ``payload_text`` and, if the payload is an object, ``payload_members`` and ``payload_keys``.
    ``is_named`` distinguishes an empty stream name from a missing one.
    """
    stream_sql, data_sql = (
        json_values.get_member("message", f"'{key}'") for key in ("stream", "data")
    )
    trimmed_raw_sql = json_values.trim_whitespace("raw")
    parsed = frames.selectExpr(
        "*",
        f"{plain_layout.is_plain_frame('raw')} AS is_plain",
        f"NOT is_plain AND {json_values.is_valid_json('raw')} AS is_json",
        f"if(is_json, {json_values.members('raw')}, null) AS message",
        f"{stream_sql} AS stream",
    )
    return parsed.selectExpr(
        "* EXCEPT (message, stream)",
        "is_plain OR stream IS NOT NULL AS is_named",
        f"""CASE
            WHEN is_plain THEN {plain_layout.stream_name("raw")}
            WHEN stream IS NOT NULL THEN {json_values.as_string("stream")}
            WHEN message IS NOT NULL THEN ''
        END AS stream_name""",
        f"if(message IS NULL, null, coalesce({data_sql}, {trimmed_raw_sql})) AS payload_text",
    ).selectExpr(
        "* EXCEPT (is_json)",
        f"{extract_stream_type('stream_name')} AS stream_type",
        f"{json_values.members('payload_text')} AS payload_members",
        "payload_members.key AS payload_keys",
        f"""CASE
            WHEN is_plain THEN stream_type
            WHEN NOT is_json THEN '{MALFORMED_JSON}'
            WHEN payload_text IS NULL THEN '{NOT_AN_OBJECT}'
            WHEN stream_name IS NULL THEN '{BAD_STREAM_NAME}'
            ELSE {_payload_route("stream_type")}
        END AS route""",
    )


def decode_payloads(df: DataFrame, stream_type: str = "stream_type") -> DataFrame:
    """Like ``decode_frames``, for rows that have a stream type and a ``payload`` as JSON text."""
    should_parse_sql = f"NOT is_plain AND {json_values.is_valid_json('payload')}"
    return df.selectExpr(
        "*",
        f"{plain_layout.is_plain_payload('payload', stream_type)} AS is_plain",
        f"if({should_parse_sql}, {json_values.members('payload')}, null) AS payload_members",
        f"if(is_plain, {stream_type}, {_payload_route(stream_type)}) AS route",
    )


def extract_stream_type(stream_name: str) -> str:
    return f"if(contains({stream_name}, '@'), substring_index({stream_name}, '@', -1), null)"


def _payload_route(stream_type: str) -> str:
    return f"""CASE
        WHEN coalesce({stream_type}, '') NOT IN {STREAM_TYPES} THEN '{UNKNOWN_STREAM_TYPE}'
        WHEN payload_members IS NULL THEN '{PAYLOAD_NOT_OBJECT}'
        ELSE {stream_type}
    END"""
