"""Validate messages against their contracts, returning typed values and all rejection reasons.

Validation uses only projections. It needs no shuffle or Python UDF, supports both batch and
streaming DataFrames, and never fails the job because of message content.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, size, when

from tickloom.functions import coercion, identity, prices, times
from tickloom.ingest import plain_layout, routing
from tickloom.ingest.contracts import (
    CONTRACTS,
    FIELDS,
    QUOTE,
    TRADE,
    Contract,
    contract_fields_sql,
)
from tickloom.operators.projection import select_with_pushdown_barrier

ORIGIN_COLUMNS = ("seq", "collector_id", "run_id", "arrived_at")
REJECT_COLUMNS = (*ORIGIN_COLUMNS, "stream_name", "stream_type", "reasons", "raw")
REJECT_SCHEMA = """seq bigint, collector_id bigint, run_id string, arrived_at timestamp,
    stream_name string, stream_type string, reasons array<string>, raw string"""


def validate_frames(frames: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Add the routing columns, a typed column per contract field, and ``reasons``.

    ``reasons`` is a sorted array, empty for an accepted frame. It contains the error route, if any,
    and otherwise ``code:field`` for each invalid field. A field's column is null unless it is in
    the frame's contract and the value can be cast. The symbol is upper-cased. ``also`` lists
    additional SQL expressions over ``routing.DECODED_COLUMNS`` to select.
    """
    decoded = routing.decode_frames(frames)
    validated = select_with_pushdown_barrier(
        decoded, frames.columns, [*routing.DECODED_COLUMNS, _field_results_sql()]
    )
    return validated.selectExpr(
        *frames.columns, *routing.ROUTING_COLUMNS, *_result_columns_sql("raw"), *also
    )


def validate_payloads(df: DataFrame) -> DataFrame:
    """Like ``validate_frames``, for rows that have a ``stream_type`` and JSON ``payload`` text."""
    validated = select_with_pushdown_barrier(
        routing.decode_payloads(df),
        df.columns,
        ["route", "is_plain", _field_results_sql()],
    )
    return validated.selectExpr(*df.columns, *_result_columns_sql("payload"))


def possible_reasons() -> list[str]:
    """Return every rejection reason that validation can produce."""
    reasons = list(routing.ERROR_ROUTES)
    for field in FIELDS.values():
        codes = (
            [*coercion.CONVERSION_ERRORS, field.rule.code]
            if field.rule
            else coercion.CONVERSION_ERRORS
        )
        reasons += [f"{code}:{field.name}" for code in codes]
    return reasons


def is_accepted() -> Column:
    return size("reasons") == 0


def is_accepted_as(contract: Contract) -> Column:
    return is_accepted() & (col("stream_type") == contract.stream_type)


def venue_id() -> Column:
    """Return the trade id or update id of a validated row, whichever is present."""
    return coalesce(*(contract.id_column for contract in CONTRACTS))


def accepted_trades(validated: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select typed trades with event time, notional and dedup key after ``passthrough_columns``."""
    return validated.filter(is_accepted_as(TRADE)).select(
        *passthrough_columns,
        *TRADE.columns,
        times.trade_time().alias("trade_time"),
        prices.notional().alias("notional"),
        identity.dedup_key(*TRADE.key).alias("dedup_key"),
    )


def accepted_quotes(validated: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select typed quotes with spread, mid price and dedup key. Keep and flag crossed books."""
    return validated.filter(is_accepted_as(QUOTE)).select(
        *passthrough_columns,
        *QUOTE.columns,
        prices.spread().alias("spread"),
        prices.mid_price().alias("mid_price"),
        prices.is_crossed().alias("is_crossed"),
        identity.dedup_key(*QUOTE.key).alias("dedup_key"),
    )


def rejected_frames(validated: DataFrame) -> DataFrame:
    """Return rejected frames with the columns needed to revalidate them later."""
    return validated.filter(~is_accepted()).select(*REJECT_COLUMNS)


def drop_accepted_text(validated: DataFrame) -> DataFrame:
    """Shrink rows before persisting them: drop ``payload`` and keep ``raw`` only for rejects."""
    return validated.withColumn("raw", when(~is_accepted(), col("raw"))).drop("payload")


def _field_results_sql() -> str:
    """Build SQL for each parsed field's ``text`` to cast and its ``reason`` (empty if valid)."""
    fields = contract_fields_sql("route")
    cast_cases = " ".join(
        f"WHEN '{data_type}' THEN try_cast(value.text AS {data_type}) IS NOT NULL"
        for data_type in dict.fromkeys(field.type for field in FIELDS.values())
    )
    numeric_value = f"try_cast(value.text AS {coercion.WIDE_DECIMAL})"
    rule_cases = " ".join(
        f"WHEN '{rule.code}' THEN {rule.holds(numeric_value)}"
        for rule in dict.fromkeys(field.rule for field in FIELDS.values() if field.rule)
    )
    reason = f"""CASE
        WHEN NOT CASE field.type {cast_cases} END THEN concat(value.fault, ':', field.name)
        WHEN NOT CASE field.rule {rule_cases} END THEN concat(field.rule, ':', field.name)
        ELSE ''
    END"""
    values = coercion.convert_fields("payload_members", fields)
    return f"""if(payload_members IS NULL, null, zip_with({fields}, {values},
        (field, value) -> named_struct('text', value.text, 'reason', {reason}))) AS verdicts"""


def _result_columns_sql(source_column: str) -> list[str]:
    """Build SQL for the typed columns and ``reasons``.

    These are projected after the pushdown barrier, so unused columns are pruned.
    """

    def build_text_case(contract: Contract, name: str) -> str:
        plain = plain_layout.extract_value_text(source_column, contract.field(name))
        parsed = f"get(verdicts, {contract.columns.index(name)}).text"
        return f"WHEN '{contract.stream_type}' THEN if(is_plain, {plain}, {parsed})"

    def build_typed_column(name: str) -> str:
        text_cases = " ".join(
            build_text_case(contract, name)
            for contract in CONTRACTS
            if name in contract.columns
        )
        value = f"try_cast(CASE route {text_cases} END AS {FIELDS[name].type})"
        return f"upper({value}) AS {name}" if name == "symbol" else f"{value} AS {name}"

    field_reasons = "sort_array(array_remove(verdicts.reason, ''))"
    reasons = (
        f"if(is_plain, array(), coalesce({field_reasons}, array(route))) AS reasons"
    )
    return [*map(build_typed_column, FIELDS), reasons]
