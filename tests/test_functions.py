"""Tests for time, price, ID and JSON column expressions."""

from __future__ import annotations

from datetime import UTC, date, datetime
from decimal import Decimal, localcontext

import pytest
from pyspark.sql.functions import explode, lit

from tests import rows
from tickloom.functions import identity, json_values, prices, times
from tickloom.sources.tables import QUOTE_TICKS, TRADE_TICKS

MAX_PRICE = Decimal("9999999999.99999999")
MAX_QUANTITY = Decimal("99999999999.99999999")
MIN_INCREMENT = Decimal("0.00000001")


def test_timestamps_are_floored_in_utc_including_before_epoch(spark):
    timestamps_df = spark.sql(
        "SELECT timestamp_micros(col1) AS time FROM VALUES -1L, 0L, 86399999999L"
    )
    floored_df = timestamps_df.select(
        times.hour_key("time"),
        times.utc_date("time"),
        times.period_start("time", times.MINUTE),
    )
    assert rows.values(floored_df) == [
        (
            "1969-12-31T23",
            date(1969, 12, 31),
            datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        ),
        ("1970-01-01T00", date(1970, 1, 1), datetime(1970, 1, 1, tzinfo=UTC)),
        ("1970-01-01T23", date(1970, 1, 1), datetime(1970, 1, 1, 23, 59, tzinfo=UTC)),
    ]


def test_trade_is_future_dated_only_beyond_clock_skew_tolerance(spark):
    ticks = [rows.trade(1, 1, delay=-60), rows.trade(2, 2, delay=-60.000001)]
    flagged_df = rows.create_df(spark, TRADE_TICKS, ticks).select(
        "seq", times.is_future_dated()
    )
    assert rows.values(flagged_df) == [(1, False), (2, True)]


@pytest.mark.parametrize(
    "price, quantity", [(MAX_PRICE, MAX_QUANTITY), (MIN_INCREMENT,) * 2]
)
def test_notional_is_exact_at_decimal_type_limits(spark, price, quantity):
    trade_df = rows.create_df(
        spark, TRADE_TICKS, [rows.trade(1, 1, price=price, quantity=quantity)]
    )
    result_df = trade_df.select(
        prices.notional(), prices.units_to_price(prices.price_to_units("price"))
    )
    with localcontext(prec=38):
        assert rows.values(result_df) == [(price * quantity, price)]


def test_mid_price_preserves_half_unit_precision(spark):
    quote_df = rows.create_df(
        spark, QUOTE_TICKS, [rows.quote(1, 1, bid=MAX_PRICE, ask=0)]
    )
    result_df = quote_df.select(
        prices.mid_price(), prices.spread(), prices.is_tradable()
    )
    assert rows.values(result_df) == [
        (Decimal("4999999999.999999995"), -MAX_PRICE, False)
    ]


def test_event_id_hashes_type_key_and_version_and_propagates_null(spark):
    key = identity.dedup_key(lit("ÖB"), lit(-7))
    version = lit("1.0.0")
    ids_df = spark.range(1).select(
        identity.event_id(lit("aggTrade"), key, version),
        identity.event_id(lit(None), key, version),
    )
    assert rows.values(ids_df) == [(rows.sha256("aggTrade|ÖB:-7|1.0.0"), None)]


@pytest.mark.parametrize(
    "version", ["", "1.0", "1.0.0.0", "v1.0.0", "1.0.0\n", "1.0.٣", "1..0"]
)
def test_rejects_malformed_versions_in_settings_and_data(spark, version):
    with pytest.raises(ValueError):
        identity.validate_schema_version(version)
    assert rows.values(
        spark.range(1).select(identity.is_valid_version(lit(version)))
    ) == [(False,)]


def test_detects_json_type_only_for_well_formed_documents(spark):
    # The malformed inputs are synthetic.
    expected_types = {
        ' {"a": 1}\n': "object",
        "[]": "array",
        '"x"': "string",
        "null": "null",
    }
    expected_types |= {
        "true": "boolean",
        "-1.5": "number",
        "1e999": "number",
        "9" * 50: "number",
    }
    malformed = [
        "",
        " ",
        "{} x",
        "{}{}",
        "1,2",
        "1],[2",
        "{'a': 1}",
        "NaN",
        "01",
        "[1,]",
    ]
    expected_types |= dict.fromkeys(
        [*malformed, '{"a":1,}', '{"a":1, }', "[[}]", "[" * 257 + "]" * 256]
    )
    expected_types |= dict.fromkeys(
        [r'"\ud800"', r'"\uDC00\ud800"', r'"\\ud83d\ude00"'], "string"
    )
    expected_types |= {"[" * 257 + "]" * 257: "array"}
    expected_types |= dict.fromkeys(
        [r'"\uD83D\ude00"', r'"\\ud800"', f'"{"[" * 999}"'], "string"
    )
    expected_types |= dict.fromkeys(
        [" " + "[" * 255 + "[],[]" + "]" * 255, f"[{'[],' * 999}1]"], "array"
    )
    texts_df = spark.range(1).select(explode(lit(list(expected_types))).alias("text"))
    type_expr = f"if({json_values.is_valid_json('text')}, {json_values.kind('trim(text)')}, null)"
    assert dict(rows.values(texts_df.selectExpr("text", type_expr))) == expected_types
