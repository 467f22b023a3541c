"""Exact decimal arithmetic on trade and quote columns."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, log, try_sum, when

SCALE = 8
# Price times quantity has precision 18 + 19 + 1, the maximum Spark supports without rounding.
PRICE = f"decimal(18,{SCALE})"
QUANTITY = f"decimal(19,{SCALE})"
SPREAD = f"decimal(19,{SCALE})"
VOLUME = f"decimal(38,{SCALE})"
NOTIONAL = f"decimal(38,{2 * SCALE})"
MID_PRICE = f"decimal(22,{SCALE + 1})"

BASIS_POINTS = 10_000


def notional() -> Column:
    return col("price") * col("quantity")


def volume(quantity: Column | str = "quantity") -> Column:
    """Sum quantities without precision loss."""
    return F.sum(quantity).cast(VOLUME)


def total_notional(amount: Column | str = "notional") -> Column:
    """Sum notionals exactly, returning null if the sum overflows or any input is null (overflowed).

    A dozen valid trades can overflow the decimal type, and that must not fail the whole job.
    """
    return when(count(amount) == count("*"), try_sum(amount))


def average_price(turnover: str) -> Column:
    """Compute VWAP as ``turnover / volume``, clamped to the price range to bound rounding error."""
    vwap = f"double({turnover}) / double(volume)"
    clamped_vwap = expr(
        f"greatest(double(low_price), least(double(high_price), {vwap}))"
    )
    return when(expr(turnover).isNotNull(), clamped_vwap)


def taker_sign() -> Column:
    """Return 1 for taker buys and -1 for taker sells."""
    return when(col("is_buyer_maker"), -1).otherwise(1)


def signed_quantity() -> Column:
    """Return the quantity, negated for taker sells."""
    return when(col("is_buyer_maker"), -col("quantity")).otherwise(col("quantity"))


def spread() -> Column:
    return col("ask_price") - col("bid_price")


def mid_price() -> Column:
    return ((col("ask_price") + col("bid_price")) * Decimal("0.5")).cast(MID_PRICE)


def spread_bps() -> Column:
    return spread().cast("double") * BASIS_POINTS / mid_price().cast("double")


def is_crossed() -> Column:
    return col("ask_price") < col("bid_price")


def is_tradable() -> Column:
    """Check whether a quote is two-sided and not crossed."""
    return (col("bid_price") > 0) & (col("bid_price") <= col("ask_price"))


def price_to_units(price: Column | str) -> Column:
    """Convert a price to fixed-point integer units."""
    price_col = col(price) if isinstance(price, str) else price
    return (price_col * 10**SCALE).cast("bigint")


def units_to_price(units: Column) -> Column:
    return (units * Decimal(1).scaleb(-SCALE)).cast(PRICE)


def mid_units() -> Column:
    """Return twice the mid price in integer units, for ratios and comparisons."""
    return price_to_units("bid_price") + price_to_units("ask_price")


def log_return(units: Column, previous_units: Column) -> Column:
    """Compute the log return. Integer units ensure that equal ratios produce identical doubles."""
    return log(units / previous_units)
