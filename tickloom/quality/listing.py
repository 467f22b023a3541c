"""Instrument listing checks: unlisted symbols, and prices or quantities with excess precision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    count_if,
    expr,
    length,
    levenshtein,
    lit,
    struct,
)

from tickloom.functions.prices import SCALE
from tickloom.ingest.contracts import TRADE
from tickloom.market.ticks import deduplicate_trades
from tickloom.operators.joins import join_lookup
from tickloom.storage.scratch import materialize

PRECISION_COVERAGE_PERCENT = 99

_AMOUNT_COLUMNS = ("price", "quantity")
_WHITESPACE_CHARS = " \t\r\n"


def find_unlisted_symbols(
    trade_ticks: DataFrame, quote_ticks: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Return symbols that passed validation but are not in ``instruments``, with row counts.

    ``suggestion`` is the closest listed symbol within an edit distance of 1 after trimming
    whitespace, or null if there is none. Ties are broken in lexicographic order.
    """
    ticks = trade_ticks.selectExpr("symbol", "arrived_at", "true AS is_trade").union(
        quote_ticks.selectExpr("symbol", "arrived_at", "false")
    )
    symbol_stats = ticks.groupBy("symbol").agg(
        count_if("is_trade").alias("n_trade_rows"),
        count_if(~col("is_trade")).alias("n_quote_rows"),
        F.min("arrived_at").alias("first_seen_at"),
        F.max("arrived_at").alias("last_seen_at"),
    )
    unlisted = materialize(symbol_stats.join(instruments, "symbol", "left_anti"))
    return unlisted.join(
        _suggest_listed_symbols(unlisted, instruments), "symbol", "left"
    )


def _suggest_listed_symbols(unlisted: DataFrame, instruments: DataFrame) -> DataFrame:
    """Fuzzy-match unlisted symbols to listed ones, using deletion variants as the join key.

    Strings one edit apart become equal after deleting at most one character from each.
    """

    def deletion_variants_sql(column: str) -> str:
        delete_char_sql = f"concat(left({column}, i), substr({column}, i + 2))"
        return f"explode(transform(sequence(0, length({column})), i -> {delete_char_sql})) AS variant"

    max_symbol_length = instruments.selectExpr(
        "coalesce(max(length(symbol)), 0)"
    ).first()[0]
    unlisted_variants = (
        unlisted.select("symbol", btrim("symbol", lit(_WHITESPACE_CHARS)).alias("text"))
        .filter(length("text") <= max_symbol_length + 1)
        .selectExpr("*", deletion_variants_sql("text"))
    )
    listed_variants = instruments.selectExpr(
        "symbol AS listed", deletion_variants_sql("symbol")
    )
    return (
        unlisted_variants.join(listed_variants, "variant")
        .withColumn("distance", levenshtein("text", "listed"))
        .filter("distance <= 1")
        .groupBy("symbol")
        .agg(F.min(struct("distance", "listed"))["listed"].alias("suggestion"))
    )


def infer_symbol_precisions(
    trade_ticks: DataFrame, coverage_percent: int = PRECISION_COVERAGE_PERCENT
) -> DataFrame:
    """Infer each symbol's price and quantity precision, and count the trades that exceed it.

    The listing has no tick or lot sizes, so precision is the smallest number of decimal places
    that covers ``coverage_percent`` of the symbol's trades.
    """
    return _aggregate_precisions(_with_decimal_places(trade_ticks), coverage_percent)


def find_excess_precision_trades(
    trade_ticks: DataFrame, coverage_percent: int = PRECISION_COVERAGE_PERCENT
) -> DataFrame:
    """Return trades whose price or quantity exceeds the symbol's inferred precision."""
    trades = materialize(_with_decimal_places(trade_ticks))
    return (
        join_lookup(trades, _aggregate_precisions(trades, coverage_percent), ["symbol"])
        .filter(
            " OR ".join(
                f"{column}_needs > {column}_places" for column in _AMOUNT_COLUMNS
            )
        )
        .select(*TRADE.key, *_AMOUNT_COLUMNS, "price_places", "quantity_places")
    )


def _with_decimal_places(trade_ticks: DataFrame) -> DataFrame:
    def decimal_places_sql(column: str) -> str:
        fraction = f"lpad(string(bigint({column} % 1 * {10**SCALE})), {SCALE}, '0')"
        return f"length(trim(TRAILING '0' FROM {fraction})) AS {column}_needs"

    return deduplicate_trades(trade_ticks, *_AMOUNT_COLUMNS).selectExpr(
        "*", *map(decimal_places_sql, _AMOUNT_COLUMNS)
    )


def _aggregate_precisions(trades: DataFrame, coverage_percent: int) -> DataFrame:
    def count_exceeding_each_precision(column: str) -> Column:
        counts = (f"count_if({column}_needs > {places})" for places in range(SCALE + 1))
        return expr(f"array({', '.join(counts)}) AS {column}_counts")

    def precision_exprs(column: str) -> list[str]:
        exceeds_tolerance = f"n -> n * 100 > n_trades * {100 - coverage_percent}"
        return [
            f"size(filter({column}_counts, {exceeds_tolerance})) AS {column}_places",
            f"{column}_counts[{column}_places] AS n_finer_{column}",
        ]

    return (
        trades.groupBy("symbol")
        .agg(
            count("*").alias("n_trades"),
            *map(count_exceeding_each_precision, _AMOUNT_COLUMNS),
        )
        .selectExpr(
            "symbol",
            "n_trades",
            *precision_exprs("price"),
            *precision_exprs("quantity"),
        )
    )
