"""Venue id sequence checks: out-of-order rows, late trades, conflicting duplicates and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, expr, try_subtract

from tickloom.functions import times
from tickloom.ingest.contracts import QUOTE, TRADE, Contract
from tickloom.market.ticks import trade_id_ordering, deduplicate_trades
from tickloom.operators.dedup import top_n_per_key
from tickloom.operators.joins import join_lookup
from tickloom.operators.ordered import Ordering, agg_max
from tickloom.storage.scratch import materialize

WATERMARK_DELAY_MS = 600_000


def sequence_regressions(trade_ticks: DataFrame, quote_ticks: DataFrame) -> DataFrame:
    """Return rows whose venue id is lower than that of the previous row for the same symbol.

    Rows are compared in ``seq`` order, including replays. Equal ids are not a regression.
    """
    regressions = _find_id_regressions(trade_ticks, TRADE).unionByName(
        _find_id_regressions(quote_ticks, QUOTE)
    )
    return regressions.withColumn("fell_by", try_subtract("previous_id", "venue_id"))


def _find_id_regressions(ticks: DataFrame, contract: Contract) -> DataFrame:
    ids = ticks.selectExpr("seq", "symbol", f"{contract.id_column} AS id")
    lagged = Ordering(["symbol"], ["seq"], ids).with_previous(ids, "seq", "id")
    return lagged.filter("id < previous_id").selectExpr(
        f"'{contract.stream_type}' AS stream_type",
        "seq",
        "symbol",
        "id AS venue_id",
        "previous_seq",
        "previous_id",
    )


def find_late_trades(
    trade_ticks: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Return rows that a trade-time watermark could drop, flagging those that are replays.

    Future-dated rows do not advance the watermark, because a stream would filter them out first.
    """
    trades = trade_ticks.select(
        "seq", *TRADE.key, "trade_time_ms", times.is_future_dated().alias("is_future")
    )
    with_running_max = Ordering([], ["seq"], trades).scan(
        trades, before={"mark": agg_max("if(is_future, null, trade_time_ms)")}
    )
    late = with_running_max.withColumn(
        "behind_ms", expr("mark - trade_time_ms")
    ).filter(col("behind_ms") > delay_ms)
    # Join on the unique `seq` to avoid skew when one trade has many duplicates.
    first_seqs = trade_ticks.groupBy(*TRADE.key).agg(F.min("seq").alias("first_seq"))
    return late.join(
        first_seqs.select("first_seq"), expr("seq = first_seq"), "left"
    ).selectExpr("seq", *TRADE.key, "behind_ms", "first_seq IS NULL AS is_repeat")


def trade_id_gaps(trade_ticks: DataFrame) -> DataFrame:
    """Return ranges of missing trade ids, with the times of the trades before and after each gap.

    Late trades do not count as missing. Gaps can only be detected between a symbol's minimum and
    maximum id.
    """
    trades = deduplicate_trades(trade_ticks, "trade_time_ms")
    lagged = trade_id_ordering(trade_ticks).with_previous(
        trades, "agg_trade_id", "trade_time_ms"
    )
    return lagged.filter("previous_agg_trade_id + 1 < agg_trade_id").selectExpr(
        "symbol",
        "previous_agg_trade_id + 1 AS gap_start",
        "agg_trade_id - 1 AS gap_end",
        "try_subtract(agg_trade_id - 1, previous_agg_trade_id) AS n_missing",
        "timestamp_millis(previous_trade_time_ms) AS time_before",
        "timestamp_millis(trade_time_ms) AS time_after",
    )


def find_fill_range_breaks(trade_ticks: DataFrame) -> DataFrame:
    """Return trades whose fill id range is ``reversed`` or creates a ``hole`` or an ``overlap``.

    Each range should start right after that of the preceding trade id. The comparison is skipped
    if the preceding trade is missing or its own range is reversed.
    """
    trades = deduplicate_trades(trade_ticks, "first_trade_id", "last_trade_id")
    lagged = trade_id_ordering(trade_ticks).with_previous(trades, *trades.columns[1:])
    is_comparable = """previous_agg_trade_id + 1 = agg_trade_id
        AND previous_first_trade_id <= previous_last_trade_id"""
    return lagged.selectExpr(
        *trades.columns,
        f"if({is_comparable}, previous_last_trade_id, null) AS fill_before",
        """CASE
            WHEN first_trade_id > last_trade_id THEN 'reversed'
            WHEN first_trade_id <= fill_before THEN 'overlap'
            WHEN first_trade_id > fill_before + 1 THEN 'hole'
        END AS problem""",
    ).filter("problem IS NOT NULL")


def duplicate_conflicts(trade_ticks: DataFrame, quote_ticks: DataFrame) -> DataFrame:
    """Return events with conflicting duplicates, where deduplication would silently discard data.

    ``first_seq`` identifies the row that deduplication keeps, and ``conflict_seq`` the first row
    that differs from it in any contract field. ``differing_fields`` lists all conflicting fields.
    """
    return _find_conflicting_duplicates(trade_ticks, TRADE).unionByName(
        _find_conflicting_duplicates(quote_ticks, QUOTE)
    )


def _find_conflicting_duplicates(ticks: DataFrame, contract: Contract) -> DataFrame:
    key = contract.key
    value_columns = sorted(set(contract.columns) - set(key))
    duplicate_keys = ticks.groupBy(*key).count().filter("count > 1").select(*key)
    versions = materialize(
        join_lookup(ticks, duplicate_keys, key, "left_semi")
        .groupBy(*contract.columns)
        .agg(count("*").alias("n_copies"), F.min("seq").alias("seq"))
    )
    differing_fields = (
        expr(f"if(min({name}) != max({name}), '{name}', null)")
        for name in value_columns
    )
    conflicts = (
        versions.groupBy(*key)
        .agg(
            F.sum("n_copies").alias("n_copies"),
            count("*").alias("n_versions"),
            F.min("seq").alias("first_seq"),
            concat_ws(",", *differing_fields).alias("differing_fields"),
        )
        .filter("n_versions > 1")
    )
    ranked_versions = top_n_per_key(
        versions.select(*key, "seq"), key, ["seq"], 2, rank_as="place"
    )
    return conflicts.join(ranked_versions.filter("place = 2"), key).selectExpr(
        f"'{contract.stream_type}' AS stream_type",
        "symbol",
        f"{contract.id_column} AS venue_id",
        "n_copies",
        "n_versions",
        "first_seq",
        "seq AS conflict_seq",
        "differing_fields",
    )
