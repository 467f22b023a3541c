"""Combine surveillance findings into cases and evaluate each rule against labeled trades."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    struct,
    try_divide,
)

from tickloom.functions import times
from tickloom.ingest.contracts import TRADE
from tickloom.quality.listing import find_excess_precision_trades
from tickloom.storage.scratch import materialize
from tickloom.surveillance import off_market, patterns, quoting


def get_latest_labels(trade_labels: DataFrame) -> DataFrame:
    """Return each reviewed trade's latest non-null ``is_suspicious`` value as ``label``."""
    latest = max_by("is_suspicious", struct("reviewed_at", "review_id")).alias("label")
    return (
        trade_labels.filter("is_suspicious IS NOT NULL").groupBy(*TRADE.key).agg(latest)
    )


def open_cases(
    trade_ticks: DataFrame, quote_ticks: DataFrame, min_rules: int = 2
) -> DataFrame:
    """Return finding counts per symbol and hour where at least ``min_rules`` distinct rules fire.

    A single rule firing is often noise, whereas wash trades alongside a price ramp warrant review.
    """
    findings = {
        "n_spikes": off_market.price_spikes(trade_ticks).select("symbol", "trade_time"),
        "n_wash_runs": patterns.ping_pong_trades(trade_ticks).select(
            "symbol", "started_at"
        ),
        "n_ramps": off_market.price_ramp_reversals(trade_ticks).select(
            "symbol", "period_start"
        ),
        "n_bursts": quoting.quote_bursts(quote_ticks, trade_ticks).select(
            "symbol", "minute_start"
        ),
    }
    return (
        _union_rule_findings(findings)
        .toDF("symbol", "found_at", "rule")
        .groupBy(
            "symbol", times.period_start("found_at", times.HOUR).alias("hour_start")
        )
        .agg(
            *(count_if(col("rule") == name).alias(name) for name in findings),
            F.min("found_at").alias("first_at"),
            F.max("found_at").alias("last_at"),
        )
        .withColumn(
            "n_rules", expr(" + ".join(f"int({name} > 0)" for name in findings))
        )
        .filter(col("n_rules") >= min_rules)
    )


def evaluate_rules(
    trade_ticks: DataFrame, quote_ticks: DataFrame, trade_labels: DataFrame
) -> DataFrame:
    """Compute the precision and recall of each trade-level rule against the review labels.

    Suspicious trades are reviewed more often than others, so precision is useful for comparing
    rules but overestimates the precision across all trades.
    """
    flagged = {
        "price_spike": off_market.price_spikes(trade_ticks),
        "outside_quotes": off_market.find_trades_outside_quotes(
            trade_ticks, quote_ticks
        ),
        "wash_trade": patterns.find_ping_pong_run_members(trade_ticks),
        "off_grid": find_excess_precision_trades(trade_ticks),
    }
    labels = materialize(get_latest_labels(trade_labels))
    n_suspicious = lit(labels.filter("label").count())
    n_confirmed = count_if("label")
    rules = labels.sparkSession.range(1).select(
        explode(lit(list(flagged))).alias("rule")
    )
    return (
        _union_rule_findings(
            {rule: trades.select(*TRADE.key) for rule, trades in flagged.items()}
        )
        .join(labels, TRADE.key, "left")
        .unionByName(rules, allowMissingColumns=True)
        .groupBy("rule")
        .agg(
            count("agg_trade_id").alias("n_flagged"),
            count("label").alias("n_judged"),
            n_confirmed.alias("n_confirmed"),
            try_divide(n_confirmed, count("label")).alias("precision"),
            try_divide(n_confirmed, n_suspicious).alias("recall"),
        )
    )


def _union_rule_findings(findings: dict[str, DataFrame]) -> DataFrame:
    tagged = (df.withColumn("rule", lit(rule)) for rule, df in findings.items())
    return reduce(DataFrame.union, tagged)
