"""Log template mining and trend detection for free-text error messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    regexp_replace,
    split,
    trim,
    unix_micros,
    xxhash64,
)

from tickloom.functions import times
from tickloom.logs.lines import parse_valid_lines
from tickloom.operators.joins import join_lookup, join_salted
from tickloom.operators.projection import select_with_pushdown_barrier
from tickloom.storage.scratch import checkpoint, materialize

WILDCARD = "<*>"

# Patterns and placeholders for variables recognizable by format alone, most specific first.
_MASKS = (
    (r"""(?<!\w)(?:'[^']*+'|"[^"]*+")""", "<text>"),
    (
        r"\b\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\b|\b0x\p{XDigit}++\b",
        "<id>",
    ),
    (r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d++)?\b", "<address>"),
    (r"(?<![\w.])[-+]?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?", "<number>"),
)


def compute_error_trends(
    service_logs: DataFrame, lookback: int = times.DAY
) -> DataFrame:
    """Return counts, first and last occurrence, an example and a trend per collector and template.

    The last ``lookback`` microseconds of the logs are compared with all earlier lines.
    ``n_expected`` is the recent count implied by the template's earlier share of the collector's
    lines, so a collector is not flagged just for running longer. A template is ``new`` if it never
    occurred before, ``growing`` or ``fading`` if its count deviates from ``n_expected`` by at least
    a factor of two and three Poisson standard deviations, and otherwise ``steady``.
    """
    lines = materialize(
        parse_valid_lines(service_logs, "error")
        .drop("message")
        .distinct()
        .withColumn("shape", mask_variables(col("error")))
    )
    latest_micros = lines.agg(F.max(unix_micros("logged_at"))).first()[0] or 0
    is_recent = unix_micros("logged_at") > latest_micros - lookback
    error_stats = checkpoint(
        lines.groupBy("collector_id", "shape").agg(
            count("*").alias("n_lines"),
            count_if(is_recent).alias("n_recent"),
            F.min("logged_at").alias("first_seen_at"),
            F.max("logged_at").alias("last_seen_at"),
            F.min("error").alias("example"),
        )
    )
    activity_ratios = error_stats.groupBy("collector_id").agg(
        expr("try_divide(sum(n_recent), sum(n_lines - n_recent)) AS recent_per_earlier")
    )
    templates = learn_templates(error_stats.select("shape").dropna().distinct())
    template_stats = (
        error_stats.join(templates, "shape")
        .groupBy("collector_id", "template")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_recent").alias("n_recent"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
            F.min("example").alias("example"),
        )
    )
    return join_lookup(template_stats, activity_ratios, ["collector_id"]).selectExpr(
        "* EXCEPT (recent_per_earlier)",
        "coalesce((n_lines - n_recent) * recent_per_earlier, 0) AS n_expected",
        """CASE
            WHEN n_recent = n_lines THEN 'new'
            WHEN abs(n_recent - n_expected) < 3 * sqrt(greatest(n_expected, 1)) THEN 'steady'
            WHEN n_recent >= 2 * n_expected THEN 'growing'
            WHEN n_recent <= n_expected / 2 THEN 'fading'
            ELSE 'steady'
        END AS trend""",
    )


def mask_variables(text: Column) -> Column:
    """Replace recognizable variables with placeholders and normalize whitespace."""
    for pattern, placeholder in _MASKS:
        text = regexp_replace(text, pattern, placeholder)
    return trim(regexp_replace(text, r"\s+", " "))


def learn_templates(masked_messages: DataFrame, min_variants: int = 3) -> DataFrame:
    """Map each distinct masked message (``shape``) to a ``template``.

    A word is variable if at least ``min_variants`` texts differ only in that word and share a
    non-wildcard word. Replacing it with a wildcard can create new matches, so the process repeats
    until convergence.
    """
    mapping = masked_messages.withColumn("template", col("shape"))
    template_sql = f"""array_join(transform(split(template, ' '),
        (word, place) -> if(array_contains(places, place), '{WILDCARD}', word)), ' ')"""
    while True:
        positions = checkpoint(
            _find_variable_positions(
                mapping.select("template").distinct(), min_variants
            )
        )
        if positions.isEmpty():
            return mapping
        texts = mapping.withColumn("text_id", xxhash64("template"))
        with_positions = join_salted(texts, positions, ["text_id"], "left")
        mapping = checkpoint(
            with_positions.selectExpr("shape", f"{template_sql} AS template")
        )


def _find_variable_positions(texts: DataFrame, min_variants: int) -> DataFrame:
    """Find the word positions to replace with wildcards in each template.

    A word's context is the XOR of the other words' hashes, so the cost is linear in text length.
    """
    hashes_sql = "transform(words, (word, place) -> xxhash64(place, word))"
    summary_exprs = [
        "xxhash64(template) AS text_id",
        f"aggregate({hashes_sql}, 0L, (a, b) -> a ^ b) AS whole",
        f"size(array_remove(words, '{WILDCARD}')) AS n_fixed",
    ]
    words = (
        select_with_pushdown_barrier(
            texts.withColumn("words", split("template", " ")), ["words"], summary_exprs
        )
        .selectExpr("* EXCEPT (words)", "posexplode(words) AS (place, word)")
        .selectExpr("*", f"word != '{WILDCARD}' AS is_fixed")
        .filter("n_fixed > int(is_fixed)")
        .selectExpr(
            "text_id", "place", "is_fixed", "whole ^ xxhash64(place, word) AS context"
        )
    )
    frequent_contexts = (
        words.groupBy("place", "context").count().filter(col("count") >= min_variants)
    )
    variable_words = join_salted(
        words.filter("is_fixed"), frequent_contexts, ["place", "context"], "left_semi"
    )
    return variable_words.groupBy("text_id").agg(collect_set("place").alias("places"))
