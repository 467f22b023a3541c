"""Allow or block URLs by host and path, using built-in Spark expressions instead of a join.

A rule matches its host and all subdomains when its path is a prefix of the URL's path. Each URL
therefore has only a few candidate keys: a host suffix followed by a path prefix. A Bloom filter
cascade over all candidate keys in the corpus identifies exactly which are rules, and a second
cascade over the rules identifies the block rules. URLs are never shuffled, so hot hosts cause no
data skew.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from tickloom.llm.bloom_cascade import BloomCascade

ALLOW, BLOCK = "allow", "block"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a small DataFrame of ``(verdict, host, path)`` rules. Load large sets from files."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict string, host string, path string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` (host plus path) and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. The path runs from the end of the
    host to the query string or fragment. Both are empty if the URL is null or has no ``://``. The
    longest matching rule takes precedence, with ties broken by the longer host. If no rule matches,
    ``rule`` is null and the verdict is ``default``.

    ``rules`` has columns ``verdict``, ``host`` and ``path``. Rules without a host are ignored, and
    rules without a path match every path. A rule listed with both verdicts is treated as a block.
    """
    valid_rules = _normalize_rules(rules)
    host_depths, path_lengths = valid_rules.agg(
        collect_set("depth"), collect_set("path_length")
    ).first()
    host, path = _lower_ascii(
        _extract_url_part(url_col, "://([^/?#]*)")
    ), _extract_url_part(url_col, "://[^/?#]*([^?#]*)")
    parsed_pages = pages.withColumns({"host": host, "path": path})

    candidate_keys = _candidate_join_keys(sorted(host_depths), sorted(path_lengths))
    corpus_keys = parsed_pages.select(explode(candidate_keys).alias("key"))
    rule_filter = BloomCascade.build(valid_rules.select("key"), corpus_keys)
    block_filter = BloomCascade.build(
        valid_rules.filter("blocks").select("key"), valid_rules.select("key")
    )

    def keep_longest_match(best: Column, key: Column) -> Column:
        is_better_match = rule_filter.contains(key) & (
            best.isNull() | (length(key) >= length(best))
        )
        return when(is_better_match, key).otherwise(best)

    rule = col("rule")
    verdict = (
        when(rule.isNull(), default)
        .when(block_filter.contains(rule), BLOCK)
        .otherwise(ALLOW)
    )
    longest_match = aggregate(
        candidate_keys, lit(None).cast("string"), keep_longest_match
    )
    return parsed_pages.withColumn("rule", longest_match).withColumn("verdict", verdict)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        (host != "") & ~host.contains("/") & ((path == "") | path.startswith("/"))
    )
    return rules.filter(is_valid & col("verdict").isin(ALLOW, BLOCK)).select(
        concat(host, path).alias("key"),
        size(split(host, r"\.")).alias("depth"),
        length(path).alias("path_length"),
        (col("verdict") == BLOCK).alias("blocks"),
    )


def _candidate_join_keys(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Build keys from host suffixes and path prefixes of the given sizes, shortest host first."""

    def build_keys_for_depth(depth: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -depth)
        return transform(
            _int_array_literal(path_lengths), lambda n: concat(domain, left("path", n))
        )

    return flatten(transform(_int_array_literal(host_depths), build_keys_for_depth))


def _int_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<int>")


def _extract_url_part(url_col: str, pattern: str) -> Column:
    return regexp_extract(coalesce(url_col, lit("")), pattern, 1)


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
