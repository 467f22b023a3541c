"""Tests for URL classification against a brute-force baseline and for Bloom cascade exactness."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

from pyspark.sql.functions import col

from tests.llm.corpus import with_clashing_columns
from tickloom.llm import bloom_cascade
from tickloom.llm.jobs import URL_RULES
from tickloom.llm.url_filter import classify_urls, create_rules_df

RULES = [
    *URL_RULES,
    ("block", "a.org", "/f"),
    ("block", "b.org", ""),
    ("allow", "b.org", ""),
]


def brute_force(url):
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return url, host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_verdicts_match_brute_force_without_joins_shuffles_or_udfs(spark):
    hosts = [
        "net",
        "subnet",
        "WWW.Example.NET",
        "badexample.net",
        "example.com",
        "x.org",
        "a.org",
    ]
    hosts += ["b.org", "É.org", "example.net:80", ".net", "", "a." * 20_000 + "net"]
    paths = [
        "",
        "/",
        "/en",
        "/en/1",
        "/EN/",
        "/de/?x",
        "/fr/#y",
        "?/en/",
        "/r://b.org/\n",
    ]
    urls = [f"http://{host}{path}" for host, path in product(hosts, paths)]
    urls += [None, None, "", "example.net/en/", "://net/"]
    pages_df = with_clashing_columns(
        spark.createDataFrame(zip(urls), "url string"), "host", "rule"
    )
    rules_df = create_rules_df(
        spark, [*RULES, RULES[0], ("block", None, "/"), (None, "com", "/")]
    )
    classified_df = classify_urls(pages_df, rules_df).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert Counter(classified_df.collect()) == Counter(map(brute_force, urls))
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Join|Exchange|Python|Arrow", plan)


def test_uses_default_verdict_without_rules(spark):
    pages_df = spark.createDataFrame([("http://a.net/",)], "url string")
    classified_df = classify_urls(pages_df, create_rules_df(spark, []), default="block")
    assert classified_df.select("rule", "verdict").collect() == [(None, "block")]


def test_bloom_cascade_is_exact_on_known_keys_despite_high_error_rate(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom_cascade, "_ERROR_RATE", 1 / 8)
    universe_df = spark.range(60_000).selectExpr(
        "id % 40 = 0 AS is_listed", "string(id) AS key"
    )
    listed_df = universe_df.filter("is_listed").select("key")
    cascade = bloom_cascade.BloomCascade.build(listed_df, universe_df.select("key"))
    assert len(cascade.levels) > 3
    assert universe_df.filter(
        cascade.contains(col("key")) != col("is_listed")
    ).isEmpty()
    assert sum(8 * len(level.words) for level in cascade.levels) < 2 * listed_df.count()
