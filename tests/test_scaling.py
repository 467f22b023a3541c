"""Scalability tests covering physical plans, data skew and task retries."""

from __future__ import annotations

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests import rows
from tests.compare import assert_matches_sql
from tickloom.ingest import validation
from tickloom.ingest.envelopes import EnvelopeSettings, extract_valid_envelopes
from tickloom.market import liquidity
from tickloom.operators import joins
from tickloom.operators.dedup import top_n_per_key
from tickloom.operators.ordered import Ordering, agg_sum
from tickloom.plans import markets, markets_sql
from tickloom.sources.tables import FRAMES, QUOTE_TICKS
from tickloom.streaming.dedup import deduplicate_within_arrow_batches


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df) -> str:
        """Run the query and return its final physical plan after adaptive query execution."""
        df.collect()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return get_physical_plan


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which 90% of rows share one key.

    Auto-broadcast and partition coalescing are disabled so the small input cannot mask the skew.
    """
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield spark.range(40_000, numPartitions=8).selectExpr(
        "id", "if(id % 10 = 0, id, -1) AS key"
    )
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def largest_task_share(df) -> float:
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.max(F.hash("*"))).collect()
    )
    return max(row[1] for row in partition_stats) / sum(
        row[1] for row in partition_stats
    )


def test_frames_are_parsed_once_without_shuffle_or_python_udf(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        extract_valid_envelopes(FRAMES.read(spark, awkward_dir), EnvelopeSettings())
    )
    n_validity_checks = plan.count(r"\A 0 \[")
    n_objects_split = plan.count("arrays_zip(")
    assert (n_validity_checks, n_objects_split) == (1, 2)
    assert not re.search("Exchange|Python", plan)


def test_validation_preserves_predicate_pushdown_and_column_pruning(
    spark, awkward_dir, plan_of
):
    validated_df = validation.validate_frames(FRAMES.read(spark, awkward_dir))
    plan = plan_of(validated_df.filter("collector_id = 2").select("reasons"))
    assert "EqualTo(collector_id,2)" in plan
    assert "ReadSchema: struct<collector_id:bigint,raw:string>" in plan


@pytest.mark.parametrize(
    "job, n_tables",
    [
        (markets.order_flow_imbalance, 1),
        (markets.ewma_volatility, 1),
        (markets.largest_trades, 1),
        (markets.trades_with_quotes, 2),
        (markets.execution_costs, 2),
    ],
)
def test_job_scans_each_table_once(spark, awkward_dir, plan_of, job, n_tables):
    assert plan_of(job(spark, awkward_dir)).count("FileScan") == n_tables


def test_ordered_scan_distributes_hot_key_across_tasks(skewed):
    ordering = Ordering(["key"], ["id"], skewed)
    assert largest_task_share(ordering.scan(skewed, through={"n": agg_sum("1")})) < 0.2
    assert largest_task_share(ordering.with_previous(skewed, "id")) < 0.2


def test_aggregating_by_block_after_scan_adds_no_shuffle(skewed, plan_of):
    scanned_df = Ordering(["key"], ["id"], skewed).scan(
        skewed, {"n": agg_sum("1")}, block_as="block"
    )
    grouped_df = scanned_df.groupBy("key", "block").max("n")
    assert plan_of(grouped_df).count("Exchange") == plan_of(scanned_df).count(
        "Exchange"
    )


@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_lookup_join_distributes_hot_key_across_tasks(skewed, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    counts_df = skewed.groupBy("key").count()
    assert largest_task_share(skewed.join(counts_df, "key")) > 0.9
    assert largest_task_share(joins.join_lookup(skewed, counts_df, ["key"])) < 0.2


def test_hot_key_is_deduplicated_per_batch_before_shuffle(skewed):
    deduplicated_df = deduplicate_within_arrow_batches(skewed, ["key"])
    assert deduplicated_df.filter("key = -1").count() == 8
    assert rows.values(deduplicated_df.filter("key >= 0")) == rows.values(
        skewed.filter("key >= 0")
    )


def test_large_batch_is_shuffled_once_and_not_materialized(
    spark, skewed, plan_of, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000)
    stored_df = spark.range(60_000).selectExpr("id div 2 AS key")
    new_rows_df = joins.anti_join_stored(
        top_n_per_key(skewed, ["key"], ["id"]), stored_df, ["key"]
    )
    plan = plan_of(new_rows_df)
    assert (plan.count("Exchange"), plan.count("FileScan")) == (2, 0)
    assert sorted(row.id for row in new_rows_df.collect()) == [
        1,
        *range(30_000, 40_000, 10),
    ]


@pytest.mark.parametrize("n_expected", [0, 1_000])
def test_anti_join_is_correct_despite_wrong_size_estimate(spark, n_expected):
    batch_df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, None)], "seq int, key string"
    )
    stored_df = spark.createDataFrame([("a",), ("a",), ("B",), (None,)], "key string")
    new_rows_df = joins.anti_join_stored(
        batch_df, stored_df, ["key"], like=spark.range(n_expected)
    )
    assert new_rows_df.orderBy("seq").collect() == [("b", 2), (None, 3)]


def test_results_are_correct_after_task_retries(spark, awkward_dir):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    quotes_df = QUOTE_TICKS.read(spark, awkward_dir).repartition(2, "seq")
    result_df = liquidity.order_flow_imbalance(
        quotes_df.mapInArrow(fail_first_attempt, quotes_df.schema)
    )
    assert_matches_sql(result_df, markets_sql.ORDER_FLOW_IMBALANCE, awkward_dir)
