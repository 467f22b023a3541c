"""Test each operator against a plain Python reference implementation on the same rows."""

from __future__ import annotations

import math
import statistics
from fractions import Fraction
from itertools import combinations, groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lag, lead

from tests.rows import values
from tickloom.operators import joins
from tickloom.operators.as_of import as_of_join
from tickloom.operators.components import find_connected_components
from tickloom.operators.correlation import compute_pairwise_correlations
from tickloom.operators.dedup import deduplicate_by_key, top_n_per_key
from tickloom.operators.ordered import Ordering, agg_max_by, agg_max, agg_min, agg_sum
from tickloom.operators.quantiles import (
    binned_quantiles,
    exact_quantiles,
    first_n_condition,
)
from tickloom.operators.ranges import range_partition_id
from tickloom.operators.runs import find_consecutive_runs
from tickloom.operators.smoothing import with_decaying_sum

COLUMNS = "key seq time value"


def create_df(spark, column_names: str, records):
    return spark.createDataFrame(pa.table(list(zip(*records)), column_names.split()))


def points(seed: int, count: int = 400) -> list[tuple]:
    """Generate sorted rows with a hot key, a rare key, a single-row key and many tied times."""
    rng = Random(seed)
    keys = rng.choices(["hot", "", "rare"], [80, 17, 3], k=count - 1) + ["single"]
    seqs = rng.sample(range(-(2**40), 2**40), count - 2) + [-(2**63), 2**63 - 1]
    times = rng.choices([*range(-20, 40), *[7] * 30], k=count)
    return sorted(zip(keys, seqs, times, rng.choices(range(-5, 9), k=count)))


def by_key(records) -> list[list[tuple]]:
    return [
        list(group) for _, group in groupby(sorted(records), key=lambda row: row[0])
    ]


def test_deduplicate_and_top_n_preserve_whole_rows(spark):
    df = create_df(spark, COLUMNS, Random(0).sample(points(1), 400))
    groups = by_key(points(1))
    assert values(deduplicate_by_key(df, ["key"], count_as="n")) == [
        (*g[0], len(g)) for g in groups
    ]
    assert values(top_n_per_key(df, ["key"], ["seq"], 2)) == [
        row for g in groups for row in g[:2]
    ]


@pytest.mark.parametrize("order", [["seq"], ["time", "seq"], ["~value", "time", "seq"]])
def test_range_partitions_are_ordered_and_balanced_despite_ties(spark, order):
    df = create_df(spark, COLUMNS, points(2, 2_000))
    partitioned_df = df.select(
        *map(expr, order), range_partition_id(df, order, n_ranges=16)
    )
    partition_ids = [row[-1] for row in values(partitioned_df)]
    assert partition_ids == sorted(partition_ids)
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 6


@pytest.mark.parametrize("sampled", ["true", "false", "seq > 0 AND value = 1"])
def test_scan_computes_running_aggregates_regardless_of_sample(spark, sampled):
    df = create_df(spark, COLUMNS, points(3))
    scanned_df = Ordering(["key"], ["seq"], like=df.filter(sampled)).scan(
        df,
        through={"sum": agg_sum("value")},
        before={
            "low": agg_min("value"),
            "then": agg_max_by("time", "if(value = 8, seq, null)"),
        },
        overall={"high": agg_max("time")},
    )
    expected = [
        (
            *row,
            sum(other[3] for other in group[: i + 1]),
            min((other[3] for other in group[:i]), default=None),
            next((other[2] for other in reversed(group[:i]) if other[3] == 8), None),
            max(other[2] for other in group),
        )
        for group in by_key(points(3))
        for i, row in enumerate(group)
    ]
    assert values(scanned_df) == expected


def test_look_around_computes_lag_and_lead_across_small_blocks(spark):
    df = create_df(spark, COLUMNS, points(4))
    result_df = Ordering(["key"], ["seq"], df).look_around(
        df,
        5,
        2,
        lambda w: {"back": lag("seq", 5).over(w), "on": lead("seq", 2).over(w)},
    )
    expected = [
        (
            *row,
            group[i - 5][1] if i >= 5 else None,
            group[i + 2][1] if i + 2 < len(group) else None,
        )
        for group in by_key(points(4))
        for i, row in enumerate(group)
    ]
    assert values(result_df) == expected


def test_consecutive_runs_span_block_boundaries(spark):
    records = [
        (key, seq, 0 if seq < 0 else value % 2) for key, seq, _, value in points(5)
    ]
    df = create_df(spark, "key seq side", records)
    members_df = find_consecutive_runs(
        df, Ordering(["key"], ["seq"], df), "seq", lambda a, b: a["side"] == b["side"]
    )
    runs = [list(run) for _, run in groupby(records, key=lambda row: (row[0], row[2]))]
    expected = [
        (key, run[0][1], seq) for run in runs if len(run) > 1 for key, seq, _ in run
    ]
    assert values(members_df, "key", "first_id", "seq") == expected


def test_as_of_join_selects_highest_version_at_or_before_probe_time(spark):
    probes = points(6)
    updates = [row for row in points(7) if row[0] != "rare"]
    joined_df = as_of_join(
        create_df(spark, COLUMNS, probes),
        create_df(spark, COLUMNS, updates),
        keys=["key"],
        time="time",
        version="seq",
        take={"standing": "value"},
    )

    def get_value_as_of(key, time):
        candidates = [row for row in updates if row[0] == key and row[2] <= time]
        return max(candidates)[3] if candidates else None

    assert values(joined_df) == [
        (*row, get_value_as_of(row[0], row[2])) for row in probes
    ]


@pytest.mark.parametrize("decay", [0.94, 0.01])
def test_decaying_sum_matches_recurrence_across_chunks(spark, decay):
    rng = Random(10)
    series = [0.0 if 3_500 < i < 3_600 else rng.random() for i in range(8_000)]
    df = create_df(spark, "key position x", [("a", i, x) for i, x in enumerate(series)])
    smoothed_df = with_decaying_sum(df, ["key"], "position", "x", decay, "s")
    expected = 0.0
    for x, (_, actual) in zip(
        series, values(smoothed_df, "position", "s"), strict=True
    ):
        expected = decay * expected + x
        assert math.isclose(actual, expected, rel_tol=1e-9)


def test_exact_quantiles_with_weights(spark):
    quantiles = {"least": Fraction(0), "third": Fraction(1, 3), "greatest": Fraction(1)}
    df = create_df(spark, COLUMNS, points(11))
    result_df = exact_quantiles(
        df, ["key"], "time", quantiles, "value + 6", sums={"n": "1"}
    )

    def summarize_group(group):
        weighted_times = sorted(
            time for _, _, time, value in group for _ in range(value + 6)
        )
        first_tertile = weighted_times[math.ceil(len(weighted_times) / 3) - 1]
        return (
            group[0][0],
            weighted_times[0],
            first_tertile,
            weighted_times[-1],
            len(group),
        )

    assert values(result_df) == list(map(summarize_group, by_key(points(11))))


def test_binned_quantiles_are_within_half_a_bin_width(spark):
    df = create_df(spark, "key x", [(key, time / 7) for key, _, time, _ in points(16)])
    result_df = binned_quantiles(df, ["key"], "x", 0.01, {"median": 0.5})
    medians = {
        g[0][0]: statistics.median(row[2] / 7 for row in g) for g in by_key(points(16))
    }
    assert dict(values(result_df)) == pytest.approx(medians, abs=0.005)


@pytest.mark.parametrize("count", [0, 1, 133, 400])
def test_first_n_condition_selects_exactly_the_first_n_rows(spark, monkeypatch, count):
    monkeypatch.setattr("tickloom.operators.quantiles.MAX_SORTED_ROWS", 10)
    df = create_df(spark, COLUMNS, points(12))
    result_df = df.filter(
        first_n_condition(df, ["~value", "seq"], lambda n: min(n, count))
    )
    assert values(result_df) == sorted(
        sorted(points(12), key=lambda row: (-row[3], row[1]))[:count]
    )


def test_connected_components_of_chain_star_and_cycle_graphs(spark):
    chain = Random(13).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((299, leaf) for leaf in range(200, 299))]
    edges += [(301, 302), (302, 303), (303, 301), (302, 301), (400, 400)]
    nodes = [*range(1, 100), *range(201, 300)]
    expected = [(node, node // 100 * 100) for node in nodes] + [(302, 301), (303, 301)]
    assert values(find_connected_components(create_df(spark, "a b", edges))) == expected


@pytest.mark.parametrize("tile", [(256, 2_048), (3, 7)])
def test_correlations_are_independent_of_tile_size(spark, tile):
    rng = Random(14)
    series = {
        name: {period: rng.gauss(0, 1) for period in rng.sample(range(-10, 30), count)}
        for name, count in {
            "": 30,
            "a": 40,
            "a\0": 25,
            "c": 20,
            "Ｚ": 30,
            "𝒳": 30,
            "z": 3,
        }.items()
    }
    series["flat"] = dict.fromkeys(range(30), 0.1)
    records = [
        (name, period, x) for name, xs in series.items() for period, x in xs.items()
    ]
    result_df = compute_pairwise_correlations(
        create_df(spark, "series period value", records), 10, *tile
    )

    expected = []
    for a, b in combinations(sorted(series), 2):
        overlap = [
            (x, series[b][period])
            for period, x in series[a].items()
            if period in series[b]
        ]
        if len(overlap) >= 10:
            pearson = (
                None if "flat" in (a, b) else statistics.correlation(*zip(*overlap))
            )
            expected.append((a, b, len(overlap), pytest.approx(pearson)))
    assert values(result_df) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_lookup_join_matches_plain_join_with_and_without_broadcast(
    spark, monkeypatch, how, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "SAMPLED_SHARE", 0.5)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 40)
    df = create_df(spark, COLUMNS, [*points(15), (None, 0, 0, 0)])
    lookup_df = create_df(
        spark, "key fact", [("hot", 1), ("single", 2), ("unused", 3), (None, 4)]
    )
    assert joins.fits_broadcast(lookup_df) == bool(limit)
    joined_df = joins.join_lookup(df, lookup_df, ["key"], how)
    assert values(joined_df) == values(df.join(lookup_df, "key", how))
