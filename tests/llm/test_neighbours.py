"""Tests for nearest neighbour search against a brute-force baseline."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import with_clashing_columns
from tickloom.llm.centroids import CentroidGraph, find_nearest_centroids
from tickloom.llm.neighbours import nearest_neighbours, search, tune_distance_ratio
from tickloom.llm.vector_index import IndexConfig, build_index
from tickloom.llm.vectors import select_valid_vectors

SMALL_SHARDS = IndexConfig(list_size=32, shard_bytes=100_000)


def embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<float>"
    ).repartition(3)


def generate_clustered_vectors(count=3_000):
    """Generate clustered vectors with varying norms, where every third duplicates the first."""
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((30, 16))[rng.integers(0, 30, count)]
    vectors = centres + 0.5 * rng.standard_normal((count, 16))
    vectors *= rng.uniform(0.5, 2, (count, 1))
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32).astype(float)


def generate_vectors_with_outliers(count=8_000, n_copies=0):
    """Generate clustered unit vectors, a few outlier queries and ``n_copies`` repeated outliers."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 64))[rng.integers(0, 40, count)]
    vectors = centres + 0.6 * rng.standard_normal((count, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    outliers = 0.01 * rng.standard_normal((8, 64))
    vectors[::20][: 8 + n_copies] = np.resize(outliers, (8 + n_copies, 64))
    return vectors.astype(np.float32).astype(float)


def validate_and_compute_recall(results, vectors, k):
    """Validate scores, ordering and ranks, and return recall@k."""
    by_query = defaultdict(list)
    for row in sorted(results):
        by_query[row.query_id].append(row)
    assert set(by_query) == set(range(0, len(vectors), 20))
    n_hits = 0
    for query_id, rows in by_query.items():
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == [scores[row.vec_id] for row in rows]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert len({query_id, *(row.vec_id for row in rows)}) == k + 1
        expected_ids = [i for i in np.argsort(-scores, kind="stable") if i != query_id][
            :k
        ]
        n_hits += len({row.vec_id for row in rows}.intersection(expected_ids))
    return n_hits / (k * len(by_query))


def test_recall_with_varying_norms_and_heavily_duplicated_vector(spark):
    df = with_clashing_columns(
        embeddings(spark, enumerate(generate_clustered_vectors().tolist())), "score"
    )
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 10, shape=SMALL_SHARDS
    )
    assert (
        validate_and_compute_recall(
            neighbours_df.collect(), generate_clustered_vectors(), 10
        )
        >= 0.9
    )


@pytest.mark.parametrize("n_copies", [0, 160])
def test_outlier_queries_have_full_recall(spark, n_copies):
    vectors = generate_vectors_with_outliers(n_copies=n_copies)
    df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 20)
    assert validate_and_compute_recall(neighbours_df.collect(), vectors, 20) == 1


def test_breaks_ties_by_lowest_id_across_lists_and_shards(spark):
    vectors = (np.random.default_rng(4).random((3_000, 48)).argsort(1) < 3).astype(
        float
    )
    df = embeddings(spark, enumerate(vectors.tolist()))
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id % 20 = 0"), 10, shape=SMALL_SHARDS
    )
    assert validate_and_compute_recall(neighbours_df.collect(), vectors, 10) == 1


def test_graph_search_has_high_recall_and_most_lists_are_pruned_on_clustered_data(
    spark,
):
    vectors = generate_vectors_with_outliers()
    df = select_valid_vectors(
        embeddings(spark, enumerate(vectors.tolist())), "vec_id", "embedding"
    )
    queries_df = df.filter("id % 20 = 0").selectExpr(
        "binary(string(id)) AS key", "vector"
    )
    index = build_index(df)
    scores = vectors[::20] @ vectors.T
    thresholds = np.sort(scores)[:, -10] - 1e-12
    results = search(
        index, queries_df, 10, tune_distance_ratio(index, queries_df, 10, 0.96)[0]
    ).collect()
    assert sum(
        row.score >= thresholds[int(row.key) // 20] for row in results
    ) >= 0.9 * 10 * len(thresholds)

    list_ids = np.flatnonzero(index.homes.sizes)[:, None]
    assert (
        np.mean(
            [
                index.homes.may_reach(vectors[::20], thresholds, list_id)
                for list_id in list_ids
            ]
        )
        < 0.3
    )


def test_index_covers_all_rows_balances_shards_and_replicates_boundary_rows(spark):
    df = embeddings(spark, enumerate(generate_clustered_vectors().tolist()))
    index = build_index(select_valid_vectors(df, "vec_id", "embedding"), SMALL_SHARDS)
    postings = index.postings().select("id", "shard").toArrow()
    replicas = np.bincount(postings["id"])
    assert (len(replicas), replicas.min(), replicas.max()) == (
        3_000,
        1,
        SMALL_SHARDS.max_replicas,
    )
    assert np.bincount(postings["shard"]).max() < 1.2 * index.router.shard_size


def test_centroid_graph_balances_lists_and_finds_nearest_centroids():
    points = np.random.default_rng(1).standard_normal((8_000, 8)).astype(np.float32)
    graph = CentroidGraph.fit(points, 400)
    assignments = find_nearest_centroids(points, graph.centroids, 1)[0][:, 0]
    assert np.bincount(assignments).max() < 2.5 * 20
    probes = [graph.search(point, ratio=1.3, min_count=4) for point in points[:200]]
    assert (
        np.mean([nearest in list_ids for nearest, list_ids in zip(assignments, probes)])
        > 0.98
    )
    distances = np.linalg.norm(points[:200, None] - graph.centroids, axis=2)
    expected_probes = (
        np.flatnonzero(row <= 1.3 * np.sort(row)[3]) for row in distances
    )
    assert np.mean(list(map(np.array_equal, probes, expected_probes))) > 0.95


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid = [
        (0, [1.0, 0.0]),
        (1, [2.0, 5.0]),
        (2, [2.0]),
        (3, [-1.0, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    df = embeddings(
        spark, [*valid, *zip(range(20, 200, 20), invalid), (None, [9.0, 9.0])]
    )
    neighbours_df = nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 20)
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


@pytest.mark.parametrize("only_id", [0, 1])
def test_single_row_has_no_neighbours(spark, only_id):
    df = embeddings(spark, [(only_id, [1.0])])
    assert nearest_neighbours(df, df.filter("vec_id = 0"), 20).collect() == []
