"""Nearest neighbour search by inner product over an index of balanced posting lists.

Each query traverses the centroid graph and probes the lists whose centroid is within a given ratio
of the distance to its nearest few centroids. This adds few lists for clustered data and many for
unclustered data. The ratio is tuned for each search by measuring recall on a sample of queries
against a brute-force scan of all rows.

That recall is only an average, and an outlier query may miss all its neighbours. An exact
refinement pass therefore scans every list that could hold a row as near as the query's last match.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    dense_rank,
    desc,
    expr,
    row_number,
    sha2,
    unhex,
)

from tickloom.llm import ragged
from tickloom.llm.centroids import reference_distance
from tickloom.llm.vector_index import (
    PrimaryListStats,
    IndexConfig,
    QueryRouter,
    VectorIndex,
    build_index,
)
from tickloom.llm.vectors import TopKAccumulator, to_matrix, select_valid_vectors
from tickloom.operators.joins import join_salted
from tickloom.storage.scratch import materialize

_QUERY_BATCH_SIZE = 1024
_POSTING_BATCH_SIZE = 256

_log = logging.getLogger(__name__)


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.96,
    shape: IndexConfig = IndexConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` nearest rows per query.

    The score is the exact inner product in double precision, with ties broken by lowest id. A query
    never matches the row with its own id. See ``select_valid_vectors`` for which rows are excluded.
    Short vectors are zero-padded. The result is empty if there are no rows or no queries.

    Identical queries are searched once. Identical rows are limited to the ``k + 1`` lowest ids,
    since no others can appear in a result. This prevents task skew from heavily duplicated vectors.

    ``target_recall`` is the fraction of neighbours the approximate search should find before exact
    refinement adds the rest. It affects only the cost, not the result.
    """
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    valid_rows = select_valid_vectors(rows, id_column, vector_column).withColumn(
        "copy", duplicate_rank
    )
    candidates = materialize(valid_rows.filter(col("copy") <= k + 1).drop("copy"))
    if candidates.isEmpty():
        return candidates.selectExpr(
            "id AS query_id", "0 AS rank", "id AS vec_id", "0D AS score"
        )

    vector_hash = unhex(sha2(col("vector").cast("string"), 256))
    valid_queries = materialize(
        select_valid_vectors(queries, id_column, vector_column).withColumn(
            "key", vector_hash
        )
    )
    unique_queries = valid_queries.select("key", "vector").dropDuplicates(["key"])
    index = build_index(candidates, shape)
    ratio, recall = tune_distance_ratio(index, unique_queries, k + 1, target_recall)
    _log.info(
        "tuned the search", extra={"distance_ratio": ratio, "sample_recall": recall}
    )

    matches_expr = expr("sort_array(collect_list(struct(rank, id, score))) AS best")
    approx_matches = materialize(search(index, unique_queries, k + 1, ratio))
    matches_by_key = materialize(
        refine_to_exact(index, unique_queries, approx_matches, k + 1)
        .groupBy("key")
        .agg(matches_expr)
    )
    exclude_self_expr = f"slice(filter(best, match -> match.id != id), 1, {k})"
    query_matches = join_salted(
        valid_queries.select("id", "key"), matches_by_key, ["key"]
    )
    return query_matches.selectExpr(
        "id", f"posexplode({exclude_self_expr}) AS (place, match)"
    ).selectExpr(
        "id AS query_id",
        "place + 1 AS rank",
        "match.id AS vec_id",
        "match.score AS score",
    )


def tune_distance_ratio(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    target_recall: float,
    n_samples: int = 256,
) -> tuple[float, float]:
    """Return a distance ratio that just meets the target on ``n_samples`` queries, and its recall."""
    router = index.router
    samples = to_matrix(
        queries.orderBy("key").limit(n_samples).toArrow()["vector"], router.width
    )
    if not len(samples):
        return 1.0, 1.0
    ground_truth = _brute_force_top_k(index, samples, k)
    match_queries = ground_truth["key"].to_numpy()
    lists = ground_truth["lists"].combine_chunks()
    offsets = lists.offsets.to_numpy()
    list_ids = lists.flatten().to_numpy()
    query_indices = match_queries[ragged.owners(offsets)]

    centroids = router.graph.centroids
    distances = np.array(
        [np.linalg.norm(centroids - point, axis=1) for point in router.points(samples)]
    )
    ratios = (
        distances[query_indices, list_ids]
        / reference_distance(distances, router.min_probes(k))[query_indices]
    )
    required_ratios = np.maximum(np.minimum.reduceat(ratios, offsets[:-1]), 1)
    for ratio in [
        *np.quantile(required_ratios, np.linspace(target_recall, 1, 9)).tolist(),
        np.inf,
    ]:
        is_probed = np.zeros(distances.shape, dtype=bool)
        for mask, probed_lists in zip(is_probed, router.probes(samples, ratio, k)):
            mask[probed_lists] = True
        recall = float(
            np.logical_or.reduceat(
                is_probed[query_indices, list_ids], offsets[:-1]
            ).mean()
        )
        if recall >= target_recall:
            break
    return ratio, recall


def search(index: VectorIndex, queries: DataFrame, k: int, ratio: float) -> DataFrame:
    """Return the approximate top ``k`` matches per query as ``(key, rank, id, score)``.

    Queries must have a unique binary ``key`` and a ``vector``. Each query is routed once to every
    shard that holds one of its probed lists.
    """
    broadcast_router = queries.sparkSession.sparkContext.broadcast(index.router)

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            yield _route_queries(broadcast_router.value, batch, ratio, k)

    schema = f"key binary, vector {dict(queries.dtypes)['vector']}, shard bigint, lists array<int>"
    routed_queries = queries.select("key", "vector").mapInArrow(route_partition, schema)
    return _top_k_per_key(
        _scan_shards(index, routed_queries, _Shard.answer, k), k
    ).distinct()


def refine_to_exact(
    index: VectorIndex, queries: DataFrame, approx_matches: DataFrame, k: int
) -> DataFrame:
    """Refine the output of ``search``, which should be materialized, into the exact top ``k``.

    A query's current ``k``-th score is a lower bound, so it is routed only to shards with a list
    that may reach it. This prunes most lists for clustered vectors, but few for unstructured ones.
    """
    index = index.without_replicas()
    layout = (index.homes, index.router.lists_by_shard())
    broadcast_layout = queries.sparkSession.sparkContext.broadcast(layout)
    width = index.router.width

    def route_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        list_stats, lists_by_shard = broadcast_layout.value
        for batch in _split_batches(batches):
            query_vectors = to_matrix(batch["vector"], width)
            min_scores = batch["floor"].to_numpy()
            for shard_id, list_ids in enumerate(lists_by_shard):
                if len(
                    shard_queries := batch.filter(
                        list_stats.may_reach(query_vectors, min_scores, list_ids)
                    )
                ):
                    yield shard_queries.append_column(
                        "shard", np.full(len(shard_queries), shard_id)
                    )

    def refine_in_shard(
        shard: _Shard, routed_queries: pa.RecordBatch, k: int
    ) -> pa.RecordBatch:
        return shard.check(routed_queries, k, homes=broadcast_layout.value[0])

    with_kth_score = queries.join(
        approx_matches.filter(col("rank") == k).select("key", "score"), "key", "left"
    )
    with_min_score = with_kth_score.selectExpr(
        "key", "vector", "coalesce(score, double('-inf')) AS floor"
    )
    schema = f"key binary, vector {dict(queries.dtypes)['vector']}, floor double, shard bigint"
    matches = _scan_shards(
        index, with_min_score.mapInArrow(route_partition, schema), refine_in_shard, k
    )
    return _top_k_per_key(
        approx_matches.drop("rank").unionByName(matches), k
    ).distinct()


def _scan_shards(
    index: VectorIndex,
    routed_queries: DataFrame,
    search_fn: Callable[[_Shard, pa.RecordBatch, int], pa.RecordBatch],
    k: int,
) -> DataFrame:
    """Return the top ``k`` matches per query and shard.

    Each task holds one shard in memory at a time and streams that shard's queries.
    """
    width = index.router.width

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_shard = None
        for (shard_id, is_query), runs in groupby(
            _split_at_shard_boundaries(batches), key=lambda run: run[0]
        ):
            if not is_query:
                loaded_shard = _Shard(
                    shard_id, pa.Table.from_batches(rows for _, rows in runs), width
                )
            elif loaded_shard and loaded_shard.number == shard_id:
                yield from (search_fn(loaded_shard, rows, k) for _, rows in runs)

    combined = index.postings().unionByName(routed_queries, allowMissingColumns=True)
    by_shard = combined.repartition("shard").sortWithinPartitions(
        "shard", asc_nulls_last("list")
    )
    return by_shard.mapInArrow(scan_partition, "key binary, id bigint, score double")


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERY_BATCH_SIZE):
            yield batch.slice(start, _QUERY_BATCH_SIZE)


def _top_k_per_key(matches: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` matches per key. Replicas share a rank.

    Spark applies the limit within each task before the shuffle.
    """
    rank = dense_rank().over(Window.partitionBy("key").orderBy(desc("score"), "id"))
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _brute_force_top_k(
    index: VectorIndex, query_vectors: np.ndarray, k: int
) -> pa.Table:
    """Return the exact top ``k`` matches for a small query set, with each match's posting ``lists``."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = to_matrix(batch["vector"], query_vectors.shape[1])
            top_k = TopKAccumulator(query_vectors, vectors, batch["id"].to_numpy(), k)
            top_k.compare(np.arange(len(query_vectors)), slice(0, len(batch)))
            top_rows = batch.select(["id", "lists"]).take(top_k.settle().candidate)
            yield top_rows.append_column("key", top_k.query).append_column(
                "score", top_k.score
            )

    matches = index.entries.mapInArrow(
        scan_partition, "id long, lists array<int>, key long, score double"
    )
    return _top_k_per_key(matches, k).toArrow()


def _route_queries(
    router: QueryRouter, queries: pa.RecordBatch, ratio: float, k: int
) -> pa.RecordBatch:
    """Return one row per query and shard, with the posting lists to scan in that shard."""
    probes = router.probes(to_matrix(queries["vector"], router.width), ratio, k)
    list_ids = np.concatenate(probes).astype(np.int32)
    first_shards, n_shards = router.shards(list_ids)
    query_indices = np.repeat(
        np.repeat(np.arange(len(probes)), list(map(len, probes))), n_shards
    )
    shard_ids = ragged.concat_ranges(first_shards, n_shards)
    starts = ragged.find_run_starts(query_indices, shard_ids)
    shard_lists = ragged.to_list_array(
        np.repeat(list_ids, n_shards), np.append(starts, len(shard_ids))
    )
    routed_queries = queries.take(query_indices[starts]).append_column(
        "shard", shard_ids[starts]
    )
    return routed_queries.append_column("lists", shard_lists)


def _split_at_shard_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, bool], pa.RecordBatch]]:
    """Split batches at shard boundaries and between each shard's postings and queries."""
    for batch in batches:
        shard_ids = batch["shard"].to_numpy()
        is_query = batch["list"].is_null().to_numpy(False)
        starts = ragged.find_run_starts(shard_ids, is_query)
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield (shard_ids[start], is_query[start]), batch.slice(start, length)


class _Shard:
    """In-memory postings of one shard, sorted by list id."""

    def __init__(self, shard_id: int, postings: pa.Table, width: int):
        self.number = shard_id
        self.matrix = to_matrix(postings["vector"], width)
        self.ids = postings["id"].to_numpy()
        self.lists = postings["list"].to_numpy()

    def answer(self, routed_queries: pa.RecordBatch, k: int) -> pa.RecordBatch:
        query_vectors = to_matrix(routed_queries["vector"], self.matrix.shape[1])
        top_k = TopKAccumulator(query_vectors, self.matrix, self.ids, k)
        list_ids = routed_queries["lists"].flatten().to_numpy()
        query_indices = np.repeat(
            np.arange(len(routed_queries)), routed_queries["lists"].value_lengths()
        )
        order = np.argsort(list_ids, kind="stable")
        run_starts = ragged.find_run_starts(list_ids[order])
        for list_id, list_queries in zip(
            list_ids[order[run_starts]], np.split(query_indices[order], run_starts[1:])
        ):
            start, end = self.lists.searchsorted([list_id, list_id + 1])
            if start < end:
                top_k.compare(list_queries, slice(start, end))
        return self._matches(routed_queries, top_k)

    def check(
        self, routed_queries: pa.RecordBatch, k: int, homes: PrimaryListStats
    ) -> pa.RecordBatch:
        """Score each batch of postings against the queries whose minimum score its lists may reach."""
        query_vectors = to_matrix(routed_queries["vector"], self.matrix.shape[1])
        min_scores = routed_queries["floor"].to_numpy()
        top_k = TopKAccumulator(query_vectors, self.matrix, self.ids, k, min_scores)
        for start in range(0, len(self.ids), _POSTING_BATCH_SIZE):
            batch_slice = slice(start, start + _POSTING_BATCH_SIZE)
            needs_scan = homes.may_reach(
                query_vectors, min_scores, np.unique(self.lists[batch_slice])
            )
            top_k.compare(np.flatnonzero(needs_scan), batch_slice)
        return self._matches(routed_queries, top_k)

    def _matches(
        self, routed_queries: pa.RecordBatch, top_k: TopKAccumulator
    ) -> pa.RecordBatch:
        keys = routed_queries["key"].take(top_k.settle().query)
        return pa.record_batch(
            {"key": keys, "id": self.ids[top_k.candidate], "score": top_k.score}
        )
