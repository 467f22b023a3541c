"""An inverted index of balanced posting lists for inner-product search (after Chen et al., 2021).

Each vector is assigned to the list of its nearest centroid, its primary list. Vectors near a
cluster boundary are also replicated to the next nearest lists. Only the centroids and their graph
are held in memory. An extra dimension gives all vectors the same norm, which reduces maximum
inner-product search to nearest-neighbor search (Bachrach et al., 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    from_json,
    get,
    lit,
    pmod,
    xxhash64,
)

from tickloom.llm import ragged
from tickloom.llm.batches import distribute_library
from tickloom.llm.centroids import CentroidGraph, find_nearest_centroids
from tickloom.llm.vectors import to_matrix
from tickloom.storage.scratch import materialize

_MIN_PROBES = 8
_MIN_SAMPLES_PER_LIST = 8
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building a vector index.

    Centroids are fitted on a sample of at most ``max_sample_bytes``, which also limits their count.
    Each vector is assigned to up to ``max_replicas`` lists whose centroids are within
    ``replica_ratio`` times the distance to its nearest centroid. Tasks scan shards of about
    ``shard_bytes``.
    """

    list_size: int = 64
    max_replicas: int = 3
    replica_ratio: float = 1.15
    max_sample_bytes: int = 64 << 20
    shard_bytes: int = 16 << 20


@dataclass(frozen=True)
class QueryRouter:
    """Routes queries to posting lists, which are concatenated and split into shards.

    Each shard holds about ``shard_size`` postings, so shards stay balanced and a list that is too
    large for one task spans several of them.
    """

    graph: CentroidGraph
    width: int
    list_bounds: np.ndarray
    shard_size: int
    max_replicas: int

    def points(self, queries: np.ndarray) -> np.ndarray:
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        return np.pad(queries / np.maximum(norms, 1e-300), ((0, 0), (0, 1))).astype(
            np.float32
        )

    def min_probes(self, k: int) -> int:
        """Return a probe count guaranteed to cover ``k`` distinct vectors, if that many exist."""
        cumulative_sizes = np.cumsum(np.sort(np.diff(self.list_bounds)))
        return max(
            _MIN_PROBES, 1 + cumulative_sizes.searchsorted(k * self.max_replicas)
        )

    def probes(self, queries: np.ndarray, ratio: float, k: int) -> list[np.ndarray]:
        """Return the posting lists to scan for each query."""
        n_probes = self.min_probes(k)
        return [
            self.graph.search(point, ratio, n_probes) for point in self.points(queries)
        ]

    def shards(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard of each list and the number of shards it spans."""
        start = self.list_bounds[list_ids]
        end = self.list_bounds[list_ids + 1]
        first_shard = start // self.shard_size
        return first_shard, np.where(
            end > start, (end - 1) // self.shard_size - first_shard + 1, 0
        )

    def lists_by_shard(self) -> list[np.ndarray]:
        """Return the ids of the posting lists that overlap each shard."""
        list_ids = np.arange(len(self.list_bounds) - 1)
        first_shard, shard_counts = self.shards(list_ids)
        starts = ragged.find_run_starts(ragged.concat_ranges(first_shard, shard_counts))
        return np.split(np.repeat(list_ids, shard_counts), starts[1:])


@dataclass(frozen=True)
class PrimaryListStats:
    """Count, bounding sphere and maximum norm of each list's primary (non-replica) vectors."""

    sizes: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray

    def may_reach(
        self, queries: np.ndarray, min_scores: np.ndarray, list_ids: np.ndarray
    ) -> np.ndarray:
        """Return whether a primary vector in ``list_ids`` could reach each query's minimum score.

        The check uses an upper bound, so it can give false positives but never false negatives.
        """
        norms = np.sqrt(np.einsum("ij,ij->i", queries, queries))[:, None]
        radii = self.radii[list_ids]
        max_norms = self.lengths[list_ids]
        upper_bounds = np.minimum(
            queries @ self.centres[list_ids].T + norms * radii, norms * max_norms
        )
        return (upper_bounds + norms * _ROUNDING_MARGIN * (radii + max_norms)).max(
            1
        ) >= min_scores


@dataclass(frozen=True)
class VectorIndex:
    """A vector index whose ``entries`` is a materialized ``(id, vector, lists)`` table of all rows.

    The first element of ``lists`` is the row's primary list.
    """

    router: QueryRouter
    entries: DataFrame
    homes: PrimaryListStats

    def without_replicas(self) -> VectorIndex:
        """Return the index with each row in its primary list only, which needs fewer shards."""
        offsets = ragged.lengths_to_offsets(self.homes.sizes)
        router = replace(self.router, list_bounds=offsets, max_replicas=1)
        entries = self.entries.withColumn("lists", F.slice("lists", 1, 1))
        return VectorIndex(router, entries, self.homes)

    def postings(self) -> DataFrame:
        """Return ``(shard, list, id, vector)``, hash-partitioning each list across its shards."""
        offsets = from_json(lit(str(self.router.list_bounds.tolist())), "array<bigint>")
        start = get(offsets, "list")
        end = get(offsets, col("list") + 1)
        position = start + pmod(xxhash64("id"), end - start)
        exploded = self.entries.select(explode("lists").alias("list"), "id", "vector")
        return exploded.select(
            floor(position / self.router.shard_size).alias("shard"), "*"
        )


def build_index(vectors: DataFrame, config: IndexConfig = IndexConfig()) -> VectorIndex:
    """Build an index over the output of ``select_valid_vectors``, which must not be empty."""
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    stats = vectors.selectExpr("count(*)", "max(size(vector))", f"max({norm_expr})")
    n_vectors, width, max_norm = stats.first()

    def augment_vectors(column: pa.Array) -> np.ndarray:
        scaled = to_matrix(column, width) / max_norm
        extra_dim = np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0))
        return np.column_stack([scaled, extra_dim]).astype(np.float32)

    sample_size = max(config.max_sample_bytes // (8 * max(width, 64)), 1)
    hash_bucket = pmod(xxhash64("id"), lit(n_vectors))
    sample = (
        vectors.filter(hash_bucket < sample_size)
        .limit(2 * sample_size)
        .toArrow()
        .sort_by("id")
    )
    n_lists = max(
        min(n_vectors // config.list_size, len(sample) // _MIN_SAMPLES_PER_LIST), 1
    )
    graph = CentroidGraph.fit(augment_vectors(sample["vector"]), n_lists)

    distribute_library(vectors.sparkSession)
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(graph.centroids)

    def to_original_space(centroids: np.ndarray) -> np.ndarray:
        return centroids[:, :width].astype(float) * max_norm

    def assign_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            list_ids, distances = find_nearest_centroids(
                augment_vectors(batch["vector"]),
                broadcast_centroids.value,
                config.max_replicas,
            )
            order = np.argsort(distances, axis=1, kind="stable")
            list_ids, distances = (
                np.take_along_axis(array, order, 1) for array in (list_ids, distances)
            )
            is_near = distances <= config.replica_ratio * distances[:, :1]
            assigned_lists = list_ids[is_near].astype(np.int32)
            offsets = ragged.lengths_to_offsets(is_near.sum(1))
            matrix = to_matrix(batch["vector"], width)
            primary_centroids = to_original_space(
                broadcast_centroids.value[list_ids[:, 0]]
            )
            yield (
                batch.append_column(
                    "lists", ragged.to_list_array(assigned_lists, offsets)
                )
                .append_column(
                    "radius", np.linalg.norm(matrix - primary_centroids, axis=1)
                )
                .append_column("length", np.linalg.norm(matrix, axis=1))
            )

    vector_type = dict(vectors.dtypes)["vector"]
    schema = f"id bigint, vector {vector_type}, lists array<int>, radius double, length double"
    entries = materialize(
        vectors.select("id", "vector").mapInArrow(assign_lists, schema)
    )
    sizes, primary_counts, radii, max_norms = _compute_list_stats(entries, n_lists)
    shard_size = max(config.shard_bytes // (8 * max(width, 16)), 1)
    router = QueryRouter(
        graph, width, ragged.lengths_to_offsets(sizes), shard_size, config.max_replicas
    )
    primary_stats = PrimaryListStats(
        primary_counts, to_original_space(graph.centroids), radii, max_norms
    )
    return VectorIndex(router, entries.select("id", "vector", "lists"), primary_stats)


def _compute_list_stats(entries: DataFrame, n_lists: int) -> list[np.ndarray]:
    """Return each list's size and the count, max radius and max norm of its primary vectors."""
    postings = entries.selectExpr(
        "posexplode(lists) AS (place, list)", "radius", "length"
    )
    max_exprs = (
        expr(f"max(if(place = 0, {name}, 0))") for name in ("radius", "length")
    )
    stats = postings.groupBy("list").agg(
        count("*"), expr("count_if(place = 0)"), *max_exprs
    )
    list_ids, *columns = (column.to_numpy() for column in stats.toArrow().columns)
    return [np.bincount(list_ids, column, n_lists) for column in columns]
