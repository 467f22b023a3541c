"""Vector validation and exact top-k inner-product search over blocks of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.llm import ragged

_CELLS_PER_BLOCK = 1 << 21


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return ``(id, vector)`` rows, dropping null ids and null, all-zero or non-finite vectors.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors_df = df.select(
        col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    valid_df = vectors_df.filter("""id IS NOT NULL AND exists(vector, x -> x != 0)
        AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))""")
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, truncating or zero-padding each row to ``width``."""
    vectors = pa.chunked_array(vectors).combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


class TopKAccumulator:
    """Tracks each query's top ``k`` candidates by inner product, breaking ties by smallest id.

    Candidates that score below the query's ``min_score`` by more than the rounding tolerance are
    skipped.
    """

    def __init__(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        ids: np.ndarray,
        k: int,
        min_score: np.ndarray | float = -np.inf,
    ):
        self.queries = queries
        self.candidates = candidates
        self.ids = ids
        self.k = k
        self.query = self.candidate = np.empty(0, dtype=np.int64)
        self.score = np.empty(0)
        self._floor = np.full(len(queries), min_score)
        # Rounding in a matrix product varies by position, so near ties are kept and rescored.
        self._slack = 1e-12 * np.abs(queries).sum(1) * np.abs(candidates).max(initial=0)
        self._pending: list[np.ndarray] = []
        self._n_pending = 0

    def compare(self, query_idx: np.ndarray, candidate_slice: slice) -> None:
        """Score the queries at ``query_idx`` against a slice of the candidates, in batches."""
        block = self.candidates[candidate_slice]
        batch_size = max(_CELLS_PER_BLOCK // len(block), 1)
        for rows in np.split(query_idx, range(batch_size, len(query_idx), batch_size)):
            scores = self.queries[rows] @ block.T
            has_match = scores.max(1) >= self._floor[rows] - self._slack[rows]
            rows, scores = rows[has_match], scores[has_match]
            if len(block) >= self.k:
                kth_scores = np.partition(scores, -self.k, axis=1)[:, -self.k]
                self._floor[rows] = np.maximum(self._floor[rows], kth_scores)
            row_idx, col_idx = np.nonzero(
                scores >= (self._floor[rows] - self._slack[rows])[:, None]
            )
            self._pending.append(
                np.stack([rows[row_idx], candidate_slice.start + col_idx])
            )
            self._n_pending += len(row_idx)
            if self._n_pending > 2 * self.k * len(self.queries):
                self.settle()

    def settle(self) -> TopKAccumulator:
        """Rescore the pending pairs and merge them into the top ``k``.

        Dimensions are summed from left to right, so scores are bit-identical across tasks.
        """
        query_idx, candidate_idx = np.concatenate(
            [np.empty((2, 0), np.int64), *self._pending], axis=1
        )
        scores, self._pending, self._n_pending = np.zeros(len(query_idx)), [], 0
        for query_values, candidate_values in zip(self.queries.T, self.candidates.T):
            scores += query_values[query_idx] * candidate_values[candidate_idx]
        query_idx = np.append(self.query, query_idx)
        candidate_idx = np.append(self.candidate, candidate_idx)
        scores = np.append(self.score, scores)

        order = np.lexsort((self.ids[candidate_idx], -scores, query_idx))
        order = order[
            ragged.find_run_starts(query_idx[order], self.ids[candidate_idx[order]])
        ]
        rank = np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order])
        top_idx = order[rank < self.k]
        kth_idx = order[rank == self.k - 1]
        self._floor[query_idx[kth_idx]] = scores[kth_idx]
        self.query, self.candidate, self.score = (
            query_idx[top_idx],
            candidate_idx[top_idx],
            scores[top_idx],
        )
        return self
