"""Text quality scoring by weighted k-nearest-neighbour voting over labelled examples.

Texts are encoded as TF-IDF vectors of hashed terms: words, punctuation, word shapes and word repeat
distances. These are projected onto the leading singular vectors of the labelled texts (latent
semantic analysis). The labelled vectors are broadcast, and documents are compared with all of them
by brute force, one block at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import ragged
from tickloom.llm.batches import (
    distribute_library,
    slice_texts,
    text_bytes,
    with_text_results,
)
from tickloom.llm.examples import SampleLimits, sample_labelled_terms
from tickloom.llm.terms import TermCounts
from tickloom.llm.words import (
    ALPHANUMERIC,
    NOT_SPACE,
    PUNCTUATION,
    TokenizedTexts,
    hash_ranges,
    mix64,
    pack,
)

QUALITY_THRESHOLD = 0.7

_N_BUCKETS = 1 << 15
_BLOCK_ROWS = 128
_POWER_ITERATIONS = 2
_CHAR_SHAPE_TABLE = bytes.maketrans(
    bytes(
        [
            *range(ord("A"), ord("Z") + 1),
            *range(ord("a"), ord("z") + 1),
            *range(128, 256),
        ]
    )
    + b"0123456789",
    b"A" * 26 + b"a" * (26 + 128) + b"0" * 10,
)


@dataclass(frozen=True)
class QualityModel:
    """A nearest-neighbour quality model.

    ``basis`` projects term weights into the latent space, and ``vectors`` holds the L2-normalised
    embeddings of the labelled examples.
    """

    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _normalise_rows(_matmul(_extract_terms(texts), self.basis))

    def vote(self, vectors: np.ndarray, n_neighbours: int) -> np.ndarray:
        """Return the mean label of each vector's nearest neighbours, weighted by cosine similarity."""
        if not len(self.labels):
            return np.zeros(len(vectors))
        # Round away summation-order differences so identical neighbours tie regardless of position.
        similarities = (vectors @ self.vectors.T).astype(np.float32)
        kth_index = max(len(self.labels) - n_neighbours, 0)
        thresholds = np.maximum(
            np.partition(similarities, kth_index, axis=1)[:, kth_index], 1e-6
        )
        query_indices, neighbour_indices = np.divmod(
            np.flatnonzero(similarities >= thresholds[:, None]), len(self.labels)
        )
        weights = similarities[query_indices, neighbour_indices]
        positive_votes = np.bincount(
            query_indices, weights * self.labels[neighbour_indices], len(vectors)
        )
        return positive_votes / np.maximum(
            np.bincount(query_indices, weights, len(vectors)), 1e-12
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    bound: SampleLimits = SampleLimits(),
    n_dimensions: int = 64,
) -> QualityModel:
    """Fit a model by computing IDF over all ``docs`` and embedding a bounded labelled sample."""
    idf = _inverse_document_frequencies(docs)
    examples, example_labels = sample_labelled_terms(
        docs, labels, label_column, _extract_terms, bound
    )
    basis = idf[:, None] * _singular_vectors(examples, idf, n_dimensions)
    return QualityModel(
        basis, _normalise_rows(_matmul(examples, basis)), example_labels
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    n_neighbours: int = 10,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``score`` column from 0 to 1: the similarity-weighted fraction of positive neighbours.

    All neighbours tied at the cutoff are included. Null texts, empty texts and texts with no
    similar labelled example score 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        blocks = np.split(
            broadcast_model.value.embed(texts),
            range(_BLOCK_ROWS, len(texts), _BLOCK_ROWS),
        )
        return {
            "score": np.concatenate(
                [broadcast_model.value.vote(block, n_neighbours) for block in blocks]
            )
        }

    return with_text_results(docs, text_column, score_batch, "score double")


def _extract_terms(texts: pa.Array) -> TermCounts:
    words = TokenizedTexts.split(texts, ALPHANUMERIC)
    punctuation = TokenizedTexts.split(texts, PUNCTUATION)
    tokens = TokenizedTexts.split(texts, NOT_SPACE)
    shape_hashes = ~hash_ranges(
        pack(texts)[0].translate(_CHAR_SHAPE_TABLE), tokens.starts, tokens.lengths
    )
    word_hashes = words.hashes()
    distances = _repeat_distances(word_hashes, words.bounds)
    # Count each word once per text. Repeats are counted by distance, regardless of the word.
    first_occurrences = np.flatnonzero(distances == 0)
    term_groups = [
        (word_hashes[first_occurrences], first_occurrences.searchsorted(words.bounds)),
        (mix64(np.frexp(distances)[1].astype(np.uint64)), words.bounds),
        (punctuation.hashes(), punctuation.bounds),
        (shape_hashes, tokens.bounds),
    ]
    return TermCounts.count(term_groups, _N_BUCKETS)


def _repeat_distances(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the distance in words to each word's previous occurrence in its text, or 0 if none."""
    text_word_keys = mix64(hashes + ragged.owners(offsets).astype(np.uint64)) >> 32
    sorted_keys = np.sort(
        text_word_keys << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    distances = np.zeros(len(hashes))
    positions = sorted_keys.astype(np.uint32)
    distances[positions[1:]] = np.diff(positions) * (np.diff(sorted_keys >> 32) == 0)
    return distances


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed IDF of each hash bucket.

    Each task accumulates counts in a fixed-size array whose extra last element counts documents.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for batch_slice in slice_texts(batch["text"]):
                counts[:-1] += np.bincount(
                    _extract_terms(batch["text"][batch_slice]).buckets, None, _N_BUCKETS
                )
        yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})

    distribute_library(docs.sparkSession)
    partial_counts = docs.select(text_bytes("text").alias("text")).mapInArrow(
        count_partition, "cell long, n long"
    )
    merged_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.bincount(
        merged_counts["cell"].to_numpy(), merged_counts["n"].to_numpy(), _N_BUCKETS + 1
    )
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def _singular_vectors(
    examples: TermCounts, idf: np.ndarray, n_dimensions: int
) -> np.ndarray:
    """Return the leading right singular vectors of the row-normalised TF-IDF matrix.

    Uses randomised subspace iteration.
    """
    norms = [
        np.linalg.norm(weights * idf[buckets]) for buckets, weights in _rows(examples)
    ]
    scale = 1 / np.maximum(norms, 1e-12)[:, None]
    left = np.random.default_rng(0).standard_normal((len(examples), n_dimensions + 8))
    for _ in range(_POWER_ITERATIONS + 1):
        right = idf[:, None] * _transposed_matmul(
            examples, scale * np.linalg.qr(left).Q
        )
        left = scale * _matmul(examples, idf[:, None] * right)
    vectors, values, _ = np.linalg.svd(right, full_matrices=False)
    return np.ascontiguousarray(
        vectors[:, : min(n_dimensions, np.count_nonzero(values > 1e-9))]
    )


def _rows(terms: TermCounts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    weights = np.sqrt(terms.counts)
    for start, end in zip(terms.bounds, terms.bounds[1:]):
        yield terms.buckets[start:end], weights[start:end]


def _matmul(terms: TermCounts, matrix: np.ndarray) -> np.ndarray:
    products = [weights @ matrix[buckets] for buckets, weights in _rows(terms)]
    return np.reshape(products, (len(terms), matrix.shape[1]))


def _transposed_matmul(terms: TermCounts, matrix: np.ndarray) -> np.ndarray:
    product = np.zeros((_N_BUCKETS, matrix.shape[1]))
    for (buckets, weights), row in zip(_rows(terms), matrix):
        product[buckets] += np.outer(weights, row)
    return product


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
