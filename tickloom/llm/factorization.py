"""A second-order factorization machine (Rendle, 2010) over binary hashed-term features.

A text's logit is the sum of a bias, a weight for each of its terms, and the inner product of the
factor vectors for each pair of its terms. The pairwise sum takes time linear in the number of
terms. It is normalized by text size, since long texts have many chance co-occurrences.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickloom.llm import ragged
from tickloom.llm.terms import TermCounts

_BATCH_SIZE = 256
# Relevance floor, so a term with no signal of its own can still contribute to interactions.
_MIN_RELEVANCE = 0.01
# Term-label association up to this many standard deviations is treated as noise.
_NOISE_STDDEVS = 4


@dataclass(frozen=True)
class TrainingConfig:
    """``max_terms`` buckets are selected as features: half by relevance, the rest by frequency.

    Each step masks a ``dropout`` fraction of every text's terms (Wager et al., 2013). Otherwise,
    co-occurring terms would split their weight and none would be sufficient on its own.
    """

    max_terms: int = 4096
    rank: int = 8
    steps: int = 300
    learning_rate: float = 0.5
    weight_penalty: float = 0.002
    factor_penalty: float = 1.0
    dropout: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """``slots`` maps each bucket to its row in the other arrays, or to -1 if not selected."""

    slots: np.ndarray
    relevance: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: TermCounts,
        labels: np.ndarray,
        n_buckets: int,
        config: TrainingConfig,
    ) -> FactorizationMachine:
        """Minimize the L2-regularized logistic loss with Adam. Supports soft labels in [0, 1]."""
        rng = np.random.default_rng(config.seed)
        selected, relevance = _select_terms(
            examples, labels, n_buckets, config.max_terms
        )
        slots = np.full(n_buckets, -1, dtype=np.int32)
        slots[selected] = np.arange(len(selected))
        prior = np.log([(labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)])
        factors = rng.normal(0, 0.1, (len(selected), config.rank))
        model = cls(slots, relevance, prior, np.zeros(len(selected)), factors)

        parameters = (model.bias, model.weights, model.factors)
        penalties = (0.0, config.weight_penalty, config.factor_penalty)
        moments = [np.zeros((2, *param.shape)) for param in parameters]
        for step in range(1, config.steps + 1 if len(labels) else 0):
            batch = rng.choice(
                len(labels), min(_BATCH_SIZE, len(labels)), replace=False
            )
            features = model._presence(examples.take(batch), np.float32)
            features *= rng.random(features.shape, np.float32) >= config.dropout
            grads = model._gradients(features, labels[batch])
            lr = config.learning_rate * (1 - step / (config.steps + 1))
            for param, grad, penalty, moment in zip(
                parameters, grads, penalties, moments
            ):
                param -= lr * _adam_step(
                    moment, grad + penalty / len(labels) * param, step
                )
        return model

    def probabilities(self, texts: TermCounts) -> np.ndarray:
        batches = np.split(
            np.arange(len(texts)), range(_BATCH_SIZE, len(texts), _BATCH_SIZE)
        )
        logits = [
            self._forward(self._presence(texts.take(idx), np.float64))[0]
            for idx in batches
        ]
        # Round off noise from summation order, which depends on a text's position in its batch.
        return _sigmoid(np.concatenate(logits)).round(9)

    def _presence(self, texts: TermCounts, dtype: type) -> np.ndarray:
        features = np.zeros((len(texts), len(self.weights) + 1), dtype=dtype)
        features[ragged.owners(texts.bounds), self.slots[texts.buckets]] = 1
        return features[:, :-1]

    def _forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logit, factor vector sum and size normalizer for each text."""
        factors = self.factors * self.relevance[:, None]
        per_term = [
            self.weights * self.relevance,
            (factors**2).sum(1),
            self.relevance**2,
            factors,
        ]
        totals = features @ np.column_stack(per_term).astype(features.dtype)
        (linear, sum_of_squares, norm), factor_sums = totals[:, :3].T, totals[:, 3:]
        norm = norm + _MIN_RELEVANCE**2
        interactions = ((factor_sums**2).sum(1) - sum_of_squares) / (2 * norm)
        return self.bias + linear + interactions, factor_sums, norm

    def _gradients(
        self, features: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        logits, factor_sums, norm = self._forward(features)
        errors = (_sigmoid(logits) - labels) / len(labels)
        per_text = np.column_stack(
            [errors, errors / norm, factor_sums * (errors / norm)[:, None]]
        )
        totals = (per_text.astype(np.float32).T @ features).T
        relevance = self.relevance[:, None]
        factor_grads = relevance * (
            totals[:, 2:] - totals[:, 1:2] * relevance * self.factors
        )
        return errors.sum(keepdims=True), totals[:, 0] * self.relevance, factor_grads


def _select_terms(
    examples: TermCounts, labels: np.ndarray, n_buckets: int, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return selected buckets and their relevance: noise-adjusted association with either label."""
    doc_freq, n_positive = np.zeros((2, n_buckets))
    for label, buckets in zip(
        labels, np.split(examples.buckets, examples.bounds[1:-1])
    ):
        doc_freq[buckets] += 1
        n_positive[buckets] += label
    candidates = np.flatnonzero(doc_freq > 1)
    doc_freq = doc_freq[candidates]
    n_positive = n_positive[candidates]
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    residual = n_positive - base_rate * doc_freq
    stddev = np.sqrt(base_rate * (1 - base_rate) * doc_freq)
    relevance = np.maximum(np.abs(residual) - _NOISE_STDDEVS * stddev, 0) / (
        doc_freq + 2
    )

    most_relevant = np.argsort(-relevance, kind="stable")[: max_terms // 2]
    priority = doc_freq.copy()
    priority[most_relevant[relevance[most_relevant] > 0]] = np.inf
    selected = np.argsort(-priority, kind="stable")[:max_terms]
    return candidates[selected], np.maximum(relevance[selected], _MIN_RELEVANCE)


def _adam_step(moments: np.ndarray, grad: np.ndarray, step: int) -> np.ndarray:
    """Update the first and second moment estimates in place and return the step to subtract.

    The maximum second moment scales the whole array, so low-relevance terms also learn slowly.
    """
    moments[0] += 0.1 * (grad - moments[0])
    moments[1] += 0.05 * (grad**2 - moments[1])
    scale = np.sqrt(moments[1].max(initial=0) / (1 - 0.95**step))
    return moments[0] / (1 - 0.9**step) / (scale + 1e-12)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
