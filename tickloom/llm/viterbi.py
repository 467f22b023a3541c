"""Viterbi decoding with a constant transition penalty for every label change."""

from __future__ import annotations

import numpy as np

from tickloom.llm.lanes import run_in_lanes


def viterbi_decode(scores: np.ndarray, offsets: np.ndarray, penalty: int) -> np.ndarray:
    """Return a label for each row of the integer ``scores``, with sequences split at ``offsets``.

    Maximizes the total score minus ``penalty`` per label change. Ties go to the lower label.
    """
    transition_costs = np.full(len(scores) + 1, penalty, dtype=scores.dtype)
    transition_costs[offsets] = 0

    def forward_step(
        prev_scores: np.ndarray, emission: np.ndarray, cost: np.ndarray
    ) -> np.ndarray:
        totals = np.maximum(prev_scores, -cost[:, None]) + emission
        return totals - totals.max(1, keepdims=True)

    def backtrack_step(next_label: np.ndarray, position: np.ndarray) -> np.ndarray:
        keeps_label = (
            relative_scores[position, next_label] > -transition_costs[position + 1]
        )
        return np.where(keeps_label, next_label, best_labels[position])

    initial_scores = np.zeros(scores.shape[1], scores.dtype)
    # Score of the best path ending in each label, relative to the best path overall.
    relative_scores = run_in_lanes(
        forward_step, initial_scores, [scores, transition_costs[:-1]]
    )
    best_labels = relative_scores.argmax(1)
    return run_in_lanes(
        backtrack_step, np.zeros((), np.int64), [np.arange(len(scores))[::-1]]
    )[::-1]
