"""Vectorized evaluation of a sequential recurrence over a long input."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

LANE_LENGTH = 128


def run_in_lanes(
    step: Callable[..., np.ndarray], initial: np.ndarray, inputs: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the states ``s[i] = step(s[i - 1], *inputs[i])``, exactly as a sequential loop would.

    The input is split into lanes that run in lockstep, each starting speculatively at ``initial``.
    A mispredicted lane is recomputed only until it converges with its previous states. This is fast
    for a recurrence with short memory; others are slower but still correct. ``step`` takes and
    returns one row per lane.
    """
    length = len(inputs[0])
    n_lanes = -(-length // LANE_LENGTH)
    columns = [_reshape_to_lanes(values, n_lanes) for values in inputs]
    start_states = np.repeat(initial[None], n_lanes, axis=0)
    states = np.empty((LANE_LENGTH, *start_states.shape), dtype=initial.dtype)
    state = start_states
    for position in range(LANE_LENGTH):
        states[position] = state = step(
            state, *(column[position] for column in columns)
        )

    lookahead, frontier = 1, 0
    while len(
        stale := 1 + np.flatnonzero(_states_differ(states[-1, :-1], start_states[1:]))
    ):
        # Speculate further ahead when a state persists across lanes, as in a long run of spaces.
        lookahead = 2 * lookahead if stale[0] == frontier else 1
        frontier = min(stale[0] + lookahead, n_lanes)
        lanes = np.concatenate(
            [np.arange(stale[0], frontier), stale[stale >= frontier]]
        )
        start_states[lanes] = state = states[
            -1, np.where(lanes < frontier, stale[0], lanes) - 1
        ]
        for position in range(LANE_LENGTH):
            state = step(state, *(column[position, lanes] for column in columns))
            changed = _states_differ(state, states[position, lanes])
            lanes, state = lanes[changed], state[changed]
            if not len(lanes):
                break
            states[position, lanes] = state
    return states.swapaxes(0, 1).reshape(-1, *initial.shape)[:length]


def _reshape_to_lanes(values: np.ndarray, n_lanes: int) -> np.ndarray:
    padded = np.zeros((n_lanes * LANE_LENGTH, *values.shape[1:]), dtype=values.dtype)
    padded[: len(values)] = values
    return padded.reshape(n_lanes, LANE_LENGTH, *values.shape[1:]).swapaxes(0, 1).copy()


def _states_differ(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left != right).any(axis=tuple(range(1, left.ndim)))
