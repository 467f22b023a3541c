"""Compile byte-level regular expressions into one minimal deterministic finite automaton (DFA).

Patterns may use literals, escapes, classes, groups, ``(?i:...)``, ``|``, ``?``, ``*``, ``+`` and
counted repetition. Anchors, lookaround, backreferences and lazy quantifiers are rejected.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tickloom.llm.lanes import run_in_lanes
from tickloom.llm.words import END

MAX_STATES = 50_000

_TOKEN = re.compile(
    rb"\(\?i?:|\{\d*,?\d*\}|\[\^?\]?(?:\\.|[^\]\\])*\]|\\x..|\\.|.", re.DOTALL
)
_UNSUPPORTED_SYNTAX = re.compile(rb"[?*+^$]|\{.+|\\[0-9ABZb]")
_QUANTIFIER = re.compile(rb"\{(\d*)(,?)(\d*)\}")
_QUANTIFIER_SHORTHANDS = {b"?": b"{0,1}", b"*": b"{0,}", b"+": b"{1,}"}

# Adds an NFA fragment that leads to the given next state, and returns the fragment's entry state.
_Fragment = Callable[[int], int]


@dataclass(frozen=True)
class Automaton:
    """A DFA with start state 0. Equivalent bytes share a column of ``transitions``."""

    columns: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    def states(self, data: bytes) -> np.ndarray:
        """Return the state after each byte."""
        table = self.transitions.ravel()
        width = self.transitions.shape[1]
        columns = np.frombuffer(data.translate(self.columns), np.uint8)
        start = np.zeros((), table.dtype)
        return run_in_lanes(
            lambda state, column: table.take(state * width + column), start, [columns]
        )

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if none exists."""
        state, end = 0, start
        transitions, is_accepting = self._as_lists
        for offset in range(start, len(data)):
            state = transitions[state][self.columns[data[offset]]]
            if state < 0:
                break
            if is_accepting[state]:
                end = offset + 1
        return end

    @cached_property
    def _as_lists(self) -> tuple[list[list[int]], list[bool]]:
        """Transitions and accepting flags as Python lists, with -1 for the dead state."""
        is_accepting = self.accepts.any(1)
        is_dead = ~is_accepting & (
            self.transitions.T == np.arange(len(is_accepting))
        ).all(0)
        transitions = np.where(is_dead[self.transitions], -1, self.transitions)
        return transitions.tolist(), is_accepting.tolist()


def compile_patterns(
    patterns: Sequence[str], anywhere: bool = False, backwards: bool = False
) -> Automaton:
    """Build a DFA in which ``accepts[state, i]`` is true when pattern i has just matched.

    Matches are anchored at the first byte unless ``anywhere`` is set. With ``backwards``, the DFA
    expects reversed input, so it accepts at the start of each match. Matches never include the
    terminator byte that ends each text in a packed buffer.
    """
    nfa = _NFA(backwards)
    final_states = [nfa.add() for _ in patterns]
    start = nfa.closure(
        nfa.parse(pattern)(final) for pattern, final in zip(patterns, final_states)
    )
    reads, columns = np.unique(np.array(nfa.reads).T, axis=0, return_inverse=True)
    states_by_byte_class = [
        frozenset(np.flatnonzero(states).tolist()) for states in reads
    ]

    subsets = [start]
    state_ids = {start: 0}
    transitions = []
    for subset in subsets:
        for matching_states in states_by_byte_class:
            reached = nfa.closure(
                nfa.targets[state][0] for state in subset & matching_states
            )
            reached |= start if anywhere else frozenset()
            if state_ids.setdefault(reached, len(subsets)) == len(subsets):
                subsets.append(reached)
            transitions.append(state_ids[reached])
        if len(subsets) > MAX_STATES:
            raise ValueError(
                f"the patterns need over {MAX_STATES} states; shorten counted repeats"
            )
    accepts = np.array(
        [[final in subset for final in final_states] for subset in subsets]
    )
    table = np.reshape(transitions, (len(subsets), len(states_by_byte_class)))
    return Automaton(bytes(columns.ravel().tolist()), *_minimise_dfa(table, accepts))


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise a DFA with Moore's algorithm, refining state equivalence classes until stable."""
    signatures, n_classes = accepts, 0
    while True:
        _, first_indices, classes = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(first_indices) == n_classes:
            representatives = np.sort(first_indices)
            renumbered = representatives.searchsorted(first_indices[classes]).astype(
                np.int32
            )
            return renumbered[transitions[representatives]], accepts[representatives]
        signatures = np.column_stack([classes, classes[transitions]])
        n_classes = len(first_indices)


class _NFA:
    """A Thompson NFA. Each state either consumes one byte from a set or has epsilon transitions."""

    def __init__(self, backwards: bool):
        self.backwards = backwards
        self.reads: list[list[bool]] = []
        self.targets: list[list[int]] = []
        self.forks: set[int] = set()

    def add(self, *targets: int, reads: list[bool] | None = None) -> int:
        if reads is None:
            self.forks.add(len(self.targets))
        self.reads.append(reads or [False] * 256)
        self.targets.append(list(targets))
        return len(self.targets) - 1

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        reached, pending = set(), list(states)
        while pending:
            if (state := pending.pop()) not in reached:
                reached.add(state)
                pending += self.targets[state] if state in self.forks else ()
        return frozenset(reached)

    def parse(self, pattern: str) -> _Fragment:
        compiled = re.compile(pattern.encode("ascii"))
        return self._choice(deque(_TOKEN.findall(compiled.pattern)), re.NOFLAG)

    def _choice(self, tokens: deque[bytes], flags: re.RegexFlag) -> _Fragment:
        branches: list[list[_Fragment]] = [[]]
        while tokens and (token := tokens.popleft()) != b")":
            if token == b"|":
                branches.append([])
                continue
            if token.startswith(b"("):
                fragment = self._choice(
                    tokens, re.IGNORECASE if token == b"(?i:" else flags
                )
            else:
                fragment = self._byte(token, flags)
            if tokens and (
                quantifier := _QUANTIFIER.fullmatch(
                    _QUANTIFIER_SHORTHANDS.get(tokens[0], tokens[0])
                )
            ):
                tokens.popleft()
                fragment = self._repeat(fragment, *quantifier.groups())
            branches[-1].append(fragment)
        return lambda next_state: self.add(
            *(self._chain(fragments, next_state) for fragments in branches)
        )

    def _byte(self, token: bytes, flags: re.RegexFlag) -> _Fragment:
        if _UNSUPPORTED_SYNTAX.fullmatch(token):
            raise ValueError(
                f"an automaton cannot express {token.decode()!r} as it is used here"
            )
        byte_pattern = re.compile(token, flags)
        reads = [
            byte not in END and bool(byte_pattern.fullmatch(bytes([byte])))
            for byte in range(256)
        ]
        return lambda next_state: self.add(next_state, reads=reads)

    def _repeat(
        self, fragment: _Fragment, min_count: bytes, comma: bytes, max_count: bytes
    ) -> _Fragment:
        def build(next_state: int) -> int:
            tail_state = self.add(next_state)
            if comma and not max_count:
                self.targets[tail_state].append(fragment(tail_state))
            for _ in range(int(min_count or 0), int(max_count or 0)):
                tail_state = self.add(next_state, fragment(tail_state))
            return self._chain([fragment] * int(min_count or 0), tail_state)

        return build

    def _chain(self, fragments: list[_Fragment], next_state: int) -> int:
        for fragment in fragments if self.backwards else reversed(fragments):
            next_state = fragment(next_state)
        return next_state
