r"""Regex-free pre-tokenization: split text into the pieces that byte-level BPE encodes separately.

The pieces are the matches of the standard split pattern for byte-level vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point has a character class, and each class defines a state transition function. Function
composition is associative, so a parallel prefix scan gives the state at every position. Detecting
a piece boundary then takes one table lookup by previous state, current class and next class.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache
from itertools import product

import numpy as np
import pyarrow.compute as pc

from tickloom.llm import codepoints

# ENDING is a single-letter contraction suffix. END is the terminator after each text.
Kind = IntEnum(
    "Kind", "END SPACE WHITE NUMBER OTHER QUOTE LETTER ENDING R_OR_V E L", start=0
)
# FRESH: a piece has just ended. QUOTE: a piece has begun with an apostrophe.
State = IntEnum(
    "State", "FRESH SPACE WHITE NUMBERS OTHERS LETTERS QUOTE QUOTE_RV QUOTE_L", start=0
)

_SPECIAL_KINDS = {" ": Kind.SPACE, "'": Kind.QUOTE, "e": Kind.E, "l": Kind.L}
_SPECIAL_KINDS |= dict.fromkeys("stmd", Kind.ENDING) | dict.fromkeys("rv", Kind.R_OR_V)
# Arrow treats these four separators as whitespace, but Unicode does not.
_SPECIAL_KINDS |= dict.fromkeys("\x1c\x1d\x1e\x1f", Kind.OTHER)

_RUN_STATES = {
    Kind.END: State.FRESH,
    Kind.SPACE: State.SPACE,
    Kind.WHITE: State.WHITE,
    Kind.NUMBER: State.NUMBERS,
    Kind.OTHER: State.OTHERS,
    Kind.QUOTE: State.OTHERS,
}
_CONTRACTIONS = {
    (State.QUOTE, Kind.ENDING): State.FRESH,
    (State.QUOTE, Kind.R_OR_V): State.QUOTE_RV,
    (State.QUOTE, Kind.L): State.QUOTE_L,
    (State.QUOTE_RV, Kind.E): State.FRESH,
    (State.QUOTE_L, Kind.L): State.FRESH,
}


def find_piece_starts(data: bytes) -> np.ndarray:
    """Return the byte offset of each piece in packed texts. Each text terminator is its own piece."""
    code_points, offsets = codepoints.decode(data)
    kinds = _kind_table().take(code_points)
    transitions, composition_table = _transition_functions()
    states = transitions[:, State.FRESH].take(
        _prefix_products(kinds, composition_table)
    )
    table_offsets = (np.roll(states, 1).astype(np.uint16) * len(Kind) + kinds) * len(
        Kind
    )
    return offsets[_start_table().take(table_offsets + np.roll(kinds, -1))]


def _next_state(state: State, kind: Kind) -> State:
    if kind == Kind.QUOTE and state not in (State.SPACE, State.OTHERS, State.QUOTE):
        return State.QUOTE
    return _CONTRACTIONS.get((state, kind), _RUN_STATES.get(kind, State.LETTERS))


def _starts_piece(state: State, kind: Kind, next_kind: Kind) -> bool:
    if kind == Kind.END:
        return True
    if kind in (Kind.SPACE, Kind.WHITE):
        is_last_before_text = next_kind not in (Kind.END, Kind.SPACE, Kind.WHITE)
        return is_last_before_text or state not in (State.SPACE, State.WHITE)
    if (state, kind) in _CONTRACTIONS:
        next_state = _CONTRACTIONS[state, kind]
        return (
            next_state != State.FRESH and (next_state, next_kind) not in _CONTRACTIONS
        )
    if state in (State.QUOTE, State.QUOTE_RV, State.QUOTE_L):
        state = State.OTHERS if state == State.QUOTE else State.LETTERS
    return state not in (State.SPACE, _RUN_STATES.get(kind, State.LETTERS))


def _prefix_products(elements: np.ndarray, composition_table: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan: compose adjacent pairs, recurse, then fill even positions."""
    if len(elements) < 2:
        return elements

    def compose(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return composition_table.ravel().take(
            first.astype(np.uint16) * len(composition_table) + second
        )

    products = elements.copy()
    products[1::2] = _prefix_products(
        compose(elements[:-1:2], elements[1::2]), composition_table
    )
    products[2::2] = compose(products[1:-1:2], elements[2::2])
    return products


@cache
def _transition_functions() -> tuple[np.ndarray, np.ndarray]:
    """Return all transition functions a text can produce, and their composition table.

    The functions for single character classes come first, in ``Kind`` order.
    """
    transitions = [tuple(_next_state(state, kind) for state in State) for kind in Kind]

    def compose(
        first: tuple[State, ...], second: tuple[State, ...]
    ) -> tuple[State, ...]:
        return tuple(second[state] for state in first)

    for prefix in transitions:
        extensions = dict.fromkeys(
            compose(prefix, step) for step in transitions[: len(Kind)]
        )
        transitions += [
            transition for transition in extensions if transition not in transitions
        ]
    composition_table = [
        [transitions.index(compose(a, b)) for b in transitions] for a in transitions
    ]
    return np.array(transitions, dtype=np.uint8), np.array(
        composition_table, dtype=np.uint8
    )


@cache
def _start_table() -> np.ndarray:
    return np.array([_starts_piece(*case) for case in product(State, Kind, Kind)])


@cache
def _kind_table() -> np.ndarray:
    kinds = np.full(codepoints.N_CODE_POINTS, Kind.OTHER, dtype=np.uint8)
    kinds[codepoints.property_table(pc.utf8_is_space)] = Kind.WHITE
    kinds[codepoints.property_table(pc.utf8_is_numeric)] = Kind.NUMBER
    kinds[codepoints.property_table(pc.utf8_is_alpha)] = Kind.LETTER
    kinds[list(map(ord, _SPECIAL_KINDS))] = list(_SPECIAL_KINDS.values())
    kinds[codepoints.END_CODE_POINT] = Kind.END
    return kinds
