"""Word shingling and exact Jaccard similarity within a small batch of texts.

Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``width`` consecutive words.
A shorter text produces one shingle, and a text without words produces none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tickloom.llm import ragged
from tickloom.llm.words import NOT_SPACE, TokenizedTexts, window_hashes

_COLUMNS_PER_PRODUCT = 2048


def hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's shingle set as sorted, distinct 64-bit hashes."""
    words = TokenizedTexts.split(texts, NOT_SPACE)
    padded, starts, offsets = _pad_for_shingling(words.hashes(), words, width)
    hashes_by_text = np.split(window_hashes(padded, width)[starts], offsets[1:-1])
    return [
        hashes[ragged.find_run_starts(hashes)]
        for hashes in map(np.sort, hashes_by_text)
    ]


def compute_jaccard_adjacency(
    texts: pa.Array, width: int, min_percent: int
) -> np.ndarray:
    """Return a boolean matrix of text pairs with at least ``min_percent`` percent Jaccard similarity.

    Shingles are compared exactly rather than by hash.
    """
    shingle_ids, text_indices = _encode_shingles(texts, width)
    set_sizes = np.bincount(text_indices, minlength=len(texts))
    is_shared = np.bincount(shingle_ids) > 1
    column_indices = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    text_indices = text_indices[is_shared[shingle_ids]]

    n_columns = np.count_nonzero(is_shared)
    intersections = np.zeros((len(texts), len(texts)))
    for start in range(0, n_columns, _COLUMNS_PER_PRODUCT):
        block = slice(
            *column_indices.searchsorted([start, start + _COLUMNS_PER_PRODUCT])
        )
        incidence = np.zeros(
            (len(texts), min(_COLUMNS_PER_PRODUCT, n_columns - start)), np.float32
        )
        incidence[text_indices[block], column_indices[block] - start] = 1
        intersections += incidence @ incidence.T
    scaled_sizes = min_percent * set_sizes
    return (intersections > 0) & (
        (100 + min_percent) * intersections >= scaled_sizes[:, None] + scaled_sizes
    )


def _encode_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, distinct ``(shingle id, text index)`` pairs. Shingle ids are collision-free."""
    words = TokenizedTexts.split(texts, NOT_SPACE)
    padded, starts, offsets = _pad_for_shingling(
        _dictionary_encode(words.spellings()) + 1, words, width
    )
    shingle_ids = padded[starts]
    for shift in range(1, width):
        shingle_ids = _dictionary_encode(
            pa.array(shingle_ids << 32 | padded[starts + shift])
        )
    pair_keys = np.sort(shingle_ids * len(texts) + ragged.owners(offsets))
    return np.divmod(pair_keys[ragged.find_run_starts(pair_keys)], len(texts))


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _pad_for_shingling(
    values: np.ndarray, words: TokenizedTexts, width: int
) -> tuple[np.ndarray, ...]:
    """Zero-pad short texts and return the word values, shingle starts and per-text shingle offsets."""
    padded_lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    offsets = ragged.lengths_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1], dtype=values.dtype)
    padded[ragged.concat_ranges(offsets[:-1], words.counts)] = values
    n_shingles = np.maximum(padded_lengths - width + 1, 0)
    return (
        padded,
        ragged.concat_ranges(offsets[:-1], n_shingles),
        ragged.lengths_to_offsets(n_shingles),
    )
