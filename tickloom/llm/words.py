"""Vectorized word tokenization of UTF-8 texts, and hashing of words and n-grams."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickloom.llm import ragged

# This byte never occurs in valid UTF-8, so it can terminate each text in a packed buffer.
END = b"\xff"

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64
)


def pack(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each terminated by ``END``, and return the buffer and text offsets."""
    values = texts.to_pylist()
    return END.join([*values, b""]), ragged.lengths_to_offsets(
        [len(value) + 1 for value in values]
    )


def code_point_offsets(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Count the code points between each pair of start and end byte offsets."""
    if not ends.size:
        return ends
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    return (
        ends
        - starts
        - (continuations.searchsorted(ends) - continuations.searchsorted(starts))
    )


def build_byte_class_table(byte_values: Iterable[int]) -> bytes:
    """Build a translation table mapping the given bytes (except ``END``) to 1 and others to 0."""
    byte_class = set(byte_values) - set(END)
    return bytes(byte in byte_class for byte in range(256))


NOT_SPACE = build_byte_class_table(
    byte for byte in range(256) if not bytes([byte]).isspace()
)
ALPHANUMERIC = build_byte_class_table(
    byte for byte in range(256) if byte > 127 or bytes([byte]).isalnum()
)
PUNCTUATION = build_byte_class_table(
    byte for byte in range(128) if NOT_SPACE[byte] and not ALPHANUMERIC[byte]
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored as byte ranges in one ASCII-lowercased buffer."""

    data: bytes
    text_starts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, byte_class_table: bytes) -> TokenizedTexts:
        """Tokenize texts into maximal runs of the bytes marked in ``byte_class_table``."""
        data, text_starts = pack(texts)
        is_word_byte = np.frombuffer(data.translate(byte_class_table), dtype=bool)
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts = np.ascontiguousarray(edges[::2])
        bounds = starts.searchsorted(text_starts)
        return cls(data.lower(), text_starts, starts, edges[1::2] - starts, bounds)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        return hash_ranges(self.data, self.starts, self.lengths)

    def spellings(self) -> pa.Array:
        word_bytes = np.frombuffer(self.data, np.uint8)[
            ragged.concat_ranges(self.starts, self.lengths)
        ]
        return ragged.to_binary_array(
            word_bytes, ragged.lengths_to_offsets(self.lengths)
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_1
    values = (values ^ values >> 27) * _MIX_2
    return values ^ values >> 31


def hash_ranges(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading it in eight-byte chunks."""
    chunks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_ranges = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_ranges] - 1) // 8
    indices = np.repeat(long_ranges, n_tail_chunks)
    offsets = 8 * ragged.concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        chunks[starts[indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[indices] - offsets, 8)]
    )
    np.add.at(hashes, indices, mix64(mix64(tail_chunks) + offsets.astype(np.uint64)))
    return mix64(hashes + lengths.astype(np.uint64) * _GOLDEN)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window ``hashes[i : i + width]``."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= _GOLDEN
        combined += hashes[shift : shift + n_windows]
    return combined
