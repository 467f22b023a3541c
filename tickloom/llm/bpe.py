"""Byte-level BPE encoding and decoding with a given table of ranks."""

from __future__ import annotations

import base64
import heapq
from array import array
from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tickloom.llm import ragged
from tickloom.llm.batches import distribute_library, slice_by_size, with_text_results
from tickloom.llm.pretokenize import find_piece_starts
from tickloom.llm.words import END, pack

MAX_RANK_FILE_BYTES = 64 << 20

# Each Python worker remembers the ids of this many pieces, if they are short.
_MAX_CACHED_PIECES = 500_000
_MAX_CACHED_BYTES = 64


class Vocabulary:
    """Tokens with their ranks. A token's rank is both its id and its turn in merging."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        self.ranks = dict(ranks)
        self._cache: dict[bytes, bytes] = {}

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Read lines of a base64 token and its rank. Executors need no access to the file."""
        if Path(path).stat().st_size > MAX_RANK_FILE_BYTES:
            raise ValueError(f"{path} is too large to broadcast")
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @cached_property
    def tokens(self) -> pa.Array:
        """The bytes of each id; null where no token has it."""
        by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(by_rank.get, range(max(by_rank) + 1)), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, text_bounds = pack(texts)
        piece_bounds = np.append(find_piece_starts(data), len(data))
        pieces = ragged.to_binary_array(data, piece_bounds).dictionary_encode()
        known = self._cache.get
        merged = [
            known(piece) or self._learn(piece)
            for piece in pieces.dictionary.to_numpy(False)
        ]

        n_ids = np.fromiter(map(len, merged), np.int64, len(merged)) // 4
        distinct = np.frombuffer(b"".join(merged), np.intc)
        by_piece = ragged.to_list_array(
            distinct, ragged.lengths_to_offsets(n_ids)
        ).take(pieces.indices)
        bounds = by_piece.offsets.to_numpy()[piece_bounds.searchsorted(text_bounds)]
        return ragged.to_list_array(by_piece.flatten(), bounds)

    def offsets(self, id_lists: pa.ListArray) -> pa.ListArray:
        bounds = ragged.lengths_to_offsets(id_lists.value_lengths())
        starts = ragged.lengths_to_offsets(self._token_lengths.take(id_lists.flatten()))
        offsets = starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))
        return ragged.to_list_array(offsets.astype(np.int32), bounds)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten()
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(is_known, ids, None))
        bounds = ragged.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return pc.binary_join(ragged.to_list_array(tokens, bounds), b"")

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return pc.binary_length(self.tokens).fill_null(0).to_numpy()

    def _learn(self, piece: bytes) -> bytes:
        """The packed ids of a piece that is not in the cache."""
        if piece == END:
            return b""
        ids = array(
            "i", [self.ranks[piece]] if piece in self.ranks else self._merge(piece)
        )
        if len(self._cache) >= _MAX_CACHED_PIECES:
            self._cache.clear()
        if len(piece) <= _MAX_CACHED_BYTES:
            self._cache[piece] = ids.tobytes()
        return ids.tobytes()

    def _merge(self, piece: bytes) -> Iterator[int]:
        """Join the neighbours that make the lowest rank, leftmost first, until none make a token.

        A heap of pairs keeps this at n log n, as a piece may be megabytes long.
        """
        rank_of, size = self.ranks.get, len(piece)
        ends = [*range(1, size + 1), 0]
        previous = list(range(-1, size))
        pairs = (
            (rank_of(piece[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        )
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], previous[end] = end, 0, start
            if start and (rank := rank_of(piece[previous[start] : end])) is not None:
                heapq.heappush(heap, (rank, previous[start], end))
            if end < size and (rank := rank_of(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, ends[end]))
        return (rank_of(piece[start:end]) for start, end in enumerate(ends) if end)


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("token_ids", "token_offsets"),
    text: str = "text",
) -> DataFrame:
    """Encode each text, without special tokens, and add the chosen ``outputs``.

    token_ids      the ids
    token_offsets  the byte of the text at which each token starts
    packed_ids     the ids as little-endian unsigned 32-bit integers, as training shards hold them
    decoded        the ids decoded again, to check the round trip without a second pass

    All are empty for a null or empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        id_lists = shared.value.encode(texts)
        return {name: _OUTPUTS[name][1](shared.value, id_lists) for name in outputs}

    schema = ", ".join(f"{name} {_OUTPUTS[name][0]}" for name in outputs)
    return with_text_results(docs, text, encode, schema)


def decode_tokens(
    rows: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids"
) -> DataFrame:
    """Add ``decoded``, the bytes that stored ids stand for.

    It is binary because a run of tokens may end inside a character. A null array decodes to no
    bytes, and one that holds a null or an unknown id to null.
    """
    distribute_library(rows.sparkSession)
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for part in slice_by_size(
                4 * id_lists.value_lengths().fill_null(0).to_numpy()
            ):
                yield shared.value.decode(id_lists[part])

    return rows.withColumn("decoded", decode(ids))


def _pack_token_ids(id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().to_numpy().astype("<u4")
    return ragged.to_binary_array(
        ids, 4 * ragged.lengths_to_offsets(id_lists.value_lengths())
    ).cast(pa.binary())


# Each output's type, and how it follows from the vocabulary and the lists of ids.
_OUTPUTS = {
    "token_ids": ("array<int>", lambda _, id_lists: id_lists),
    "token_offsets": ("array<int>", Vocabulary.offsets),
    "packed_ids": ("binary", lambda _, id_lists: _pack_token_ids(id_lists)),
    "decoded": ("binary", Vocabulary.decode),
}
