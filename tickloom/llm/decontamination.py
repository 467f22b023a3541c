"""Detect and remove benchmark contamination in training text.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores
case, punctuation and spacing. A window is an n-gram of ``width`` consecutive words of an item, or
the entire item if it is shorter. All window hashes are broadcast, every document window is looked
up, and each match is verified word by word. Documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tickloom.llm import ragged
from tickloom.llm.batches import temp_column_name, text_bytes, with_text_results
from tickloom.llm.spans import replace_spans
from tickloom.llm.words import (
    ALPHANUMERIC,
    TokenizedTexts,
    code_point_offsets,
    window_hashes,
)
from tickloom.storage.scratch import materialize

WINDOW_WORDS = 10
# Maximum benchmark text indexed per pass. The index takes about eight times as much memory.
MAX_INDEXED_BYTES = 16 << 20

_PASSAGE = "struct<first_word bigint, end_word bigint, start bigint, end bigint>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    max_indexed_bytes: int = MAX_INDEXED_BYTES,
) -> DataFrame:
    """Add columns describing the overlap of ``text`` with ``benchmark`` rows ``(item_id, text)``.

    n_words   word count; 0 for null text
    n_hit     number of words covered by at least one matching window
    items     ids of the matched items, as sorted distinct strings
    passages  ``(first_word, end_word, start, end)`` in words and code points, ends exclusive

    Items without words never match. An item with a null id counts toward ``n_hit`` but is not
    listed. A benchmark over ``max_indexed_bytes`` takes multiple passes and gives the same counts.
    """
    hits_col = temp_column_name()
    hits_df = _with_hits(docs, benchmark, width, max_indexed_bytes, hits_col)
    n_hit = f"""aggregate({hits_col}.passages, named_struct('n', 0L, 'done', 0L),
        (so_far, next) -> named_struct(
            'n', so_far.n + greatest(next.end_word - greatest(next.first_word, so_far.done), 0),
            'done', greatest(so_far.done, next.end_word))).n"""
    fields = {field: col(hits_col)[field] for field in ("n_words", "items", "passages")}
    return hits_df.withColumns({**fields, "n_hit": expr(n_hit)}).drop(hits_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows whose text contains any benchmark window, leaving the rest unchanged."""
    hits_col = temp_column_name()
    hits_df = _with_hits(docs, benchmark, width, MAX_INDEXED_BYTES, hits_col)
    return hits_df.filter(F.size(col(hits_col).passages) == 0).drop(hits_col)


def redact_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    replacement: str = "[...]",
) -> DataFrame:
    """Replace each contaminated passage in ``text``. Rows with clean or null text are unchanged."""

    @arrow_udf("string")
    def redact(texts, passages):
        spans = (
            [(span["start"], span["end"]) for span in row]
            for row in passages.to_pylist()
        )
        pairs = zip(texts.to_pylist(), spans)
        results = [
            text and replace_spans(text, ranges, replacement) for text, ranges in pairs
        ]
        return pa.array(results, pa.string())

    hits_col = temp_column_name()
    passages = col(hits_col).passages
    hit_text = when(F.size(passages) > 0, text_bytes("text").cast("string"))
    hits_df = _with_hits(docs, benchmark, width, MAX_INDEXED_BYTES, hits_col)
    return hits_df.withColumn(
        "text", coalesce(redact(hit_text, passages), "text")
    ).drop(hits_col)


def _with_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    max_indexed_bytes: int,
    hits_col: str,
) -> DataFrame:
    """Add struct ``hits_col`` with ``n_words``, ``items`` and ``passages`` merged across passes."""
    first_chunk, *remaining_chunks = _split_benchmark(benchmark, max_indexed_bytes)
    hits_df = _scan_documents(docs, first_chunk, width, hits_col)
    chunk_col = temp_column_name()
    for items in remaining_chunks:
        merge_expr = f"""named_struct('n_words', {hits_col}.n_words,
            'items', sort_array(array_union({hits_col}.items, {chunk_col}.items)),
            'passages', sort_array(concat({hits_col}.passages, {chunk_col}.passages)))"""
        hits_df = _scan_documents(materialize(hits_df), items, width, chunk_col)
        hits_df = hits_df.withColumn(hits_col, expr(merge_expr)).drop(chunk_col)
    return hits_df


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition items until each chunk fits in ``max_bytes``, excluding its largest item."""
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes("text").alias("text")
    )
    items, n_chunks = items.distinct(), 1
    size = octet_length("text") + coalesce(octet_length("item_id"), lit(0))
    while True:
        chunk_id = pmod(xxhash64("item_id", "text"), lit(n_chunks))
        chunk_sizes = items.groupBy(chunk_id).agg(
            (F.sum(size) - F.max(size)).alias("load")
        )
        largest_size = chunk_sizes.agg(F.max("load")).first()[0] or 0
        if largest_size <= max_bytes:
            return [items.filter(chunk_id == i) for i in range(n_chunks)]
        n_chunks = n_chunks * largest_size // max_bytes + 1


def _scan_documents(
    docs: DataFrame, items: DataFrame, width: int, column: str
) -> DataFrame:
    index = docs.sparkSession.sparkContext.broadcast(
        _WindowIndex(items.toArrow(), width)
    )
    schema = f"{column} struct<n_words bigint, items array<string>, passages array<{_PASSAGE}>>"
    return with_text_results(
        docs, "text", lambda texts: {column: index.value.scan(texts)}, schema
    )


class _WindowIndex:
    """Inverted index from distinct windows to the items that contain them, sorted by hash."""

    def __init__(self, items: pa.Table, width: int):
        self.item_ids = pc.unique(items["item_id"]).drop_null().sort()
        item_idx = pc.index_in(items["item_id"], self.item_ids).fill_null(-1).to_numpy()
        words = TokenizedTexts.split(items["text"], ALPHANUMERIC)
        self.words = words.spellings()

        item_widths = np.minimum(words.counts, width)
        n_windows = np.where(words.counts > 0, words.counts - item_widths + 1, 0)
        starts = ragged.concat_ranges(words.bounds[:-1], n_windows).astype(np.int32)
        widths = np.repeat(item_widths.astype(np.int32), n_windows)
        self.used_widths = np.unique(widths).tolist()
        hashes = np.empty(len(starts), np.uint64)
        word_hashes = words.hashes()
        for size in self.used_widths:
            hashes[widths == size] = window_hashes(word_hashes, size)[
                starts[widths == size]
            ]

        order = np.argsort(hashes)
        hashes = hashes[order]
        starts = starts[order]
        widths = widths[order]
        is_new = np.ones(len(order), dtype=bool)
        left = np.flatnonzero((hashes[1:] == hashes[:-1]) & (widths[1:] == widths[:-1]))
        right = left + 1
        is_new[right] = ~self._equal(
            self.words, starts[right], starts[left], widths[left]
        )
        self.hashes = hashes[is_new]
        self.firsts = starts[is_new]
        self.widths = widths[is_new]
        bounds = np.append(np.flatnonzero(is_new), len(order))
        self.owners = ragged.to_list_array(
            np.repeat(item_idx, n_windows)[order], bounds
        )

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts.split(texts, ALPHANUMERIC)
        candidates = [
            np.empty((2, 0), dtype=np.int64),
            *self._hash_hits(words.hashes()),
        ]
        starts, window_idx = np.concatenate(candidates, axis=1)
        text_idx = words.bounds.searchsorted(starts, "right") - 1
        end = starts + self.widths[window_idx]
        valid = np.flatnonzero(end <= words.bounds[text_idx + 1])
        if len(valid):
            item_starts = self.firsts[window_idx[valid]]
            widths = self.widths[window_idx[valid]]
            valid = valid[
                self._equal(words.spellings(), starts[valid], item_starts, widths)
            ]
        fields = {
            "n_words": words.counts,
            "items": self._items(text_idx[valid], window_idx[valid], len(texts)),
            "passages": _merge_passages(
                words, text_idx[valid], starts[valid], end[valid]
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    @cached_property
    def _sieve(self) -> tuple[np.ndarray, int]:
        """Prefilter on the leading hash bits, which avoids nearly all binary searches."""
        bits = min(len(self.hashes).bit_length() + 6, 26)
        prefilter = np.zeros(1 << bits, dtype=bool)
        prefilter[self.hashes >> (64 - bits)] = True
        return prefilter, 64 - bits

    def _hash_hits(self, word_hashes: np.ndarray) -> Iterator[np.ndarray]:
        prefilter, shift = self._sieve
        for size in self.used_widths:
            hashes = window_hashes(word_hashes, size)
            starts = np.flatnonzero(prefilter.take((hashes >> shift).view(np.int64)))
            low = self.hashes.searchsorted(hashes[starts], "left")
            high = self.hashes.searchsorted(hashes[starts], "right")
            yield np.stack(
                [np.repeat(starts, high - low), ragged.concat_ranges(low, high - low)]
            )

    def _equal(
        self,
        words: pa.Array,
        starts: np.ndarray,
        item_starts: np.ndarray,
        widths: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the windows in ``words`` that exactly match their benchmark windows."""
        is_equal = np.ones(len(starts), dtype=bool)
        for position in range(widths.max(initial=0)):
            offset = np.minimum(position, widths - 1)
            matches = pc.equal(
                words.take(starts + offset), self.words.take(item_starts + offset)
            )
            is_equal &= matches.to_numpy(zero_copy_only=False)
        return is_equal

    def _items(
        self, text: np.ndarray, window_idx: np.ndarray, n_texts: int
    ) -> pa.ListArray:
        text, window_idx = np.divmod(np.unique(text << 32 | window_idx), 1 << 32)
        postings = self.owners.take(window_idx)
        text = np.repeat(text, postings.value_lengths())
        item_idx = postings.flatten().to_numpy()
        text, item_idx = np.divmod(
            np.unique((text << 32 | item_idx)[item_idx >= 0]), 1 << 32
        )
        return ragged.group_by_parent_index(self.item_ids.take(item_idx), text, n_texts)


def _merge_passages(
    words: TokenizedTexts, text: np.ndarray, first: np.ndarray, end: np.ndarray
) -> pa.ListArray:
    """Merge overlapping or adjacent word ranges within each text."""
    order = np.argsort(first)
    text = text[order]
    first = first[order]
    max_end = np.maximum.accumulate(end[order])
    is_start = np.ones(len(order), dtype=bool)
    is_start[1:] = (first[1:] > max_end[:-1]) | (text[1:] != text[:-1])
    text = text[is_start]
    first = first[is_start]
    end = max_end[np.roll(is_start, -1)]
    byte_offsets = np.stack(
        [words.starts[first], words.starts[end - 1] + words.lengths[end - 1]]
    )
    start, stop = code_point_offsets(words.data, words.text_starts[text], byte_offsets)
    offset = words.bounds[text]
    fields = {
        "first_word": first - offset,
        "end_word": end - offset,
        "start": start,
        "end": stop,
    }
    return ragged.group_by_parent_index(
        pa.record_batch(fields).to_struct_array(), text, len(words.counts)
    )
