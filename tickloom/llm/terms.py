"""Sparse counts of hashed terms, used as classifier features."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickloom.llm import ragged

TERMS_SCHEMA = "buckets array<int>, counts array<int>"


@dataclass(frozen=True)
class TermCounts:
    """Term counts in CSR layout, with one row per text and one column per hash bucket."""

    bounds: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray

    @classmethod
    def count(
        cls, term_groups: Iterable[tuple[np.ndarray, np.ndarray]], n_buckets: int
    ) -> TermCounts:
        """Count terms per text and bucket from ``(hashes, offsets)`` pairs covering the same texts."""
        keys = []
        for hashes, offsets in term_groups:
            buckets = ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(np.int64)
            keys.append(ragged.owners(offsets) * n_buckets + buckets)
        sorted_keys = np.sort(np.concatenate(keys))
        run_starts = ragged.find_run_starts(sorted_keys)
        unique_keys = sorted_keys[run_starts]
        return cls(
            unique_keys.searchsorted(np.arange(len(offsets)) * n_buckets),
            (unique_keys % n_buckets).astype(np.int32),
            np.diff(run_starts, append=len(sorted_keys)).astype(np.int32),
        )

    @classmethod
    def from_columns(cls, table: pa.Table) -> TermCounts:
        """Build term counts from an Arrow table.

        Data is copied into NumPy-owned arrays, whose memory is returned to the OS when freed.
        """

        def flatten_column(name: str) -> np.ndarray:
            chunks = (chunk.flatten().to_numpy() for chunk in table[name].chunks)
            return np.concatenate([np.empty(0, np.int32), *chunks])

        offsets = ragged.lengths_to_offsets(
            pc.list_value_length(table["buckets"]).to_numpy()
        )
        return cls(offsets, flatten_column("buckets"), flatten_column("counts"))

    def columns(self) -> dict[str, pa.Array]:
        """Return Arrow columns matching ``TERMS_SCHEMA``."""
        return {
            "buckets": ragged.to_list_array(self.buckets, self.bounds),
            "counts": ragged.to_list_array(self.counts, self.bounds),
        }

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, text_indices: np.ndarray) -> TermCounts:
        lengths = self.bounds[text_indices + 1] - self.bounds[text_indices]
        positions = ragged.concat_ranges(self.bounds[text_indices], lengths)
        return TermCounts(
            ragged.lengths_to_offsets(lengths),
            self.buckets[positions],
            self.counts[positions],
        )
