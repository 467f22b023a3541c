"""Exact set membership as a column expression: a cascade of Bloom filters (Larisch et al., 2017).

The first level holds the member keys. The second holds the first level's false positives within a
known universe, the third holds the members that pass the second, and so on until no false positives
remain. Lookups are then exact for every key in the universe, using a few bits per member and no
join. Building and probing use built-in functions only.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    expr,
    forall,
    from_json,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from tickloom.storage.scratch import materialize

# Each level is a literal in the query plan, which Spark broadcasts. Later levels are much smaller.
MAX_LEVEL_BYTES = 16 << 20

# Below the space-optimal false positive rate, because each level costs a few Spark jobs to build.
_ERROR_RATE = 1 / 64


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    n_hashes: int
    words: tuple[int, ...]

    @classmethod
    def of(
        cls, keys: DataFrame, n_keys: int, error_rate: float, seed: int
    ) -> BloomFilter:
        n_hashes = math.ceil(-math.log2(error_rate))
        n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
        if 8 * n_words > MAX_LEVEL_BYTES:
            raise ValueError(
                f"a filter of {n_keys} keys would take over {MAX_LEVEL_BYTES} bytes"
            )
        hash_inputs = keys.select("key", explode(_hash_indices(n_hashes)).alias("turn"))
        bits = hash_inputs.select(
            _bit_position(col("key"), col("turn"), seed, n_words).alias("bit")
        )
        nonzero_words = bits.groupBy(shiftright("bit", 6)).agg(
            expr("bit_or(shiftleft(1L, bit & 63))")
        )
        words = dict(nonzero_words.collect())
        return cls(
            seed, n_hashes, tuple(words.get(index, 0) for index in range(n_words))
        )

    def might_contain(self, key: Column) -> Column:
        words = from_json(lit(json.dumps(self.words)), "array<bigint>")

        def is_bit_set(turn: Column) -> Column:
            bit = _bit_position(key, turn, self.seed, len(self.words))
            return getbit(get(words, shiftright(bit, 6)), bit.bitwiseAND(63)) == 1

        return forall(_hash_indices(self.n_hashes), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade that distinguishes ``members`` from the rest of ``universe``.

        Both inputs have a single ``key`` column. Duplicates are allowed and nulls are ignored.
        The first level is sized to produce fewer false positives than there are members, so the
        data shuffled and collected scales with the member count rather than the universe size.
        """
        included = materialize(members.dropna().distinct())
        excluded = None
        levels = []
        (n_universe,) = universe.agg(approx_count_distinct("key")).first()
        while n_included := included.count():
            error_rate = _ERROR_RATE * (
                1 if levels else n_included / max(n_universe, n_included)
            )
            levels.append(
                BloomFilter.of(included, n_included, error_rate, seed=len(levels))
            )
            passes_filter = levels[-1].might_contain(col("key"))
            if excluded is None:
                false_positives = (
                    universe.dropna()
                    .filter(passes_filter)
                    .distinct()
                    .exceptAll(included)
                )
            else:
                false_positives = excluded.filter(passes_filter)
            included, excluded = materialize(false_positives), included
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Test membership: exact for members and universe keys, rare false positives otherwise."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return key.isNotNull() & is_member


def _hash_indices(n_hashes: int) -> Column:
    return sequence(lit(1), lit(n_hashes))


def _bit_position(key: Column, turn: Column, seed: int, n_words: int) -> Column:
    return pmod(xxhash64(lit(seed), turn, key), lit(64 * n_words)).cast("int")
