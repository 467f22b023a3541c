"""Test near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_vocabulary, with_clashing_columns
from tickloom.llm.minhash import CirculantMinHash, permutations
from tickloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates

WORDS = generate_vocabulary(5_000)


def brute_force_near_duplicates(rows, width):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }

    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (a, x), (b, y) in combinations(shingle_sets, 2):
        n_shared = len(x & y)
        if (
            None not in (a, b)
            and n_shared
            and 100 * n_shared >= 80 * (len(x) + len(y) - n_shared)
        ):
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return Counter(
        (i, len(shingles), min(groups[i]), i == min(groups[i]))
        for i, shingles in shingle_sets
    )


def generate_overlapping_texts(rng, width):
    """Yield duplicates, transitive chains, near-threshold variants and texts sharing a prefix."""

    def mutate(words, n_edits):
        positions = rng.sample(range(len(words)), n_edits)
        return [
            rng.choice(WORDS) if i in positions else word
            for i, word in enumerate(words)
        ]

    base, near_threshold_base, chain, prefix = (
        rng.sample(WORDS, size) for size in (90, 40 * width, 200, 60)
    )
    yield from [base] * 30
    yield from (mutate(base, 1) for _ in range(50))
    yield from (mutate(near_threshold_base, rng.randint(2, 4)) for _ in range(70))
    yield from (chain[start : start + 70] for start in range(0, 130, 6))
    yield from (prefix + rng.sample(WORDS, rng.randint(4, 30)) for _ in range(50))
    boundary_words = rng.sample(WORDS, 99 + width)
    yield from (boundary_words, boundary_words[:-20], boundary_words[21:])


@pytest.mark.parametrize(("width", "block_bytes"), [(2, 20_000), (5, 2 << 20)])
def test_groups_match_brute_force(spark, width, block_bytes):
    rng = random.Random(width)
    long_text = " ".join(rng.choices(WORDS, k=150_000))
    texts = [" ".join(words) for words in generate_overlapping_texts(rng, width)]
    texts += [None, None, "", " \n", "One", "one\t", "É", "é", "a b", "A\x0bB"]
    texts += [long_text, long_text + " more"]
    rng.shuffle(texts)
    rows = [(3 * i - 100, text) for i, text in enumerate(texts)]
    rows += [*rows[:20], (None, texts[0]), (None, None), (rows[1][0], "one")]

    docs = with_clashing_columns(documents(spark, rows), "kept", "component_id")
    result_df = find_near_duplicates(docs, width, block_bytes=block_bytes)
    assert Counter(map(tuple, result_df.collect())) == brute_force_near_duplicates(
        rows, width
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = " ".join(WORDS[:80])
    expected_rows = [
        (1, text),
        (4, "other words"),
        (5, None),
        (6, ""),
        (None, text),
        (7, "a"),
    ]
    rows = [
        *expected_rows,
        (2, text + " end"),
        (3, text.upper()),
        (1, text),
        (5, None),
        (7, "b"),
    ]
    result_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows), "kept")
    )
    expected_df = with_clashing_columns(documents(spark, expected_rows), "kept")
    assert result_df.columns == expected_df.columns
    assert Counter(result_df.collect()) == Counter(expected_df.collect())


def test_signatures_match_circulant_minhash_definition_and_estimate_jaccard():
    minhash = CirculantMinHash()
    hashes = np.random.default_rng(0).integers(0, 2**64, 1_000, dtype=np.uint64)
    initial_perm, shifted_perms = permutations(minhash)
    signature = minhash.signature(hashes[:900])
    for shift in (0, 1, len(signature) - 1):
        assert (
            signature[shift]
            == np.roll(shifted_perms[:, 0], -shift)[
                initial_perm[hashes[:900] >> 44]
            ].min()
        )
    assert np.mean(signature == minhash.signature(hashes[100:])) == pytest.approx(
        0.8, abs=0.06
    )


def test_rejects_threshold_too_low_for_lsh_bands(spark):
    with pytest.raises(ValueError, match="miss pairs"):
        find_near_duplicates(documents(spark, []), min_percent=50)
