"""Test the vectorized helpers against simple reference implementations."""

from __future__ import annotations

from itertools import accumulate, pairwise, product
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickloom.llm.batches import slice_texts
from tickloom.llm.groups import with_group_totals
from tickloom.llm.lanes import run_in_lanes
from tickloom.llm.viterbi import viterbi_decode
from tickloom.llm.words import NOT_SPACE, TokenizedTexts


@settings(deadline=None, database=None)
@given(st.lists(st.text("aAbé\0 \t\x1c\x85", max_size=40), max_size=6))
def test_words_are_split_and_hashed_by_content(texts):
    tokenized = TokenizedTexts.split(
        pa.array([text.encode() for text in texts], pa.binary()), NOT_SPACE
    )
    expected = [text.encode().lower().split() for text in texts]
    words = tokenized.spellings().to_pylist()
    assert tokenized.counts.tolist() == list(map(len, expected))
    assert words == [word for text in expected for word in text]
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(words)) == len(set(zip(hashes, words)))


def test_slices_cover_all_texts_with_bounded_size():
    texts = pa.array([b"x" * size for size in [0] * 50 + [9_000] + [700] * 20])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in slice_texts(texts, 2_000)
    ]
    assert [text for batch in batches for text in batch] == texts.to_pylist()
    assert max(sum(map(len, batch[1:])) for batch in batches) <= 2_000
    assert list(slice_texts(texts[:0])) == []


@pytest.mark.parametrize("length", [0, 1, 128, 1_000])
@pytest.mark.parametrize(
    "step", [lambda s, x: (s + x) % 7, lambda s, x: (s + 1) * (x > 0)]
)
def test_lanes_match_sequential_scan_with_and_without_state_resets(step, length):
    inputs = np.random.default_rng(0).integers(0, 30, length)
    expected = list(accumulate(inputs, step, initial=0))[1:]
    assert run_in_lanes(step, np.zeros((), np.int64), [inputs]).tolist() == expected


def test_constant_state_propagates_across_lanes_in_few_passes():
    step = Mock(wraps=np.maximum)
    inputs = np.eye(1, 100_000, dtype=np.int64)[0]
    assert run_in_lanes(step, np.zeros((), np.int64), [inputs]).all()
    assert step.call_count < 2_000


def test_viterbi_finds_optimal_path_for_each_sequence():
    rng = np.random.default_rng(1)
    offsets = np.cumsum([0, *rng.integers(0, 7, 120)])
    scores = rng.integers(-5, 1, (offsets[-1], 3)).astype(np.int32)
    labels = viterbi_decode(scores, offsets, penalty=3)

    for start, end in pairwise(offsets):

        def score_path(path):
            emission_score = sum(
                row[label] for row, label in zip(scores[start:end], path)
            )
            return emission_score - 3 * sum(a != b for a, b in pairwise(path))

        assert score_path(labels[start:end]) == max(
            map(score_path, product(range(3), repeat=end - start))
        )
        unbatched_labels = viterbi_decode(
            scores[start:end], np.array([0, end - start]), penalty=3
        )
        assert unbatched_labels.tolist() == labels[start:end].tolist()


def test_group_totals_match_window_aggregates_with_skewed_key(spark):
    df = spark.range(900).selectExpr("id", "if(id % 3 = 0, -1, id div 2) AS key")
    result_df = with_group_totals(
        df, "key", "id", ["min(id) AS least", "count(*) AS n"], "n > 1"
    )
    expected_df = df.selectExpr(
        "key",
        "id",
        "min(id) OVER (PARTITION BY key)",
        "count(*) OVER (PARTITION BY key) AS n",
    )
    assert sorted(result_df.collect()) == sorted(expected_df.filter("n > 1").collect())
