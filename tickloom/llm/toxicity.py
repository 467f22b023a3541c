"""Score text toxicity with a factorization machine over hashed words and word stems.

In addition to per-term weights, the model learns pairwise term interactions that a linear model
cannot express, such as a slur co-occurring with the name of a group.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickloom.llm.batches import temp_column_name, with_text_results
from tickloom.llm.examples import SampleLimits, sample_labelled_terms
from tickloom.llm.factorization import FactorizationMachine, TrainingConfig
from tickloom.llm.terms import TermCounts
from tickloom.llm.words import ALPHANUMERIC, TokenizedTexts, hash_ranges

TOXICITY_THRESHOLD = 0.7

_N_BUCKETS = 1 << 22
# Prefix stems let the model generalize across different forms of a word.
_STEM_BYTES = (4, 5, 6)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    sample_limits: SampleLimits = SampleLimits(),
    training: TrainingConfig = TrainingConfig(),
) -> FactorizationMachine:
    """Train a toxicity model on a bounded sample of the documents labelled 0 or 1 in ``labels``."""
    features, targets = sample_labelled_terms(
        docs, labels, label_col, _count_terms, sample_limits
    )
    return FactorizationMachine.fit(features, targets, _N_BUCKETS, training)


def score_toxicity(
    docs: DataFrame,
    model: FactorizationMachine,
    text_col: str = "text",
    score: str = "score",
) -> DataFrame:
    """Add a ``score`` column with the probability that the text as a whole is toxic.

    Null and empty texts get the same score as a text with no known terms. A model trained without
    any labels scores every text 0.5.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {score: broadcast_model.value.probabilities(_count_terms(texts))}

    return with_text_results(docs, text_col, score_batch, f"`{score}` double")


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the rows with a toxicity score below ``threshold``, preserving the input schema."""
    score_col = temp_column_name()
    return (
        score_toxicity(docs, model, score=score_col)
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


def _count_terms(texts: pa.Array) -> TermCounts:
    words = TokenizedTexts.split(texts, ALPHANUMERIC)
    feature_groups = [(words.hashes(), words.bounds)]
    for length in _STEM_BYTES:
        long_word_idx = np.flatnonzero(words.lengths > length)
        stem_hashes = ~hash_ranges(
            words.data, words.starts[long_word_idx], np.full(len(long_word_idx), length)
        )
        feature_groups.append((stem_hashes, long_word_idx.searchsorted(words.bounds)))
    return TermCounts.count(feature_groups, _N_BUCKETS)
