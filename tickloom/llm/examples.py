"""Sample labelled training examples for text classifiers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    avg,
    broadcast,
    col,
    crc32,
    from_json,
    lit,
    octet_length,
    xxhash64,
)

from tickloom.llm.batches import text_bytes, with_text_results
from tickloom.llm.terms import TERMS_SCHEMA, TermCounts
from tickloom.storage.scratch import materialize


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the document count and total text size of a training sample."""

    max_examples: int = 10_000
    max_bytes: int = 48 << 20


def is_in_fold(id_column: str, n_folds: int, fold: int) -> Column:
    """Test fold membership by id checksum, stable as the table grows. Null ids are in no fold."""
    checksum = crc32(col(id_column).cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def sample_labelled_terms(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    featurize: Callable[[pa.Array], TermCounts],
    limits: SampleLimits,
) -> tuple[TermCounts, np.ndarray]:
    """Return term counts and labels for a bounded random sample, independent of partitioning.

    Null labels and labels without a matching document are ignored. Labels are averaged per document
    and then across duplicate texts, so each distinct text counts once.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        avg(col(label_col).cast("double")).alias("label")
    )
    valid_labels = doc_labels.dropna().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id")).limit(limits.max_examples)
    texts = docs.select("doc_id", text_bytes("text").alias("text"))
    deduped = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(
            avg("label").alias("label"),
            xxhash64("text").alias("turn"),
            octet_length("text").alias("n_bytes"),
        )
    )
    features = with_text_results(
        deduped, "text", lambda t: featurize(t).columns(), TERMS_SCHEMA
    )
    examples = materialize(features.drop("text"))

    sample = (
        examples.filter(_fits_sample_limits(examples, limits)).orderBy("turn").toArrow()
    )
    terms = TermCounts.from_columns(sample)
    targets = sample["label"].to_numpy().copy()
    del sample
    pa.default_memory_pool().release_unused()
    return terms, targets


def _fits_sample_limits(examples: DataFrame, limits: SampleLimits) -> Column:
    """Build a filter that greedily selects texts in hash order, skipping any that do not fit."""
    remaining_bytes = limits.max_bytes
    last_key = None
    skipped_keys = []
    for key, size in (
        examples.select("turn", "n_bytes").orderBy("turn").take(limits.max_examples)
    ):
        if size <= remaining_bytes:
            remaining_bytes = remaining_bytes - size
            last_key = key
        else:
            skipped_keys.append(key)
    skipped = from_json(lit(str(skipped_keys)), "array<bigint>")
    return (col("turn") <= lit(last_key)) & ~array_contains(skipped, col("turn"))
