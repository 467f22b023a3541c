"""Span-level language identification.

A word's script rules out languages that do not use it. The remaining languages are scored on
character n-gram and whole-word features. Viterbi decoding then assigns a language to each word,
with a penalty per switch, so a loanword does not start a new span but a quoted sentence does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from tickloom.llm import batches, codepoints, ragged
from tickloom.llm.scripts import N_SCRIPTS, NO_SCRIPT, letter_table, script_table
from tickloom.llm.viterbi import viterbi_decode
from tickloom.llm.words import hash_ranges, mix64, pack

UNDETERMINED = "und"
# Together with the bucket count, this caps the model size at 32 MB.
MAX_LANGUAGES = 256

_BUCKET_BITS = 16
_N_BUCKETS = 1 << _BUCKET_BITS
# Fixed-point units per natural-log unit. Integer scores keep ties and sums exact.
_WEIGHT_SCALE = 48
# Each letter is counted in three overlapping n-grams.
_N_ORDERS = 3
_SMOOTHING = 0.02
_MIN_SCRIPT_SHARE = 0.01
_EXCLUDED_SCORE = -(1 << 24)

_SCHEMA = "lang_pred string, score double, spans array<struct<lang string, start long, end long>>"
_lower_case = cache(codepoints.lower_case_table)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` is indexed by (bucket, language) and ``is_written_in`` by (script, language)."""

    languages: list[str]
    weights: np.ndarray
    is_written_in: np.ndarray

    def label(self, texts: pa.Array, switch_penalty: float) -> dict[str, pa.Array]:
        words = _ScriptWords(texts)
        n_texts = len(texts)
        n_labels = len(self.languages)
        scores = self._score_spellings(words).take(words.spelling, axis=0)
        labels = viterbi_decode(
            scores, words.bounds, round(switch_penalty * _WEIGHT_SCALE)
        )

        parents = ragged.owners(words.bounds)
        first = ragged.find_run_starts(parents, labels)
        last = np.append(first, len(parents))[1:] - 1
        text_idx = parents[first]
        label = labels[first]
        span_scores = np.add.reduceat(scores, first, dtype=np.int64) / _WEIGHT_SCALE
        likelihoods = np.exp(span_scores - span_scores.max(1, keepdims=True))
        confidence = likelihoods[np.arange(len(first)), label] / likelihoods.sum(1)
        span_letters = np.add.reduceat(words.n_letters[words.spelling], first)

        letter_counts, weighted_counts = np.zeros((2, n_texts, n_labels))
        np.add.at(letter_counts, (text_idx, label), span_letters)
        np.add.at(weighted_counts, (text_idx, label), span_letters * confidence)
        dominant_lang = letter_counts.argmax(1)
        n_letters = letter_counts.sum(1)
        names = pa.array([*self.languages, UNDETERMINED])
        offset = words.text_starts[text_idx]
        start = words.starts[first] - offset
        end = words.ends[last] - offset
        spans = pa.record_batch({"lang": names.take(label), "start": start, "end": end})
        return {
            "lang_pred": names.take(np.where(n_letters > 0, dominant_lang, n_labels)),
            "score": weighted_counts[np.arange(n_texts), dominant_lang]
            / np.maximum(n_letters, 1),
            "spans": ragged.group_by_parent_index(
                spans.to_struct_array(), text_idx, n_texts
            ),
        }

    def _score_spellings(self, words: _ScriptWords) -> np.ndarray:
        char_scores = sum(
            self.weights.take(buckets, axis=0) for buckets in words.gram_buckets
        )
        scores = np.add.reduceat(char_scores, words.gram_bounds[:-1], dtype=np.int64)
        scores += _N_ORDERS * self.weights[words.word_buckets]
        scores[~self.is_written_in[words.script]] = np.iinfo(np.int64).min // 2
        return np.maximum(
            scores - scores.max(1, keepdims=True), _EXCLUDED_SCORE
        ).astype(np.int32)


def fit_languages(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text"
) -> LanguageModel:
    """Fit a model from per-language n-gram and script counts over all labelled rows.

    A word in a script that no language uses may be assigned any language. If there are no labelled
    rows, the model predicts ``und`` for every text.
    """
    lang = make_valid_utf8(col(lang_col).cast("string")).alias("lang")
    labelled = docs.select(lang, batches.text_bytes(text_col).alias("text")).dropna()
    lang_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"{lang_col} has over {MAX_LANGUAGES} values")
    languages = sorted(row.lang for row in lang_rows) or [UNDETERMINED]
    ngram_counts, script_counts = np.split(_counts(labelled, languages).T, [_N_BUCKETS])

    frequencies = ngram_counts / np.maximum(ngram_counts.sum(0), 1)
    lift = frequencies / np.maximum(frequencies.mean(1, keepdims=True), 1e-300)
    weights = np.log((1 - _SMOOTHING) * lift + _SMOOTHING) * (_WEIGHT_SCALE / _N_ORDERS)
    is_written_in = script_counts > _MIN_SCRIPT_SHARE * script_counts.sum(0)
    is_written_in[~is_written_in.any(1)] = True
    return LanguageModel(
        languages, weights.round().astype(np.int16, order="C"), is_written_in
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 20.0,
    text_col: str = "text",
) -> DataFrame:
    """Add each text's dominant language and its language spans.

    lang_pred  the language with the most letters, with ties broken by name; ``und`` if the text
               is null or has no letters
    score      the fraction of letters in that language, weighted by span confidence
    spans      ``(lang, start, end)`` in code points, from a span's first word to its last

    ``switch_penalty`` is the log-likelihood gain required to switch languages.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    slice_bytes = batches.SLICE_BYTES * 32 // max(len(model.languages), 16)
    return batches.with_text_results(
        docs,
        text_col,
        lambda texts: model_bc.value.label(texts, switch_penalty),
        _SCHEMA,
        slice_bytes,
    )


def _counts(labelled: DataFrame, languages: list[str]) -> np.ndarray:
    """Return bucket counts followed by script counts per language, pre-aggregated per partition."""
    shape = (len(languages), _N_BUCKETS + N_SCRIPTS)

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in record_batches:
            for lang in pc.unique(batch["lang"]):
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for chunk in batches.slice_texts(texts, 2 * batches.SLICE_BYTES):
                    totals[languages.index(lang.as_py())] += _ScriptWords(
                        texts[chunk]
                    ).counts()
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    batches.distribute_library(labelled.sparkSession)
    partial_counts = labelled.mapInArrow(count_partition, "cell bigint, n double")
    cells = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.bincount(
        cells["cell"].to_numpy(), cells["n"].to_numpy(), np.prod(shape)
    )
    return totals.reshape(shape)


class _ScriptWords:
    """Texts tokenized into single-script words. Features are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        data, text_bounds = pack(texts)
        code_points, offsets = codepoints.decode(data)
        scripts = script_table().take(code_points)
        run_starts = ragged.find_run_starts(scripts)
        is_word = scripts[run_starts[:-1]] != NO_SCRIPT
        self.starts = run_starts[:-1][is_word]
        self.ends = run_starts[1:][is_word]
        self.text_starts = offsets.searchsorted(text_bounds)
        self.bounds = self.starts.searchsorted(self.text_starts)

        byte_starts = offsets[self.starts]
        hashes = hash_ranges(data, byte_starts, offsets[self.ends] - byte_starts)
        encoded = pa.array(hashes).dictionary_encode()
        self.spelling = encoded.indices.to_numpy()
        unique_idx = np.empty(len(encoded.dictionary), dtype=np.int64)
        unique_idx[self.spelling] = np.arange(len(hashes))

        starts = self.starts[unique_idx]
        lengths = (self.ends - self.starts)[unique_idx]
        self.script = scripts[starts]
        self.gram_bounds = ragged.lengths_to_offsets(lengths)
        chars = code_points[ragged.concat_ranges(starts, lengths)]
        word_starts = self.gram_bounds[:-1]
        self.n_letters = np.add.reduceat(
            letter_table().take(chars), word_starts, dtype=np.int64
        )

        unigrams = _lower_case().take(chars).astype(np.uint64)
        prev_chars = np.roll(unigrams, 1)
        next_chars = np.roll(unigrams, -1)
        prev_chars[word_starts] = next_chars[word_starts - 1] = ord(" ")
        bigrams = prev_chars << 21 | unigrams
        ngram_hashes = [
            mix64(unigrams),
            mix64(bigrams),
            mix64(bigrams << 21 | next_chars),
        ]
        self.gram_buckets = [_hash_to_buckets(hashes) for hashes in ngram_hashes]
        self.word_buckets = _hash_to_buckets(
            mix64(np.add.reduceat(ngram_hashes[-1], word_starts))
        )

    def counts(self) -> np.ndarray:
        word_freq = np.bincount(self.spelling).astype(float)
        lengths = np.diff(self.gram_bounds)
        totals = np.bincount(self.word_buckets, word_freq, _N_BUCKETS)
        char_weights = np.repeat(word_freq, lengths)
        for buckets in self.gram_buckets:
            totals += np.bincount(buckets, char_weights, _N_BUCKETS)
        return np.append(
            totals, np.bincount(self.script, word_freq * self.n_letters, N_SCRIPTS)
        )


def _hash_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _BUCKET_BITS)).view(np.int64)
