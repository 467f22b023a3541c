"""Test language identification on synthetic languages that differ in syllables or script."""

from __future__ import annotations

import random

import pytest

from tests.llm.corpus import documents, with_clashing_columns
from tickloom.llm.language import fit_languages, identify_languages

SYLLABLES = {
    "north": ["sk", "or", "dø", "ta", "ng", "el"],
    "south": ["la", "mi", "ño", "ta", "cu", "el"],
    "east": ["да", "ко", "ри", "ну"],
    "isle": ["か", "の", "日", "本"],
}


def generate_sentence(lang, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_sentence(lang, 60, seed), lang)
        for lang in SYLLABLES
        for seed in range(1, 9)
    ]
    rows += [
        (None, "north"),
        (generate_sentence("east", 500), None),
        ("", "south"),
        rows[0],
    ]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    return fit_languages(with_clashing_columns(docs))


def collect_predictions(spark, model, texts):
    docs = with_clashing_columns(documents(spark, enumerate(texts)), "score", "spans")
    return sorted(identify_languages(docs, model).collect())


def test_identifies_language_of_unseen_sentences(spark, model):
    rows = collect_predictions(
        spark, model, [generate_sentence(lang, 6).title() for lang in SYLLABLES]
    )
    assert [row.lang_pred for row in rows] == list(SYLLABLES)
    assert all(0.99 < row.score <= 1 and len(row.spans) == 1 for row in rows)


def test_segments_mixed_language_text_ignoring_single_loanword(spark, model):
    north_text = (
        f"{generate_sentence('north', 9)} lami {generate_sentence('north', 9, seed=20)}"
    )
    segments = [
        ("north", north_text),
        ("east", generate_sentence("east", 1)),
        ("south", generate_sentence("south", 8)),
    ]
    (row,) = collect_predictions(
        spark, model, ["😀 " + ". ".join(text for _, text in segments) + "!"]
    )
    assert [
        (span.lang, row.text[span.start : span.end]) for span in row.spans
    ] == segments
    assert row.lang_pred == "north"
    assert row.score == pytest.approx(112 / (112 + 6 + 48))


def test_long_text_is_scored_without_truncation(spark, model):
    (row,) = collect_predictions(
        spark,
        model,
        [f"{generate_sentence('south', 60_000)} {generate_sentence('north', 90_000)}"],
    )
    assert row.lang_pred == "north" and row.score == pytest.approx(0.6, abs=0.001)


def test_texts_without_letters_are_undetermined_and_unknown_scripts_score_low(
    spark, model
):
    *no_letter_rows, greek_row = collect_predictions(
        spark, model, [None, "", "", "12 + 3 😀", "\u0301", "καλημέρα"]
    )
    assert [(row.lang_pred, row.score) for row in no_letter_rows] == [("und", 0)] * 5
    assert greek_row.lang_pred in SYLLABLES and greek_row.score < 0.7


def test_model_without_labels_predicts_undetermined(spark):
    model = fit_languages(
        spark.createDataFrame([("text", None)], "text string, lang string")
    )
    assert collect_predictions(spark, model, ["some text"])[0].lang_pred == "und"
