"""Test the quality and toxicity classifiers. All texts and toxic terms are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, generate_vocabulary, with_clashing_columns
from tickloom.llm import quality, toxicity
from tickloom.llm.examples import SampleLimits
from tickloom.llm.factorization import TrainingConfig

WORDS = generate_vocabulary(60)
EDGE_CASE_ROWS = [(900, None), (901, ""), (901, ""), (None, "zzz")]


def create_labels_df(spark, rows, label_col):
    return spark.createDataFrame(list(rows), f"doc_id bigint, {label_col} int")


def generate_quality_docs(n_docs):
    rng = random.Random(0)
    for doc_id in range(n_docs):
        words = rng.choices(WORDS, k=30)
        yield doc_id, " ".join(words) + "." if doc_id % 3 else "!! ".join(words).upper()


@pytest.fixture(scope="module")
def quality_model(spark):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(60)]
    labels += [(1, 1), (2, None), (None, 0), (5_000, 0)]
    docs = with_clashing_columns(
        documents(spark, [*generate_quality_docs(90), *EDGE_CASE_ROWS]), "quality"
    )
    return quality.fit_quality(
        docs, create_labels_df(spark, labels, "quality"), n_dimensions=8
    )


def test_knn_votes_match_brute_force_including_ties():
    random_vectors = np.random.default_rng(0).standard_normal((40, 5))
    vectors = np.tile(
        random_vectors / np.linalg.norm(random_vectors, axis=1)[:, None], (2, 1)
    )
    labels = np.arange(80) % 3 / 2
    votes = quality.QualityModel(np.empty(0), vectors, labels).vote(
        vectors[:9], n_neighbours=5
    )
    for vector, vote in zip(vectors, votes):
        nearest = np.argsort(-vectors @ vector)[:6]
        assert vote == pytest.approx(
            np.average(labels[nearest], weights=vectors[nearest] @ vector)
        )


def test_quality_scores_for_unlabelled_edge_case_and_long_texts(spark, quality_model):
    long_low_quality_text = " ".join(WORDS) + " " + "!! ".join(WORDS * 3_000).upper()
    rows = [*generate_quality_docs(90), *EDGE_CASE_ROWS, (903, long_low_quality_text)]
    docs = with_clashing_columns(documents(spark, rows), "score")
    scored_df = quality.score_quality(docs, quality_model)
    assert scored_df.columns == docs.columns
    actual = scored_df.select("doc_id", "score").collect()
    assert len(actual) == len(rows) and all(0 <= score <= 1 for _, score in actual)
    assert {doc_id for doc_id, score in actual if score >= 0.7} - {None} == {
        doc_id for doc_id in range(90) if doc_id % 3
    }
    assert dict(actual)[900] == dict(actual)[901] == 0
    assert len(quality_model.labels) == 60


@pytest.mark.parametrize(
    "bound", [SampleLimits(max_examples=7), SampleLimits(max_bytes=2_200)]
)
def test_training_sample_respects_limits(spark, bound):
    labels = create_labels_df(spark, [(doc_id, 1) for doc_id in range(40)], "quality")
    model = quality.fit_quality(
        documents(spark, generate_quality_docs(40)), labels, bound=bound
    )
    assert 7 <= len(model.labels) <= min(bound.max_examples, 9)


def test_learning_word_interactions_requires_pairwise_terms(spark):
    rng, rows, labels = random.Random(1), [], {}
    for doc_id in range(600):
        slur, group = rng.randrange(2), rng.randrange(2)
        words = [
            *rng.sample(WORDS, 6),
            ("grub", "snit")[slur],
            ("elves", "gnomes")[group],
        ]
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels[doc_id] = int(slur == group)
    docs = documents(spark, rows)
    train_labels = create_labels_df(spark, list(labels.items())[:450], "toxic")

    def compute_accuracy(config):
        model = toxicity.fit_toxicity(docs, train_labels, training=config)
        scored = toxicity.score_toxicity(docs.filter("doc_id >= 450"), model).collect()
        return np.mean([(row.score >= 0.5) == labels[row.doc_id] for row in scored])

    assert compute_accuracy(TrainingConfig()) > 0.95
    assert compute_accuracy(TrainingConfig(rank=0)) < 0.7


def test_toxic_terms_seen_only_together_are_detected_individually(spark):
    rng = random.Random(3)
    texts = (" ".join(rng.sample(WORDS, 20)) for _ in range(1_000))
    rows = [(i, text + " grub snit" * (i % 5 == 0)) for i, text in enumerate(texts)]
    labels = create_labels_df(
        spark, [(i, int(i % 5 == 0)) for i in range(1_000)], "toxic"
    )
    model = toxicity.fit_toxicity(documents(spark, rows), labels)
    unseen_rows = [
        (i, " ".join([*WORDS[:20], suffix]))
        for i, suffix in enumerate(["", "grub", "snit"])
    ]
    filtered_df = toxicity.drop_toxic(documents(spark, unseen_rows), model)
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_drops_toxic_rows_and_preserves_other_rows(spark):
    rng = random.Random(2)
    texts = (" ".join(rng.sample(WORDS, 20)) for _ in range(200))
    rows = [(i, text + " Snitgrub!" * (i % 5 == 0)) for i, text in enumerate(texts)]
    labels = create_labels_df(
        spark, [(i, int(i % 5 == 0)) for i in range(150)], "toxic"
    )
    filler = " ".join(WORDS * 4_000)
    rows += [*EDGE_CASE_ROWS, (903, filler), (905, filler + " snitgrub")]
    docs = with_clashing_columns(documents(spark, rows), "score", "toxic")
    filtered_df = toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))
    expected_df = docs.filter("text IS NULL OR NOT text ILIKE '%snitgrub%'")
    assert sorted(filtered_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_models_without_labels_return_default_scores(spark):
    docs = documents(spark, [(1, "some text")])
    quality_classifier = quality.fit_quality(
        docs, create_labels_df(spark, [], "quality")
    )
    toxicity_classifier = toxicity.fit_toxicity(
        docs, create_labels_df(spark, [], "toxic")
    )
    assert quality.score_quality(docs, quality_classifier).first().score == 0
    assert toxicity.score_toxicity(docs, toxicity_classifier).first().score == 0.5
