"""Test the built-in corpus jobs on sample and empty tables."""

from __future__ import annotations

import hashlib
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql
from tests.llm import test_bpe, test_neighbours, test_secrets
from tickloom.llm import jobs, jobs_sql
from tickloom.llm.warc_records import payload_digest

JOBS = [
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.near_duplicate_groups,
    jobs.secret_spans,
    jobs.token_digests,
    jobs.page_archive,
    jobs.document_languages,
    jobs.embedding_neighbours,
    jobs.url_verdicts,
    jobs.benchmark_overlap,
]


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_produce_empty_results(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize(
    "job", [job for job in JOBS if hasattr(jobs_sql, job.__name__.upper())]
)
def test_results_match_reference_sql(spark, sample_dir, job):
    assert_matches_sql(
        job(spark, sample_dir), getattr(jobs_sql, job.__name__.upper()), sample_dir
    )


@pytest.mark.parametrize(
    ("job", "answer", "truth", "n_folds", "fold", "least_accuracy"),
    [
        (jobs.quality_scores, "predicted", ("labels", "quality"), 4, 2, 0.97),
        (jobs.toxicity_scores, "predicted", ("labels", "toxic"), 3, 1, 0.95),
        (jobs.document_languages, "lang_pred", ("documents", "lang"), 3, 1, 0.97),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, job, answer, truth, n_folds, fold, least_accuracy
):
    rows = job(spark, sample_dir).collect()
    labels = read_column_by_id(sample_dir, *truth)
    assert sorted(row.doc_id for row in rows) == sorted(
        read_column_by_id(sample_dir, "documents", "lang")
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % n_folds == fold)
        for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [
        row[answer] == labels[row.doc_id]
        for row in rows
        if row.held_out and row[0] in labels
    ]
    assert np.mean(is_correct) >= least_accuracy


def test_secret_digests(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    kinds = ("assign", "access", "hex")
    rows = jobs.secret_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for doc_id, *counts, digest, actual_spans in rows:
        expected_spans = [
            "{}:{}:{}".format(*span)
            for span in test_secrets.brute_force_secret_spans(texts[doc_id])
        ]
        assert actual_spans == ",".join(expected_spans)
        assert counts == [
            sum(span.startswith(kind) for span in expected_spans) for kind in kinds
        ]
        assert digest == sha256(
            ",".join(s for s in expected_spans if s.startswith(kinds)).encode()
        )


def test_token_digests(spark, sample_dir):
    reference_encoding = test_bpe.build_tiktoken_encoding(jobs.read_vocabulary())
    expected = []
    for doc_id, text in read_column_by_id(sample_dir, "documents", "text").items():
        ids = reference_encoding.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append((doc_id, len(ids), sha256(packed), sha256(text.encode())))
    assert sorted(jobs.token_digests(spark, sample_dir).collect()) == sorted(expected)


def test_archived_digests(spark, sample_dir):
    rows = jobs.page_archive(spark, sample_dir).collect()
    actual = sorted(
        (row.page_id, row.payload_bytes, f"sha1:{row.payload_digest}") for row in rows
    )
    assert actual == [
        (page_id, len(html.encode()), payload_digest(html.encode()))
        for page_id, html in sorted(
            read_column_by_id(sample_dir, "pages", "html").items()
        )
    ]


def test_neighbour_recall(spark, sample_dir):
    vectors = np.array(
        [
            v
            for _, v in sorted(
                read_column_by_id(sample_dir, "embeddings", "embedding").items()
            )
        ]
    )
    neighbours = jobs.embedding_neighbours(spark, sample_dir).collect()
    assert test_neighbours.validate_and_compute_recall(neighbours, vectors, 20) >= 0.9
