"""Tests for each corpus pipeline stage. The toxic term and the password are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import documents, generate_vocabulary, with_clashing_columns
from tickloom.storage.scratch import materialize


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = random.Random(0)
    words = generate_vocabulary(200)
    texts = {doc_id: " ".join(rng.sample(words, 60)) for doc_id in range(200)}
    toxic_ids = set(range(10, 200, 5))
    texts |= {doc_id: f"{texts[doc_id]} snitgrub" for doc_id in toxic_ids}
    texts |= {
        1: f"{texts[0]} more",
        3: "password: not-a-real-one",
        4: None,
        5: "",
        None: "no id",
    }
    texts[6] = " ".join(rng.choices(words, k=200_000))
    tables = {
        "labels": (
            [(i, int(i in toxic_ids)) for i in range(10, 150)],
            "doc_id bigint, toxic int",
        ),
        "benchmark": ([(1, texts[2][80:240])], "item_id bigint, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    docs_df = documents(spark, [*texts.items(), (7, texts[7])]).withColumn(
        "n_chars", length("text")
    )
    docs_df = with_clashing_columns(docs_df, "score", "kept", "n_tokens")

    affected_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == docs_df.dtypes
        affected_ids.append(
            Counter(row.doc_id for row in docs_df.exceptAll(output_df).collect())
        )
        docs_df = output_df
    assert affected_ids == [Counter(ids) for ids in (toxic_ids, [1, 7], [2], [3])]
    assert docs_df.filter("doc_id = 3").first()[:3] == (3, "password: [REDACTED]", 20)

    tokenized_rows = corpus_pipeline.STAGES[-1][1](
        spark, docs_df, str(tmp_path)
    ).collect()
    assert len(tokenized_rows) == docs_df.count() and all(
        row.round_trips for row in tokenized_rows
    )
    assert {row.doc_id for row in tokenized_rows if row.n_tokens == 0} == {4, 5}


def test_empty_corpus_produces_empty_output(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
