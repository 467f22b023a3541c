"""Preprocessing pipeline that converts raw documents into training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the directory containing the ``labels`` and ``benchmark`` tables. Every stage except
the last preserves its input columns. Null and empty texts pass every filter and produce no
tokens, and an empty input produces an empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tickloom.llm import bpe, cli, decontamination, near_dedup, secrets, toxicity
from tickloom.llm.batches import temp_column_name, text_bytes
from tickloom.llm.jobs import read_documents, read_table, read_vocabulary
from tickloom.storage.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop every document it flags."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by id and by Jaccard similarity of at least 80% on five-word shingles."""
    return near_dedup.drop_near_duplicates(docs, shingle_words=5, min_percent=80)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and update ``n_chars`` where the text changed."""
    raw_col = temp_column_name()
    redacted = secrets.redact_secrets(docs.withColumn(raw_col, col("text")))
    n_chars = when(col("text") != col(raw_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(raw_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode to the original text."""
    encoded = bpe.encode_texts(docs, read_vocabulary(), ["token_ids", "decoded"])
    check_columns = {
        "n_tokens": size("token_ids").cast("bigint"),
        "round_trips": col("decoded") == text_bytes("text"),
    }
    return encoded.withColumns(check_columns).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    cli.add_job(parser, run)
    cli.run_job(parser.parse_args())
