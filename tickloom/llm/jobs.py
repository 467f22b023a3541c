"""Built-in corpus jobs. Each takes a SparkSession and a data directory and processes a full table.

documents   doc_id, text, lang, source, n_chars
labels      doc_id, quality, toxic: 0/1 labels for a subset of documents
benchmark   item_id, text: test items that must be excluded from training data
pages       page_id, url, html
embeddings  vec_id, embedding
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    expr,
    sha2,
    size,
    transform,
)

from tickloom.llm import bpe, language, quality, secrets, toxicity, url_filter, warc
from tickloom.llm.decontamination import find_contamination
from tickloom.llm.examples import is_in_fold
from tickloom.llm.near_dedup import find_near_duplicates
from tickloom.llm.neighbours import nearest_neighbours
from tickloom.operators.projection import repartition_small_scan
from tickloom.storage.folders import child
from tickloom.storage.scratch import new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
URL_RULES = (
    (url_filter.BLOCK, "net", "/"),
    (url_filter.ALLOW, "example.net", "/en/"),
    (url_filter.BLOCK, "example.com", "/de/"),
    (url_filter.ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read documents, repartitioning small scans across all cores as text processing is costly."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def read_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the standard BPE rank file from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return bpe.Vocabulary.from_rank_file(directory / RANK_FILE)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a quarter of the labels for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = is_in_fold("doc_id", 4, 2)
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        quality.score_quality(docs, model), held_out, quality.QUALITY_THRESHOLD
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out a third of the labels for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = is_in_fold("doc_id", 3, 1)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        toxicity.score_toxicity(docs, model), held_out, toxicity.TOXICITY_THRESHOLD
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by word-bigram Jaccard similarity >= 0.8; flag one per cluster to keep."""
    return find_near_duplicates(read_documents(spark, data_dir), shingle_words=2)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credential spans per document, with counts and a digest for the three base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    kinds = [rule.kind for rule in secrets.BASE_RULES]
    return secrets.find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, hashing both outputs for cheap tokenizer comparison."""
    docs = read_documents(spark, data_dir)
    vocabulary = read_vocabulary(tokenizer_dir)
    return bpe.encode_texts(docs, vocabulary, ["packed_ids", "decoded"]).select(
        "doc_id",
        expr("octet_length(packed_ids) div 4 AS n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, with duplicates as revisit records, and read them back."""
    archive_dir = output_dir or new_scratch_path(spark, "archive")
    warc.archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archived_pages(spark, archive_dir)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language and language spans, holding out a third for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = is_in_fold("doc_id", 3, 1)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every twentieth embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest match in ``URL_RULES``, defaulting to allow."""
    rules = url_filter.create_rules_df(spark, URL_RULES)
    classified = url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, with a digest of matched item ids."""
    docs = read_documents(spark, data_dir)
    items = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
