"""Test benchmark decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import documents, with_clashing_columns
from tickloom.llm import decontamination
from tickloom.llm.decontamination import (
    redact_contamination,
    drop_contaminated,
    find_contamination,
)


def create_benchmark_df(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string")


def extract_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    words = extract_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = extract_words(item_text)
        width = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[i : i + width])
            for i in range(len(item_words) - width + 1)
            if item_words
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("max_indexed_bytes", [decontamination.MAX_INDEXED_BYTES, 400])
def test_single_and_multi_pass_overlap_matches_brute_force(spark, max_indexed_bytes):
    rng = random.Random(0)

    def generate_text(n_words):
        separators = [" ", ", ", "_\n"]
        return "".join(
            rng.choice("aAé") + rng.choice(separators) for _ in range(n_words)
        )

    items = [(i, generate_text(rng.randint(7, 16))) for i in range(14)]
    items += [
        items[0],
        (14, items[1][1]),
        (2, "rare"),
        (15, None),
        (16, "?!"),
        (None, generate_text(8)),
    ]
    texts = [generate_text(rng.randint(0, 80)) for _ in range(150)]
    texts += [None, "", "RARE", "rarely", "filler " * 40_000 + items[3][1]]
    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), (None, "rare")]), "items"
    )
    result_df = find_contamination(
        docs, create_benchmark_df(spark, items), max_indexed_bytes=max_indexed_bytes
    )
    rows = result_df.select("text", "n_words", "n_hit", "items").collect()
    assert len(rows) == len(texts) + 1
    for text, *actual in rows:
        assert tuple(actual) == brute_force_contamination(text, items)


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    original_hash_fn = decontamination.window_hashes
    monkeypatch.setattr(
        decontamination, "window_hashes", lambda *args: original_hash_fn(*args) & 1
    )
    items = pa.table(
        {"item_id": ["1", "2", "3"], "text": [b"a b c d", b"x y", b"p q r"]}
    )
    actual = decontamination._WindowIndex(items, 3).scan(
        pa.array([b"a b x c d", b"b c d x", b"y"])
    )
    assert actual.field("items").to_pylist() == [[], ["1"], []]


def test_drops_or_redacts_contaminated_documents(spark):
    question = "what is the colour of the third moon of the made up planet"
    clean_rows = [
        (2, "what is the colour of the third moon of"),
        (3, None),
        (4, ""),
        (4, ""),
    ]
    rows = [(1, f"Él dijo: {question.upper()}? Fin. {question}"), *clean_rows]
    docs = with_clashing_columns(documents(spark, rows), "n_hit", "passages")
    benchmark_df = create_benchmark_df(spark, [(1, question)])

    filtered_df = drop_contaminated(docs, benchmark_df)
    redacted_df = redact_contamination(docs, benchmark_df)
    assert filtered_df.columns == redacted_df.columns == docs.columns
    assert Counter(row[:2] for row in filtered_df.collect()) == Counter(clean_rows)
    assert sorted(row[:2] for row in redacted_df.collect()) == [
        (1, "Él dijo: [...]? Fin. [...]"),
        *clean_rows,
    ]
    assert drop_contaminated(docs, create_benchmark_df(spark, [])).count() == len(rows)
