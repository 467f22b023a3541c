"""Test pre-tokenization against the split regex and BPE encoding against tiktoken."""

from __future__ import annotations

import random
import sys
from itertools import accumulate, pairwise, product

import pyarrow as pa
import pytest
import regex
import tiktoken

from tests.llm.corpus import documents, with_clashing_columns
from tickloom.llm import bpe
from tickloom.llm.jobs import read_vocabulary
from tickloom.llm.pretokenize import find_piece_starts
from tickloom.llm.words import END, pack

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def build_tiktoken_encoding(vocabulary):
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def test_pretokenization_matches_regex_for_all_short_character_class_sequences():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product(" \n1!'xsrel", repeat=size)
    ]
    data, _ = pack(pa.array(texts, pa.binary()))
    pieces = [
        data[start:end]
        for start, end in pairwise([*find_piece_starts(data), len(data)])
    ]
    split = regex.compile(SPLIT_PATTERN).findall
    assert pieces == [
        piece for text in texts for piece in [*map(str.encode, split(text)), END]
    ]


def test_code_point_classification_matches_tiktoken(vocabulary):
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 97)]
    texts = [f"a{chr(cp)}'s 1{chr(cp)}  {chr(cp)}" for cp in code_points]
    actual = vocabulary.encode(pa.array([text.encode() for text in texts]))
    assert actual.to_pylist() == list(
        map(build_tiktoken_encoding(vocabulary).encode_ordinary, texts)
    )


def test_ids_offsets_and_round_trip(spark, vocabulary):
    rng = random.Random(0)
    parts = ["the", " ", "  ", "\r\n", "'ll", "'", "ing", "é", "日本", "😀", "42", "\0"]
    parts += ["<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(400)]
    texts += [None, "", "", "a" * 20_001, " " * 5_000 + "x", "long text, " * 150_000]
    docs = with_clashing_columns(
        documents(spark, [*enumerate(texts), (None, "x")]), "token_ids"
    )
    rows = (
        bpe.decode_tokens(bpe.encode_texts(docs, vocabulary), vocabulary)
        .toArrow()
        .to_pylist()
    )

    reference_encoding = build_tiktoken_encoding(vocabulary)
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row["token_ids"] == reference_encoding.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
        lengths = map(len, reference_encoding.decode_tokens_bytes(row["token_ids"]))
        assert row["token_offsets"] == list(accumulate(lengths, initial=0))[:-1]


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_id_lists = [
        None,
        [],
        [vocabulary.ranks[b"\xc3"]],
        [0, -1],
        [0, 10**9],
        [0, None],
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in token_id_lists], "token_ids array<int>"
    )
    decoded = [row.decoded for row in bpe.decode_tokens(df, vocabulary).collect()]
    assert decoded == [b"", b"", b"\xc3", None, None, None]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Vocabulary({b"a": 0})
