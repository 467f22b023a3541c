"""Tests for the secret detection automaton against Python's ``re``. Credentials are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, with_clashing_columns
from tickloom.llm.automaton import compile_patterns
from tickloom.llm.secrets import RULES, find_secrets, redact_secrets

REPEATS = st.sampled_from(["?", "*", "+", "{2}", "{1,2}", "{2,}"])
PATTERNS = st.recursive(
    st.sampled_from(["a", "b", "[ab]", "[^a]", ".", r"\d", "(?i:A)"]),
    lambda inner: st.one_of(
        st.builds("{}{}".format, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds("(?:{}){}".format, inner, REPEATS),
    ),
    max_leaves=4,
)
FRAGMENTS = [
    *(
        "password",
        "PassWD",
        "secret",
        "toKen",
        "api_key",
        "APIKEY",
        "ſecret",
        "AKIA",
        "ghp_",
    ),
    *(
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        ".",
        "é",
        "😀",
        "xoxb-",
        "sk_live_",
        "eyJ",
        ".eyJ",
    ),
    *(
        "0123abcd",
        "ABCDEFG2",
        "deadbeefdeadbeef",
        "x-y_z+/",
        "Authorization: Bearer ",
        "AIza",
    ),
]


def brute_force_secret_spans(text):
    spans = [
        (match.start(), rule_index, rule.kind, match.end(), match.start("value"))
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(
            f"{rule.context}(?P<value>{rule.value})", text or "", re.ASCII
        )
        if len(match["value"]) >= rule.min_length
    ]
    return [
        (kind, start, end, value_start)
        for start, _, kind, end, value_start in sorted(spans)
    ]


@settings(deadline=None, database=None, max_examples=60)
@given(st.lists(PATTERNS, min_size=1, max_size=3), st.text("ab1", max_size=8))
def test_reverse_scan_finds_match_starts_for_each_pattern(patterns, text):
    automaton = compile_patterns(patterns, anywhere=True, backwards=True)
    match_flags = automaton.accepts[automaton.states(text.encode()[::-1])][::-1]
    expected = [
        [bool(re.match(p, text[start:])) for p in patterns]
        for start in range(len(text))
    ]
    assert match_flags.tolist() == expected


def test_automata_are_minimal():
    assert len(compile_patterns(["(a|b)*abb"], anywhere=True).transitions) == 4
    assert len(compile_patterns(["a+|aa*|(aa)+"]).transitions) == 3


@pytest.mark.parametrize("pattern", ["^a", r"a\b", "a+?", "(?=a)b", r"(a)\1"])
def test_rejects_unsupported_regex_features(pattern):
    with pytest.raises(ValueError, match="cannot express"):
        compile_patterns([pattern])


def test_spans_match_regex_engine(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 40))) for _ in range(3_000)
    ]
    texts += [None, "token=secret: abcdefghijklmnop", "0123456789abcde", "f"]
    texts += ["token", "=" + "x" * 20]
    texts += ["é " * 600_000 + "token=" + "Z" * 20_000, "0" * 300_000]
    texts += [
        "-----BEGIN EC PRIVATE KEY-----\nbWFkZSB1cA==\n-----END EC PRIVATE KEY-----"
    ] * 2
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(texts), (None, None)]), "secrets"
    )
    rows = find_secrets(docs_df).select("text", "secrets").collect()
    assert len(rows) == len(texts) + 1
    for text, secrets in rows:
        assert secrets == brute_force_secret_spans(text)
    assert {span.kind for row in rows for span in row.secrets} == {
        rule.kind for rule in RULES
    }


def test_redaction_replaces_only_secret_values(spark):
    cases = {
        f'é token = "{"ab12" * 10}" and AKIA{"Q" * 16}.': 'é token = "[REDACTED]" and [REDACTED].',
        "token = short": "token = short",
        "": "",
        None: None,
    }
    docs_df = with_clashing_columns(documents(spark, enumerate(cases)), "secrets")
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in sorted(redacted_df.collect())] == list(cases.values())
