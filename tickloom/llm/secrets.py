"""Secret detection and redaction using a single deterministic finite automaton (DFA).

All rules are compiled into one transition table. A single reverse scan of each text marks every
byte where a match starts, at a cost independent of the number of rules. Only the matched bytes are
rescanned to find where each match ends.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tickloom.llm import ragged
from tickloom.llm.automaton import compile_patterns
from tickloom.llm.batches import temp_column_name, with_text_results
from tickloom.llm.spans import replace_spans
from tickloom.llm.words import code_point_offsets, pack

PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A rule that matches ``context`` followed by a ``value`` of at least ``min_length`` bytes."""

    kind: str
    value: str
    min_length: int = 1
    context: str = ""


# Assignments to credential-like names, AWS access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=12,
        context=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus the published formats of other common credentials.
RULES = (
    *BASE_RULES,
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=24),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=30
    ),
    SecretRule(
        "bearer", r"[A-Za-z0-9+/_.=~-]+", 20, context=r"(?i:authorization: *bearer +)"
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add a ``secrets`` array of ``(kind, start, end, value_start)``, sorted by start, then rule.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Each rule finds its
    non-overlapping leftmost-longest matches, then drops those whose value is too short. Matches
    from different rules may overlap. Null and empty texts produce an empty array.
    """
    scanner = _SecretScanner(rules)
    kinds = pa.array([rule.kind for rule in rules])

    def scan_batch(texts: pa.Array) -> dict[str, pa.Array]:
        text_indices, rule_indices, starts, value_starts, ends = scanner.scan(texts)
        fields = {
            "kind": kinds.take(rule_indices),
            "start": starts,
            "end": ends,
            "value_start": value_starts,
        }
        spans = pa.record_batch(fields).to_struct_array()
        return {
            "secrets": ragged.group_by_parent_index(spans, text_indices, len(texts))
        }

    schema = "secrets array<struct<kind string, start bigint, end bigint, value_start bigint>>"
    return with_text_results(docs, text_column, scan_batch, schema)


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    text_column: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each secret value with ``placeholder``, merging overlapping values.

    Null texts and texts without secrets are unchanged.
    """
    scanner = _SecretScanner(rules)
    temp_column = temp_column_name()

    def redact_batch(texts: pa.Array) -> dict[str, pa.Array]:
        text_indices, _, _, value_starts, ends = scanner.scan(texts)
        results: list[str | None] = [None] * len(texts)
        run_starts = ragged.find_run_starts(text_indices)
        for row, spans in zip(
            text_indices[run_starts],
            np.split(np.c_[value_starts, ends], run_starts[1:]),
        ):
            results[row] = replace_spans(
                texts[row].as_py().decode(), spans.tolist(), placeholder
            )
        return {temp_column: pa.array(results, pa.string())}

    redacted_docs = with_text_results(
        docs, text_column, redact_batch, f"{temp_column} string"
    )
    return redacted_docs.withColumn(
        text_column, coalesce(temp_column, text_column)
    ).drop(temp_column)


class _SecretScanner:
    def __init__(self, rules: Sequence[SecretRule]):
        patterns = [f"(?:{rule.context})(?:{rule.value})" for rule in rules]
        self.rules = rules
        self.combined = compile_patterns(patterns, anywhere=True, backwards=True)
        self.matches = [compile_patterns([pattern]) for pattern in patterns]
        self.contexts = [compile_patterns([rule.context]) for rule in rules]

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the text index, rule index, start, value start and end of each match.

        Offsets are in code points.
        """
        data, text_offsets = pack(texts)
        states = self.combined.states(data[::-1])[::-1]
        candidate_starts = np.flatnonzero(self.combined.accepts.any(1)[states])
        matches = sorted(
            match
            for rule_index, accepts in enumerate(self.combined.accepts.T)
            for match in self._extend(
                rule_index, data, candidate_starts[accepts[states[candidate_starts]]]
            )
        )
        starts, rule_indices, value_starts, ends = (
            np.array(matches, dtype=np.int64).reshape(-1, 4).T
        )
        text_indices = text_offsets.searchsorted(starts, "right") - 1
        byte_offsets = np.stack([starts, value_starts, ends])
        return (
            text_indices,
            rule_indices,
            *code_point_offsets(data, text_offsets[text_indices], byte_offsets),
        )

    def _extend(
        self, rule_index: int, data: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, ...]]:
        i = 0
        while i < len(starts):
            start = int(starts[i])
            end = self.matches[rule_index].longest_match(data, start)
            value_start = self.contexts[rule_index].longest_match(data, start)
            if end - value_start >= self.rules[rule_index].min_length:
                yield start, rule_index, value_start, end
            i = max(i + 1, starts.searchsorted(end))
