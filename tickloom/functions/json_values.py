"""Strict JSON parsing that preserves the raw text of every value.

Spark's parsers round numbers to doubles, fail on deep nesting, long numbers and long keys, and
accept trailing content. These expressions avoid those problems: values stay as raw text, and
objects are parsed one level at a time with ``members``. They use only built-in functions and no
recursion, so no input can cause a stack overflow.

All functions take and return SQL expression strings, so they can be nested inside lambdas.
"""

from __future__ import annotations

_WHITESPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_SCALAR = f"{_WHITESPACE}(?:{_STRING}|{_NUMBER}|true|false|null){_WHITESPACE}"
_MEMBER = f"{_WHITESPACE}{_STRING}{_WHITESPACE}:{_SCALAR}"
_FLAT_ARRAY = rf"\[(?:{_SCALAR}(?:,{_SCALAR})*+|{_WHITESPACE})\]"
_FLAT_OBJECT = rf"\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_WHITESPACE})\}}"

# Fast path: most objects have no escapes in their keys and at most one level of nesting. Regexes
# alone parse these several times faster, with the same result.
_SHALLOW_VALUE = f"{_STRING}|{_NUMBER}|true|false|null|{_FLAT_OBJECT}|{_FLAT_ARRAY}"
_SHALLOW_MEMBER = rf'{_WHITESPACE}"([^"\\\x00-\x1f]*+)"{_WHITESPACE}:{_WHITESPACE}({_SHALLOW_VALUE}){_WHITESPACE}'
_SHALLOW_OBJECT = (
    rf"\A{_WHITESPACE}\{{(?:{_SHALLOW_MEMBER}(?:,(?!\}})|(?=\}})))*+\}}{_WHITESPACE}\z"
)

# Matches any string, even an unterminated one, so brackets inside strings are always ignored.
_ANY_STRING = r'"(?:[^"\\]++|\\(?s:.)?+)*+"?+'
_BRACKET_SEGMENT = rf'[\[\]{{}}](?:{_ANY_STRING}|[^"\[\]{{}}]++)*+'

_SURROGATE = r"\\u[dD][89a-fA-F].."
_COMPLETE_ESCAPE = rf"\\u[dD][89abAB]..\\u[dD][c-fC-F]..|(?!{_SURROGATE})\\(?:u....|.)"
_STRING_CHUNK = rf"[^\\]++|(?:{_COMPLETE_ESCAPE}){{1,1000}}+|{_SURROGATE}"


def is_valid_json(text: str) -> str:
    """Check whether ``text`` is exactly one valid JSON value.

    The text is wrapped in an array and split before each bracket. Sorting the segments by depth
    flattens it into a sequence of containers, with each nested container replaced by a zero. The
    text is valid if and only if all these flat containers are, which a regex can check.
    """
    segments = f"""flatten(transform({_pieces(f"concat('[', {text}, ']')")}, p -> if(p.opens,
        array(struct(p.depth, p.place, p.piece)),
        array(struct(p.depth + 1 AS depth, p.place, left(p.piece, 1) AS piece),
            struct(p.depth, p.place, concat(' 0 ', substr(p.piece, 2)) AS piece)))))"""
    flattened = f"array_join(sort_array({segments}).piece, '')"
    flat_pattern = rf"\A 0 \[{_SCALAR}\](?:{_FLAT_OBJECT}|{_FLAT_ARRAY})*+\z"
    return f"coalesce({text} RLIKE r'{_SHALLOW_OBJECT}' OR {flattened} RLIKE r'{flat_pattern}', false)"


def members(value: str) -> str:
    """Parse valid JSON into an array of ``(key, text)`` in reverse order; null for non-objects."""
    delimited_segment = (
        rf"""regexp_replace(p.piece, r'\G((?:{_ANY_STRING}|[^",]++)*+),', '$1\u0001')"""
    )
    delimited = f"""array_join(transform(sort_array({_pieces(value)}),
        p -> CASE p.depth WHEN 0 THEN '' WHEN 1 THEN {delimited_segment} ELSE p.piece END), '')"""
    key = _unescape(f"regexp_extract(part, r'\"((?:[^\"\\\\]++|\\\\.)*+)', 1)")
    text = trim_whitespace(
        f"regexp_extract(part, r'{_ANY_STRING}{_WHITESPACE}:((?s:.*+))', 1)"
    )
    parts = f"""filter(split(substr({delimited}, 2), '\\u0001'), part -> contains(part, '"'))"""
    keys, texts = (
        rf"regexp_extract_all({value}, r'[{{,]{_SHALLOW_MEMBER}', {group})"
        for group in (1, 2)
    )
    return rf"""reverse(CASE
        WHEN {value} RLIKE r'{_SHALLOW_OBJECT}'
            THEN CAST(arrays_zip({keys}, {texts}) AS array<struct<key: string, text: string>>)
        WHEN {value} RLIKE r'\A{_WHITESPACE}\{{'
            THEN transform({parts}, part -> struct({key} AS key, {text} AS text))
    END)"""


def get_member(members: str, key: str) -> str:
    """Return the raw value for SQL expression ``key``, or null. The last duplicate key is used."""
    return f"get({members}, int(array_position({members}.key, {key})) - 1).text"


def to_json_object(members: str) -> str:
    """Serialize an array of members back to a JSON object."""
    quoted_key = "regexp_extract(to_json(array(m.key)), '(?s).(.*).', 1)"
    entries = f"transform(reverse({members}), m -> concat({quoted_key}, ':', m.text))"
    return f"concat('{{', array_join({entries}, ','), '}}')"


def as_string(value: str) -> str:
    """Decode a JSON string; null for other types. Unpaired surrogates become U+FFFD."""
    unquoted = f"substr({value}, 2, length({value}) - 2)"
    return f"""if(startswith({value}, '"'), {_unescape(unquoted)}, null)"""


def as_integer(value: str) -> str:
    """Parse a 64-bit integer literal; null for anything else, including ``1.0`` and ``"1"``."""
    return rf"try_cast(regexp_substr({value}, r'\A-?[0-9]++\z') AS bigint)"


def as_double(value: str) -> str:
    """Parse a JSON number as a double; null for other types."""
    return f"if({kind(value)} = 'number', try_cast({value} AS double), null)"


def kind(value: str) -> str:
    """Return the JSON type name: string, number, boolean, null, array or object."""
    return f"""CASE left({value}, 1)
        WHEN '"' THEN 'string' WHEN '[' THEN 'array' WHEN '{{' THEN 'object' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number'
    END"""


def trim_whitespace(value: str) -> str:
    return rf"btrim({value}, ' \t\r\n')"


def _pieces(text: str) -> str:
    """Split ``text`` before each bracket into unordered ``(place, piece, opens, depth)`` structs.

    ``depth`` is the nesting depth after the bracket. It needs no running sum: if the k-th opening
    bracket is at position p, then p - k closing brackets precede it.
    """
    segments = f"""transform(regexp_extract_all({text}, r'{_BRACKET_SEGMENT}', 0),
        (piece, place) -> struct(place, piece, left(piece, 1) IN ('[', '{{') AS opens))"""
    fields = "p.place, p.piece, p.opens"
    return f"""transform(array({segments}), cut -> concat(
        transform(filter(cut, p -> p.opens),
            (p, k) -> struct({fields}, 2 * k + 1 - p.place AS depth)),
        transform(filter(cut, p -> !p.opens),
            (p, k) -> struct({fields}, p.place - 2 * k - 1 AS depth))
    ))[0]"""


def _unescape(content: str) -> str:
    """Unescape a JSON string's content, passing only short runs of escapes to Spark's parser."""
    chunks = f"regexp_extract_all({content}, r'{_STRING_CHUNK}', 0)"
    return rf"""if(contains({content}, '\\'), array_join(transform({chunks}, run -> CASE
        WHEN NOT startswith(run, '\\') THEN run
        WHEN run RLIKE r'\A{_SURROGATE}\z' THEN '�'
        ELSE string(parse_json(concat('"', run, '"')))
    END), ''), {content})"""
