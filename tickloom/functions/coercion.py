"""Lenient coercion of JSON values to contract types.

=========  ================================================================================
string     JSON strings only
decimal    numbers and finite numeric strings (optional sign, exponent, space padding)
bigint     whole numbers, booleans and digit strings (optional sign, padding, zero fraction)
boolean    booleans, the numbers 1 and 0, and the strings below (case-insensitive)
=========  ================================================================================

Spark's casts are both more lenient (``5.5`` becomes 5, a ninth decimal is rounded) and stricter
(``"5.0"`` and ``"off"`` become null), so each value's raw text is validated before casting.
"""

from __future__ import annotations

from tickloom.functions import json_values
from tickloom.functions.prices import SCALE

# Accepted string representations of booleans.
TRUE_WORDS = ("true", "t", "yes", "y", "on", "1")
FALSE_WORDS = ("false", "f", "no", "n", "off", "0")

MISSING = "missing"
WRONG_TYPE = "type"
OUT_OF_CONTRACT = "numeric_out_of_contract"
CONVERSION_ERRORS = (MISSING, WRONG_TYPE, OUT_OF_CONTRACT)

# Wide enough to represent every numeric contract type without precision loss.
WIDE_DECIMAL = f"decimal(38,{SCALE})"


def _token_matches(pattern: str) -> str:
    return rf"token RLIKE r'(?i)\A({pattern})\z'"


# The SQL fragments below reference `field` (a contract field) and `token` (its raw JSON value).
_IS_NUMBER = _token_matches(
    r'"? *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)(e[+-]?[0-9]++)? *"?'
)
_IS_INTEGER = _token_matches(r'-?[0.]++(e.*)?|" *[+-]?[0-9]++(\.0++)? *"|true|false')
_IS_ZERO = _token_matches(r'false|[" +-]*+[0.]++(e.*|[ "]*)')

# Fast path: common formats that can skip the checks below.
_NEEDS_ONLY_CAST = f"""CASE field.type
    WHEN 'string' THEN {_token_matches('"[a-z0-9]*+"')}
    WHEN 'boolean' THEN token IN ('true', 'false')
    WHEN 'bigint' THEN {_token_matches("[0-9]++")}
    ELSE {_token_matches(f'"?[0-9]{{1,20}}+([.][0-9]{{1,{SCALE}}}+)?"?')}
END"""

_NUMBER = """trim(BOTH '" ' FROM token)"""
_EXPONENT = (
    "coalesce(try_cast(regexp_substr(token, '(?<=[eE])[+-]?[0-9]+') AS double), 0)"
)
# Decimal scale ignoring trailing zeros: 2 for 1.250, and -2 for 3e2.
_DECIMAL_PLACES = f"""(
    length(trim(TRAILING '0' FROM replace(regexp_extract(token, '([0-9.]+)'), '.', '')))
    - length(regexp_extract(token, '^[" +-]*([0-9]*)'))
    - {_EXPONENT})"""
_IS_ONE = f"({_token_matches('[0.]*+1[0.]*+(e.*)?')} AND {_DECIMAL_PLACES} = 0)"
_IS_TRUE = f"""({_token_matches(f'true|"({"|".join(TRUE_WORDS)})"')} OR {_IS_ONE})"""
_IS_FALSE = _token_matches(f'false|-?[0.]++(e.*)?|"({"|".join(FALSE_WORDS)})"')

_IS_CONVERTIBLE = f"""CASE field.type
    WHEN 'string' THEN startswith(token, '"')
    WHEN 'boolean' THEN {_IS_TRUE} OR {_IS_FALSE}
    WHEN 'bigint' THEN {_IS_INTEGER} OR (token RLIKE '^-?[0-9]' AND {_DECIMAL_PLACES} <= 0)
    ELSE {_IS_NUMBER}
END"""

# Reject excess decimal places here, because a cast would silently round them. Overflow of the
# integer part is left to the cast.
_EXACT_TEXT = f"""CASE
    WHEN field.type = 'string' THEN substr(token, 2, length(token) - 2)
    WHEN field.type = 'boolean' THEN string({_IS_TRUE})
    WHEN token = 'true' THEN '1'
    WHEN {_IS_ZERO} THEN '0'
    WHEN {_DECIMAL_PLACES} BETWEEN -20 AND {SCALE} THEN substring_index(
        string(try_cast({_NUMBER} AS {WIDE_DECIMAL})), '.', if(field.type = 'bigint', 1, 2))
END"""


def convert_fields(payload: str, fields: str) -> str:
    """Build SQL for an array of ``(text, fault)`` structs, one per field.

    ``payload`` is a JSON object's members and ``fields`` is an array of ``(name, wire_key, type)``.
    The wire key takes precedence over the field name, even if its value is null. The typed value is
    ``try_cast(text AS type)``, which never rounds; if it is null, ``fault`` gives the reason.
    """
    by_wire_key, by_name = (
        json_values.get_member(payload, f"field.{k}") for k in ("wire_key", "name")
    )
    raw_values = f"transform({fields}, field -> coalesce({by_wire_key}, {by_name}))"
    unescaped = f"""coalesce(concat('"', {json_values.as_string("sent")}, '"'), sent)"""
    tokens = (
        rf"transform({raw_values}, sent -> if(contains(sent, '\\'), {unescaped}, sent))"
    )
    return f"""zip_with({fields}, {tokens}, (field, token) -> CASE
        WHEN token IS NULL THEN named_struct('text', string(null), 'fault', '{MISSING}')
        WHEN {_NEEDS_ONLY_CAST}
            THEN named_struct('text', replace(token, '"'), 'fault', '{OUT_OF_CONTRACT}')
        WHEN NOT {_IS_CONVERTIBLE} THEN named_struct('text', string(null), 'fault', '{WRONG_TYPE}')
        ELSE named_struct('text', {_EXACT_TEXT}, 'fault', '{OUT_OF_CONTRACT}')
    END)"""
