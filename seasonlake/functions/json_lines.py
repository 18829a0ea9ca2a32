"""SQL expressions for strict parsing of JSON objects whose schema is not known in advance.

``from_json`` can parse an object as a map of strings, but then ``12`` and ``"12"`` are
indistinguishable, and trailing content after the object is ignored. Prefixing every JSON string
with a marker before parsing solves both problems:

* A parsed value, called a *token* here, was a string if and only if it starts with the marker.
* An unmarked sentinel object is appended to the line. It cannot have come from the input, so if
  it is parsed as the second value, the line contained exactly one value.
"""

from collections.abc import Callable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NullType,
    StringType,
)

from seasonlake.functions.casts import cast_to_string, try_cast_number
from seasonlake.functions.names import string_literal

_STRING_MARKER = "~"
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Token types are bit flags so that a single aggregate can collect all types seen for a member.
_WHOLE, _FRACTION, _BOOLEAN, _OTHER = 1, 2, 4, 8


def parse_line(line: str) -> str:
    """Parse ``line`` for use with :func:`is_object` and :func:`extract_members`."""
    with_sentinel = (
        f"""concat('[', {_replace_marker(line, "", _STRING_MARKER)}, ',{{"end":0}}]')"""
    )
    return f"from_json({with_sentinel}, 'array<map<string, string>>', {_STRICT_JSON_OPTIONS})"


def is_object(parsed: str) -> str:
    """Check whether the line was exactly one valid JSON object. Never evaluates to null."""
    return f"(get({parsed}, 0) IS NOT NULL AND get({parsed}, 1)['end'] IS NOT NULL)"


def extract_members(parsed: str) -> str:
    """Return an object's members as a map of tokens, keeping the last value for duplicate keys."""
    raw_members = f"get({parsed}, 0)"
    keys = f"map_keys({raw_members})"
    has_later_duplicate = (
        f"array_contains(slice({keys}, i + 2, size({keys})), entry.key)"
    )
    return f"""IF(
        size(array_distinct({keys})) < size({keys}),
        map_from_entries(filter(map_entries({raw_members}), (entry, i) -> NOT {has_later_duplicate})),
        {raw_members})"""


def decode_member_name(key: str) -> str:
    """Strip the marker from an :func:`extract_members` key to recover the member name."""
    return f"substr({key}, 2)"


def get_member_token(tokens: str, name: str) -> str:
    """Look up ``name`` in an :func:`extract_members` map. Missing or null members yield null."""
    return f"{tokens}[{string_literal(_STRING_MARKER + name)}]"


def infer_token_type(token: str) -> str:
    """Build an aggregate that infers the tokens' narrowest common type, or string if all are null."""
    type_mask = f"""bit_or(CASE
        WHEN {token} IS NULL THEN 0
        WHEN {token} IN ('true', 'false') THEN {_BOOLEAN}
        WHEN NOT {is_number(token)} THEN {_OTHER}
        WHEN {_parse_integer_literal(token)} IS NOT NULL THEN {_WHOLE}
        ELSE {_FRACTION} END)"""
    return f"""CASE
        WHEN {type_mask} = {_WHOLE} THEN 'bigint'
        WHEN {type_mask} IN ({_FRACTION}, {_WHOLE | _FRACTION}) THEN 'double'
        WHEN {type_mask} = {_BOOLEAN} THEN 'boolean'
        ELSE 'string' END"""


def is_number(token: str) -> str:
    """Check whether ``token`` is a number. Evaluates to null for a null token."""
    return f"(left({token}, 1) NOT IN ('{_STRING_MARKER}', '{{', '[', 't', 'f'))"


def has_fraction(token: str) -> str:
    """Check whether ``token`` is a number with a nonzero fractional part."""
    return f"({is_number(token)} AND {_cast_to_double(token)} != rint({_cast_to_double(token)}))"


def cast_token(token: str, data_type: DataType) -> str:
    """Cast ``token`` to ``data_type``, returning null if that type cannot represent it."""
    match data_type:
        case NullType():
            return "NULL"
        case BooleanType():
            return f"CASE {token} WHEN 'true' THEN true WHEN 'false' THEN false END"
        case DoubleType():
            return _cast_to_double(token)
        case LongType():
            return f"coalesce(TRY_CAST({token} AS bigint), {_without_codegen(_cast_integral_double, token)})"
        case StringType():
            fallback = _without_codegen(_non_string_to_text, token)
            return f"IF(startswith({token}, '{_STRING_MARKER}'), substr({token}, 2), {fallback})"
    raise ValueError(f"a JSON member cannot be read as {data_type.simpleString()}")


def _without_codegen(build_expr: Callable[[str], str], token: str) -> str:
    """Wrap ``build_expr(token)`` in a SQL lambda, which Spark interprets rather than compiles.

    Generating code for the rare cases of every member yields a method too large to JIT-compile.
    """
    return f"IF({token} IS NULL, NULL, get(transform(array({token}), t -> {build_expr('t')}), 0))"


def _cast_to_double(token: str) -> str:
    # The parser serializes numbers that overflow a double as "Infinity", including the quotes.
    return f"""TRY_CAST(replace({token}, '"') AS double)"""


def _cast_integral_double(token: str) -> str:
    long_value = try_cast_number(_cast_to_double(token), DoubleType(), LongType())
    return f"IF({has_fraction(token)}, NULL, {long_value})"


def _non_string_to_text(token: str) -> str:
    return f"""CASE
        WHEN NOT {is_number(token)} THEN {_replace_marker(token, _STRING_MARKER, "")}
        WHEN contains({token}, '.') THEN {cast_to_string(_cast_to_double(token), DoubleType())}
        ELSE replace({token}, '"') END"""


def _replace_marker(json_text: str, old_marker: str, new_marker: str) -> str:
    pattern = string_literal('"' + old_marker + _STRING_TAIL_PATTERN)
    return f"""regexp_replace({json_text}, {pattern}, '"{new_marker}$1')"""


def _parse_integer_literal(token: str) -> str:
    # The parser emits a decimal point for every number that had a decimal point or an exponent.
    is_integer = f"{is_number(token)} AND NOT contains({token}, '.')"
    return f"IF({is_integer}, TRY_CAST({token} AS bigint), NULL)"
