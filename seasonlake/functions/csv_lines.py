"""SQL expressions for strict validation and parsing of a single RFC 4180 CSV record.

Spark's ``from_csv`` pads short records, drops extra fields and repairs stray quotes, so it cannot
distinguish valid lines from malformed ones. These expressions match the CSV grammar directly. All
regex quantifiers are possessive, which keeps matching linear in the length of the line.
"""

from pyspark.sql.types import DataType, DoubleType, IntegerType, StringType, StructType

from seasonlake.functions.names import string_literal, type_to_sql

NULL_MARKERS = ("NA", "")

_FIELD_REGEX = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'

# Accepted number formats: no plus sign, exponent, padding or thousands separator.
_PLAIN_NUMBER_PATTERNS = {
    IntegerType(): r"-?[0-9]{1,9}+",
    DoubleType(): r"-?[0-9]{1,9}+(?:\.[0-9]++)?+",
}


def is_valid_record(line: str, schema: StructType) -> str:
    """Check whether ``line`` is a record matching ``schema``. Never true for a malformed line."""
    pattern = _record_pattern([_field_pattern(field.dataType) for field in schema])
    return f"({line} NOT IN ('', {_header_literal(schema)}) AND {line} RLIKE {pattern})"


def get_record_error(line: str, schema: StructType) -> str:
    """Return the error code for a non-empty ``line``, or null if it is valid for ``schema``."""
    return f"""CASE
        WHEN {is_valid_record(line, schema)} THEN NULL
        WHEN {line} = {_header_literal(schema)} THEN 'header'
        WHEN {line} NOT RLIKE {_record_pattern([_FIELD_REGEX] * len(schema))} THEN 'bad_fields'
        ELSE 'bad_number' END"""


def split_raw_fields(line: str) -> str:
    """Split a valid line into an array of fields, preserving their quotes."""
    return f"regexp_extract_all(',' || {line}, {string_literal(f',({_FIELD_REGEX})')})"


def parse_field(raw: str, data_type: DataType) -> str:
    """Unquote and cast a field from :func:`split_raw_fields`. Null markers become null."""
    markers = ", ".join(f"'{marker}', '\"{marker}\"'" for marker in NULL_MARKERS)
    return f"""TRY_CAST(CASE
        WHEN {raw} IN ({markers}) THEN NULL
        WHEN startswith({raw}, '"') THEN replace(substr({raw}, 2, length({raw}) - 2), '""', '"')
        ELSE {raw} END AS {type_to_sql(data_type)})"""


def _header_literal(schema: StructType) -> str:
    return string_literal(",".join(schema.names))


def _record_pattern(field_patterns: list[str]) -> str:
    return string_literal(r"\A" + ",".join(field_patterns) + r"\z")


def _field_pattern(data_type: DataType) -> str:
    if isinstance(data_type, StringType):
        return _FIELD_REGEX
    if data_type not in _PLAIN_NUMBER_PATTERNS:
        raise ValueError(
            f"a CSV field is string, int or double, not {data_type.simpleString()}"
        )
    value_pattern = (
        "(?:" + "|".join([_PLAIN_NUMBER_PATTERNS[data_type], *NULL_MARKERS]) + ")"
    )
    return f'(?:"{value_pattern}"|{value_pattern})'
