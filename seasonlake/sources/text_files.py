"""Lossless schema inference for CSV and JSON files.

Spark's built-in inference reads ``17:00`` as a timestamp on the current date, ``01`` as 1, and
all-null columns as strings. Here a CSV column gets a type only if every value strictly matches that
type's format, and all-null columns get ``NullType``, so they are compatible with any target type.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from seasonlake.functions.names import quote_identifier, string_literal, type_to_sql
from seasonlake.operators.batches import normalize_column_names
from seasonlake.operators.schema import restore_source_name
from seasonlake.sources.files import read_files

NULL_MARKER = "NA"

_INTEGER_PATTERN = "-?(0|[1-9][0-9]*)"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"

# Regex for CSV values of each type. Order matters: the first matching type is used.
_TYPE_PATTERNS = {
    LongType(): _INTEGER_PATTERN,
    DoubleType(): _INTEGER_PATTERN
    + r"(\.[0-9]+([eE][+-]?[0-9]+)?|[eE][+-][0-9]+)|NaN|-?(inf|Infinity)",
    BooleanType(): "(?i)true|false",
    DateType(): _DATE_PATTERN,
    TimestampNTZType(): _TIMESTAMP_PATTERN,
    TimestampType(): _TIMESTAMP_PATTERN + "(Z|[+-][0-9]{2}:[0-9]{2})",
}
# One bit flag per type, so a single aggregate can collect every type seen in a column.
_TYPE_BITS = {
    data_type: 1 << n for n, data_type in enumerate([*_TYPE_PATTERNS, StringType()])
}
_TYPES_BY_MASK = {
    **{bit: data_type for data_type, bit in _TYPE_BITS.items()},
    _TYPE_BITS[LongType()] | _TYPE_BITS[DoubleType()]: DoubleType(),
    0: NullType(),
}


@dataclass(frozen=True)
class TextFiles:
    """Reader for files whose ``file_format`` is csv or json.

    ``column_types`` is a DDL string of type overrides, such as ``jersey string, x float``, applied
    to the columns present in a file. A value that cannot be cast fails the read. CSV fields that
    are empty or equal to ``null_marker`` are read as null.
    """

    file_format: str
    column_types: str = ""
    null_marker: str | None = NULL_MARKER

    @cached_property
    def declared(self) -> dict[str, DataType]:
        fields = StructType.fromDDL(self.column_types) if self.column_types else []
        return {field.name: field.dataType for field in fields}

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read ``path`` into a typed DataFrame. Schema inference requires an extra scan."""
        raw_df = self.read_raw(spark, path)
        names = self.open_columns(raw_df)
        type_masks = (
            raw_df.selectExpr(*map(self.types_found, names)).first() if names else []
        )
        return self.typed(raw_df, self.schema_of(raw_df, dict(zip(names, type_masks))))

    def read_raw(self, spark: SparkSession, path: str) -> DataFrame:
        """Read ``path``, leaving columns as strings where the file has no type information."""
        raw_df = read_files(spark, path, self.file_format)
        if self.file_format == "json":
            fields = [
                StructField(f.name, self.declared.get(f.name, f.dataType))
                for f in raw_df.schema
            ]
            raw_df = read_files(spark, path, "json", StructType(fields))
        return normalize_column_names(raw_df, StructType())

    def open_columns(self, raw_df: DataFrame) -> list[str]:
        """Return the string columns that have no declared type and need type inference."""
        return [
            n
            for n, dtype in raw_df.dtypes
            if dtype == "string" and restore_source_name(n) not in self.declared
        ]

    def types_found(self, name: str) -> str:
        """Return a SQL aggregate for the bitmask of types in a raw column, for :meth:`schema_of`."""
        value_sql, cases = self._text(name), []
        if self.file_format == "csv":
            cases = [f"WHEN {value_sql} = '' THEN 0"] + [
                f"WHEN {_full_match_sql(value_sql, pattern)} "
                f"AND TRY_CAST({value_sql} AS {type_to_sql(data_type)}) IS NOT NULL THEN {_TYPE_BITS[data_type]}"
                for data_type, pattern in _TYPE_PATTERNS.items()
            ]
        string_bit = _TYPE_BITS[StringType()]
        return f"bit_or(CASE WHEN {value_sql} IS NULL THEN 0 {' '.join(cases)} ELSE {string_bit} END)"

    def schema_of(
        self, raw_df: DataFrame, type_masks: dict[str, int | None]
    ) -> StructType:
        """Build the schema for ``raw_df`` from declared types and the observed ``type_masks``."""
        inferred_types = {
            n: _TYPES_BY_MASK.get(type_masks[n] or 0, StringType())
            for n in self.open_columns(raw_df)
        }
        base_types = {
            f.name: self.declared.get(restore_source_name(f.name), f.dataType)
            for f in raw_df.schema
        }
        return StructType(
            [StructField(*column) for column in (base_types | inferred_types).items()]
        )

    def typed(self, raw_df: DataFrame, schema: StructType) -> DataFrame:
        """Cast the string columns of ``raw_df`` to the types in ``schema``."""
        column_exprs = [
            (
                self._parsed(name, schema[name].dataType)
                if dtype == "string"
                else quote_identifier(name)
            )
            for name, dtype in raw_df.dtypes
        ]
        return raw_df.selectExpr(*column_exprs).toDF(*raw_df.columns)

    def _text(self, name: str) -> str:
        if self.file_format == "csv" and self.null_marker:
            return f"IF({quote_identifier(name)} = {string_literal(self.null_marker)}, NULL, {quote_identifier(name)})"
        return quote_identifier(name)

    def _parsed(self, name: str, data_type: DataType) -> str:
        value_sql = self._text(name)
        target_type = type_to_sql(data_type)
        if isinstance(data_type, NullType):
            return "NULL"
        if isinstance(data_type, StringType):
            return value_sql
        error_prefix = string_literal(
            f"column {name!r} of type {target_type} cannot hold "
        )
        cast_sql = f"coalesce(TRY_CAST({value_sql} AS {target_type}), raise_error({error_prefix} || {value_sql}))"
        return f"IF({value_sql} != '', {cast_sql}, NULL)"


def _full_match_sql(value_sql: str, pattern: str) -> str:
    return f"{value_sql} RLIKE " + string_literal(rf"\A(?:{pattern})\z")
