"""SQL expressions that cast source values to the type of a target column.

The rules follow relational database assignment casts, which differ from Spark's ``cast``:

* Casts to an integer type round half to even and never truncate.
* Narrowing numeric casts fail the load on overflow, regardless of ANSI mode.
* Any type can be cast to string: ``12.0`` becomes ``12``, and nested values become JSON.
* Dates and timestamps can be cast to each other. Timestamps without a time zone are treated as UTC.

Any other cast, such as string or boolean to numeric, is rejected before any rows are read.
"""

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from seasonlake.functions.names import string_literal, type_to_sql

FLOAT_TYPES = (FloatType, DoubleType)
NESTED_TYPES = (ArrayType, MapType, StructType)
_DATETIME_TYPES = (DateType, TimestampType, TimestampNTZType)
_INTEGER_BITS = {ByteType: 8, ShortType: 16, IntegerType: 32, LongType: 64}


def is_same_type(left: DataType, right: DataType) -> bool:
    """Return whether two types are equal, ignoring the nullability of nested values."""
    return left.simpleString() == right.simpleString()


def can_cast(source_type: DataType, target_type: DataType) -> bool:
    """Return whether ``source_type`` can be cast to ``target_type``."""
    return (
        is_same_type(source_type, target_type)
        or isinstance(source_type, NullType)
        or isinstance(target_type, StringType)
        or (
            isinstance(source_type, NumericType)
            and isinstance(target_type, NumericType)
        )
        or (
            isinstance(source_type, _DATETIME_TYPES)
            and isinstance(target_type, _DATETIME_TYPES)
        )
    )


def cast_value(
    value: str, source_type: DataType, target_type: DataType, column_name: str
) -> str:
    """Cast ``value`` to ``target_type``. The pair of types must satisfy :func:`can_cast`.

    ``column_name`` is used in the error message when a value is out of range.
    """
    if is_same_type(source_type, target_type):
        return value
    if isinstance(source_type, NullType):
        return typed_null(target_type)
    if isinstance(source_type, FLOAT_TYPES):
        value = null_if_nan(value)
    if isinstance(target_type, StringType):
        return cast_to_string(value, source_type)
    if isinstance(target_type, _DATETIME_TYPES):
        return _cast_datetime(value, source_type, target_type)
    if _is_always_in_range(source_type, target_type):
        return f"CAST({value} AS {type_to_sql(target_type)})"
    error_prefix = string_literal(
        f"column {column_name!r} of type {type_to_sql(target_type)} cannot hold "
    )
    cast_expr = try_cast_number(value, source_type, target_type)
    return f"IF({value} IS NULL, NULL, coalesce({cast_expr}, raise_error({error_prefix} || {value})))"


def typed_null(data_type: DataType) -> str:
    """Return a null literal of type ``data_type``."""
    return f"CAST(NULL AS {type_to_sql(data_type)})"


def null_if_nan(value: str) -> str:
    """Replace NaN with null, preserving the floating-point type of ``value``."""
    return f"IF(isnan({value}), NULL, {value})"


def cast_to_string(value: str, source_type: DataType) -> str:
    """Cast ``value`` to string so that jersey numbers ``12``, ``12.0`` and ``"12"`` all match."""
    if isinstance(source_type, NESTED_TYPES):
        return f"to_json({value})"
    if isinstance(source_type, FLOAT_TYPES):
        integral_value = (
            f"IF({value} = rint({value}), TRY_CAST({value} AS decimal(38)), NULL)"
        )
        return f"coalesce(string({integral_value}), string({value}))"
    return f"string({value})"


def try_cast_number(value: str, source_type: DataType, target_type: DataType) -> str:
    """Cast ``value`` to the nearest number of ``target_type``, returning null on overflow."""
    if isinstance(target_type, FloatType):
        overflows = (
            f"abs(float({value})) = float('inf') AND abs({value}) < double('inf')"
        )
        return f"IF({overflows}, NULL, float({value}))"
    if isinstance(target_type, IntegralType) and isinstance(source_type, FLOAT_TYPES):
        rounded = f"rint({value})"
        bound = f"{2 ** (_INTEGER_BITS[type(target_type)] - 1)}D"
        in_range = f"{rounded} >= -{bound} AND {rounded} < {bound}"
        return f"IF({in_range}, CAST({rounded} AS {type_to_sql(target_type)}), NULL)"
    if isinstance(target_type, IntegralType) and isinstance(source_type, DecimalType):
        return f"TRY_CAST(bround({value}) AS {type_to_sql(target_type)})"
    return f"TRY_CAST({value} AS {type_to_sql(target_type)})"


def _is_always_in_range(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(source_type, IntegralType) and isinstance(target_type, IntegralType):
        return _INTEGER_BITS[type(source_type)] <= _INTEGER_BITS[type(target_type)]
    return isinstance(target_type, FLOAT_TYPES) and not isinstance(
        source_type, DoubleType
    )


def _cast_datetime(value: str, source_type: DataType, target_type: DataType) -> str:
    """Cast via a UTC ``timestamp_ntz`` so that the session time zone does not affect the result."""
    if isinstance(source_type, TimestampType):
        utc_time = f"timestampadd(MICROSECOND, unix_micros({value}), TIMESTAMP_NTZ '1970-01-01')"
    else:
        utc_time = f"CAST({value} AS timestamp_ntz)"
    if isinstance(target_type, TimestampType):
        return f"CAST(string({utc_time}) || 'Z' AS timestamp_ltz)"
    return f"CAST({utc_time} AS {type_to_sql(target_type)})"
