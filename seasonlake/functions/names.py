"""Quoting helpers for column names that come from data, such as ``pos.slot`` or ``desc``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a single Spark SQL identifier."""
    if "${" in name:
        raise ValueError(
            f"Spark SQL would take part of the name {name!r} for a variable"
        )
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column ``name`` without treating dots as nested field access."""
    return expr(quote_identifier(name))


def string_literal(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def type_to_sql(data_type: DataType) -> str:
    """Render ``data_type`` as Spark SQL DDL, quoting nested field names."""
    match data_type:
        case StructType(fields=fields):
            fields_ddl = ", ".join(
                f"{quote_identifier(f.name)}: {type_to_sql(f.dataType)}" for f in fields
            )
            return f"struct<{fields_ddl}>"
        case ArrayType(elementType=element_type):
            return f"array<{type_to_sql(element_type)}>"
        case MapType(keyType=key_type, valueType=value_type):
            return f"map<{type_to_sql(key_type)}, {type_to_sql(value_type)}>"
    return data_type.simpleString()
