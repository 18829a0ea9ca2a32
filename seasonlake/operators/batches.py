"""Transformations applied to a batch between its source and its target table.

Each step is a single projection or filter, so a whole load compiles into a single stage.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from seasonlake.conventions import SEASON_COLUMN, LOAD_TIMESTAMP_COLUMN
from seasonlake.functions.casts import (
    FLOAT_TYPES,
    cast_value,
    null_if_nan,
    is_same_type,
    typed_null,
)
from seasonlake.functions.names import quote_identifier
from seasonlake.operators.schema import evolve_schema, resolve_stored_names


def filter_seasons(df: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    """Filter to ``seasons``, if given, with a predicate that prunes partitions and row groups."""
    if seasons is None:
        return df
    requested = sorted(set(seasons))
    if requested and requested[-1] - requested[0] + 1 == len(requested):
        return df.filter(
            f"{SEASON_COLUMN} >= {requested[0]:d} AND {SEASON_COLUMN} <= {requested[-1]:d}"
        )
    in_list = ", ".join(f"{season:d}" for season in requested)
    return df.filter(f"{SEASON_COLUMN} IN ({in_list})" if requested else "false")


def add_load_timestamp(df: DataFrame, run_time: datetime) -> DataFrame:
    """Set the load timestamp column to ``run_time``, overwriting any existing value.

    Uses a literal because ``current_timestamp()`` would differ from table to table.
    """
    if run_time.utcoffset() is None:
        raise ValueError("the run time needs a time zone")
    return df.withColumn(LOAD_TIMESTAMP_COLUMN, lit(run_time))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN, which sources use for missing floats, with null. Infinities are preserved."""
    float_columns = [
        field.name for field in df.schema if isinstance(field.dataType, FLOAT_TYPES)
    ]
    return _with_columns(
        df, {name: null_if_nan(quote_identifier(name)) for name in float_columns}
    )


def downcast_doubles(df: DataFrame) -> DataFrame:
    """Cast every double column to a 32-bit float. Fails if a finite value overflows."""
    double_columns = [
        field.name for field in df.schema if field.dataType == DoubleType()
    ]
    return cast_to_schema(
        df, StructType([StructField(n, FloatType()) for n in double_columns])
    )


def normalize_column_names(df: DataFrame, table_schema: StructType) -> DataFrame:
    """Rename each column to the name it has, or would get, in ``table_schema``."""
    names = resolve_stored_names(df.columns, table_schema)
    return df if names == df.columns else df.toDF(*names)


def cast_to_schema(df: DataFrame, table_schema: StructType) -> DataFrame:
    """Rename and cast each column to the name and type it has, or would get, in ``table_schema``.

    Raises :class:`~seasonlake.errors.IncompatibleBatch` eagerly if a type cannot be cast.
    """
    target_types = {
        field.name: field.dataType for field in evolve_schema(table_schema, df.schema)
    }
    df = normalize_column_names(df, table_schema)
    cast_exprs = {
        field.name: cast_value(
            quote_identifier(field.name),
            field.dataType,
            target_types[field.name],
            field.name,
        )
        for field in df.schema
        if not is_same_type(field.dataType, target_types[field.name])
    }
    return _with_columns(df, cast_exprs)


def align_to_schema(df: DataFrame, table_schema: StructType) -> DataFrame:
    """Select exactly the columns of ``table_schema`` by name, filling missing ones with null."""
    df = cast_to_schema(df, table_schema)
    existing_columns = set(df.columns)
    exprs = [
        (
            quote_identifier(f.name)
            if f.name in existing_columns
            else typed_null(f.dataType)
        )
        for f in table_schema
    ]
    return (
        df
        if df.columns == table_schema.names
        else df.selectExpr(*exprs).toDF(*table_schema.names)
    )


def union_keeping_first_types(
    dfs: Sequence[DataFrame], table_schema: StructType | None = None
) -> DataFrame:
    """Union ``dfs`` as if each had been appended in order to a table with ``table_schema``.

    A plain union would widen a column to fit every DataFrame. Here each column keeps the first
    type seen, and later values are cast to it.
    """
    schema = table_schema or StructType()
    cast_dfs = []
    for df in dfs:
        cast_dfs.append(cast_to_schema(df, schema))
        schema = evolve_schema(schema, df.schema)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cast_dfs)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching by name."""
    return reduce(DataFrame.unionByName, dfs)


def _with_columns(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection."""
    if not exprs:
        return df
    return df.selectExpr(
        *(
            f"{exprs.get(n, quote_identifier(n))} AS {quote_identifier(n)}"
            for n in df.columns
        )
    )
