"""Reports on the contents of stored tables. Columns are listed under their exact source names."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, lit
from pyspark.sql.types import LongType, MapType, StringType

from seasonlake.conventions import SEASON_COLUMN, LOAD_TIMESTAMP_COLUMN
from seasonlake.functions.names import quote_identifier, string_literal
from seasonlake.operators.batches import union_all
from seasonlake.operators.schema import (
    new_columns,
    restore_source_name,
    without_load_timestamp,
)
from seasonlake.session import create_metadata_df
from seasonlake.sinks.base import Table

_COLUMN_LIST_SCHEMA = "table_name string, column_name string, data_type string"


def describe_tables(spark: SparkSession, tables: Sequence[Table]) -> DataFrame:
    """Return one row per table and column with its data type, without reading any data files."""
    rows = [
        (table.name, restore_source_name(field.name), field.dataType.simpleString())
        for table in tables
        for field in table.schema()
    ]
    return create_metadata_df(spark, rows, _COLUMN_LIST_SCHEMA)


def find_staged_new_columns(spark: SparkSession, tables: Sequence[Table]) -> DataFrame:
    """Return one row per column that appending a table's staged batch would add."""
    rows = [
        (table.name, restore_source_name(field.name), field.dataType.simpleString())
        for table in tables
        for field in new_columns(table.schema(), table.staging().schema())
    ]
    return create_metadata_df(spark, rows, _COLUMN_LIST_SCHEMA)


def count_by_load(spark: SparkSession, tables: Sequence[Table]) -> DataFrame:
    """Return ``n_rows`` per ``table_name``, load timestamp and season (null if there is none)."""
    schema = (
        f"table_name string, {LOAD_TIMESTAMP_COLUMN} timestamp, {SEASON_COLUMN} int"
    )
    table_dfs = [create_metadata_df(spark, [], schema)]
    for table in tables:
        if names := table.schema().names:
            season_expr = SEASON_COLUMN if SEASON_COLUMN in names else "NULL"
            table_dfs.append(
                table.read().selectExpr(
                    f"{string_literal(table.name)} AS table_name",
                    LOAD_TIMESTAMP_COLUMN,
                    f"TRY_CAST({season_expr} AS int) AS {SEASON_COLUMN}",
                )
            )
    by_load = union_all(table_dfs).groupBy(
        "table_name", LOAD_TIMESTAMP_COLUMN, SEASON_COLUMN
    )
    return by_load.agg(count("*").alias("n_rows"))


def count_by_run(spark: SparkSession, tables: Sequence[Table]) -> DataFrame:
    """Return ``n_rows`` per ``table_name`` and load timestamp."""
    by_run = count_by_load(spark, tables).groupBy("table_name", LOAD_TIMESTAMP_COLUMN)
    return by_run.agg(F.sum("n_rows").alias("n_rows"))


def summarize_runs(spark: SparkSession, tables: Sequence[Table]) -> DataFrame:
    """Return the row count, season range and non-null count per ``table_name`` and load timestamp.

    ``n_values`` and the table's ``n_columns`` exclude the load timestamp. Data columns are only
    scanned if ``n_values`` is used.
    """
    schema = f"table_name string, {LOAD_TIMESTAMP_COLUMN} timestamp, {SEASON_COLUMN} int, n_columns int, n_values int"
    table_dfs = [create_metadata_df(spark, [], schema)]
    for table in tables:
        if names := without_load_timestamp(table.schema()).names:
            non_null_flags = ", ".join(
                f"nvl2({quote_identifier(name)}, true, NULL)" for name in names
            )
            table_dfs.append(
                table.read().selectExpr(
                    f"{string_literal(table.name)} AS table_name",
                    LOAD_TIMESTAMP_COLUMN,
                    f"TRY_CAST({SEASON_COLUMN if SEASON_COLUMN in names else 'NULL'} AS int) AS {SEASON_COLUMN}",
                    f"{len(names)} AS n_columns",
                    f"size(array_compact(array({non_null_flags}))) AS n_values",
                )
            )
    return (
        union_all(table_dfs)
        .groupBy("table_name", LOAD_TIMESTAMP_COLUMN)
        .agg(
            count("*").alias("n_rows"),
            F.min(SEASON_COLUMN).alias("first_season"),
            F.max(SEASON_COLUMN).alias("last_season"),
            F.max("n_columns").alias("n_columns"),
            F.sum("n_values").alias("n_values"),
        )
    )


def summarize_tables(spark: SparkSession, tables: Sequence[Table]) -> DataFrame:
    """Return the size, season range and latest load timestamp of each table, even if empty."""
    column_counts = [(table.name, len(table.schema())) for table in tables]
    column_counts_df = create_metadata_df(
        spark, column_counts, "table_name string, n_columns int"
    )
    stats_df = column_counts_df.unionByName(
        count_by_load(spark, tables), allowMissingColumns=True
    )
    return stats_df.groupBy("table_name").agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        F.max("n_columns").alias("n_columns"),
        F.min(SEASON_COLUMN).alias("first_season"),
        F.max(SEASON_COLUMN).alias("last_season"),
        F.max(LOAD_TIMESTAMP_COLUMN).alias(LOAD_TIMESTAMP_COLUMN),
    )


def count_non_nulls(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` and the non-null count ``n_filled`` per group and ``column_name``.

    A column missing from ``df`` has a non-null count of zero. All columns are counted in a single
    pass, and only the totals are unpivoted.
    """
    existing_columns = set(df.columns)
    map_entries = [
        f"{string_literal(restore_source_name(n))}, {f'count({quote_identifier(n)})' if n in existing_columns else '0L'}"
        for n in columns
    ]
    counts = expr(f"map({', '.join(map_entries)})").cast(
        MapType(StringType(), LongType())
    )
    totals = df.groupBy(*by).agg(count("*").alias("n_rows"), counts.alias("counts"))
    unpivoted_df = totals.select(
        *by, "n_rows", explode("counts").alias("column_name", "n_filled")
    )
    return unpivoted_df.select(*by, "column_name", "n_rows", "n_filled")
