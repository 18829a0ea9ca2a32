"""Shared constants and helpers for the predefined load jobs."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType, TimestampType

from seasonlake.conventions import LOAD_TIMESTAMP_COLUMN
from seasonlake.functions.casts import typed_null
from seasonlake.functions.names import quote_identifier
from seasonlake.plans.presets import delivered_datasets
from seasonlake.sinks.base import Table
from seasonlake.sinks.lake import LakeTable, open_isolated_lake
from seasonlake.sources.base import Source

FIRST_RUN_TIME = datetime(2025, 1, 1, tzinfo=UTC)
SECOND_RUN_TIME = datetime(2025, 1, 2, tzinfo=UTC)
THIRD_RUN_TIME = datetime(2025, 1, 3, tzinfo=UTC)


def create_source_and_table(
    spark: SparkSession, data_dir: str, key: str
) -> tuple[Source, LakeTable]:
    """Return the source for dataset ``key`` and its target table in a new, empty lake."""
    dataset = delivered_datasets(spark, data_dir)[key]
    return dataset.source, open_isolated_lake(spark).table(dataset.table)


def schema_with_load_timestamp(source: Source, *names: str) -> StructType:
    """Build a schema from the named source columns (all by default) plus the load timestamp."""
    schema = source.read().schema
    fields = [schema[name] for name in names or schema.names]
    return StructType([*fields, StructField(LOAD_TIMESTAMP_COLUMN, TimestampType())])


def read_columns(
    spark: SparkSession,
    table: Table,
    schema: StructType,
    read_fn: Callable[[Table], DataFrame] = lambda table: table.read(),
) -> DataFrame:
    """Read ``table`` with ``read_fn`` and select exactly the columns in ``schema``.

    Existing columns keep their stored types. Columns missing from all loaded batches are filled
    with nulls of the type in ``schema``. The result is empty if the table does not exist yet.
    """
    stored_columns = table.schema().names
    df = read_fn(table) if stored_columns else spark.range(0)
    exprs = [
        quote_identifier(f.name) if f.name in stored_columns else typed_null(f.dataType)
        for f in schema
    ]
    return df.selectExpr(*exprs).toDF(*schema.names)
