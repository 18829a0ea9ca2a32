"""Reports on source schema drift across seasons and its effect on loads.

Each report scans its input once and aggregates to one row per season and column. Window functions
run on that aggregate, so no window partition has more rows than there are seasons.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    first,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from seasonlake.conventions import DEFAULT_SEASONS, SEASON_COLUMN
from seasonlake.operators.batches import filter_seasons, union_all
from seasonlake.operators.reports import count_non_nulls
from seasonlake.plans.presets import PERIODIC_TABLES
from seasonlake.session import truncate_lineage, create_metadata_df
from seasonlake.sources.files import read_table
from seasonlake.sources.json_feed import profile_json_fields

_BATCH_KEY = ["dataset", SEASON_COLUMN]


def find_new_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's first non-null season, if later than its table's first season."""
    spark = next(iter(tables.values())).sparkSession
    types_df = create_metadata_df(
        spark,
        [(name, *column) for name, df in tables.items() for column in df.dtypes],
        "dataset string, column_name string, data_type string",
    )
    non_null_counts_df = union_all(
        count_non_nulls(df, df.columns, by=[SEASON_COLUMN]).withColumn(
            "dataset", lit(name)
        )
        for name, df in tables.items()
    )
    first_seen_df = non_null_counts_df.groupBy("dataset", "column_name").agg(
        F.min(when(col("n_filled") > 0, col(SEASON_COLUMN))).alias(SEASON_COLUMN),
        F.min(SEASON_COLUMN).alias("first_batch"),
    )
    added_df = first_seen_df.filter(col(SEASON_COLUMN) > col("first_batch")).drop(
        "first_batch"
    )
    return added_df.join(types_df, ["dataset", "column_name"])


def new_columns_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the columns that each season after the first would add in the default backfill."""
    return find_new_columns(
        {
            name: filter_seasons(read_table(spark, data_dir, name), DEFAULT_SEASONS)
            for name in PERIODIC_TABLES
        }
    )


def infer_batch_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer field names and types for each JSON dataset and season, without sampling."""
    profile_df = profile_json_fields(
        read_table(spark, data_dir, "json_feed"), _BATCH_KEY
    )
    fields_df = profile_df.filter(col("column_name").isNotNull())
    return fields_df.select(
        *_BATCH_KEY, "column_name", "data_type", "n_present", "n_filled"
    )


def find_schema_changes(feed_df: DataFrame) -> DataFrame:
    """Return the fields that were added, dropped, re-added or changed type in each season."""
    profile_df = truncate_lineage(
        profile_json_fields(feed_df, _BATCH_KEY).select(
            *_BATCH_KEY, "column_name", "data_type"
        )
    )
    dataset_window = Window.partitionBy("dataset").orderBy(SEASON_COLUMN)
    field_window = Window.partitionBy("dataset", "column_name").orderBy(SEASON_COLUMN)
    seasons_df = (
        profile_df.select(*_BATCH_KEY)
        .distinct()
        .withColumn("previous", lag(SEASON_COLUMN).over(dataset_window))
        .withColumn("next", lead(SEASON_COLUMN).over(dataset_window))
    )
    history_df = (
        profile_df.filter(col("column_name").isNotNull())
        .withColumn("seen_before", lag(SEASON_COLUMN).over(field_window))
        .withColumn("type_before", lag("data_type").over(field_window))
        .withColumn("seen_next", lead(SEASON_COLUMN).over(field_window))
        .join(seasons_df, _BATCH_KEY)
    )

    in_previous_season = col("seen_before") == col("previous")
    change_event = struct(
        SEASON_COLUMN,
        when(col("previous").isNull(), None)
        .when(col("seen_before").isNull(), "added")
        .when(~in_previous_season, "returned")
        .when(col("type_before") != col("data_type"), "retyped")
        .alias("change"),
        when(in_previous_season, col("type_before")).alias("old_type"),
        col("data_type").alias("new_type"),
    )
    drop_event = struct(
        col("next").alias(SEASON_COLUMN),
        when(~col("next").eqNullSafe(col("seen_next")), "dropped").alias("change"),
        col("data_type").alias("old_type"),
        lit(None).cast("string").alias("new_type"),
    )
    events_df = history_df.select(
        "dataset", "column_name", inline(array(change_event, drop_event))
    )
    changes_df = events_df.filter(col("change").isNotNull())
    return changes_df.select(
        *_BATCH_KEY, "column_name", "change", "old_type", "new_type"
    )


def schema_drift_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the season-over-season schema changes of every JSON dataset."""
    return find_schema_changes(read_table(spark, data_dir, "json_feed"))


def find_type_drift(feed_df: DataFrame) -> DataFrame:
    """Report seasons where a field differs from its initial type, and whether it can be cast."""
    field_window = Window.partitionBy("dataset", "column_name").orderBy(SEASON_COLUMN)
    fields_df = (
        profile_json_fields(feed_df, _BATCH_KEY)
        .withColumn("stored_type", first("data_type").over(field_window))
        .withColumnsRenamed({"data_type": "batch_type", "n_filled": "n_values"})
    )
    stored_type = col("stored_type")
    batch_type = col("batch_type")
    both_numeric = stored_type.isin("bigint", "double") & batch_type.isin(
        "bigint", "double"
    )
    return fields_df.filter((col("n_values") > 0) & (batch_type != stored_type)).select(
        *_BATCH_KEY,
        "column_name",
        "stored_type",
        "batch_type",
        when((stored_type == "string") | both_numeric, "converts")
        .otherwise("fails")
        .alias("verdict"),
        "n_values",
        when(stored_type == "bigint", col("n_fractions"))
        .otherwise(0)
        .alias("n_rounded"),
    )


def type_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the JSON batches that a backfill from 1999 onward would cast, round or fail to load."""
    feed_df = read_table(spark, data_dir, "json_feed")
    return find_type_drift(feed_df.filter(col(SEASON_COLUMN) >= DEFAULT_SEASONS.start))
