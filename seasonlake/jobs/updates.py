"""Incremental loads into an existing periodic table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType, TimestampType

from seasonlake.conventions import DEFAULT_SEASONS, LOAD_TIMESTAMP_COLUMN
from seasonlake.jobs.common import (
    FIRST_RUN_TIME,
    SECOND_RUN_TIME,
    read_columns,
    create_source_and_table,
    schema_with_load_timestamp,
)
from seasonlake.operators.loads import append_season, backfill, stage_season
from seasonlake.operators.reports import count_non_nulls, describe_tables
from seasonlake.plans.presets import delivered_datasets
from seasonlake.plans.run import run_loader
from seasonlake.session import create_isolated_session
from seasonlake.sinks.lake import open_isolated_lake
from seasonlake.sources.base import read_season


def append_new_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the yearly update: stage the 2024 plays, evolve the table schema and append them."""
    source, table = create_source_and_table(spark, data_dir, "pbp_data")
    backfill(source, table, range(1999, 2024), FIRST_RUN_TIME)
    append_season(source, table, 2024, SECOND_RUN_TIME)
    base_columns = ("game_id", "play_id", "season", "posteam", "epa")
    output_schema = schema_with_load_timestamp(
        source, *base_columns, "run_lane", "run_location", "was_pressure"
    )
    return read_columns(spark, table, output_schema)


def append_in_new_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume loading the weekly rosters in a new session, given only the lake's root path.

    The two runs share no session, source or catalog entry, so the second must discover the table
    and its evolved schema from the lake directory.
    """
    dataset_key = "weekly_rosters"

    def load_rosters(session: SparkSession, root: str | None, **loader_kwargs) -> str:
        lake = open_isolated_lake(session, root)
        run_loader(
            lake,
            delivered_datasets(session, data_dir).values(),
            pick=dataset_key,
            **loader_kwargs
        )
        return lake.root

    root = load_rosters(
        create_isolated_session(spark),
        None,
        seasons=range(1999, 2021),
        run_time=FIRST_RUN_TIME,
    )
    load_rosters(
        create_isolated_session(spark),
        root,
        seasons=range(2021, 2025),
        run_time=SECOND_RUN_TIME,
    )
    columns = (
        "player_id",
        "season",
        "week",
        "team",
        "weight",
        "college",
        "headshot_url",
    )
    output_schema = schema_with_load_timestamp(
        delivered_datasets(spark, data_dir)[dataset_key].source, *columns
    )
    return read_columns(
        spark, open_isolated_lake(spark, root).table(dataset_key), output_schema
    )


def rerun_seasons_appends_again(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload three seasons of snap counts, appending duplicates that differ only by load timestamp."""
    source, table = create_source_and_table(spark, data_dir, "snap_counts")
    backfill(source, table, DEFAULT_SEASONS, FIRST_RUN_TIME)
    backfill(source, table, range(2022, 2025), SECOND_RUN_TIME)
    key_columns = ("game_id", "ref_id", "season", "week", "team")
    output_schema = schema_with_load_timestamp(
        source, *key_columns, "offense_snaps", "offense_pct", "st_snaps"
    )
    return read_columns(spark, table, output_schema)


def stage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the 2019 rosters, then the 2022 rosters. Only the 2022 rows and columns remain."""
    source, table = create_source_and_table(spark, data_dir, "weekly_rosters")
    stage_season(source, table, 2019, FIRST_RUN_TIME)
    staging_table = stage_season(source, table, 2022, SECOND_RUN_TIME)
    columns = ("player_id", "season", "week", "team", "status", "height")
    staged_df = read_columns(
        spark, staging_table, schema_with_load_timestamp(source, *columns)
    )
    return staged_df.select(
        *columns,
        lit(len(staging_table.schema())).alias("n_columns"),
        LOAD_TIMESTAMP_COLUMN
    )


def widen_table_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the 2016 columns, but no rows, to the 1999-2005 plays and count non-nulls per column."""
    source, table = create_source_and_table(spark, data_dir, "pbp_data")
    backfill(source, table, range(1999, 2006), FIRST_RUN_TIME)
    if not table.exists():
        table.create(StructType([StructField(LOAD_TIMESTAMP_COLUMN, TimestampType())]))
    added_columns = [
        field.name for field in table.widen(read_season(source, 2016).schema)
    ]
    non_null_counts_df = count_non_nulls(table.read(), table.schema().names)
    return non_null_counts_df.join(
        describe_tables(spark, [table]), "column_name"
    ).select(
        "column_name",
        "data_type",
        col("column_name").isin(added_columns).alias("added"),
        "n_rows",
        "n_filled",
    )
