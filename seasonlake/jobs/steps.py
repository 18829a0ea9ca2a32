"""Jobs that run each load step in isolation to show its effect on the source data."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seasonlake.conventions import DEFAULT_SEASONS
from seasonlake.jobs.common import (
    FIRST_RUN_TIME,
    SECOND_RUN_TIME,
    read_columns,
    create_source_and_table,
    schema_with_load_timestamp,
)
from seasonlake.operators import batches
from seasonlake.operators.loads import append_season, backfill, stage_season
from seasonlake.operators.reports import describe_tables, find_staged_new_columns
from seasonlake.plans.datasets import Mode
from seasonlake.plans.presets import JSON_DATASETS, delivered_datasets
from seasonlake.plans.run import run_loader
from seasonlake.sinks.lake import open_isolated_lake
from seasonlake.sources.csv_feed import (
    CURRENT_FETCH,
    EARLIER_FETCH,
    get_fetch_schema,
    read_download,
)
from seasonlake.sources.files import read_table
from seasonlake.sources.tables import partition_by_season

COMPACT_PLAY_COLUMNS = (
    "game_id string, play_id int, season smallint, down string, yards_gained smallint, "
    "epa float, time_to_throw int, time_of_day date"
)


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a load timestamp to every row of the snap counts."""
    return batches.add_load_timestamp(
        read_table(spark, data_dir, "snap_counts"), FIRST_RUN_TIME
    )


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace NaN with null in the quarterback ratings."""
    return batches.nans_to_nulls(read_table(spark, data_dir, "qbr"))


def float_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downcast the double columns of the season totals to 32-bit floats."""
    return batches.downcast_doubles(read_table(spark, data_dir, "seasonal_data"))


def align_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the season totals to the weekly statistics schema, filling missing columns with null."""
    seasonal_df, weekly_df = (
        read_table(spark, data_dir, name) for name in ("seasonal_data", "weekly_data")
    )
    return batches.align_to_schema(seasonal_df, weekly_df.schema)


def cast_to_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the plays to a schema with narrower types, rounding values and replacing NaN with null."""
    plays_df = batches.nans_to_nulls(read_table(spark, data_dir, "pbp_data"))
    return batches.cast_to_schema(plays_df, StructType.fromDDL(COMPACT_PLAY_COLUMNS))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the two JSON datasets and list their stored columns, each with its first-seen type."""
    datasets = delivered_datasets(spark, data_dir).values()
    lake = open_isolated_lake(spark)
    run_loader(lake, datasets, pick=JSON_DATASETS, run_time=FIRST_RUN_TIME)
    return describe_tables(spark, lake.tables())


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns in the staged 2024 depth charts that no earlier season has."""
    source, table = create_source_and_table(spark, data_dir, "depth_charts")
    backfill(source, table, DEFAULT_SEASONS[:-1], FIRST_RUN_TIME)
    stage_season(source, table, 2024, SECOND_RUN_TIME)
    return find_staged_new_columns(spark, [table])


def add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the column found only in the earlier download to the win totals. Existing rows get null."""
    source, table = create_source_and_table(spark, data_dir, "win_totals")
    table.replace(source.read())
    table.widen(get_fetch_schema("win_totals", EARLIER_FETCH))
    return table.read()


def write_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the data and schema of a weekly statistics table with the season totals."""
    table = open_isolated_lake(spark).table("statistics")
    for name in ("weekly_data", "seasonal_data"):
        table.replace(read_table(spark, data_dir, name))
    return table.read()


def write_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage both downloads of the draft picks in order. The later one overwrites the earlier."""
    feed_df = read_table(spark, data_dir, "csv_feed")
    staging_table = open_isolated_lake(spark).table("draft_picks").staging()
    for fetch_no in (EARLIER_FETCH, CURRENT_FETCH):
        staging_table.replace(read_download(feed_df, "draft_picks", fetch_no))
    return staging_table.read()


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append both downloads of the win totals to one table. The later one is missing a column."""
    feed_df = read_table(spark, data_dir, "csv_feed")
    table = open_isolated_lake(spark).table("win_totals")
    for fetch_no in (EARLIER_FETCH, CURRENT_FETCH):
        table.append(read_download(feed_df, "win_totals", fetch_no, keep=["fetch_no"]))
    return table.read()


def append_evolving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the weekly statistics to the season totals table with schema evolution."""
    table = open_isolated_lake(spark).table("statistics")
    for name in ("seasonal_data", "weekly_data"):
        table.append(read_table(spark, data_dir, name))
    return table.read()


def create_or_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load injuries by season: the first creates the table, and later ones append via staging."""
    source, table = create_source_and_table(spark, data_dir, "injuries")
    partitioned_source = partition_by_season(source)
    for batch in partitioned_source.batches(DEFAULT_SEASONS):
        append_season(partitioned_source, table, batch.season, FIRST_RUN_TIME)
    return read_columns(spark, table, schema_with_load_timestamp(source))


def load_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the schedules twice in snapshot mode, leaving one full copy with the later timestamp."""
    schedules = delivered_datasets(spark, data_dir)["schedules"]
    lake = open_isolated_lake(spark)
    snapshot_dataset = dataclasses.replace(schedules, mode=Mode.SNAPSHOT)
    for run_time in (FIRST_RUN_TIME, SECOND_RUN_TIME):
        run_loader(lake, [snapshot_dataset], run_time=run_time)
    return lake.table(schedules.table).read()
