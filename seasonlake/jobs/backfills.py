"""Jobs that backfill the default seasons of the nine periodic datasets into new tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seasonlake.jobs.common import (
    FIRST_RUN_TIME,
    read_columns,
    schema_with_load_timestamp,
)
from seasonlake.plans.presets import delivered_datasets
from seasonlake.plans.run import run_loader
from seasonlake.sinks.lake import open_isolated_lake

# Columns that downstream consumers of the two JSON datasets rely on. The tables may have more.
SEASONAL_ROSTER_COLUMNS = (
    "season int, team string, player_id string, player_name string, position string, "
    "jersey_number string, height double, weight bigint, college string, rookie boolean, "
    "`draft club` string, _date_loaded timestamp"
)
DEPTH_CHART_COLUMNS = (
    "season int, week bigint, club_code string, team string, player_id string, full_name string, "
    "position string, depth_team string, jersey_number bigint, formation string, "
    "`pos.slot` bigint, `desc` string, _date_loaded timestamp"
)


def load_pbp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the play-by-play data into ``lake.pbp``."""
    return _backfill(spark, data_dir, "pbp_data")


def load_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the weekly player statistics into ``lake.weekly``."""
    return _backfill(spark, data_dir, "weekly_data")


def load_seasonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the player season totals for all season types into ``lake.seasonal``."""
    return _backfill(spark, data_dir, "seasonal_data")


def load_weekly_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the weekly rosters into ``lake.weekly_rosters``."""
    return _backfill(spark, data_dir, "weekly_rosters")


def load_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both played and unplayed games into ``lake.schedules``."""
    return _backfill(spark, data_dir, "schedules")


def load_injuries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every version of the injury reports into ``lake.injuries``."""
    return _backfill(spark, data_dir, "injuries")


def load_snap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the snap counts into ``lake.snap_counts``."""
    return _backfill(spark, data_dir, "snap_counts")


def load_seasonal_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``lake.seasonal_rosters`` from JSON lines, keeping each field's initial type."""
    rosters_df = _backfill(spark, data_dir, "seasonal_rosters", SEASONAL_ROSTER_COLUMNS)
    return rosters_df.withColumnRenamed("draft club", "draft_club")


def load_depth_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ``lake.depth_charts`` from JSON lines; names that need quoting are stored as is."""
    charts_df = _backfill(spark, data_dir, "depth_charts", DEPTH_CHART_COLUMNS)
    return charts_df.withColumnsRenamed({"pos.slot": "pos_slot", "desc": "description"})


def _backfill(
    spark: SparkSession, data_dir: str, key: str, schema_ddl: str = ""
) -> DataFrame:
    datasets = delivered_datasets(spark, data_dir)
    lake = open_isolated_lake(spark)
    run_loader(lake, datasets.values(), pick=key, run_time=FIRST_RUN_TIME)
    schema = (
        StructType.fromDDL(schema_ddl)
        if schema_ddl
        else schema_with_load_timestamp(datasets[key].source)
    )
    return read_columns(spark, lake.table(datasets[key].table), schema)
