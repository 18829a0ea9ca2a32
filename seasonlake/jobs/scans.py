"""Read-only jobs that scan a subset of a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seasonlake.conventions import DEFAULT_SEASONS, SEASON_COLUMN
from seasonlake.operators.batches import filter_seasons, nans_to_nulls
from seasonlake.plans.presets import delivered_datasets
from seasonlake.sources.base import read_season
from seasonlake.sources.files import read_table
from seasonlake.sources.json_feed import filter_dataset_lines, read_json_fields
from seasonlake.sources.variants import Variant

DEPTH_CHART_MEMBERS_2019 = (
    "week bigint, club_code string, player_id string, full_name string, position string, "
    "depth_team bigint, jersey_number double, formation string, `pos.slot` bigint"
)


def scan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current snapshot of game officials for all seasons."""
    return delivered_datasets(spark, data_dir)["officials"].source.read()


def scan_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 2009 plays, omitting columns that the source added in later seasons."""
    return read_season(delivered_datasets(spark, data_dir)["pbp_data"].source, 2009)


def filter_period_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the weekly statistics to the default seasons, 1999 through 2024 inclusive."""
    return filter_seasons(read_table(spark, data_dir, "weekly_data"), DEFAULT_SEASONS)


def scan_one_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the 2019 depth charts using that season's schema, keeping each row's ``line_id``."""
    lines_df = filter_dataset_lines(
        read_table(spark, data_dir, "json_feed"), "depth_charts"
    )
    json_schema = StructType.fromDDL(DEPTH_CHART_MEMBERS_2019)
    charts_df = read_json_fields(
        filter_seasons(lines_df, [2019]), json_schema, keep=("line_id", SEASON_COLUMN)
    )
    return charts_df.withColumnRenamed("pos.slot", "pos_slot")


def scan_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read regular-season weekly statistics for wide receivers, filtered by source options."""
    receiver_variant = Variant(s_type="REG", positions="WR")
    df = nans_to_nulls(
        receiver_variant.select(read_table(spark, data_dir, "weekly_data"))
    )
    dimension_columns = (
        "player_id",
        "season",
        "week",
        "season_type",
        "position",
        "game_id",
    )
    return df.select(*dimension_columns, "targets", "receiving_yards", "target_share")
