"""Jobs that repair a table after it is loaded."""

from pyspark.sql import DataFrame, SparkSession

from seasonlake.conventions import DEFAULT_SEASONS
from seasonlake.jobs.common import (
    FIRST_RUN_TIME,
    read_columns,
    create_source_and_table,
    schema_with_load_timestamp,
)
from seasonlake.operators.loads import backfill
from seasonlake.operators.rewrite import merge_columns


def merge_renamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the plays, then coalesce the legacy ``run_lane`` column into ``run_location``."""
    source, table = create_source_and_table(spark, data_dir, "pbp_data")
    backfill(source, table, DEFAULT_SEASONS, FIRST_RUN_TIME)
    merge_columns(table, old="run_lane", new="run_location")
    output_schema = schema_with_load_timestamp(
        source, "game_id", "play_id", "season", "play_type", "run_location"
    )
    return read_columns(spark, table, output_schema)
