"""Load jobs where the batch's column types differ from the target schema."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from seasonlake.conventions import DEFAULT_SEASONS, SEASON_COLUMN
from seasonlake.jobs.common import FIRST_RUN_TIME, read_columns, create_source_and_table
from seasonlake.operators.loads import append_batches, backfill, validate_batches
from seasonlake.operators.reports import count_by_load
from seasonlake.plans.presets import delivered_datasets
from seasonlake.plans.run import run_loader
from seasonlake.session import create_metadata_df
from seasonlake.sinks.lake import LOAD_PARTITION_COLUMNS, open_isolated_lake

RETYPED_ROSTER_COLUMNS = (
    "player_id string, season bigint, week string, birth_date timestamp_ntz, height double, "
    "weight int, years_exp double, _date_loaded timestamp"
)
NUMERIC_ROSTER_COLUMNS = (
    "season int, height double, weight bigint, _date_loaded timestamp"
)
DOWNCAST_WEEKLY_COLUMNS = (
    "player_id string, season int, week int, game_id string, targets int, passing_yards float, "
    "rushing_yards float, receiving_yards float, receiving_air_yards float, target_share float, "
    "air_conversion float, fantasy_points float, _date_loaded timestamp"
)


def append_with_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the weekly rosters, casting them to the target table's declared types."""
    source, table = create_source_and_table(spark, data_dir, "weekly_rosters")
    target_schema = StructType.fromDDL(RETYPED_ROSTER_COLUMNS)
    table.create(target_schema, LOAD_PARTITION_COLUMNS)
    backfill(source, table, DEFAULT_SEASONS, FIRST_RUN_TIME)
    return table.read().select(*target_schema.names)


def reject_incompatible_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rosters into a table with numeric height and weight, and report each season's status.

    A season with string-typed height or weight is rejected in full; the other seasons still load.
    """
    source, table = create_source_and_table(spark, data_dir, "seasonal_rosters")
    table.create(StructType.fromDDL(NUMERIC_ROSTER_COLUMNS), LOAD_PARTITION_COLUMNS)
    batches = source.batches()
    valid_batches, rejections = validate_batches(table.schema(), batches)
    append_batches(source, table, valid_batches, FIRST_RUN_TIME)

    invalid_column_by_season = {
        season: rejection.columns[0] for season, rejection in rejections.items()
    }
    validation_df = create_metadata_df(
        spark,
        [
            (batch.season, batch.n_rows, invalid_column_by_season.get(batch.season))
            for batch in batches
        ],
        f"{SEASON_COLUMN} int, n_offered bigint, refused_column string",
    )
    return validation_df.join(
        count_by_load(spark, [table]), SEASON_COLUMN, "left"
    ).select(
        SEASON_COLUMN,
        "n_offered",
        coalesce("n_rows", lit(0)).alias("n_stored"),
        when(col("refused_column").isNull(), "loaded")
        .otherwise("refused")
        .alias("status"),
        "refused_column",
    )


def downcast_floats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the weekly statistics with ``downcast`` enabled, storing doubles as floats."""
    dataset = dataclasses.replace(
        delivered_datasets(spark, data_dir)["weekly_data"], downcast=True
    )
    lake = open_isolated_lake(spark)
    run_loader(lake, [dataset], run_time=FIRST_RUN_TIME)
    output_schema = StructType.fromDDL(DOWNCAST_WEEKLY_COLUMNS)
    return read_columns(spark, lake.table(dataset.table), output_schema)
