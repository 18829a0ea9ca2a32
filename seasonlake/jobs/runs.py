"""Jobs that run the loader end to end and report on the resulting tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit
from pyspark.sql.types import StructType

from seasonlake.conventions import (
    DEFAULT_NAMESPACE,
    DEFAULT_SEASONS,
    SEASON_COLUMN,
    STAGING_SUFFIX,
    LOAD_TIMESTAMP_COLUMN,
)
from seasonlake.jobs.common import FIRST_RUN_TIME, SECOND_RUN_TIME, read_columns
from seasonlake.operators.batches import union_all
from seasonlake.operators.reports import (
    count_by_run,
    describe_tables,
    summarize_runs,
    summarize_tables,
)
from seasonlake.plans.presets import delivered_datasets
from seasonlake.plans.run import report_datasets, run_loader
from seasonlake.sinks.lake import open_isolated_lake


def load_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all 19 datasets into an empty lake in one default run; report one row per dataset."""
    datasets = delivered_datasets(spark, data_dir).values()
    lake = open_isolated_lake(spark)
    run_loader(lake, datasets, run_time=FIRST_RUN_TIME)
    return report_datasets(lake, datasets)


def load_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all 19 datasets through 2023, then run an incremental load for 2024.

    The second run overwrites each snapshot, and stages and appends one season per periodic dataset.
    """
    datasets = delivered_datasets(spark, data_dir).values()
    lake = open_isolated_lake(spark)
    run_loader(lake, datasets, seasons=DEFAULT_SEASONS[:-1], run_time=FIRST_RUN_TIME)
    run_loader(lake, datasets, seasons=DEFAULT_SEASONS[-1:], run_time=SECOND_RUN_TIME)
    return report_datasets(lake, datasets)


def update_filled_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a lake through 2022, load two more seasons, and summarize each table by run.

    The report includes the staging namespace, where each dataset's last batch can be inspected.
    """
    datasets = delivered_datasets(spark, data_dir).values()
    lake = open_isolated_lake(spark)
    run_loader(
        lake,
        datasets,
        seasons=DEFAULT_SEASONS[:-2],
        run_time=FIRST_RUN_TIME,
        stage_first_load=True,
    )
    run_loader(lake, datasets, seasons=DEFAULT_SEASONS[-2:], run_time=SECOND_RUN_TIME)
    return union_all(
        summarize_runs(spark, lake.tables(namespace)).select(
            lit(namespace).alias("schema_name"), "*"
        )
        for namespace in (DEFAULT_NAMESPACE, DEFAULT_NAMESPACE + STAGING_SUFFIX)
    ).drop("n_values")


def load_picked_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the 2016-2022 injuries into the ``scouting`` namespace and report counts by season.

    A second run both selects and excludes the snap counts. Exclusion takes precedence, so it
    loads nothing.
    """
    datasets = delivered_datasets(spark, data_dir).values()
    lake = open_isolated_lake(spark)
    load_options = {"namespace": "scouting", "seasons": range(2016, 2023)}
    run_loader(lake, datasets, pick="injuries", run_time=FIRST_RUN_TIME, **load_options)
    run_loader(
        lake,
        datasets,
        pick="snap_counts",
        exclude="snap_counts",
        run_time=SECOND_RUN_TIME,
        **load_options,
    )
    schema = StructType.fromDDL(
        f"{SEASON_COLUMN} int, player_id string, {LOAD_TIMESTAMP_COLUMN} timestamp"
    )
    df = union_all(
        read_columns(spark, table, schema).withColumn("table_name", lit(table.name))
        for table in lake.tables("scouting") or [lake.table("injuries", "scouting")]
    )
    return df.groupBy("table_name", SEASON_COLUMN).agg(
        count("*").alias("n_rows"),
        count_distinct("player_id").alias("n_players"),
        F.max(LOAD_TIMESTAMP_COLUMN).alias(LOAD_TIMESTAMP_COLUMN),
    )


def rerun_excluding_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load four datasets, rerun with two excluded, and report row counts per run.

    The rerun overwrites the snapshot and appends to the periodic table. Excluded tables are
    unchanged.
    """
    registry = delivered_datasets(spark, data_dir)
    lake = open_isolated_lake(spark)
    datasets = [
        registry[key] for key in ("schedules", "injuries", "team_desc", "player_ids")
    ]
    run_loader(lake, datasets, run_time=FIRST_RUN_TIME)
    run_loader(
        lake, datasets, exclude=("injuries", "player_ids"), run_time=SECOND_RUN_TIME
    )
    return count_by_run(spark, lake.tables())


def refresh_snapshots_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run with an empty season range to load all snapshots and skip the periodic datasets."""
    datasets = delivered_datasets(spark, data_dir).values()
    lake = open_isolated_lake(spark)
    run_loader(lake, datasets, seasons=range(1999, 1999), run_time=FIRST_RUN_TIME)
    return summarize_tables(spark, lake.tables()).select(
        "table_name", "n_rows", "n_columns", LOAD_TIMESTAMP_COLUMN
    )


def describe_stored_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three datasets and list the column names and types of the resulting tables."""
    datasets = delivered_datasets(spark, data_dir).values()
    lake = open_isolated_lake(spark)
    selected_keys = ("schedules", "weekly_rosters", "player_ids")
    run_loader(lake, datasets, pick=selected_keys, run_time=FIRST_RUN_TIME)
    return describe_tables(spark, lake.tables())
