"""Full-refresh jobs for the ten snapshot datasets, each overwriting its target table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seasonlake.conventions import DEFAULT_SEASONS, LOAD_TIMESTAMP_COLUMN
from seasonlake.jobs.common import (
    FIRST_RUN_TIME,
    SECOND_RUN_TIME,
    read_columns,
    create_source_and_table,
    schema_with_load_timestamp,
)
from seasonlake.operators.batches import union_all
from seasonlake.operators.loads import backfill, replace_snapshot
from seasonlake.plans.presets import delivered_datasets
from seasonlake.plans.run import run_loader
from seasonlake.sinks.lake import open_isolated_lake
from seasonlake.sources.csv_feed import CURRENT_FETCH, EARLIER_FETCH, read_download
from seasonlake.sources.files import read_table


def load_win_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ``lake.win_totals`` (betting lines on team wins) from valid CSV records."""
    return _refresh_snapshot(spark, data_dir, "win_totals")


def load_sc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ``lake.sc_lines`` (point spreads) from valid CSV records."""
    return _refresh_snapshot(spark, data_dir, "sc_lines")


def load_officials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ``lake.officials`` (each game's officiating crew) from valid CSV records."""
    return _refresh_snapshot(spark, data_dir, "officials")


def load_draft_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ``lake.draft_picks`` from valid CSV records."""
    return _refresh_snapshot(spark, data_dir, "draft_picks")


def load_draft_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ``lake.draft_values`` (draft pick value charts) from valid CSV records."""
    return _refresh_snapshot(spark, data_dir, "draft_values")


def load_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ``lake.combine`` (scouting combine results) from valid CSV records."""
    return _refresh_snapshot(spark, data_dir, "combine_data")


def load_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ``lake.teams``, which includes both former and current franchise codes."""
    return _refresh_snapshot(spark, data_dir, "team_desc")


def load_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ``lake.player_ids``, the mapping table between three player ID systems."""
    return _refresh_snapshot(spark, data_dir, "player_ids")


def load_qbr_pro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ``lake.qbr_nfl`` with weekly NFL quarterback ratings."""
    return _refresh_snapshot(spark, data_dir, "qbr_nfl")


def load_qbr_college(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh ``lake.qbr_college`` with weekly college quarterback ratings."""
    return _refresh_snapshot(spark, data_dir, "qbr_college")


def refresh_existing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two win totals snapshots into one table and return its contents after each load.

    The second snapshot has different rows and one fewer column, and fully overwrites the first.
    """
    feed_df = read_table(spark, data_dir, "csv_feed")
    table = open_isolated_lake(spark).table("win_totals")
    snapshot_dfs = []
    for fetch_no, run_time in (
        (EARLIER_FETCH, FIRST_RUN_TIME),
        (CURRENT_FETCH, SECOND_RUN_TIME),
    ):
        replace_snapshot(
            read_download(feed_df, "win_totals", fetch_no), table, run_time
        )
        # A DataFrame read from a snapshot is pinned to the files the table had at read time.
        snapshot_dfs.append(
            table.read().select(
                lit(fetch_no).alias("after_load"),
                "market_id",
                "season",
                "team",
                "win_line",
                lit(len(table.schema())).alias("n_columns"),
                LOAD_TIMESTAMP_COLUMN,
            )
        )
    return union_all(snapshot_dfs)


def restamp_copied_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored season totals to the ``archive`` namespace with a later load timestamp."""
    source, original_table = create_source_and_table(spark, data_dir, "seasonal_data")
    backfill(source, original_table, DEFAULT_SEASONS, FIRST_RUN_TIME)
    archive_table = original_table.lake.table(original_table.name, "archive")
    if original_table.exists():
        replace_snapshot(original_table.read(), archive_table, SECOND_RUN_TIME)
    output_schema = schema_with_load_timestamp(
        source, "player_id", "season", "season_type", "games", "fantasy_points"
    )
    return union_all(
        read_columns(spark, table, output_schema).select(
            lit(table.namespace).alias("schema_name"), "*"
        )
        for table in (original_table, archive_table)
    )


def _refresh_snapshot(spark: SparkSession, data_dir: str, key: str) -> DataFrame:
    datasets = delivered_datasets(spark, data_dir)
    lake = open_isolated_lake(spark)
    run_loader(lake, datasets.values(), pick=key, run_time=FIRST_RUN_TIME)
    return lake.table(datasets[key].table).read()
